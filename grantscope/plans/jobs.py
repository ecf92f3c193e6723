"""One job per published query, over a folder of raw Parquet tables.

Each job takes ``(spark, tables_dir)``, builds its plan from the raw tables
and returns a lazy DataFrame; jobs whose purpose includes storing a table
write it under a fresh run folder and return the stored rows.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_RULES
from grantscope.operators import (
    benchmark,
    beneficiaries,
    briefing,
    cofunding,
    commune_money,
    communes,
    context,
    documents,
    funding_levels,
    grant_sketches,
    green_spending,
    history,
    likeness,
    line_matching,
    misspellings,
    project_titles,
    reports,
    revisions,
    search,
    selections,
    stats,
)
from grantscope.operators.conform import conform_ademe, conform_dgcl, conform_fonds_vert
from grantscope.operators.ledger import repair_codes
from grantscope.operators.overrides import merge_overrides
from grantscope.operators.placement import locate_unplaced
from grantscope.plans.ledger_jobs import read_traced_ledger, stored_ledger, stored_ledger_run
from grantscope.schemas import CONTEXT_SCHEMA, QUARANTINE_SCHEMA
from grantscope.sources.delimited import read_delimited, write_delimited
from grantscope.sources.overrides_json import read_overrides_object, write_overrides_object
from grantscope.sources.store import Run, latest_committed_run
from grantscope.sources.tables import RawTables, read_table


def _raw(spark: SparkSession, tables_dir: str, ctx: bool = True) -> RawTables:
    return RawTables.load(spark, tables_dir, context=ctx)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger of these tables (built once per set of inputs)."""
    return stored_ledger(spark, tables_dir)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communes.commune_summary(_ledger(spark, tables_dir))


def _finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.load_finance(_raw(spark, tables_dir).ofgl_communes)


def _context(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    finance = context.load_finance(raw.ofgl_communes)
    return context.commune_context(
        communes.commune_summary(_ledger(spark, tables_dir)),
        context.load_zonages(raw.anct_zonages),
        context.commune_population(finance),
        context.pivot_finances(finance),
        context.load_income(raw.filosofi_revenus),
    )


# ------------------------------------------------------------------ feeds


def overrides_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_overrides(_raw(spark, tables_dir, False).dossier_overrides)


def conform_dgcl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_dgcl(_raw(spark, tables_dir, False).dotations)


def conform_fonds_vert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir, False)
    return conform_fonds_vert(raw.fonds_vert, merge_overrides(raw.dossier_overrides))


def conform_ademe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_ademe(_raw(spark, tables_dir, False).ademe_aides)


DOTATIONS_TEXT_COLUMNS = (
    "exercice",
    "dispositif",
    "programme",
    "beneficiaire_type",
    "beneficiaire_siren",
    "beneficiaire_dep",
    "beneficiaire_nom",
    "beneficiaire_code_insee",
    "intitule",
    "cout_ht",
    "subvention",
    "taux",
)


def feed_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the DGCL lines as ``;``-separated text and read them back as text."""
    lines = _raw(spark, tables_dir, False).dotations.select(*DOTATIONS_TEXT_COLUMNS)
    run = Run.start(spark, "feed_csv_roundtrip")
    write_delimited(lines, run.table("dotations_csv"))
    return read_delimited(spark, run.table("dotations_csv"), DOTATIONS_TEXT_COLUMNS)


def overrides_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 2023 override batch as one JSON object and read it back."""
    overrides = _raw(spark, tables_dir, False).dossier_overrides
    run = Run.start(spark, "overrides_json_roundtrip")
    write_overrides_object(overrides.where(F.col("batch") == 2023), run.table("corrections_json"))
    return read_overrides_object(spark, run.table("corrections_json"))


# ---------------------------------------------------------------- context


def _store(spark: SparkSession, job: str, df: DataFrame, name: str) -> DataFrame:
    run = Run.start(spark, job)
    run.write(df, name)
    run.commit()
    return run.read(name)


def zoning_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, "zoning_load", context.load_zonages(_raw(spark, tables_dir).anct_zonages), "zonages")


def finance_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, "finance_load", _finance(spark, tables_dir), "ofgl")


def income_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, "income_load", context.load_income(_raw(spark, tables_dir).filosofi_revenus), "filosofi")


def commune_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.commune_population(_finance(spark, tables_dir))


def finance_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.pivot_finances(_finance(spark, tables_dir))


def commune_context_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run.start(spark, "commune_context_build")
    run.write(_context(spark, tables_dir), "commune_context")
    run.commit()
    return run.read("commune_context", CONTEXT_SCHEMA)


def commune_context_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.default_context(_summary(spark, tables_dir))


def context_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return context.duplicate_keys(
        context.load_zonages(raw.anct_zonages), context.load_income(raw.filosofi_revenus)
    )


def context_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    finance = context.load_finance(raw.ofgl_communes)
    return context.context_coverage(
        communes.commune_summary(_ledger(spark, tables_dir)),
        context.load_zonages(raw.anct_zonages),
        context.commune_population(finance),
        context.pivot_finances(finance),
        context.load_income(raw.filosofi_revenus),
    )


def commune_lookup(spark: SparkSession, tables_dir: str, code: str = "13055") -> DataFrame:
    return context.lookup_commune(_context(spark, tables_dir), code)


# -------------------------------------------------------- ledger analytics


def commune_scheme_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communes.commune_scheme_year(_ledger(spark, tables_dir))


def commune_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary(spark, tables_dir)


def department_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmark.department_benchmark(_ledger(spark, tables_dir))


def department_benchmark_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmark.department_benchmark_approx(_ledger(spark, tables_dir))


def benchmark_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmark.benchmark_rollup(benchmark.department_benchmark(_ledger(spark, tables_dir)))


def global_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.global_stats(_ledger(spark, tables_dir))


def source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.source_totals(_ledger(spark, tables_dir))


def scheme_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.scheme_year_stats(_ledger(spark, tables_dir))


def grant_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.grant_quantiles_approx(_ledger(spark, tables_dir))


def beneficiary_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.beneficiary_distinct_approx(_ledger(spark, tables_dir))


def frequent_beneficiaries_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.frequent_beneficiaries(_ledger(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    stored = stored_ledger_run(spark, tables_dir)
    finance = context.load_finance(raw.ofgl_communes)
    audit = reports.load_audit(
        read_traced_ledger(spark, f"{stored}/ledger"),
        spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{stored}/quarantine"),
        raw.dotations,
        raw.fonds_vert,
        merge_overrides(raw.dossier_overrides),
        context.load_zonages(raw.anct_zonages),
        context.commune_population(finance),
        context.load_income(raw.filosofi_revenus),
    )
    return _store(spark, "load_audit", audit, "load_audit")


def commune_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communes.commune_ranking(_summary(spark, tables_dir))


def top_commune_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communes.top_commune_projects(_ledger(spark, tables_dir))


def commune_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communes.commune_year_trend(_ledger(spark, tables_dir))


def own_vs_hosted_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communes.own_vs_hosted(_ledger(spark, tables_dir))


def multi_feed_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communes.multi_feed_communes(_summary(spark, tables_dir))


def top_communes_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communes.top_communes_per_department(_summary(spark, tables_dir))


def grants_vs_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    ledger = _ledger(spark, tables_dir)
    finance = context.load_finance(raw.ofgl_communes)
    return communes.grants_vs_equipment(
        ledger,
        communes.commune_summary(ledger),
        context.pivot_finances(finance),
        context.latest_year(raw.ofgl_communes),
    )


def scheme_share_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmark.scheme_share_by_department(_ledger(spark, tables_dir))


def strate_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return benchmark.strate_benchmark(_ledger(spark, tables_dir), context.load_finance(raw.ofgl_communes))


def department_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return benchmark.department_per_capita(_ledger(spark, tables_dir), context.load_finance(raw.ofgl_communes))


def benchmark_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = _ledger(spark, tables_dir)
    rollup = benchmark.benchmark_rollup(benchmark.department_benchmark(ledger))
    return benchmark.benchmark_position(communes.commune_scheme_year(ledger), rollup)


def zoning_programme_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return reports.zoning_programme_grants(
        communes.commune_summary(_ledger(spark, tables_dir)), context.load_zonages(raw.anct_zonages)
    )


def trait_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return reports.trait_grants(
        communes.commune_summary(_ledger(spark, tables_dir)), context.load_finance(raw.ofgl_communes)
    )


def income_band_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return reports.income_band_grants(
        communes.commune_summary(_ledger(spark, tables_dir)), context.load_income(raw.filosofi_revenus)
    )


# ----------------------------------------------------------- beneficiaries


def beneficiary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beneficiaries.beneficiary_totals(_ledger(spark, tables_dir))


def beneficiary_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beneficiaries.beneficiary_type(_ledger(spark, tables_dir))


def beneficiary_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beneficiaries.beneficiary_by_commune(_ledger(spark, tables_dir))


def beneficiary_by_scheme(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beneficiaries.beneficiary_by_scheme(_ledger(spark, tables_dir))


def top_beneficiary_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beneficiaries.top_beneficiary_projects(_ledger(spark, tables_dir))


def top_beneficiary_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = _ledger(spark, tables_dir)
    return beneficiaries.top_beneficiary_communes(ledger, communes.commune_summary(ledger))


def beneficiary_scheme_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beneficiaries.beneficiary_scheme_ranking(_ledger(spark, tables_dir))


def beneficiary_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beneficiaries.beneficiary_ranking(beneficiaries.beneficiary_totals(_ledger(spark, tables_dir)))


def beneficiary_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beneficiaries.name_variants(_ledger(spark, tables_dir))


def beneficiary_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beneficiaries.identity_groups(_ledger(spark, tables_dir))


def build_beneficiary_index(ledger: DataFrame) -> DataFrame:
    """The beneficiary index from a (stored) ledger.

    Totals, kinds and top communes come from one shared aggregation; the
    scheme ranking and the recent projects need their own passes.
    """
    totals, types, top_communes = beneficiaries.index_parts(ledger, communes.commune_summary(ledger))
    return documents.beneficiary_index(
        totals,
        types,
        top_communes,
        beneficiaries.beneficiary_scheme_ranking(ledger),
        beneficiaries.top_beneficiary_projects(ledger),
    )


def beneficiary_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_beneficiary_index(_ledger(spark, tables_dir))


def beneficiary_search(
    spark: SparkSession, tables_dir: str, text: str = "syndicat", department: str | None = "13"
) -> DataFrame:
    return search.search_beneficiaries(_ledger(spark, tables_dir), text, department)


# -------------------------------------------------------------- documents


def commune_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.commune_cards(_context(spark, tables_dir))


def commune_card_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.card_labels(_context(spark, tables_dir))


def commune_card_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.card_metrics(_context(spark, tables_dir))


def commune_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.commune_detail(communes.commune_scheme_year(_ledger(spark, tables_dir)))


def commune_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.commune_projects(communes.top_commune_projects(_ledger(spark, tables_dir)))


def benchmark_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = _ledger(spark, tables_dir)
    return documents.benchmark_map(benchmark.benchmark_rollup(benchmark.department_benchmark(ledger)))


def commune_search(
    spark: SparkSession, tables_dir: str, text: str = "mont", department: str | None = None
) -> DataFrame:
    return search.search_communes(documents.unranked_cards(_context(spark, tables_dir)), text, department)


def commune_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.commune_kpis(_context(spark, tables_dir))


def scheme_year_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.scheme_year_crosstab(communes.commune_scheme_year(_ledger(spark, tables_dir)))


def project_filter(
    spark: SparkSession,
    tables_dir: str,
    code: str = "13055",
    dispositif: str | None = None,
    exercice: int | None = None,
    kind: str = "hosted",
) -> DataFrame:
    return search.filter_projects(_ledger(spark, tables_dir), code, dispositif, exercice, kind)


# ---------------------------------------------------------------- reports


def code_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir, False)
    return reports.code_quality_report(raw.dotations, raw.fonds_vert)


def amount_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir, False)
    return reports.amount_parse_report(raw.dotations, raw.fonds_vert, raw.ademe_aides)


def siren_decode_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return reports.siren_decode_check(raw.ademe_aides, context.load_finance(raw.ofgl_communes))


def override_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return reports.override_audit(
        raw.dossier_overrides, raw.fonds_vert, context.load_finance(raw.ofgl_communes)
    )


def duplicate_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_ledger_lines(_ledger(spark, tables_dir))


def green_fund_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir, False)
    return reports.green_fund_measures(raw.fonds_vert, merge_overrides(raw.dossier_overrides))


def locate_unplaced_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return locate_unplaced(
        raw.fonds_vert,
        merge_overrides(raw.dossier_overrides),
        context.load_finance(raw.ofgl_communes),
        raw.ofgl_communes,
    )


def commune_feed_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communes.commune_feed_mix(_ledger(spark, tables_dir))


def beneficiary_department_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return beneficiaries.department_spread(_ledger(spark, tables_dir))


def scheme_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmark.scheme_year_growth(_ledger(spark, tables_dir))


def commune_peer_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return benchmark.commune_peer_benchmark(
        _summary(spark, tables_dir), context.commune_population(context.load_finance(raw.ofgl_communes))
    )


def _typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that granting offices typed themselves, as ledger rows."""
    return repair_codes(conform_dgcl(read_table(spark, tables_dir, "dotations_saisies"), DEFAULT_RULES.territory))


def beneficiary_repeat_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible double entries, with the lines that granting offices typed themselves."""
    return beneficiaries.repeat_projects(_ledger(spark, tables_dir).unionByName(_typed_lines(spark, tables_dir)))


def unusual_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants to look at before they enter the benchmarks: perhaps mistyped amounts."""
    return benchmark.unusual_grants(_ledger(spark, tables_dir))


# ---------------------------------------------------- feeds beside each other


def _green_fund_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return cofunding.green_fund_projects(raw.fonds_vert, merge_overrides(raw.dossier_overrides))


def prior_funding_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each green-fund project's commune and beneficiary already received elsewhere."""
    return cofunding.prior_funding(_green_fund_projects(spark, tables_dir), _ledger(spark, tables_dir))


def cofunded_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green-fund projects that another feed seems to fund too, by their titles."""
    return cofunding.cofunded_projects(_green_fund_projects(spark, tables_dir), _ledger(spark, tables_dir))


def release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What later releases of the feeds added, so that published totals can be explained."""
    return revisions.release_changes(_raw(spark, tables_dir))


def override_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How manual placements shift green-fund money between communes."""
    raw = _raw(spark, tables_dir)
    return revisions.override_impact(raw.fonds_vert, raw.dossier_overrides)


def similar_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten communes to compare each funded one with fairly."""
    raw = _raw(spark, tables_dir)
    finance = context.load_finance(raw.ofgl_communes)
    measures = likeness.comparable_communes(
        finance, context.pivot_finances(finance), context.load_income(raw.filosofi_revenus)
    )
    return likeness.similar_communes(
        _store(spark, "similar_communes", measures, "comparable_communes"), _summary(spark, tables_dir)
    )


def green_project_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DGCL investments that seem to serve a green-fund measure, by their titles."""
    investments = _ledger(spark, tables_dir).where(F.col("source") == "DGCL")
    return green_spending.green_investments(
        green_spending.labelled_titles(_raw(spark, tables_dir).fonds_vert), investments
    )


def typed_line_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines typed by the granting offices the national file confirms."""
    national = _ledger(spark, tables_dir).where(F.col("source") == "DGCL")
    return line_matching.match_lines(_typed_lines(spark, tables_dir), national).select(
        *("exercice", "dispositif", "code_insee", "beneficiaire_nom", "intitule", "subvention"),
        *("intitule_dgcl", "subvention_dgcl", "similarite"),
    )


# ------------------------------------------------ planning and comparing grants


def grant_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures for any selection of département, scheme and year."""
    return selections.grant_cube(_ledger(spark, tables_dir))


def grants_vs_past_finances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each grant weighed in its commune's budget of the time."""
    return commune_money.grants_with_finances(_ledger(spark, tables_dir), _raw(spark, tables_dir).ofgl_communes)


def funding_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly each scheme's money is spread over communes, year by year."""
    return commune_money.funding_concentration(_ledger(spark, tables_dir))


def misspelled_beneficiaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beneficiary names a typing error apart, whose histories may belong together."""
    return misspellings.misspelled_beneficiaries(_ledger(spark, tables_dir))


def project_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What projects received over all their phases, and which phases are missing."""
    return project_titles.project_phases(_ledger(spark, tables_dir))


def project_title_search(
    spark: SparkSession, tables_dir: str, text: str = "rénovation énergétique école", k: int = 20
) -> DataFrame:
    """Precedents for a new application: the projects whose titles best fit some words.

    The index of title words is stored beside the ledger on the first search
    and only read from then on.
    """
    ledger = stored_ledger_run(spark, tables_dir)
    indexes = f"{ledger}/title_index"
    found = latest_committed_run(spark, indexes)
    if not found:
        run = Run.start(spark, "title_index", ledger)
        index = project_titles.title_index(_ledger(spark, tables_dir))
        run.write(index.hint("rebalance", "shard").sortWithinPartitions("shard", "word"), "words", ("shard",))
        run.commit()
        found = run.path
    index = spark.read.schema(project_titles.INDEX_SCHEMA).parquet(f"{found}/words")
    return project_titles.search_titles(index, _ledger(spark, tables_dir).count(), text, k)


def ledger_as_of(spark: SparkSession, tables_dir: str, day: datetime = datetime(2025, 1, 1, tzinfo=UTC)) -> DataFrame:
    """What the ledger said on a given day, to explain a decision taken then."""
    return history.ledger_as_of(_raw(spark, tables_dir), read_table(spark, tables_dir, "dotations_saisies"), day)


def territory_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communes that schemes or years passed by, those never funded included."""
    raw = _raw(spark, tables_dir)
    finance, income = context.load_finance(raw.ofgl_communes), context.load_income(raw.filosofi_revenus)
    return briefing.territory_gaps(_ledger(spark, tables_dir), finance, income, context.load_zonages(raw.anct_zonages))


def application_briefing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One briefing per green-fund application, stored as UTF-8 JSON."""
    raw, ledger = _raw(spark, tables_dir), _ledger(spark, tables_dir)
    briefings = briefing.application_briefings(
        _green_fund_projects(spark, tables_dir),
        ledger,
        benchmark.benchmark_rollup(benchmark.department_benchmark(ledger)),
        context.load_finance(raw.ofgl_communes),
        context.load_income(raw.filosofi_revenus),
        context.load_zonages(raw.anct_zonages),
    )
    run = Run.start(spark, "application_briefing")
    run.write(briefings, "briefings", fmt="json")
    run.commit()
    return run.read("briefings", briefings.schema, fmt="json")


def funding_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which a commune's yearly investment grants changed their level.

    Only the national investment grants count: the other feeds start later,
    which would look like a change everywhere.
    """
    return funding_levels.funding_breaks(_ledger(spark, tables_dir).where(F.col("source") == "DGCL"))


def benchmark_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical grants per département and scheme over every period of years.

    The sketches are stored beside the ledger on the first call and only read
    from then on.
    """
    ledger = stored_ledger_run(spark, tables_dir)
    found = latest_committed_run(spark, f"{ledger}/grant_sketches")
    if not found:
        run = Run.start(spark, "grant_sketches", ledger)
        run.write(grant_sketches.grant_sketches(_ledger(spark, tables_dir)), "sketches")
        run.commit()
        found = run.path
    sketches = spark.read.schema(grant_sketches.SKETCH_SCHEMA).parquet(f"{found}/sketches")
    return grant_sketches.typical_grants(grant_sketches.by_period(sketches), ("departement", "dispositif", "de", "a"))
