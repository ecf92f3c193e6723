"""Data-quality reports, audits and context rollups of the funded communes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope import config
from grantscope.config import DEFAULT_RULES, LedgerRules
from grantscope.functions.codes import pad_code_uncut
from grantscope.functions.numbers import (
    money_sum,
    money_sum0,
    parse_comma_decimal,
    parse_dot_decimal,
    parse_french_amount,
)
from grantscope.functions.text import strip_whitespace, trim_spaces
from grantscope.operators.conform import (
    ademe_kept,
    fv_measure,
    fv_placed,
)
from grantscope.operators.ledger import code_repairs
from grantscope.schemas import LEDGER_COLUMNS


def _code_status(code: Column, sentinels=config.FV_CODE_SENTINELS) -> Column:
    lo, hi = config.DISTRICT_RANGE
    return (
        F.when(code.isNull() | (code == ""), F.lit("missing"))
        .when(code.isin(*sentinels), F.lit("sentinel"))
        .when(F.length(code) > 5, F.lit("long"))
        .when(F.length(code) < 5, F.lit("unpadded"))
        .when(code.between(lo, hi), F.lit("district"))
        .when(code == config.CITY_CODE_FIX[0], F.lit("city_84000"))
        .otherwise(F.lit("five"))
    )


def code_quality_report(dotations: DataFrame, fonds_vert: DataFrame) -> DataFrame:
    """Declared commune codes of the DGCL and green-fund lines by defect kind."""

    def profile(df: DataFrame, name: str, code: Column) -> DataFrame:
        return (
            df.select(_code_status(code).alias("status"))
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("n_lines"))
            .select(F.lit(name).alias("table_name"), "status", "n_lines")
        )

    return profile(dotations, "dotations", trim_spaces(F.col("beneficiaire_code_insee"))).unionByName(
        profile(fonds_vert, "fonds_vert", strip_whitespace(F.col("code_commune")))
    )


def _amount_status(raw: Column, parsed: Column) -> Column:
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("unparsed"))
        .when(parsed <= 0, F.lit("not_positive"))
        .otherwise(F.lit("positive"))
    )


def amount_parse_report(dotations: DataFrame, fonds_vert: DataFrame, ademe: DataFrame) -> DataFrame:
    """How the amount texts of the three feeds parse under each feed's rule.

    One scan per table; the amount columns of a table are unpivoted with
    ``stack`` and counted together.
    """

    def profile(df: DataFrame, name: str, rules: dict[str, Column]) -> DataFrame:
        cols = [
            F.struct(F.lit(c).alias("column_name"), _amount_status(F.col(c), parsed).alias("status"))
            for c, parsed in rules.items()
        ]
        return (
            df.select(F.explode(F.array(*cols)).alias("_s"))
            .groupBy(F.col("_s.column_name").alias("column_name"), F.col("_s.status").alias("status"))
            .agg(F.count(F.lit(1)).alias("n_lines"))
            .select(F.lit(name).alias("table_name"), "column_name", "status", "n_lines")
        )

    dgcl = {
        c: parse_comma_decimal(trim_spaces(F.col(c))) for c in ("cout_ht", "subvention")
    }
    fv = {"montant_engage": parse_french_amount(F.col("montant_engage"))}
    ad = {"montant": parse_dot_decimal(trim_spaces(F.col("montant")))}
    return (
        profile(dotations, "dotations", dgcl)
        .unionByName(profile(fonds_vert, "fonds_vert", fv))
        .unionByName(profile(ademe, "ademe_aides", ad))
    )


def siren_decode_check(ademe: DataFrame, finance: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Placement of agency grants by the published id layout against the corrected one."""
    kept = ademe_kept(ademe, rules).select(
        F.substring("_id", 3, 5).alias("published"),
        F.concat(F.substring("_id", 3, 2), F.substring("_id", 6, 3)).alias("corrected"),
    )
    pairs = kept.groupBy("published", "corrected").agg(F.count(F.lit(1)).alias("n"))
    known = finance.select("code_insee").distinct()
    pub = known.select(F.col("code_insee").alias("published"), F.lit(True).alias("published_known"))
    cor = known.select(F.col("code_insee").alias("corrected"), F.lit(True).alias("corrected_known"))
    out = pairs.join(pub, "published", "left").join(cor, "corrected", "left")
    return out.select(
        "published",
        "corrected",
        "n",
        (F.col("published") == F.col("corrected")).alias("same"),
        F.coalesce(F.col("published_known"), F.lit(False)).alias("published_known"),
        F.coalesce(F.col("corrected_known"), F.lit(False)).alias("corrected_known"),
    )


def override_audit(overrides: DataFrame, fonds_vert: DataFrame, finance: DataFrame) -> DataFrame:
    """Per merged override: lines in the feed, usable declared code, département move."""
    keyed = overrides.select(
        strip_whitespace(F.col("dossier")).alias("dossier"),
        F.struct(F.col("batch").cast("smallint").alias("batch"), "code_commune", "dept").alias("r"),
    ).where(F.col("dossier").isNotNull())
    merged = keyed.groupBy("dossier").agg(F.max("r").alias("w")).select(
        "dossier",
        F.col("w.code_commune").alias("code_commune"),
        F.col("w.batch").alias("batch"),
        F.col("w.dept").alias("_dept"),
    )
    known = finance.select(F.col("code_insee").alias("_code")).distinct().withColumn("_known", F.lit(True))
    lines = fonds_vert.select(
        strip_whitespace(F.col("numero_dossier_ds")).alias("dossier"),
        pad_code_uncut(strip_whitespace(F.col("code_commune"))).alias("_code"),
    )
    flagged = lines.join(known, "_code", "left")
    per_dossier = flagged.groupBy("dossier").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("declared_usable"),
    )
    out = merged.join(per_dossier, "dossier", "left")
    return out.select(
        "dossier",
        "code_commune",
        "batch",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("declared_usable"), F.lit(False)).alias("declared_usable"),
        (~F.substring("code_commune", 1, 2).eqNullSafe(F.col("_dept"))).alias("moved_dept"),
    )


def duplicate_ledger_lines(ledger: DataFrame) -> DataFrame:
    """Distinct ledger rows occurring at least twice, with their count."""
    return (
        ledger.groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def green_fund_measures(
    fonds_vert: DataFrame, merged_overrides: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Count and total of kept green-fund lines per vintage and measure."""
    placed = fv_placed(fonds_vert, merged_overrides, rules)
    kept = placed.withColumn("_amount", parse_french_amount(F.col("montant_engage"))).where(
        F.col("_amount") > 0
    )
    return kept.groupBy(F.col("vintage").cast("smallint").alias("vintage"), fv_measure(kept, rules).alias("measure")).agg(
        F.count(F.lit(1)).alias("n"), money_sum(F.col("_amount")).alias("subventions")
    )


def _metric(name: Column | str, value: Column) -> list[Column]:
    n = F.lit(name) if isinstance(name, str) else name
    return [n.alias("metric"), value.cast("bigint").alias("value")]


def _metric_rows(*pairs: tuple[Column | str, Column]) -> Column:
    """An array of (metric, value) structs, to be exploded into rows."""
    return F.array(*[F.struct(*_metric(n, v)) for n, v in pairs])


def load_audit(
    traced_ledger: DataFrame,
    quarantine: DataFrame,
    dotations: DataFrame,
    fonds_vert: DataFrame,
    merged_overrides: DataFrame,
    zonages: DataFrame,
    population: DataFrame,
    income: DataFrame,
) -> DataFrame:
    """One ledger load as (metric, value) rows.

    Lines loaded per feed and file, overrides available, rows changed by
    each code repair, quarantined lines, defaulted agency years and context
    coverage. Lines are counted from the stored ledger and its trace
    columns, so the feeds aren't parsed again; only their ``vintage`` is
    read, to name files that gave no line.
    """
    source = F.col("source")
    loaded = F.when(source == "ADEME", F.lit("loaded.ADEME")).otherwise(
        F.concat(F.lit("loaded."), source, F.lit("."), F.col("vintage").cast("string"))
    )
    lines = (
        traced_ledger.groupBy("source", "vintage", "repair", "assumed_year")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.inline(
                _metric_rows(
                    (loaded, F.col("n")),
                    (F.concat(F.lit("repaired."), F.col("repair")), F.col("n")),
                    ("ademe.default_year", F.when(F.col("assumed_year"), F.col("n"))),
                )
            )
        )
        .where("metric IS NOT NULL")
    )

    def files(feed: DataFrame, name: str) -> DataFrame:
        vintages = feed.select("vintage").distinct()
        return vintages.select(*_metric(F.concat(F.lit(f"loaded.{name}."), F.col("vintage").cast("string")), F.lit(0)))

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("_n")).select(*_metric(name, F.col("_n")))

    def dup_codes(df: DataFrame, name: str) -> DataFrame:
        d = df.groupBy("code_insee").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
        return count_of(d, name)

    always = ["loaded.ADEME", "ademe.default_year", *(f"repaired.{name}" for name, _, _ in code_repairs(F.col("code_insee")))]
    parts = [
        lines,
        files(dotations, "DGCL"),
        files(fonds_vert, "FONDS_VERT"),
        traced_ledger.sparkSession.createDataFrame([(m, 0) for m in always], "metric string, value bigint"),
        count_of(quarantine, "quarantined"),
        count_of(merged_overrides, "overrides"),
        count_of(zonages, "zonages.rows"),
        count_of(population, "population.communes"),
        count_of(income.where(F.col("revenu_median").isNotNull()), "income.with_median"),
        dup_codes(zonages, "zonages.duplicate_codes"),
        dup_codes(income, "filosofi.duplicate_codes"),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("metric").agg(F.sum("value").cast("bigint").alias("value"))


def _programme_rollup(summary: DataFrame, flags: DataFrame, labels: list[tuple[str, str]], name: str) -> DataFrame:
    joined = summary.select("code_insee", "nb_projets_total", "subventions_total").join(
        flags, "code_insee", "left"
    )
    aggs = []
    for flag, _ in labels:
        on = F.coalesce(F.col(flag), F.lit(False))
        aggs += [
            F.count_if(on).alias(f"{flag}__c"),
            F.coalesce(F.sum(F.when(on, F.col("nb_projets_total"))), F.lit(0)).alias(f"{flag}__n"),
            money_sum0(F.when(on, F.col("subventions_total"))).alias(f"{flag}__s"),
        ]
    wide = joined.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias(name),
                F.col(f"{flag}__c").cast("bigint").alias("nb_communes"),
                F.col(f"{flag}__n").cast("bigint").alias("nb_projets"),
                F.col(f"{flag}__s").alias("subventions"),
            )
            for flag, label in labels
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def zoning_programme_grants(summary: DataFrame, zonages: DataFrame) -> DataFrame:
    """Grants of funded communes taking part in each national programme."""
    flags = zonages.groupBy("code_insee").agg(
        *[F.max(F.col(flag) == 1).alias(flag) for flag, _, _ in config.ZONING_PROGRAMMES]
    )
    labels = [(flag, label) for flag, _, label in config.ZONING_PROGRAMMES]
    return _programme_rollup(summary, flags, labels, "programme")


def trait_grants(summary: DataFrame, finance: DataFrame) -> DataFrame:
    """Grants of funded communes that are rural, mountain or tourist communes."""

    def truthy(c: str) -> Column:
        return F.coalesce(F.lower(strip_whitespace(F.col(c))).isin(list(config.TRUTHY_TEXTS)), F.lit(False))

    flags = finance.groupBy("code_insee").agg(*[F.max(truthy(c)).alias(c) for c, _ in config.TRAITS])
    return _programme_rollup(summary, flags, list(config.TRAITS), "trait")


INCOME_BANDS: tuple[tuple[str, float], ...] = (
    ("below_18000", float("-inf")),
    ("18000_20999", 18000.0),
    ("21000_23999", 21000.0),
    ("24000_up", 24000.0),
)


def income_band_grants(summary: DataFrame, income: DataFrame, bands=INCOME_BANDS) -> DataFrame:
    """Grants by median household income band of the funded commune."""
    med = income.groupBy("code_insee").agg(F.max("revenu_median").alias("_med"))
    band = F.lit("unknown")
    for label, lower in bands:
        band = F.when(F.col("_med") >= lower, F.lit(label)).otherwise(band)
    return (
        summary.join(med, "code_insee", "left")
        .withColumn("band", F.when(F.col("_med").isNotNull(), band).otherwise(F.lit("unknown")))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("nb_communes"),
            F.sum("nb_projets_total").cast("bigint").alias("nb_projets"),
            money_sum0(F.col("subventions_total")).alias("subventions"),
        )
    )


__all__ = [
    "amount_parse_report",
    "code_quality_report",
    "duplicate_ledger_lines",
    "green_fund_measures",
    "income_band_grants",
    "load_audit",
    "override_audit",
    "siren_decode_check",
    "trait_grants",
    "zoning_programme_grants",
]
