"""Beneficiary aggregates, rankings and identity groups.

A beneficiary is a name: ``beneficiaire_nom`` stripped of edge whitespace,
case and accents kept. Namesakes merge and spelling variants stay apart;
``name_variants`` and ``identity_groups`` show where that happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.numbers import money_sum0, round_half_even
from grantscope.functions.text import name_variant_key, strip_whitespace
from grantscope.operators.components import connected_components
from grantscope.operators.ranking import global_rank, top_per_group
from grantscope.sources.store import ensure_checkpoint_dir

def _subv0():
    """The grant with NULL taken as 0."""
    return F.coalesce(F.col("subvention"), F.lit(0.0))


def beneficiary_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows with a non-empty beneficiary name ``nom``."""
    nom = strip_whitespace(F.col("beneficiaire_nom"))
    return ledger.withColumn("nom", nom).where(F.col("nom").isNotNull() & (F.col("nom") != ""))


def beneficiary_totals(ledger: DataFrame) -> DataFrame:
    """Total grants (NULL as 0), project count and year span per beneficiary."""
    return beneficiary_rows(ledger).groupBy("nom").agg(
        money_sum0(_subv0()).alias("subv"),
        F.count(F.lit(1)).alias("n"),
        F.min("exercice").alias("an_min"),
        F.max("exercice").alias("an_max"),
    )


def beneficiary_type(ledger: DataFrame) -> DataFrame:
    """One declared kind per beneficiary, from its oldest, smallest typed project.

    Among rows with a non-blank kind, the least (year, grant with NULL as
    0, kind) wins; ``''`` when no row has a kind.
    """
    kind = strip_whitespace(F.col("beneficiaire_type"))
    best = F.min(F.when(kind != "", F.struct(F.col("exercice"), _subv0().alias("s"), kind.alias("k"))))
    return (
        beneficiary_rows(ledger)
        .groupBy("nom")
        .agg(best.alias("_b"))
        .select("nom", F.coalesce(F.col("_b.k"), F.lit("")).alias("type"))
    )


def _breakdown(ledger: DataFrame, by: str) -> DataFrame:
    return beneficiary_rows(ledger).groupBy("nom", by).agg(
        F.count(F.lit(1)).alias("n"),
        money_sum0(_subv0()).alias("s"),
        F.max(F.struct(F.col("exercice"), _subv0().alias("g"))).alias("_latest"),
    )


def beneficiary_by_commune(ledger: DataFrame) -> DataFrame:
    """Count and grants per beneficiary and commune."""
    return _breakdown(ledger, "code_insee").drop("_latest")


def beneficiary_by_scheme(ledger: DataFrame) -> DataFrame:
    """Count and grants per beneficiary and scheme."""
    return _breakdown(ledger, "dispositif").drop("_latest")


def _rank_parts(parts: DataFrame, by: str, k: int | None) -> DataFrame:
    """Rank (nom, by, n, s, _latest) rows by rounded total, then most recent row."""
    parts = parts.withColumn("s", round_half_even(F.col("s")))
    order = [F.col("s").desc(), F.col("_latest").desc(), F.col(by).asc()]
    ranked = top_per_group(parts, ["nom"], order, k if k is not None else 1 << 30)
    return ranked.drop("_latest").withColumn("rang", F.col("rang").cast("int"))


def rank_breakdown(ledger: DataFrame, by: str, k: int | None) -> DataFrame:
    """Rank a breakdown by rounded total, then by its most recent, largest row."""
    return _rank_parts(_breakdown(ledger, by), by, k)


def _name_communes(ranked: DataFrame, summary: DataFrame) -> DataFrame:
    names = summary.select("code_insee", F.col("nom_commune").alias("_name"))
    return ranked.join(names, "code_insee", "left").select(
        "nom",
        "rang",
        "code_insee",
        F.coalesce(F.col("_name"), F.lit("")).alias("nom_commune"),
        "n",
        "s",
    )


def index_parts(ledger: DataFrame, summary: DataFrame, k: int = config.BENEFICIARY_COMMUNES_CAP):
    """Totals, kinds and top communes of each beneficiary from one aggregation.

    Rows are reduced once to (beneficiary, commune) partials carrying a
    sum, the year span and the best typed row; totals, kinds
    and the commune ranking are all derived from those partials, so the
    ledger is scanned once for the three.
    """
    kind = strip_whitespace(F.col("beneficiaire_type"))
    partials = beneficiary_rows(ledger).groupBy("nom", "code_insee").agg(
        F.count(F.lit(1)).alias("n"),
        money_sum0(_subv0()).alias("s"),
        F.max(F.struct(F.col("exercice"), _subv0().alias("g"))).alias("_latest"),
        F.min("exercice").alias("_lo"),
        F.max("exercice").alias("_hi"),
        F.min(F.when(kind != "", F.struct(F.col("exercice"), _subv0().alias("s"), kind.alias("k")))).alias("_best"),
    )
    totals = partials.groupBy("nom").agg(
        money_sum0(F.col("s")).alias("subv"),
        F.sum("n").cast("bigint").alias("n"),
        F.min("_lo").alias("an_min"),
        F.max("_hi").alias("an_max"),
    )
    types = partials.groupBy("nom").agg(F.min("_best").alias("_b")).select(
        "nom", F.coalesce(F.col("_b.k"), F.lit("")).alias("type")
    )
    by_commune = partials.select("nom", "code_insee", "n", "s", "_latest")
    top = _name_communes(_rank_parts(by_commune, "code_insee", k), summary)
    return totals, types, top


def top_beneficiary_communes(
    ledger: DataFrame, summary: DataFrame, k: int = config.BENEFICIARY_COMMUNES_CAP
) -> DataFrame:
    """Each beneficiary's ``k`` communes with the largest rounded totals, named."""
    return _name_communes(rank_breakdown(ledger, "code_insee", k), summary)


def beneficiary_scheme_ranking(ledger: DataFrame) -> DataFrame:
    """Every scheme of each beneficiary ranked by rounded total."""
    return rank_breakdown(ledger, "dispositif", None).select("nom", "rang", "dispositif", "n", "s")


def top_beneficiary_projects(
    ledger: DataFrame, k: int = config.BENEFICIARY_PROJECTS_CAP
) -> DataFrame:
    """Each beneficiary's ``k`` most recent projects, largest grant first in a year."""
    rows = beneficiary_rows(ledger).select(
        "nom",
        F.col("exercice").alias("y"),
        F.col("dispositif").alias("d"),
        F.coalesce(strip_whitespace(F.col("intitule")), F.lit("")).alias("t"),
        _subv0().alias("_g"),
        F.col("code_insee").alias("c"),
    )
    order = [F.col("y").desc(), F.col("_g").desc(), F.col("d"), F.col("t"), F.col("c")]
    top = top_per_group(rows, ["nom"], order, k)
    return top.select(
        "nom",
        F.col("rang").cast("int").alias("rang"),
        "y",
        "d",
        "t",
        round_half_even(F.col("_g")).alias("s"),
        "c",
    )


def beneficiary_ranking(totals: DataFrame) -> DataFrame:
    """All beneficiaries ordered by total grants, name breaking ties."""
    return global_rank(
        totals.select("nom", "subv"),
        [F.col("subv").desc(), F.col("nom").asc()],
        "rang",
        "row_number",
    )


def name_variants(ledger: DataFrame) -> DataFrame:
    """Names that differ only in case, accents or spacing, with combined totals.

    Rows are first reduced to one per name, so the variant grouping only
    moves distinct names.
    """
    per_name = beneficiary_rows(ledger).groupBy("nom").agg(
        F.count(F.lit(1)).alias("_n"), money_sum0(_subv0()).alias("_s")
    )
    return per_name.groupBy(name_variant_key(F.col("nom")).alias("variant_key")).agg(
        F.sort_array(F.collect_list("nom")).alias("names"),
        F.sum("_n").cast("bigint").alias("n"),
        money_sum0(F.col("_s")).alias("subv"),
    )


def identity_groups(ledger: DataFrame) -> DataFrame:
    """Connected components of beneficiary names linked by shared 9-digit ids.

    Every id ties its names to the least of them; the components of those ties
    are found in rounds that grow with the logarithm of the longest chain. A
    group is called by its least name.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    rows = beneficiary_rows(ledger)
    siren = F.col("beneficiaire_siren")
    edges = (
        rows.where(siren.rlike(r"^[0-9]{9}\z"))
        .select("nom", siren.alias("sid"))
        .distinct()
        .checkpoint()
    )
    least = edges.groupBy("sid").agg(F.min("nom").alias("least"))
    groups = connected_components(edges.join(least, "sid"), "nom", "least")
    labels = (
        rows.select("nom").distinct()
        .join(groups.withColumnRenamed("node", "nom"), "nom", "left")
        .select("nom", F.coalesce("component", "nom").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    ids = (
        edges.join(labels, "nom")
        .groupBy("label")
        .agg(F.countDistinct("sid").alias("n_ids"))
    )
    return (
        labels.join(sizes, "label")
        .join(ids, "label", "left")
        .select(
            "nom",
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce(F.col("n_ids"), F.lit(0)).cast("bigint").alias("n_ids"),
        )
    )


def department_spread(ledger: DataFrame) -> DataFrame:
    """Per beneficiary: the départements and communes it is funded in.

    Rows are reduced to one per beneficiary and commune before the lists are
    built, and the département list is bounded by the number of départements.
    """
    per_commune = beneficiary_rows(ledger).groupBy("nom", "code_insee").agg(
        F.count(F.lit(1)).alias("_n"), money_sum0(_subv0()).alias("_s")
    )
    return per_commune.groupBy("nom").agg(
        F.countDistinct(F.substring("code_insee", 1, 2)).alias("n_departements"),
        F.count(F.lit(1)).alias("n_communes"),
        F.sort_array(F.collect_set(F.substring("code_insee", 1, 2))).alias("departements"),
        F.sum("_n").cast("bigint").alias("n"),
        money_sum0(F.col("_s")).alias("subv"),
    )


def repeat_projects(ledger: DataFrame) -> DataFrame:
    """Projects of one beneficiary whose titles differ only in case, accents or spacing.

    Possible double entries: one row per beneficiary and folded title with at
    least two spellings. Rows are counted by spelling first, and nothing is
    compared in pairs.
    """
    spelled = (
        beneficiary_rows(ledger)
        .withColumn("title_key", strip_whitespace(name_variant_key(F.col("intitule"))))
        .where(F.col("title_key") != "")
        .groupBy("nom", "title_key", "intitule")
        .agg(F.count(F.lit(1)).alias("_n"), F.collect_set("exercice").alias("_years"), money_sum0(_subv0()).alias("_s"))
    )
    return (
        spelled.groupBy("nom", "title_key")
        .agg(
            F.sort_array(F.collect_list("intitule")).alias("titres"),
            F.sum("_n").alias("n"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("_years")))).alias("exercices"),
            money_sum0(F.col("_s")).alias("subv"),
        )
        .where(F.size("titres") > 1)
    )
