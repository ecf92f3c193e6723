"""Headline and per-scheme statistics of the ledger, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.codes import department_of
from grantscope.functions.numbers import money_sum, money_sum0, round_half_even
from grantscope.operators.beneficiaries import beneficiary_rows

APPROX_ACCURACY = 10_000


def global_stats(ledger: DataFrame) -> DataFrame:
    """One row: projects, communes, total grants, year span, départements.

    The ledger is first reduced per commune (a partial aggregation that
    map-side combines), so the distinct counts run over communes, not rows.
    """
    per_commune = ledger.groupBy("code_insee").agg(
        F.count(F.lit(1)).alias("_n"),
        money_sum(F.col("subvention")).alias("_s"),
        F.min("exercice").alias("_lo"),
        F.max("exercice").alias("_hi"),
    )
    return per_commune.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("nb_projets"),
        F.count(F.lit(1)).alias("nb_communes"),
        money_sum(F.col("_s")).alias("total_subventions"),
        F.min("_lo").alias("annee_min"),
        F.max("_hi").alias("annee_max"),
        F.countDistinct(department_of(F.col("code_insee"))).alias("nb_departements"),
    )


def source_totals(ledger: DataFrame) -> DataFrame:
    """Projects and grants in millions per feed."""
    return ledger.groupBy("source").agg(
        F.count(F.lit(1)).alias("nb_projets"),
        (money_sum0(F.col("subvention")) / 1_000_000).alias("total_meur"),
    )


def scheme_year_stats(ledger: DataFrame) -> DataFrame:
    """Count and rounded total per scheme and year, for the published statistics."""
    return ledger.groupBy("dispositif", "exercice").agg(
        F.count(F.lit(1)).alias("n"),
        round_half_even(money_sum0(F.col("subvention"))).alias("s"),
    )


def grant_quantiles_approx(ledger: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile grant per scheme."""
    q = F.percentile_approx("subvention", [0.1, 0.5, 0.9], accuracy)
    return (
        ledger.groupBy("dispositif")
        .agg(F.count("subvention").alias("n"), q.alias("_q"))
        .select(
            "dispositif",
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def beneficiary_distinct_approx(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct beneficiaries per département and year (HyperLogLog++)."""
    rows = ledger.withColumn("departement", department_of(F.col("code_insee")))
    named = beneficiary_rows(rows)
    counted = rows.groupBy("departement", "exercice").agg(F.count(F.lit(1)).alias("n_rows"))
    est = named.groupBy("departement", "exercice").agg(
        F.approx_count_distinct("nom", rsd).alias("n_beneficiaires")
    )
    return counted.join(est, ["departement", "exercice"], "left").select(
        "departement",
        "exercice",
        "n_rows",
        F.coalesce(F.col("n_beneficiaires"), F.lit(0)).cast("bigint").alias("n_beneficiaires"),
    )


def frequent_beneficiaries(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Beneficiaries holding at least ``share`` of a scheme's rows.

    Counts per (scheme, beneficiary) are exact and map-side combined, so
    they meet any error bound; a hot beneficiary costs one counter per
    partition, not a gathered group.
    """
    named = beneficiary_rows(ledger)
    per_scheme = ledger.groupBy("dispositif").agg(F.count(F.lit(1)).alias("_N"))
    counts = named.groupBy("dispositif", "nom").agg(F.count(F.lit(1)).alias("est_n"))
    return (
        counts.join(per_scheme, "dispositif")
        .where(F.col("est_n") >= F.lit(share) * F.col("_N"))
        .select("dispositif", "nom", "est_n")
    )
