"""True figures for any selection of grants by département, scheme and year."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.codes import department_of
from grantscope.functions.numbers import money_sum0
from grantscope.operators.quantiles import shared_medians

DIMENSIONS = ("departement", "dispositif", "exercice")


def _selections(parts: DataFrame) -> Column:
    """The eight selections a row belongs to: each dimension's value, or null for all."""
    kinds = {d: parts.schema[d].dataType for d in DIMENSIONS}
    every = product((True, False), repeat=len(DIMENSIONS))
    return F.array(
        *[F.struct(*[(F.col(d) if given else F.lit(None).cast(kinds[d])).alias(d) for d, given in zip(DIMENSIONS, chosen)]) for chosen in every]
    )


def _spread(parts: DataFrame, *values: str) -> DataFrame:
    """Each row once for every selection it belongs to."""
    return parts.select(F.explode(_selections(parts)).alias("selection"), *values).select("selection.*", *values)


def grant_cube(ledger: DataFrame) -> DataFrame:
    """Communes, projects, grants and median grant of every selection.

    A commune funded in several years or by several schemes counts once, and
    medians are those of the grants themselves. Only the totals of communes are
    repeated for each selection, never the grants or their amounts.
    """
    rows = ledger.withColumn("departement", department_of(F.col("code_insee")))
    per_commune = rows.groupBy(*DIMENSIONS, "code_insee").agg(
        F.count(F.lit(1)).alias("n"), money_sum0(F.col("subvention")).alias("subv")
    )
    totals = (
        _spread(per_commune, "code_insee", "n", "subv")
        .groupBy(*DIMENSIONS)
        .agg(
            F.count_distinct("code_insee").alias("nb_communes"),
            F.sum("n").alias("nb_projets"),
            money_sum0(F.col("subv")).alias("subventions"),
        )
    )
    medians = shared_medians(rows, DIMENSIONS, _selections(rows), "subvention", "mediane_subvention")
    medians = medians.select(*[F.col("group")[d].alias(f"_{d}") for d in DIMENSIONS], "mediane_subvention")
    same = [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS]
    return totals.join(medians, same, "left").drop(*[f"_{d}" for d in DIMENSIONS])
