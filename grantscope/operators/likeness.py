"""Communes most like each other in size, income and finances."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("population", "revenu_median", "dette", "depenses_equip", "recettes_fonct")
BLOCK = 2048


def comparable_communes(finance: DataFrame, finances: DataFrame, income: DataFrame) -> DataFrame:
    """The five measures of every commune that has them all, one row per code.

    Population as its logarithm, finances per inhabitant.
    """
    people = finance.groupBy("code_insee").agg(F.max("population").alias("population"))
    earned = income.groupBy("code_insee").agg(F.max("revenu_median").alias("revenu_median"))
    per_head = [(F.col(c) / F.col("population")).alias(c) for c in MEASURES[2:]]
    return (
        people.where(F.col("population") > 0)
        .join(earned, "code_insee")
        .join(finances, "code_insee")
        .select("code_insee", F.log("population").alias("population"), "revenu_median", *per_head)
        .dropna()
    )


def _standard(measures: DataFrame) -> tuple[DataFrame, int]:
    """The measures in standard deviations from their mean, and the number of rows."""
    stats = measures.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c).alias(f"{c}_mean") for c in MEASURES],
        *[F.stddev_pop(c).alias(f"{c}_dev") for c in MEASURES],
    ).first()
    scaled = []
    for c in MEASURES:
        dev = stats[f"{c}_dev"]
        scaled.append((F.lit(0.0) if not dev else (F.col(c) - stats[f"{c}_mean"]) / dev).alias(c))
    return measures.select("code_insee", *scaled), stats["rows"]


def _nearest(asked: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of one block of communes for each of another block."""
    others = others.sort_values("code_insee")
    square = np.zeros((len(asked), len(others)))
    for c in MEASURES:
        square += (asked[c].to_numpy()[:, None] - others[c].to_numpy()[None, :]) ** 2
    codes = others["code_insee"].to_numpy()
    square[asked["code_insee"].to_numpy()[:, None] == codes[None, :]] = np.inf
    best = np.argsort(square, axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(asked)), best.shape[1])
    found = pd.DataFrame(
        {
            "code_insee": asked["code_insee"].to_numpy()[rows],
            "voisin": codes[best.ravel()],
            "distance": np.sqrt(square[rows, best.ravel()]),
        }
    )
    return found[np.isfinite(found["distance"])]


def similar_communes(measures: DataFrame, funded: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` comparable communes nearest to each funded one.

    ``measures`` comes from ``comparable_communes`` and is read several times,
    so it should be a stored table. Funded communes and all comparable ones
    are cut into blocks of about 2,048; each task compares two blocks and
    keeps the nearest ``k``, of which the best are then chosen.
    """
    scaled, rows = _standard(measures)
    blocks = -(-rows // BLOCK) or 1
    own = F.pmod(F.xxhash64("code_insee"), F.lit(blocks))
    every = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    asked = scaled.join(funded.select("code_insee").distinct(), "code_insee", "left_semi")
    asked = asked.withColumn("a", own).withColumn("b", every)
    # new names for the same columns: both sides come from one table
    others = scaled.select(*[F.col(c).alias(c) for c in scaled.columns]).withColumn("b", own).withColumn("a", every)

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _nearest(left, right, k)

    near = (
        asked.groupBy("a", "b")
        .cogroup(others.groupBy("a", "b"))
        .applyInPandas(compare, "code_insee string, voisin string, distance double")
    )
    place = F.row_number().over(Window.partitionBy("code_insee").orderBy("distance", "voisin"))
    return near.withColumn("rang", place).where(F.col("rang") <= k).select("code_insee", "rang", "voisin", "distance")
