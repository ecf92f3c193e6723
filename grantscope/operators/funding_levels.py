"""Years in which a commune's funding changed its level.

A commune's yearly totals are cut into levels so that they lie as near their
levels' means as they can, where each further level has to pay for itself. The
best cut is found by dynamic programming over the years, for many communes at
once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

from grantscope.functions.numbers import money_sum0

#: Part of all squared deviation from one single mean that a break has to explain.
WORTH = 0.25
#: Years that a level lasts at least: one large grant makes no level.
LASTING = 2


def level_starts(totals: np.ndarray, worth: float = WORTH, lasting: int = LASTING) -> list[list[int]]:
    """For each row of yearly totals, the places where its levels start.

    Of equally good cuts the one with the shortest last level but one is
    taken, and none at all if it is as good.
    """
    rows, years = totals.shape
    x = totals / np.maximum(np.abs(totals).max(axis=1, keepdims=True), 1e-9)
    x = x - x.mean(axis=1, keepdims=True)
    start = np.zeros((rows, 1))
    sums, squares = (np.hstack([start, np.cumsum(v, axis=1)]) for v in (x, x**2))
    deviation = lambda i, j: squares[:, j] - squares[:, i] - (sums[:, j] - sums[:, i]) ** 2 / (j - i)
    price = np.maximum(worth * deviation(0, years), 1e-9)
    best, last = np.full((rows, years + 1), np.inf), np.zeros((rows, years + 1), int)
    best[:, 0] = -price
    for end in range(1, years + 1):
        for begin in [0, *range(lasting, end - lasting + 1)]:
            cost = best[:, begin] + price + deviation(begin, end)
            better = cost < best[:, end] - 1e-12
            best[better, end], last[better, end] = cost[better], begin
    found = []
    for back in last:
        places, at = [], years
        while at:
            at = int(back[at])
            places.append(at)
        found.append(places[::-1])
    return found


@pandas_udf(ArrayType(IntegerType()))
def _starts(totals: pd.Series) -> pd.Series:
    return pd.Series(level_starts(np.stack(totals.to_list())) if len(totals) else [], dtype=object)


def funding_breaks(ledger: DataFrame) -> DataFrame:
    """One row per break: the year, and the mean yearly grants before and after.

    Years without a grant count as zero, from the first to the last year of
    the ledger. ``depuis`` and ``jusqu_a`` bound the two levels that meet.
    """
    known = ledger.where(F.col("exercice").isNotNull())
    first, final = known.agg(F.min("exercice"), F.max("exercice")).first()
    yearly = known.groupBy("code_insee", "exercice").agg(money_sum0(F.col("subvention")).alias("total"))
    communes = yearly.groupBy("code_insee").agg(F.map_from_entries(F.collect_list(F.struct("exercice", "total"))).alias("by_year"))
    total = lambda year: F.coalesce(F.try_element_at("by_year", F.lit(year).cast(known.schema["exercice"].dataType)), F.lit(0.0))
    years = range(first, final + 1) if first is not None else [0]
    series = communes.select("code_insee", F.array(*map(total, years)).alias("totals"))
    bounds = F.concat("starts", F.array(F.size("totals")))
    level = lambda at, end: F.struct(
        (at + years[0]).cast("int").alias("from"),
        (end + (years[0] - 1)).cast("int").alias("to"),
        (F.aggregate(F.slice("totals", at + 1, end - at), F.lit(0.0), lambda a, b: a + b) / (end - at)).alias("mean"),
    )
    levels = series.withColumn("starts", _starts("totals")).select(
        "code_insee", F.zip_with("starts", F.slice(bounds, F.lit(2), F.size("starts")), level).alias("levels")
    )
    pairs = F.zip_with(
        F.slice("levels", F.lit(1), F.size("levels") - 1),
        F.slice("levels", F.lit(2), F.size("levels") - 1),
        lambda a, b: F.struct(a.alias("a"), b.alias("b")),
    )
    return levels.where(F.size("levels") > 1).select("code_insee", F.inline(pairs)).select(
        "code_insee",
        F.col("b.from").alias("annee"),
        F.col("a.from").alias("depuis"),
        F.col("b.to").alias("jusqu_a"),
        F.col("a.mean").alias("par_an_avant"),
        F.col("b.mean").alias("par_an_apres"),
    )
