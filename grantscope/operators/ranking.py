"""Ranking without a single-task window.

A global ``rank`` or ``row_number`` over an unpartitioned window sends every
row to one task. ``global_rank`` instead range-partitions the rows on the
ordering, ranks inside each range, and adds the sizes of the preceding
ranges, which are one number per range. Equal ordering keys always fall in
the same range, so ties are ranked exactly as a global window would. Range
bounds are sampled, so the ranged rows are written to the checkpoint folder
once: ranks and sizes then belong to the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.sources.store import ensure_checkpoint_dir

def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rang",
    method: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = position of each row in ``order`` across the whole table.

    ``method`` is ``rank`` (1 + rows strictly before, ties share) or
    ``row_number`` (ties must then be broken by ``order`` itself).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local_window = Window.partitionBy("_range").orderBy(*order)
    fn = F.rank() if method == "rank" else F.row_number()
    local = ranged.withColumn("_local", fn.over(local_window))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    out = local.join(F.broadcast(offsets), "_range", "left")
    return out.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint")
    ).drop("_range", "_local", "_offset")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rang",
    method: str = "row_number",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k.

    Filtering a ranking window on ``<= k`` lets Spark insert a partial
    per-group limit before the shuffle, so a hot group sends at most ``k``
    rows per input partition instead of all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.row_number() if method == "row_number" else F.rank()
    return df.withColumn(name, fn.over(w)).where(F.col(name) <= k)
