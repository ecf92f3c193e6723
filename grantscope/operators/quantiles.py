"""Exact medians without gathering a group in one task.

Spark's ``median`` keeps every distinct value of a group in one in-memory
map, which a group holding a third of a very large ledger cannot afford.
``exact_median`` instead:

1. counts rows per (group, value), a map-side combined aggregation;
2. range-partitions those counts on (group, value), so a large group is
   spread over many tasks, writes them to the checkpoint folder, as sampled
   bounds may differ between runs, and takes running counts inside each range;
3. adds to each range the counts of the group's earlier ranges, a small
   table with one row per (range, group);
4. keeps, per group, the values holding the two middle ranks.

The result is the interpolated median: the middle value for an odd count,
the mean of the two middle values for an even one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.sources.store import ensure_checkpoint_dir

def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "median",
    partitions: int | None = None,
) -> DataFrame:
    """One row per group with a non-null value: the keys and the median."""
    keys = list(keys)
    n_ranges = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        counts.repartitionByRange(n_ranges, *keys, value)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    running = Window.partitionBy("_range", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_cum", F.sum("_c").over(running))
    per_range = ranged.groupBy("_range", *keys).agg(F.sum("_c").alias("_rc"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        F.col("_range").alias("_or"),
        *[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_rc").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_rc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    # group keys may be NULL: a NULL key is a group of its own
    same = F.col("_range") == F.col("_or")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_ok{i}"))
    return _middle(local.join(offsets, same), keys, value, name)


def _middle(placed: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """The median of each group, from the rows around its middle ranks.

    A row stands for ``_c`` of the group's ``_n`` values; ``_cum`` counts the
    values of its range up to it, and ``_off`` those of earlier ranges.
    """
    cum = F.col("_off") + F.col("_cum")
    prev = cum - F.col("_c")
    lower_rank, upper_rank = _middle_ranks()
    holds_lower = (prev < lower_rank) & (lower_rank <= cum)
    holds_upper = (prev < upper_rank) & (upper_rank <= cum)
    middle = placed.where(holds_lower | holds_upper).groupBy(*keys).agg(
        F.max(F.when(holds_lower, F.col(value))).alias("_lo"),
        F.max(F.when(holds_upper, F.col(value))).alias("_hi"),
    )
    return middle.select(*keys, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * 0.5).alias(name))


def _middle_ranks() -> tuple[Column, Column]:
    return F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1


def shared_medians(df: DataFrame, keys: Sequence[str], groups: Column, value: str, name: str = "median") -> DataFrame:
    """Exact medians of groups that share rows: ``group`` and its median.

    ``groups`` makes the list of a row's groups from its ``keys``. Rows are not
    repeated for each group: they are counted per keys and value and ranged by
    value once, and the counts of each range tell which one or two ranges hold
    a group's middle ranks. Only the rows of these ranges are looked at again.
    """
    spark = df.sparkSession
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ensure_checkpoint_dir(spark)
    ranged = (
        counts.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), value)
        .select(F.struct(*keys).alias("_own"), value, "_c", F.spark_partition_id().alias("_range"))
        .checkpoint()
    )
    members = (
        ranged.groupBy("_range", "_own").agg(F.sum("_c").alias("_rc"))
        .select("_range", "_own", "_rc", "_own.*")
        .select("_range", "_own", "_rc", F.explode(groups).alias("group"))
    )
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lower_rank, upper_rank = _middle_ranks()
    asked = (
        members.groupBy("group", "_range").agg(F.sum("_rc").alias("_rc"))
        .withColumn("_off", F.coalesce(F.sum("_rc").over(earlier), F.lit(0)))
        .withColumn("_n", F.sum("_rc").over(whole))
        .where((F.col("_off") < upper_rank) & (lower_rank <= F.col("_off") + F.col("_rc")))
        .drop("_rc")
    )
    # at most two ranges of each group, however many rows these have
    near = ranged.join(F.broadcast(members.drop("_rc").join(asked, ["group", "_range"])), ["_range", "_own"])
    running = Window.partitionBy("group", "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _middle(near.withColumn("_cum", F.sum("_c").over(running)), ["group"], value, name)
