"""Connected components of a graph too large for one machine.

Rounds of "large star" and "small star" steps rewire every node towards the
least node it can see, so the number of rounds grows with the logarithm of
the longest path, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.sources.store import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's greater neighbours are tied to the least node next to it."""
    least = edges.groupBy("high").agg(F.min("low").alias("_least"))
    return edges.join(least.withColumnRenamed("high", "low"), "low", "left").select(
        "high", F.coalesce("_least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are tied to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("_least"))
    moved = edges.join(least, "high").where(F.col("low") != F.col("_least"))
    return moved.select(F.col("low").alias("high"), F.col("_least").alias("low")).union(
        least.select("high", F.col("_least").alias("low"))
    )


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge; component is its least node.

    Edges with a null end and loops tie nothing together and are left out.
    Runs until nothing changes. Every round is written to the checkpoint
    folder; the driver only receives a count and a checksum.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen = state
        current = _small_star(_large_star(current).distinct()).distinct().checkpoint()
    roots = current.select("low").distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.select("low", "low")
    )
