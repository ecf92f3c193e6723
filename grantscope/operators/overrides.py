"""Manual commune placements of green-fund applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.text import strip_whitespace


def merge_overrides(overrides: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One placement per application number, the latest batch winning.

    The dossier is stripped of edge whitespace; ``code_commune`` and
    ``batch`` come from the row of the highest batch. Rows equal in batch
    and dossier are copies, so the choice is deterministic. The grouping is
    a hash aggregate with map-side combining, so a dossier repeated across
    many batches never gathers its rows in one task.
    """
    keyed = overrides.select(
        strip_whitespace(F.col("dossier")).alias("dossier"),
        F.col("code_commune"),
        F.col("batch").cast("smallint").alias("batch"),
        *carry,
    ).where(F.col("dossier").isNotNull())
    best = keyed.groupBy("dossier").agg(
        F.max(F.struct("batch", "code_commune", *carry)).alias("w")
    )
    return best.select(
        "dossier",
        F.col("w.code_commune").alias("code_commune"),
        F.col("w.batch").alias("batch"),
        *[F.col(f"w.{c}").alias(c) for c in carry],
    )
