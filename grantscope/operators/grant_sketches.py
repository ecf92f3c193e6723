"""Typical grants of any years and départements, from stored sketches.

Medians can't be added up or averaged. Quantile sketches can be merged, so one
small sketch per département, scheme and year answers for every combination of
them without another look at the grants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from grantscope.functions.codes import department_of
from grantscope.schemas import schema_of

#: Values that a sketch keeps, about a third of them at its finest level. A rank
#: found in it, or in several merged ones, is off by less than ``RANK_ERROR`` of
#: all rows in 99 of 100 cases; up to so many values are kept exactly.
SIZE, RANK_ERROR = 800, 0.0045

SKETCH_SCHEMA = schema_of("departement string, dispositif string, exercice smallint, grants binary")


def grant_sketches(ledger: DataFrame) -> DataFrame:
    """One sketch of the grants of each département, scheme and year."""
    known = ledger.where(F.col("subvention").isNotNull() & ~F.isnan("subvention"))
    return known.groupBy(department_of(F.col("code_insee")).alias("departement"), "dispositif", "exercice").agg(
        F.kll_sketch_agg_double("subvention", F.lit(SIZE)).alias("grants")
    )


def typical_grants(sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Number and quartiles of the grants of each group of sketches, over all of them without ``keys``."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("grants", F.lit(SIZE)).alias("grants"))
    quantile = lambda rank: F.kll_sketch_get_quantile_double("grants", F.lit(rank))
    return merged.where(F.col("grants").isNotNull()).select(
        *keys,
        F.kll_sketch_get_n_double("grants").alias("nb_projets"),
        quantile(0.25).alias("premier_quartile"),
        quantile(0.5).alias("mediane"),
        quantile(0.75).alias("troisieme_quartile"),
    )


def by_period(sketches: DataFrame) -> DataFrame:
    """Each sketch once for every period of years, ``de`` to ``a``, that its year lies in."""
    known = sketches.where(F.col("exercice").isNotNull())
    kind = known.schema["exercice"].dataType
    years = F.lit(sorted(r.exercice for r in known.select("exercice").distinct().collect())).cast(ArrayType(kind))
    return known.withColumn("de", F.explode(F.filter(years, lambda y: y <= F.col("exercice")))).withColumn(
        "a", F.explode(F.filter(years, lambda y: y >= F.col("exercice")))
    )
