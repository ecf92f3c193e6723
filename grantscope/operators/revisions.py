"""What later releases and manual placements changed in the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_RULES, LedgerRules
from grantscope.functions.numbers import money_sum0, parse_french_amount
from grantscope.operators.conform import (
    conform_ademe,
    conform_dgcl,
    conform_fonds_vert,
    fv_with_overrides,
    placed_code,
)
from grantscope.operators.ledger import repair_codes, repaired_code, union_feeds
from grantscope.operators.overrides import merge_overrides
from grantscope.sources.tables import RawTables

GUESS_PREFIX = "dept_fallback:"


def mark_first_release(feed: DataFrame) -> DataFrame:
    """The feed with ``first``: whether a line came with its vintage's first release.

    Vintages are years, so the table of first releases is broadcast.
    """
    released = feed.groupBy("vintage").agg(F.min("published_at").alias("_released"))
    return (
        feed.join(F.broadcast(released), "vintage", "left")
        .withColumn("first", F.coalesce(F.col("published_at") == F.col("_released"), F.lit(False)))
        .drop("_released")
    )


def release_changes(raw: RawTables, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Grants per commune, scheme and year in the first releases and now.

    Only combinations that gained rows are listed. Agency aids have no
    releases, so their lines were there from the start.
    """
    ledger = repair_codes(
        union_feeds(
            conform_dgcl(mark_first_release(raw.dotations), rules.territory, carry=("first",)),
            conform_fonds_vert(
                mark_first_release(raw.fonds_vert), merge_overrides(raw.dossier_overrides), rules, carry=("first",)
            ),
            conform_ademe(raw.ademe_aides, rules).withColumn("first", F.lit(True)),
        )
    )
    amount, first = F.col("subvention"), F.col("first")
    return (
        ledger.groupBy("code_insee", "dispositif", "exercice")
        .agg(
            F.count_if(first).alias("n_first"),
            F.count(F.lit(1)).alias("n_now"),
            money_sum0(F.when(first, amount)).alias("subv_first"),
            money_sum0(amount).alias("subv_now"),
            money_sum0(F.when(~first, amount)).alias("subv_added"),
        )
        .where(F.col("n_now") > F.col("n_first"))
    )


def override_impact(
    fonds_vert: DataFrame, overrides: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Green-fund lines and grants that each commune gains and loses by overrides.

    Every line is placed with and without its override in one pass; lines
    whose place stays the same are left out. ``n_guess`` and ``subv_guess``
    are the part gained from overrides that only guess from the département.
    """
    # the repairs look at these two columns; they change nothing for this feed's lines
    lines = fv_with_overrides(fonds_vert, merge_overrides(overrides, carry=("source",)), rules).withColumns(
        {"source": F.lit("FONDS_VERT"), "beneficiaire_nom": F.lit(None).cast("string")}
    )

    def place(override: Column) -> Column:
        return repaired_code(placed_code(override, rules))

    moved = (
        lines.select(
            parse_french_amount(F.col("montant_engage")).alias("subvention"),
            place(F.col("_ov_code_commune")).alias("new"),
            place(F.lit(None).cast("string")).alias("old"),
            F.coalesce(F.col("_ov_source").startswith(GUESS_PREFIX), F.lit(False)).alias("guess"),
        )
        .where(F.col("subvention") > 0)
        .where(~F.col("new").eqNullSafe(F.col("old")))
    )
    ends = F.array(
        F.struct(F.col("new").alias("code_insee"), F.lit(True).alias("gained")),
        F.struct(F.col("old").alias("code_insee"), F.lit(False).alias("gained")),
    )
    gained = F.col("gained")
    parts = {"in": gained, "out": ~gained, "guess": gained & F.col("guess")}
    totals = []
    for name, part in parts.items():
        totals += [F.count_if(part).alias(f"n_{name}"), money_sum0(F.when(part, F.col("subvention"))).alias(f"subv_{name}")]
    return (
        moved.select("subvention", "guess", F.inline(ends))
        .where(F.col("code_insee").isNotNull())
        .groupBy("code_insee")
        .agg(*totals)
    )
