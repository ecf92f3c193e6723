"""Grants against a commune's own finances, and how evenly communes share them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.codes import pad_code
from grantscope.functions.dates import four_digit_year
from grantscope.functions.numbers import money_sum0, parse_dot_decimal
from grantscope.functions.text import trim_spaces
from grantscope.operators.context import FINANCE_COLUMNS, pivot_finances
from grantscope.operators.ranking import global_rank


def yearly_finances(ofgl: DataFrame) -> DataFrame:
    """One row per commune: ``years``, its finances of each year in order."""
    long = ofgl.where(F.col("com_code").isNotNull()).select(
        pad_code(trim_spaces(F.col("com_code"))).alias("code_insee"),
        four_digit_year(trim_spaces(F.col("exer"))).alias("annee_finance"),
        F.col("agregat"),
        parse_dot_decimal(trim_spaces(F.col("montant"))).alias("montant"),
    )
    per_year = pivot_finances(long.where(F.col("annee_finance").isNotNull()), keys=("code_insee", "annee_finance"))
    year = F.struct("annee_finance", *FINANCE_COLUMNS)
    return per_year.groupBy("code_insee").agg(F.sort_array(F.collect_list(year)).alias("years"))


def grants_with_finances(ledger: DataFrame, ofgl: DataFrame) -> DataFrame:
    """Each grant beside its commune's latest finances not after the grant's year.

    A commune has one short row of years, so grants only look a row up, and
    the grants of a large commune stay in as many tasks as they were.
    """
    known = F.filter("years", lambda y: y["annee_finance"] <= F.col("exercice"))
    income = F.col("recettes_fonct")
    return (
        ledger.join(yearly_finances(ofgl), "code_insee", "left")
        .select("code_insee", "exercice", "dispositif", "intitule", "subvention", F.try_element_at(known, F.lit(-1)).alias("f"))
        .select("code_insee", "exercice", "dispositif", "intitule", "subvention", "f.*")
        .withColumn("part", F.when(income != 0, F.col("subvention") / income))
    )


def funding_concentration(ledger: DataFrame) -> DataFrame:
    """Share of the best funded tenth of communes, and Gini index, per scheme and year.

    Communes are ranked over the whole table in ranges, so no group has to fit
    one task; a group's own ranks start after the least of its global ones.
    With ``i`` the rank among ``n`` totals ``x``, the index is the sum of
    ``(2i - n - 1) x`` divided by ``n`` times the sum of ``x``.
    """
    keys = ("dispositif", "exercice")
    totals = (
        ledger.groupBy(*keys, "code_insee").agg(money_sum0(F.col("subvention")).alias("total")).where(F.col("total") > 0)
    )
    ranked = global_rank(totals, [F.col(c) for c in (*keys, "total", "code_insee")], "place", "row_number").drop("code_insee")
    groups = ranked.groupBy(*keys).agg((F.min("place") - 1).alias("before"), F.count(F.lit(1)).alias("n"))
    total, rank, n = F.col("total"), F.col("place") - F.col("before"), F.col("n")
    return (
        ranked.join(groups, list(keys))
        .groupBy(*keys, "n")
        .agg(
            money_sum0(total).alias("subventions"),
            money_sum0(F.when(rank > n - F.ceil(n / 10), total)).alias("most"),
            money_sum0((2 * rank - n - 1) * total).alias("spread"),
        )
        .select(
            *keys,
            F.col("n").alias("nb_communes"),
            "subventions",
            (F.col("most") / F.col("subventions")).alias("part_dixieme"),
            (F.col("spread") / (n * F.col("subventions"))).alias("gini"),
        )
    )
