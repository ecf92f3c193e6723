"""Lookups behind the search pages and the commune views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.config import BENEFICIARY_COMMUNES_CAP
from grantscope.functions.numbers import money_sum, round_half_even
from grantscope.functions.text import fold_for_search
from grantscope.operators.beneficiaries import beneficiary_rows, beneficiary_totals, beneficiary_type, rank_breakdown


def search_communes(cards: DataFrame, text: str, department: str | None = None) -> DataFrame:
    """Cards whose code starts with, or whose name contains, the text.

    Both sides are compared upper-cased and without accents.
    """
    needle = fold_for_search(F.lit(text))
    hit = fold_for_search(F.col("code")).startswith(needle) | fold_for_search(F.col("nom")).contains(
        needle
    )
    out = cards.where(hit)
    if department is not None:
        out = out.where(F.col("dep") == department)
    return out.select("code", "nom", "dep", "zonages", "pop", "rev_med")


def search_beneficiaries(ledger: DataFrame, text: str, department: str | None = None) -> DataFrame:
    """Beneficiaries whose name contains the text, optionally active in a département.

    Active means that one of the beneficiary's main communes, those its index
    entry lists, lies there. Only rows with a matching name are added up.
    """
    needle = fold_for_search(F.lit(text))
    rows = beneficiary_rows(ledger).where(fold_for_search(F.col("nom")).contains(needle))
    found = beneficiary_totals(rows).join(beneficiary_type(rows), "nom")
    if department is not None:
        main = rank_breakdown(rows, "code_insee", BENEFICIARY_COMMUNES_CAP)
        found = found.join(main.where(F.col("code_insee").startswith(department)), "nom", "left_semi")
    return found.select("nom", "type", round_half_even(F.col("subv")).alias("subv"), "n")


def commune_kpis(context: DataFrame) -> DataFrame:
    """Projects, grants, grants per inhabitant, cost and median income."""
    return context.select(
        "code_insee",
        F.col("nb_projets_total").alias("projets"),
        F.col("subventions_total").alias("subv"),
        F.when(F.col("population") > 0, F.col("subventions_total") / F.col("population")).alias(
            "subv_par_hab"
        ),
        F.col("cout_total").alias("cout"),
        F.col("revenu_median").alias("rev_med"),
    )


def scheme_year_crosstab(scheme_year: DataFrame, years=range(2017, 2027)) -> DataFrame:
    """Commune x scheme rows with one grant column per year and a total.

    One pass adds up the total and every year's own column.
    """
    of_year = lambda year: F.max(F.when(F.col("exercice") == year, F.col("total_subvention")))
    return scheme_year.groupBy("code_insee", "dispositif").agg(
        *[of_year(year).alias(f"y{year}") for year in years], money_sum(F.col("total_subvention")).alias("total")
    )


def filter_projects(
    ledger: DataFrame,
    code: str,
    dispositif: str | None = None,
    exercice: int | None = None,
    kind: str = "all",
) -> DataFrame:
    """Projects located in a commune, by scheme, year and own/hosted kind."""
    out = ledger.where(F.col("code_insee") == code)
    if dispositif is not None:
        out = out.where(F.col("dispositif") == dispositif)
    if exercice is not None:
        out = out.where(F.col("exercice") == exercice)
    badge = F.coalesce(F.col("beneficiaire_type"), F.lit("commune"))
    out = out.withColumn("badge", badge)
    if kind == "own":
        out = out.where(F.col("badge") == "commune")
    elif kind == "hosted":
        out = out.where(F.col("badge") != "commune")
    elif kind != "all":
        raise ValueError(f"kind must be own, hosted or all, not {kind!r}")
    return out.select(
        "exercice", "dispositif", "intitule", "subvention", "badge", "beneficiaire_nom", "source"
    )
