"""What to know about a commune or an application before deciding on a grant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.config import TERRITORY
from grantscope.functions.codes import department_of, in_territory
from grantscope.functions.numbers import money_sum0
from grantscope.functions.text import strip_whitespace
from grantscope.operators.cofunding import with_cofunding, with_prior_funding
from grantscope.operators.context import FLAGS
from grantscope.operators.documents import zoning_labels


def greatest_population(finance: DataFrame) -> DataFrame:
    """The greatest population above 0 of each commune."""
    return finance.where(F.col("population") > 0).groupBy("code_insee").agg(F.max("population").alias("population"))


def application_briefings(
    projects: DataFrame, ledger: DataFrame, rollup: DataFrame, finance: DataFrame, income: DataFrame, zonages: DataFrame
) -> DataFrame:
    """One briefing per green-fund application line.

    Context tables may list a commune several times; each is reduced to one row
    per commune first, so no line is multiplied.
    """
    usual = rollup.where(F.col("dispositif") == "FONDS VERT").select(F.col("departement").alias("_dep"), F.col("med").alias("med_dep"))
    incomes = income.where(F.col("revenu_median") > 0).groupBy("code_insee").agg(F.max("revenu_median").alias("revenu_median"))
    zones = zonages.groupBy("code_insee").agg(*[F.max(flag).alias(flag) for flag in FLAGS])
    told = with_cofunding(with_prior_funding(projects, ledger), ledger).withColumn("_dep", department_of(F.col("code_insee")))
    return (
        told.join(usual, "_dep", "left")
        .join(greatest_population(finance), "code_insee", "left")
        .join(incomes, "code_insee", "left")
        .join(zones.select("code_insee", zoning_labels().alias("zonages")), "code_insee", "left")
        .select(
            *("dossier", "exercice", "code_insee", "beneficiaire_nom", "intitule", "subvention"),
            *("commune_n", "commune_subv", "porteur_n", "porteur_subv"),
            F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
            F.coalesce("autres_subv", F.lit(0.0)).alias("autres_subv"),
            "med_dep",
            F.when(F.col("med_dep") != 0, F.col("subvention") / F.col("med_dep")).alias("ratio"),
            *("population", "revenu_median", "zonages"),
        )
    )


def territory_gaps(
    ledger: DataFrame, finance: DataFrame, income: DataFrame, zonages: DataFrame, territory=TERRITORY
) -> DataFrame:
    """Every commune of the territory with the schemes and years it got nothing from."""
    listed = finance.select("code_insee").union(zonages.select("code_insee")).union(income.select("code_insee"))
    communes = listed.where(in_territory(F.col("code_insee"), territory)).distinct()
    scheme = strip_whitespace(F.col("dispositif"))
    seen = lambda rows: rows.agg(
        F.array_sort(F.collect_set(scheme)).alias("schemes"),
        F.array_sort(F.collect_set("exercice")).alias("years"),
        F.count(F.lit(1)).alias("n"),
        money_sum0(F.col("subvention")).alias("subv"),
        F.max("exercice").alias("derniere_annee"),
    )
    everywhere = seen(ledger.groupBy()).select(F.col("schemes").alias("all_schemes"), F.col("years").alias("all_years"))
    missing = lambda every, own: F.coalesce(F.array_except(every, own), every)
    return (
        communes.join(greatest_population(finance), "code_insee", "left")
        .join(seen(ledger.groupBy("code_insee")), "code_insee", "left")
        .join(F.broadcast(everywhere))  # one row
        .withColumn("subv", F.coalesce("subv", F.lit(0.0)))
        .select(
            "code_insee",
            "population",
            F.coalesce("n", F.lit(0)).alias("n"),
            "subv",
            (F.col("subv") / F.col("population")).alias("subv_par_hab"),
            "derniere_annee",
            missing("all_schemes", "schemes").alias("dispositifs_absents"),
            missing("all_years", "years").alias("annees_absentes"),
        )
    )
