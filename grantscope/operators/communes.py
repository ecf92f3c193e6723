"""Per-commune aggregates of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.codes import department_of
from grantscope.functions.numbers import money_sum, money_sum0
from grantscope.operators.ranking import global_rank, top_per_group


def commune_scheme_year(ledger: DataFrame) -> DataFrame:
    """Count and totals per commune, scheme and fiscal year.

    Sums are 0 when every value is NULL; ``taux_moyen`` is the plain mean
    of the non-null rates.
    """
    return ledger.groupBy("code_insee", "dispositif", "exercice").agg(
        F.count(F.lit(1)).alias("nb_projets"),
        money_sum0(F.col("subvention")).alias("total_subvention"),
        money_sum0(F.col("cout_ht")).alias("total_cout_ht"),
        F.avg("taux").alias("taux_moyen"),
    )


def commune_names(ledger: DataFrame) -> DataFrame:
    """(code_insee, nom_commune): the most frequent name among DGCL rows, else all.

    ``''`` counts as a name and ties go to the smallest. Rows are first
    counted by commune and name, so a task never holds all names of a commune.
    """
    counts = (
        ledger.where(F.col("beneficiaire_nom").isNotNull())
        .groupBy("code_insee", "beneficiaire_nom")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("source") == "DGCL").alias("n_dgcl"))
    )
    first = lambda n: F.struct((-F.col(n)).alias("order"), F.col("beneficiaire_nom").alias("name"))
    best = counts.groupBy("code_insee").agg(
        F.min(F.when(F.col("n_dgcl") > 0, first("n_dgcl"))).alias("dgcl"), F.min(first("n")).alias("any")
    )
    return best.select("code_insee", F.coalesce("dgcl", "any")["name"].alias("nom_commune"))


def commune_summary(ledger: DataFrame) -> DataFrame:
    """Name, département, counts, totals, year span and schemes of each commune.

    The name is that of ``commune_names``. There is no gazetteer, so a commune
    can take the name of an inter-municipal body. Scheme and source lists are sorted and distinct;
    both are bounded by the number of schemes and feeds.
    """
    schemes = F.sort_array(F.collect_set("dispositif"))
    return ledger.groupBy("code_insee").agg(
        F.count(F.lit(1)).alias("nb_projets_total"),
        money_sum0(F.col("subvention")).alias("subventions_total"),
        money_sum0(F.col("cout_ht")).alias("cout_total"),
        F.min("exercice").alias("premiere_annee"),
        F.max("exercice").alias("derniere_annee"),
        schemes.alias("dispositifs_utilises"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    ).join(commune_names(ledger), "code_insee", "left").select(
        "code_insee",
        "nom_commune",
        department_of(F.col("code_insee")).alias("departement"),
        "nb_projets_total",
        "subventions_total",
        "cout_total",
        "premiere_annee",
        "derniere_annee",
        F.size("dispositifs_utilises").cast("bigint").alias("nb_dispositifs_utilises"),
        "dispositifs_utilises",
        "sources",
    )


def commune_ranking(summary: DataFrame) -> DataFrame:
    """Rank communes by total grants; equal totals share a rank."""
    return global_rank(
        summary.select("code_insee", "subventions_total"),
        [F.col("subventions_total").desc()],
        "rang",
        "rank",
    )


def top_commune_projects(ledger: DataFrame, k: int = config.COMMUNE_PROJECTS_CAP) -> DataFrame:
    """Each commune's ``k`` most recent projects, largest grant first in a year.

    NULL grants sort after every number. The remaining columns break ties,
    so the cut does not depend on partitioning.
    """
    order = [
        F.col("exercice").desc(),
        F.col("subvention").desc_nulls_last(),
        F.col("dispositif").asc(),
        F.col("intitule").asc(),
        F.col("cout_ht").asc(),
        F.col("taux").asc(),
        F.col("beneficiaire_type").asc(),
        F.col("beneficiaire_nom").asc(),
        F.col("source").asc(),
    ]
    top = top_per_group(ledger, ["code_insee"], order, k)
    return top.select(
        "code_insee",
        F.col("rang").cast("int").alias("rang"),
        "exercice",
        "dispositif",
        "intitule",
        "cout_ht",
        "subvention",
        "taux",
        "beneficiaire_type",
        "beneficiaire_nom",
        "source",
    )


def commune_year_trend(ledger: DataFrame) -> DataFrame:
    """Yearly grant total per commune and its change from the previous funded year."""
    yearly = ledger.groupBy("code_insee", "exercice").agg(
        money_sum0(F.col("subvention")).alias("total")
    )
    w = Window.partitionBy("code_insee").orderBy("exercice")
    return yearly.select(
        "code_insee",
        "exercice",
        "total",
        F.lag("exercice").over(w).alias("prev_exercice"),
        F.lag("total").over(w).alias("prev_total"),
    ).withColumn("change", F.col("total") - F.col("prev_total"))


def own_vs_hosted(ledger: DataFrame) -> DataFrame:
    """Grants a commune received itself versus grants to others on its territory.

    A row is the commune's own when its beneficiary kind is NULL or
    ``commune``.
    """
    own = F.coalesce(F.col("beneficiaire_type"), F.lit("commune")) == "commune"
    subv = F.coalesce(F.col("subvention"), F.lit(0.0))
    return ledger.groupBy("code_insee").agg(
        F.count_if(own).alias("own_n"),
        money_sum0(F.when(own, subv)).alias("own_subv"),
        F.count_if(~own).alias("hosted_n"),
        money_sum0(F.when(~own, subv)).alias("hosted_subv"),
    )


def multi_feed_communes(summary: DataFrame) -> DataFrame:
    """Communes and grants by the combination of feeds that fund them."""
    return (
        summary.withColumn("feeds", F.array_join(F.array_sort("sources"), "+"))
        .groupBy("feeds")
        .agg(
            F.count(F.lit(1)).alias("nb_communes"),
            money_sum0(F.col("subventions_total")).alias("subventions"),
        )
    )


def top_communes_per_department(summary: DataFrame, k: int = 10) -> DataFrame:
    """The communes with the largest totals in each département; ties at the cut stay."""
    top = top_per_group(
        summary, ["departement"], [F.col("subventions_total").desc()], k, "rang", "rank"
    )
    return top.select(
        "departement",
        F.col("rang").cast("bigint").alias("rang"),
        "code_insee",
        "nom_commune",
        "subventions_total",
    )


def grants_vs_equipment(
    ledger: DataFrame, summary: DataFrame, finances: DataFrame, latest: DataFrame
) -> DataFrame:
    """Grants of the latest finance year against gross equipment spending that year.

    ``latest`` is the one-row table of the finance year kept; communes
    whose equipment spending is NULL or 0 are left out.
    """
    year = F.broadcast(latest.select(F.col("latest_exer").cast("smallint").alias("_y")))
    in_year = (
        ledger.join(year, ledger["exercice"] == year["_y"], "left_semi")
        .groupBy("code_insee")
        .agg(money_sum(F.coalesce(F.col("subvention"), F.lit(0.0))).alias("_g"))
    )
    spend = finances.where(
        F.col("depenses_equip").isNotNull() & (F.col("depenses_equip") != 0)
    ).select("code_insee", "depenses_equip")
    out = (
        summary.select("code_insee")
        .join(spend, "code_insee")
        .join(in_year, "code_insee", "left")
    )
    return out.select(
        "code_insee",
        F.coalesce(F.col("_g"), F.lit(0.0)).alias("grants"),
        "depenses_equip",
        (F.coalesce(F.col("_g"), F.lit(0.0)) / F.col("depenses_equip")).alias("ratio"),
    )


def commune_feed_mix(ledger: DataFrame) -> DataFrame:
    """Per commune and feed: projects, grants and the feed's share of the commune's grants.

    Shows which communes depend on a single funder. The share is NULL for a
    commune whose grants total 0.
    """
    per_feed = ledger.groupBy("code_insee", "source").agg(
        F.count(F.lit(1)).alias("nb_projets"),
        money_sum0(F.col("subvention")).alias("subventions"),
    )
    whole = F.sum("subventions").over(Window.partitionBy("code_insee"))
    return per_feed.withColumn("share", F.when(whole != 0, F.col("subventions") / whole))
