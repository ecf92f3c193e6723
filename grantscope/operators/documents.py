"""Nested serving documents: commune cards, details, project lists, the
benchmark map and the beneficiary index.

Every list is built from rows that were capped or are bounded by the number
of schemes and years before they are collected, so no group gathers an
unbounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.numbers import round_half_even
from grantscope.functions.text import strip_whitespace
from grantscope.operators.ranking import global_rank


def _labels(pairs: list[tuple[Column, str]]) -> Column:
    arr = F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs]))
    return F.when(F.size(arr) > 0, arr)


def _truthy(c: Column) -> Column:
    return F.coalesce(
        F.lower(strip_whitespace(c)).isin(list(config.TRUTHY_TEXTS)), F.lit(False)
    )


def trait_labels(traits=config.TRAITS) -> Column:
    """Ordered trait badges (Rurale, Montagne, Touristique); NULL when none."""
    return _labels([(_truthy(F.col(c)), label) for c, label in traits])


def zoning_labels(programmes=config.ZONING_PROGRAMMES) -> Column:
    """Ordered programme badges for the flags equal to 1; NULL when none."""
    return _labels([(F.col(flag) == 1, label) for flag, _, label in programmes])


def card_labels(context: DataFrame) -> DataFrame:
    """Badge lists of each context row."""
    return context.select("code_insee", trait_labels().alias("carac"), zoning_labels().alias("zonages"))


def _positive(c: str, digits: int) -> Column:
    return F.when(F.col(c) > 0, round_half_even(F.col(c), digits))


def _present(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), round_half_even(F.col(c), 0))


def metric_columns() -> list[Column]:
    """Display metrics: positive-only figures and signed finance amounts."""
    return [
        _positive("population", 0).alias("pop"),
        _present("epargne_brute").alias("epargne"),
        _present("dette").alias("dette"),
        _present("depenses_equip").alias("dep_equip"),
        _present("recettes_fonct").alias("rec_fonct"),
        _positive("revenu_median", 0).alias("rev_med"),
        _positive("nb_menages", 0).alias("menages"),
        _positive("gini", 3).alias("gini"),
        _positive("pct_retraites", 1).alias("pct_ret"),
        _positive("pct_prestations", 1).alias("pct_prest"),
        _positive("pct_activite", 1).alias("pct_act"),
    ]


def card_metrics(context: DataFrame) -> DataFrame:
    """Rounded context figures of each context row, meaningless ones omitted."""
    return context.select("code_insee", *metric_columns())


def _text_or_null(c: str) -> Column:
    s = strip_whitespace(F.col(c))
    return F.when(s != "", s)


def unranked_cards(context: DataFrame) -> DataFrame:
    """Identity card of each funded commune, without its rank."""
    return context.select(
        F.col("code_insee").alias("code"),
        F.coalesce(F.col("nom_commune"), F.lit("")).alias("nom"),
        F.col("departement").alias("dep"),
        F.col("nb_projets_total").alias("projets"),
        round_half_even(F.coalesce(F.col("subventions_total"), F.lit(0.0))).alias("subv"),
        round_half_even(F.coalesce(F.col("cout_total"), F.lit(0.0))).alias("cout"),
        F.col("premiere_annee").alias("an_min"),
        F.col("derniere_annee").alias("an_max"),
        F.col("nb_dispositifs_utilises").alias("nb_disp"),
        _text_or_null("strate").alias("strate"),
        _text_or_null("region").alias("region"),
        trait_labels().alias("carac"),
        zoning_labels().alias("zonages"),
        *metric_columns(),
        F.col("subventions_total").alias("_total"),
    )


def commune_cards(context: DataFrame) -> DataFrame:
    """Identity cards ranked by unrounded total grants."""
    return global_rank(unranked_cards(context), [F.col("_total").desc()], "rang", "rank").drop("_total")


def commune_detail(scheme_year: DataFrame) -> DataFrame:
    """Per commune, count and rounded grants of each scheme and year, in year order."""
    entry = F.struct(
        F.col("exercice").alias("y"),
        F.col("dispositif").alias("d"),
        F.col("nb_projets").alias("n"),
        round_half_even(F.col("total_subvention")).alias("s"),
    )
    grouped = scheme_year.groupBy("code_insee").agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    return grouped.select(
        "code_insee",
        F.transform(
            "_e", lambda e: F.struct(e["d"].alias("d"), e["y"].alias("y"), e["n"].alias("n"), e["s"].alias("s"))
        ).alias("detail"),
    )


def commune_projects(top_projects: DataFrame) -> DataFrame:
    """Each commune's capped project list with cost, grant, rate and badges."""
    kind = strip_whitespace(F.col("beneficiaire_type"))
    name = strip_whitespace(F.col("beneficiaire_nom"))
    badge = F.when(F.coalesce(kind, F.lit("commune")).isin("", "commune"), F.lit(None)).otherwise(kind)
    named = F.when((name != "") & F.col("source").isin("FONDS_VERT", "ADEME"), name)
    entry = F.struct(
        F.col("rang").alias("_r"),
        F.col("exercice").alias("y"),
        F.col("dispositif").alias("d"),
        F.coalesce(F.col("intitule"), F.lit("")).alias("t"),
        round_half_even(F.coalesce(F.col("cout_ht"), F.lit(0.0))).alias("c"),
        round_half_even(F.coalesce(F.col("subvention"), F.lit(0.0))).alias("s"),
        F.bround(F.coalesce(F.col("taux"), F.lit(0.0)), 4).alias("r"),
        badge.cast("string").alias("b"),
        named.alias("bn"),
    )
    grouped = top_projects.groupBy("code_insee").agg(F.sort_array(F.collect_list(entry)).alias("_p"))
    return grouped.select("code_insee", F.transform("_p", lambda p: p.dropFields("_r")).alias("projets"))


def benchmark_map(rollup: DataFrame) -> DataFrame:
    """Per département, a map from scheme to rounded {total, nb, med}."""
    value = F.struct(
        round_half_even(F.coalesce(F.col("total"), F.lit(0.0))).alias("total"),
        F.coalesce(F.col("nb"), F.lit(0)).cast("bigint").alias("nb"),
        round_half_even(F.coalesce(F.col("med"), F.lit(0.0))).alias("med"),
    )
    return rollup.groupBy("departement").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col("dispositif"), value)))).alias(
            "benchmark"
        )
    )


def beneficiary_index(
    totals: DataFrame,
    types: DataFrame,
    top_communes: DataFrame,
    scheme_ranking: DataFrame,
    top_projects: DataFrame,
) -> DataFrame:
    """The searchable beneficiary index, one row per beneficiary name.

    Totals cover all projects; the lists come capped from their rankings
    and are ordered by rank.
    """

    def nest(df: DataFrame, fields: list[Column], name: str) -> DataFrame:
        entry = F.struct(F.col("rang").alias("_r"), *fields)
        return df.groupBy("nom").agg(
            F.transform(F.sort_array(F.collect_list(entry)), lambda e: e.dropFields("_r")).alias(name)
        )

    communes = nest(
        top_communes,
        [F.col("code_insee").alias("code"), F.col("nom_commune").alias("nom"), F.col("n"), F.col("s")],
        "communes",
    )
    schemes = nest(scheme_ranking, [F.col("dispositif").alias("d"), F.col("n"), F.col("s")], "dispositifs")
    projects = nest(
        top_projects, [F.col("y"), F.col("d"), F.col("t"), F.col("s"), F.col("c")], "projets"
    )
    out = (
        totals.join(types, "nom", "left")
        .join(communes, "nom", "left")
        .join(schemes, "nom", "left")
        .join(projects, "nom", "left")
    )
    return out.select(
        "nom",
        F.coalesce(F.col("type"), F.lit("")).alias("type"),
        round_half_even(F.col("subv")).alias("subv"),
        "n",
        "an_min",
        "an_max",
        "communes",
        "dispositifs",
        "projets",
    )
