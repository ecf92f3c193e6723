"""Département benchmarks: per-project grant statistics by area and scheme."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.codes import department_of
from grantscope.functions.numbers import money_sum, money_sum0
from grantscope.operators.quantiles import exact_median

# Accuracy of the approximate quantiles: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def _mean(c) -> F.Column:
    return (money_sum(c) / F.count(c)).alias("moyenne_subvention")


def department_benchmark(ledger: DataFrame) -> DataFrame:
    """Per département, scheme and year: communes, projects, total, median, mean.

    The median is exact and interpolated (mean of the two middle values);
    it is computed by ``exact_median``, which never gathers a group in one
    task. ``department_benchmark_approx`` trades exactness for one pass.
    """
    keys = ["departement", "dispositif", "exercice"]
    dep = ledger.withColumn("departement", department_of(F.col("code_insee")))
    stats = dep.groupBy(*keys).agg(
        F.countDistinct("code_insee").alias("nb_communes_beneficiaires"),
        F.count(F.lit(1)).alias("nb_projets"),
        money_sum0(F.col("subvention")).alias("total_subventions"),
        _mean(F.col("subvention")),
    )
    medians = exact_median(dep, keys, "subvention", "mediane_subvention")
    return stats.join(medians, keys, "left").select(
        *keys,
        "nb_communes_beneficiaires",
        "nb_projets",
        "total_subventions",
        "mediane_subvention",
        "moyenne_subvention",
    )


def department_benchmark_approx(ledger: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """``department_benchmark`` with a bounded-memory approximate median.

    ``percentile_approx`` keeps a fixed-size sketch per group, with a rank
    error of at most ``n / accuracy``; it returns one of the values.
    """
    dep = ledger.withColumn("departement", department_of(F.col("code_insee")))
    return dep.groupBy("departement", "dispositif", "exercice").agg(
        F.countDistinct("code_insee").alias("nb_communes_beneficiaires"),
        F.count(F.lit(1)).alias("nb_projets"),
        money_sum0(F.col("subvention")).alias("total_subventions"),
        F.percentile_approx("subvention", 0.5, accuracy).alias("mediane_subvention"),
        _mean(F.col("subvention")),
    )


def benchmark_rollup(benchmark: DataFrame) -> DataFrame:
    """Roll the yearly benchmark up to département and scheme, as published.

    ``nb`` adds the yearly commune counts, so a commune funded in two years
    counts twice, and ``med`` is the mean of the yearly medians, not a
    median of all grants.
    """
    return benchmark.groupBy("departement", "dispositif").agg(
        money_sum(F.col("total_subventions")).alias("total"),
        F.sum("nb_communes_beneficiaires").cast("bigint").alias("nb"),
        F.avg("mediane_subvention").alias("med"),
    )


def benchmark_position(scheme_year: DataFrame, rollup: DataFrame) -> DataFrame:
    """Each commune's mean grant per scheme against its département's median."""
    per_scheme = scheme_year.groupBy("code_insee", "dispositif").agg(
        F.sum("nb_projets").cast("bigint").alias("nb_projets"),
        money_sum(F.col("total_subvention")).alias("total"),
    )
    med = rollup.select(
        F.col("departement").alias("_dep"),
        F.col("dispositif").alias("_disp"),
        F.col("med").alias("med_dep"),
    )
    joined = per_scheme.join(
        med,
        (department_of(per_scheme["code_insee"]) == med["_dep"])
        & (per_scheme["dispositif"] == med["_disp"]),
        "left",
    )
    moyenne = F.col("total") / F.col("nb_projets")
    return joined.select(
        "code_insee",
        "dispositif",
        "nb_projets",
        "total",
        moyenne.alias("moyenne"),
        "med_dep",
        F.when(F.col("med_dep") != 0, moyenne / F.col("med_dep")).alias("ratio"),
    )


def scheme_share_by_department(ledger: DataFrame) -> DataFrame:
    """Share of each scheme in a département's yearly grant total."""
    totals = (
        ledger.withColumn("departement", department_of(F.col("code_insee")))
        .groupBy("departement", "exercice", "dispositif")
        .agg(money_sum0(F.col("subvention")).alias("total"))
    )
    whole = F.sum("total").over(Window.partitionBy("departement", "exercice"))
    return totals.withColumn("share", F.when(whole != 0, F.col("total") / whole))


def commune_bands(finance: DataFrame) -> DataFrame:
    """Population band of each commune: its greatest non-empty ``strate``."""
    return (
        finance.where(F.col("strate").isNotNull() & (F.col("strate") != ""))
        .groupBy("code_insee")
        .agg(F.max("strate").alias("strate"))
    )


def strate_benchmark(ledger: DataFrame, finance: DataFrame) -> DataFrame:
    """Median grant per project by population band and scheme."""
    keys = ["strate", "dispositif"]
    banded = ledger.join(commune_bands(finance), "code_insee")
    stats = banded.groupBy(*keys).agg(
        F.countDistinct("code_insee").alias("nb_communes"),
        F.count(F.lit(1)).alias("nb_projets"),
    )
    medians = exact_median(banded, keys, "subvention", "mediane_subvention")
    return stats.join(medians, keys, "left")


def department_per_capita(ledger: DataFrame, finance: DataFrame) -> DataFrame:
    """Grants per inhabitant per département and year, over communes with a population.

    The ledger is first reduced to one row per commune and year, so the
    join with populations meets a small, pre-aggregated side.
    """
    pops = (
        finance.where(F.col("population") > 0)
        .groupBy("code_insee")
        .agg(F.max("population").alias("population"))
    )
    per_commune = ledger.groupBy("code_insee", "exercice").agg(
        money_sum0(F.col("subvention")).alias("_s")
    )
    joined = per_commune.join(pops, "code_insee")
    out = joined.groupBy(department_of(F.col("code_insee")).alias("departement"), "exercice").agg(
        money_sum0(F.col("_s")).alias("subventions"),
        F.sum("population").alias("population"),
    )
    return out.withColumn("per_capita", F.col("subventions") / F.col("population"))


def scheme_year_growth(ledger: DataFrame) -> DataFrame:
    """Per département and scheme, each year's total and its change from the
    previous year in which the scheme granted anything there.

    The ledger is first reduced to one row per (département, scheme, year),
    so the window runs over a few rows per département and scheme.
    """
    totals = (
        ledger.withColumn("departement", department_of(F.col("code_insee")))
        .groupBy("departement", "dispositif", "exercice")
        .agg(money_sum0(F.col("subvention")).alias("total"))
    )
    w = Window.partitionBy("departement", "dispositif").orderBy("exercice")
    prev = F.lag("total").over(w)
    return totals.select(
        "departement",
        "dispositif",
        "exercice",
        "total",
        F.lag("exercice").over(w).alias("prev_exercice"),
        (F.col("total") - prev).alias("change"),
        F.when(prev != 0, (F.col("total") - prev) / prev).alias("growth"),
    )


def commune_peer_benchmark(summary: DataFrame, population: DataFrame) -> DataFrame:
    """Each funded commune's grants per inhabitant against its peers.

    Peers are the funded communes of the same département and population
    band (``strate``) with a known population. ``peer_median`` is the exact
    median of their grants per inhabitant, ``ratio`` the commune's figure
    over it (NULL when the median is 0); ``nb_peers`` counts the commune
    itself.
    """
    per_head = summary.join(population.select("code_insee", "population", "strate"), "code_insee").select(
        "code_insee",
        "departement",
        "strate",
        (F.col("subventions_total") / F.col("population")).alias("subv_par_hab"),
    )
    keys = ["departement", "strate"]
    medians = exact_median(per_head, keys, "subv_par_hab", "peer_median").select(
        F.col("departement").alias("_md"), F.col("strate").alias("_ms"), "peer_median"
    )
    sizes = per_head.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_peers"))
    peers = sizes.join(
        medians,
        (F.col("departement") == F.col("_md")) & F.col("strate").eqNullSafe(F.col("_ms")),
        "left",
    ).select(F.col("departement").alias("_pd"), F.col("strate").alias("_ps"), "nb_peers", "peer_median")
    # a commune without a band is compared with the others without one
    out = per_head.join(
        peers, (per_head["departement"] == F.col("_pd")) & per_head["strate"].eqNullSafe(F.col("_ps"))
    )
    return out.select(
        "code_insee",
        "departement",
        "strate",
        "subv_par_hab",
        "nb_peers",
        "peer_median",
        F.when(F.col("peer_median") != 0, F.col("subv_par_hab") / F.col("peer_median")).alias("ratio"),
    )


def unusual_grants(ledger: DataFrame, limit: float = 4.0) -> DataFrame:
    """Grants far from what their scheme usually pays in that year.

    On a logarithmic scale, ``ecart`` is a grant's distance from the median of
    its scheme and year, in units of the median distance; rows beyond ``limit``
    either way are returned. Schemes and years that always pay the same, with
    a median distance of 0, give no row.
    """
    keys = ["dispositif", "exercice"]

    def with_median(rows: DataFrame, value: str, name: str) -> DataFrame:
        medians = exact_median(rows, keys, value, name)
        same = F.lit(True)
        for k in keys:
            medians = medians.withColumnRenamed(k, f"_{k}")
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        return rows.join(medians, same).drop(*[f"_{k}" for k in keys])

    paid = ledger.where("subvention > 0").withColumn("_x", F.ln("subvention"))
    placed = with_median(paid, "_x", "_m").withColumn("_away", F.abs(F.col("_x") - F.col("_m")))
    measured = with_median(placed, "_away", "_d").where("_d > 0").withColumn("ecart", (F.col("_x") - F.col("_m")) / F.col("_d"))
    return measured.where(F.abs("ecart") > limit).select(
        "code_insee", *keys, "beneficiaire_nom", "intitule", "subvention", F.exp("_m").alias("usuel"), "ecart"
    )
