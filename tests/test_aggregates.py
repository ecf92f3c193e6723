"""Aggregates, rankings and documents on small invented ledgers."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantscope.operators import benchmark, beneficiaries, communes, context, documents
from tests.frames import ledger_frame


def test_benchmark_median_and_mean(spark):
    led = ledger_frame(spark, [{"subvention": v} for v in (1.0, 2.0, 4.0, 10.0, None)])
    r = benchmark.department_benchmark(led).first()
    assert (r.nb_projets, r.total_subventions, r.mediane_subvention, r.moyenne_subvention) == (5, 17.0, 3.0, 4.25)


def test_rollup_is_mean_of_yearly_medians(spark):
    rows = [{"exercice": 2022, "subvention": v} for v in (10.0, 20.0, 30.0)] + [{"exercice": 2023, "subvention": 100.0}]
    r = benchmark.benchmark_rollup(benchmark.department_benchmark(ledger_frame(spark, rows))).first()
    assert (r.total, r.nb, r.med) == (160.0, 2, 60.0)


def test_commune_name_prefers_dgcl(spark):
    rows = [{"beneficiaire_nom": "A"}] + [{"beneficiaire_nom": "B", "source": "FONDS_VERT"}] * 5
    assert communes.commune_summary(ledger_frame(spark, rows)).first().nom_commune == "A"


def test_beneficiary_type_from_oldest_smallest(spark):
    rows = [
        {"beneficiaire_nom": "X", "exercice": 2024, "beneficiaire_type": "epci"},
        {"beneficiaire_nom": "X", "exercice": 2020, "beneficiaire_type": "commune"},
        {"beneficiaire_nom": "X", "exercice": 2019, "beneficiaire_type": None},
        {"beneficiaire_nom": " Y ", "exercice": 2019, "beneficiaire_type": " "},
    ]
    got = {r.nom: r.type for r in beneficiaries.beneficiary_type(ledger_frame(spark, rows)).collect()}
    assert got == {"X": "commune", "Y": ""}


def test_finance_pivot_takes_largest_match(spark):
    fin = spark.createDataFrame(
        [("13001", "Epargne brute", 5.0), ("13001", "Epargne brute retraitée", 9.0), ("13001", "Encours de dette", None)],
        "code_insee string, agregat string, montant double",
    )
    r = context.pivot_finances(fin).first()
    assert (r.epargne_brute, r.dette) == (9.0, None)


def test_top_commune_projects_are_most_recent(spark):
    rows = [{"exercice": 2024, "subvention": 1.0 + i} for i in range(50)] + [{"exercice": 2018, "subvention": 1e9}]
    top = communes.top_commune_projects(ledger_frame(spark, rows))
    assert top.count() == 50 and top.where("exercice = 2018").count() == 0


def test_null_grant_order_differs_between_lists(spark):
    rows = [
        {"exercice": 2024, "subvention": None, "beneficiaire_nom": "N", "intitule": "null"},
        {"exercice": 2024, "subvention": -1.0, "beneficiaire_nom": "N", "intitule": "neg"},
    ]
    led = ledger_frame(spark, rows)
    commune_first = communes.top_commune_projects(led).orderBy("rang").first()
    benef_first = beneficiaries.top_beneficiary_projects(led).orderBy("rang").first()
    assert commune_first.intitule == "neg"
    assert benef_first.t == "null"


def test_project_badges(spark):
    rows = [
        {"beneficiaire_type": None, "cout_ht": None, "beneficiaire_nom": "Z"},
        {"beneficiaire_type": "epci", "source": "FONDS_VERT", "beneficiaire_nom": "CC", "exercice": 2022},
    ]
    doc = documents.commune_projects(communes.top_commune_projects(ledger_frame(spark, rows))).first()
    first, second = doc.projets
    assert (first.b, first.bn, first.c) == (None, None, 0)
    assert (second.b, second.bn) == ("epci", "CC")


def test_beneficiary_caps(spark):
    rows = [
        {"beneficiaire_nom": "P", "code_insee": f"13{i % 21:03d}", "subvention": float(i), "exercice": 2018 + i % 7}
        for i in range(31)
    ]
    led = ledger_frame(spark, rows)
    summary = communes.commune_summary(led)
    idx = documents.beneficiary_index(
        beneficiaries.beneficiary_totals(led),
        beneficiaries.beneficiary_type(led),
        beneficiaries.top_beneficiary_communes(led, summary),
        beneficiaries.beneficiary_scheme_ranking(led),
        beneficiaries.top_beneficiary_projects(led),
    ).first()
    assert (idx.n, len(idx.projets), len(idx.communes)) == (31, 30, 20)
    assert [c.s for c in idx.communes] == sorted((c.s for c in idx.communes), reverse=True)


def test_card_metrics_and_labels(spark):
    ctx = spark.createDataFrame(
        [("13001", 0.0, -2.5, 3.5, "oui ", "Non", "1", 1, 0, 1, 0.3215, 12.25)],
        "code_insee string, population double, epargne_brute double, dette double, rural string, "
        "montagne string, touristique string, pvd int, acv int, cite_edu int, gini double, pct_retraites double",
    ).withColumns(
        {c: F.lit(None).cast("double") for c in ("depenses_equip", "recettes_fonct", "revenu_median", "nb_menages", "pct_prestations", "pct_activite")}
    ).withColumns({c: F.lit(None).cast("int") for c in ("va", "ti", "fs")})
    m = documents.card_metrics(ctx).first()
    assert (m.pop, m.epargne, m.dette, m.gini, m.pct_ret, m.dep_equip) == (None, -2, 4, 0.322, 12.2, None)
    lab = documents.card_labels(ctx).first()
    assert (lab.carac, lab.zonages) == (["Rurale", "Touristique"], ["PVD", "Cité édu."])


def test_missing_zoning_is_null_and_default_is_zero(spark):
    led = ledger_frame(spark, [{"code_insee": "13001"}])
    summary = communes.commune_summary(led)
    empty_z = spark.createDataFrame([("99999", 1, 1, 1, 1, 1, 1)], "code_insee string, pvd int, acv int, va int, ti int, fs int, cite_edu int")
    empty_p = spark.createDataFrame([], "code_insee string, population double, strate string, region string, rural string, montagne string, touristique string")
    empty_f = spark.createDataFrame([], "code_insee string, epargne_brute double, dette double, depenses_equip double, recettes_fonct double")
    empty_i = spark.createDataFrame([], "code_insee string, revenu_median double, nb_menages double, gini double, pct_retraites double, pct_prestations double, pct_activite double")
    joined = context.commune_context(summary, empty_z, empty_p, empty_f, empty_i).first()
    assert joined.pvd is None and len(joined) == 31
    default = context.default_context(summary).first()
    assert default.pvd == 0 and default.population is None and len(default) == 31


def test_global_rank_matches_a_plain_rank(spark):
    df = spark.createDataFrame([(f"c{i}", float(i % 7)) for i in range(200)], "code_insee string, subventions_total double")
    got = {r.code_insee: r.rang for r in communes.commune_ranking(df).collect()}
    values = {f"c{i}": float(i % 7) for i in range(200)}
    want = {k: 1 + sum(1 for x in values.values() if x > v) for k, v in values.items()}
    assert got == want


def test_exact_median_spreads_a_hot_group(spark):
    import random
    import statistics

    from grantscope.operators.quantiles import exact_median

    rng = random.Random(7)
    rows = [("hot", float(rng.randint(1, 500))) for _ in range(3000)]
    rows += [("small", v) for v in (1.0, 2.0, 4.0, 10.0)] + [("one", 5.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", partitions=7).collect()}
    want = {
        g: statistics.median([v for k, v in rows if k == g and v is not None])
        for g in ("hot", "small", "one")
    }
    assert got == want


def test_peer_benchmark_keeps_communes_without_band(spark):
    summary = spark.createDataFrame(
        [("13001", "13", 100.0), ("13002", "13", 300.0), ("13003", "13", 50.0), ("13004", "13", 40.0)],
        "code_insee string, departement string, subventions_total double",
    )
    # invented populations: two communes in one band, two without a band
    population = spark.createDataFrame(
        [("13001", 10.0, "small"), ("13002", 10.0, "small"), ("13003", 10.0, None), ("13004", 20.0, None)],
        "code_insee string, population double, strate string",
    )
    got = {r.code_insee: (r.nb_peers, r.peer_median, r.ratio) for r in benchmark.commune_peer_benchmark(summary, population).collect()}
    assert got == {
        "13001": (2, 20.0, 0.5),
        "13002": (2, 20.0, 1.5),
        "13003": (2, 3.5, 5.0 / 3.5),
        "13004": (2, 3.5, 2.0 / 3.5),
    }
