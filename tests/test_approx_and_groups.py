"""Approximate statistics against their error bounds, and identity groups
against a brute-force union-find."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from grantscope.operators import beneficiaries, benchmark, stats
from grantscope.operators.ledger import build_ledger
from grantscope.sources.tables import RawTables


def _ledger(spark, d):
    return build_ledger(RawTables.load(spark, d, context=False)).cache()


def _rank_ok(values, q, got):
    n = len(values)
    if n == 0:
        return got is None
    s = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_quantiles_within_rank_error(spark, sf001):
    led = _ledger(spark, sf001)
    values = {}
    for r in led.select("dispositif", "subvention").where("subvention IS NOT NULL").collect():
        values.setdefault(r.dispositif, []).append(r.subvention)
    for r in stats.grant_quantiles_approx(led).collect():
        vs = values.get(r.dispositif, [])
        assert r.n == len(vs)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vs, q, got)
    for r in benchmark.department_benchmark_approx(led).collect():
        vs = [
            x.subvention
            for x in led.where(
                f"substring(code_insee,1,2) = '{r.departement}' AND dispositif = '{r.dispositif}' "
                f"AND exercice = {r.exercice} AND subvention IS NOT NULL"
            ).collect()
        ]
        assert _rank_ok(vs, 0.5, r.mediane_subvention)
        break


def test_distinct_beneficiaries_within_five_percent(spark, sf001):
    led = _ledger(spark, sf001)
    exact = {
        (r.departement, r.exercice): r.k
        for r in beneficiaries.beneficiary_rows(led)
        .selectExpr("substring(code_insee,1,2) AS departement", "exercice", "nom")
        .groupBy("departement", "exercice")
        .agg(F.countDistinct("nom").alias("k"))
        .collect()
    }
    for r in stats.beneficiary_distinct_approx(led).collect():
        want = exact.get((r.departement, r.exercice), 0)
        assert abs(r.n_beneficiaires - want) <= 0.05 * want


def test_frequent_beneficiaries_bounds(spark, sf001):
    led = _ledger(spark, sf001)
    got = {(r.dispositif, r.nom): r.est_n for r in stats.frequent_beneficiaries(led).collect()}
    totals = {r.dispositif: r["count"] for r in led.groupBy("dispositif").count().collect()}
    counts = {
        (r.dispositif, r.nom): r["count"]
        for r in beneficiaries.beneficiary_rows(led).groupBy("dispositif", "nom").count().collect()
    }
    for key, n in counts.items():
        big = totals[key[0]]
        if n >= 0.01 * big:
            assert key in got
        if n < 0.005 * big:
            assert key not in got
    assert all(abs(got[k] - counts[k]) <= 0.005 * totals[k[0]] for k in got)


def test_identity_groups_match_union_find(spark, odd):
    led = _ledger(spark, odd)
    rows = beneficiaries.beneficiary_rows(led).select("nom", "beneficiaire_siren").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        find(("n", r.nom))
        sid = r.beneficiaire_siren
        if sid and len(sid) == 9 and sid.isdigit():
            a, b = find(("n", r.nom)), find(("s", sid))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        names = sorted(m[1] for m in members if m[0] == "n")
        ids = [m for m in members if m[0] == "s"]
        for nm in names:
            want[nm] = (names[0], len(names), len(ids))
    got = {r.nom: (r.group_id, r.group_size, r.n_ids) for r in beneficiaries.identity_groups(led).collect()}
    assert got == want
