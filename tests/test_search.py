"""Search views: case and accents in the search text do not matter."""

from __future__ import annotations

from grantscope.plans import jobs


def _keys(df, col):
    return sorted(r[col] for r in df.collect())


def test_commune_search_ignores_case_and_accents(spark, sf001):
    base = _keys(jobs.commune_search(spark, sf001, text="mont"), "code")
    assert base == _keys(jobs.commune_search(spark, sf001, text="MÔNT"), "code")
    assert base == _keys(jobs.commune_search(spark, sf001, text="Mont"), "code")
    cards = {r.code: r.nom for r in jobs.commune_cards(spark, sf001).collect()}
    assert all("MONT" in cards[c].upper().replace("Ô", "O") or c.startswith("MONT") for c in base)


def test_commune_search_by_code_prefix_and_department(spark, sf001):
    hits = jobs.commune_search(spark, sf001, text="13", department="13").collect()
    assert hits and all(r.code.startswith("13") and r.dep == "13" for r in hits)


def test_beneficiary_search_ignores_case_and_accents(spark, sf001):
    base = _keys(jobs.beneficiary_search(spark, sf001, text="syndicat", department="13"), "nom")
    assert base == _keys(jobs.beneficiary_search(spark, sf001, text="SYNDICÂT", department="13"), "nom")
    everywhere = _keys(jobs.beneficiary_search(spark, sf001, text="syndicat", department=None), "nom")
    assert set(base) <= set(everywhere)


def test_beneficiary_search_agrees_with_the_index(spark, odd):
    index = jobs.beneficiary_index(spark, odd).collect()
    for department in ("13", None):
        want = {
            (r.nom, r.type, r.subv, r.n) for r in index
            if "COMMUNE" in r.nom.upper() and (not department or any(c.code.startswith(department) for c in r.communes))
        }
        assert {tuple(r) for r in jobs.beneficiary_search(spark, odd, "commune", department).collect()} == want


def test_searches_rank_nothing_and_build_no_lists(spark, sf0001):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Checkpoint" not in plan(jobs.commune_search(spark, sf0001)) and "Window" not in plan(jobs.commune_search(spark, sf0001))
    assert "collect_list" not in plan(jobs.beneficiary_search(spark, sf0001))
