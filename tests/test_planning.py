"""Jobs that help plan and compare grants."""

from __future__ import annotations

import random
from datetime import UTC, datetime
from statistics import median

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from grantscope.functions.text import fold_text
from grantscope.operators import commune_money, misspellings, planning_sql as S, project_titles, selections
from grantscope.plans import jobs
from tests.compare import assert_same, duck, spark_rows
from tests.frames import ledger_frame

CASES = {
    "grant_cube": (jobs.grant_cube, S.GRANT_CUBE_SQL),
    "grants_vs_past_finances": (jobs.grants_vs_past_finances, S.GRANTS_VS_PAST_FINANCES_SQL),
    "funding_concentration": (jobs.funding_concentration, S.FUNDING_CONCENTRATION_SQL),
    "project_phases": (jobs.project_phases, S.PROJECT_PHASES_SQL),
    "territory_gaps": (jobs.territory_gaps, S.TERRITORY_GAPS_SQL),
    "ledger_as_of": (jobs.ledger_as_of, S.LEDGER_AS_OF_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("text, words, k", [("rénovation énergétique école", None, 20), ("ECOLE, du; de l'école", "ecole du de l", 300)])
def test_search_equals_scoring_every_title(spark, sf001, text, words, k):
    found = jobs.project_title_search(spark, sf001, text, k)
    assert_same(found, duck(sf001), S.title_search_sql(words or text, k), ["rang", "score", "exercice", "subvention"])


def test_search_without_a_match(spark, sf001):
    for text in ("zzz", "", "?!"):
        assert jobs.project_title_search(spark, sf001, text).count() == 0


def test_communes_and_medians_count_once_in_each_selection(spark):
    rows = [("13001", "DETR", 2022, 1.0), ("13001", "DSIL", 2023, 5.0), ("13002", "DETR", 2023, None), ("04001", "DETR", 2023, 2.0)]
    ledger = ledger_frame(spark, [dict(zip(("code_insee", "dispositif", "exercice", "subvention"), r)) for r in rows])
    cube = {tuple(r)[:3]: tuple(r)[3:] for r in selections.grant_cube(ledger).collect()}
    assert cube[None, None, None] == (3, 4, 8.0, 2.0)
    assert cube["13", None, None] == (2, 3, 6.0, 3.0)
    assert cube[None, "DETR", 2023] == (2, 2, 2.0, 2.0)
    assert cube["13", "DETR", 2023] == (1, 1, 0.0, None)
    assert selections.grant_cube(ledger.limit(0)).count() == 0


def test_amounts_are_not_repeated_for_each_selection(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(rng.choice(["13001", "04001", "83002"]), rng.choice(["DETR", "DSIL"]), rng.choice([2022, 2023]), float(i)) for i in range(2000)]
    ledger = ledger_frame(spark, [dict(zip(("code_insee", "dispositif", "exercice", "subvention"), r)) for r in rows])
    written, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a: written.append(checkpoint(df, *a)) or written[-1])
    cube = {tuple(r)[:3]: r.mediane_subvention for r in selections.grant_cube(ledger).collect()}
    for dep, scheme, year in cube:
        of_it = [v for c, s, y, v in rows if dep in (None, c[:2]) and scheme in (None, s) and year in (None, y)]
        assert cube[dep, scheme, year] == median(of_it)
    assert len(cube) == 36 and sum(w.count() for w in written) == len(rows)


def test_shares_of_known_totals(spark):
    grants = [("13001", 1.0), ("13002", 0.5), ("13002", 0.5), ("13003", 2.0), ("13004", 4.0), ("13005", -3.0), ("13006", None)]
    even = [(f"13{i:03}", 7.1) for i in range(30)]
    ledger = ledger_frame(spark, [dict(code_insee=c, subvention=s) for c, s in grants] + [dict(code_insee=c, subvention=s, dispositif="DSIL") for c, s in even])
    found = {r.dispositif: (r.nb_communes, r.part_dixieme, r.gini) for r in commune_money.funding_concentration(ledger).collect()}
    assert found == {"DETR": (4, 0.5, 0.3125), "DSIL": (30, pytest.approx(0.1), 0.0)}


def test_phases_of_one_project(spark):
    titles = ["École - tranche 2", "ECOLE  phase 05", "École (phase 2)", "Phase 3", "Pont phase 1", "Phase phase 1 pont", "École phase 100", "École phase 0", None]
    (row,) = project_titles.project_phases(ledger_frame(spark, [dict(intitule=t, subvention=1.0) for t in titles])).collect()
    assert (row.projet, row.phases, row.manquantes, row.n, row.subv) == ("ECOLE", [2, 5], [1, 3, 4], 3, 3.0)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_close_names_are_those_of_all_pairs(spark):
    rng = random.Random(12)
    names = {"A", "B", "AB", "ŒUVRE 🏛", "ŒUVRE"}
    for _ in range(60):
        name = "".join(rng.choice("ABCDE ") for _ in range(rng.randrange(3, 14)))
        names.add(name)
        for _ in range(3):
            at = rng.randrange(len(name))
            name = name[:at] + rng.choice(["", "X", name[at] + "Y"]) + name[at + 1 :]
            names.add(name or "Z")
    names = sorted(names)
    found = {(r.nom_a, r.nom_b): r.distance for r in misspellings.close_names(spark.createDataFrame([(n,) for n in names], "nom string")).collect()}
    assert found == {(a, b): edits(a, b) for i, a in enumerate(names) for b in names[i + 1 :] if edits(a, b) <= 2}


def test_names_are_folded_before_they_are_compared(spark, capsys):
    misspellings.misspelled_beneficiaries(ledger_frame(spark, [dict(beneficiaire_nom="Aix")])).explain(True)
    plan = capsys.readouterr().out
    assert "levenshtein" in plan and "beneficiaire_nom" not in plan


def test_bodies_with_ids_of_their_own_are_no_misspellings(spark, odd):
    row = lambda nom, siren, n=1: [dict(beneficiaire_nom=nom, beneficiaire_siren=siren, subvention=2.0)] * n
    ledger = ledger_frame(
        spark,
        row("Mairie d'Aix", "211300011") + row("MAIRIE D'AXI", "21130001100012", 2) + row("mairie  d'aix", None)
        + row("Mairie d'Air", "211300999") + row("Mairie d'Ain", None) + row(" ", None) + row(None, None),
    )
    found = sorted(tuple(r) for r in misspellings.misspelled_beneficiaries(ledger).collect())
    assert found == [
        ("MAIRIE D'AIN", "MAIRIE D'AIR", 1, 1, 1, 2.0, 2.0, False),
        ("MAIRIE D'AIN", "MAIRIE D'AIX", 1, 1, 2, 2.0, 4.0, False),
        ("MAIRIE D'AIN", "MAIRIE D'AXI", 2, 1, 2, 2.0, 4.0, False),
        ("MAIRIE D'AIX", "MAIRIE D'AXI", 2, 2, 2, 4.0, 4.0, True),
    ]
    ledger = jobs._ledger(spark, odd).select("beneficiaire_nom").distinct().collect()
    names = {" ".join(fold_text(r.beneficiaire_nom or "").split()) for r in ledger}
    assert {x for r in jobs.misspelled_beneficiaries(spark, odd).collect() for x in (r.nom_a, r.nom_b)} <= names


@pytest.mark.parametrize("day", [datetime(2022, 6, 1, tzinfo=UTC), datetime(2019, 1, 1, tzinfo=UTC), datetime(2099, 1, 1, tzinfo=UTC)])
def test_ledger_of_any_day(spark, odd, day):
    rows = jobs.ledger_as_of(spark, odd, day)
    assert_same(rows, duck(odd), S.ledger_as_of_sql(f"{day:%Y-%m-%d}"))
    if day.year == 2099:
        assert spark_rows(rows.where("NOT provisoire").drop("provisoire")) == spark_rows(jobs._ledger(spark, odd))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_briefings_agree_with_the_jobs_they_join(spark, request, which):
    tables = request.getfixturevalue(which)
    found = jobs.application_briefing(spark, tables)
    prior = jobs.prior_funding_check(spark, tables)
    assert spark_rows(found, prior.columns) == spark_rows(prior)
    shared = ["dossier", "exercice", "code_insee", "subvention", "n_matches", "autres_subv"]
    assert spark_rows(found.where("n_matches > 0"), shared) == spark_rows(jobs.cofunded_projects(spark, tables), shared)
    usual = {r.departement: r.med for r in jobs.benchmark_rollup(spark, tables).where("dispositif = 'FONDS VERT'").collect()}
    finance, income, zones = ({}, {}, {})
    for r in jobs.finance_load(spark, tables).collect():
        finance[r.code_insee] = max(finance.get(r.code_insee, 0), r.population or 0)
    for r in jobs.income_load(spark, tables).collect():
        income[r.code_insee] = max(income.get(r.code_insee, 0), r.revenu_median or 0)
    for r in jobs.zoning_load(spark, tables).collect():
        zones.setdefault(r.code_insee, set()).update(f for f in ("pvd", "acv", "va", "ti", "fs", "cite_edu") if r[f])
    labels = dict(pvd="PVD", acv="ACV", va="VA", ti="TI", fs="FS", cite_edu="Cité édu.")
    for r in found.collect():
        assert r.med_dep == usual[r.code_insee[:2]] and r.ratio == pytest.approx(r.subvention / r.med_dep)
        assert (r.population, r.revenu_median) == (finance.get(r.code_insee) or None, income.get(r.code_insee) or None)
        assert r.zonages == ([label for flag, label in labels.items() if flag in zones.get(r.code_insee, ())] or None)
