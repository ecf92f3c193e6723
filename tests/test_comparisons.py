"""Jobs that compare feeds, releases, placements and communes."""

from __future__ import annotations

import random
import re

import pytest

from grantscope.operators import comparison_sql as S, green_spending, likeness
from grantscope.plans import jobs
from tests.compare import assert_same, duck
from tests.frames import ledger_frame

CASES = {
    "prior_funding_check": (jobs.prior_funding_check, S.PRIOR_FUNDING_SQL),
    "cofunded_projects": (jobs.cofunded_projects, S.COFUNDED_PROJECTS_SQL),
    "release_changes": (jobs.release_changes, S.RELEASE_CHANGES_SQL),
    "override_impact": (jobs.override_impact, S.OVERRIDE_IMPACT_SQL),
    "similar_communes": (jobs.similar_communes, S.SIMILAR_COMMUNES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)


def test_evidence_is_not_shuffled_once_per_measure(spark, capsys):
    labelled = spark.createDataFrame([("Nature", ["HAIES"])], "mesure string, words array<string>")
    green_spending.green_investments(labelled, ledger_frame(spark, [dict(intitule="Haies")])).explain()
    assert not re.search(r"hashpartitioning\(\w+#\d+, mesure#", capsys.readouterr().out)


def test_nearest_communes_do_not_depend_on_blocks(spark, monkeypatch):
    columns = ", ".join(["code_insee string", *(f"{m} double" for m in likeness.MEASURES)])
    rows = [(f"{i:05d}", float(i), float(i * i % 17), 1.0, float(i % 5), 0.0) for i in range(40)]
    measures = spark.createDataFrame(rows, columns)
    funded = measures.where("code_insee < '00012'")
    whole = sorted(likeness.similar_communes(measures, funded, 3).collect())
    monkeypatch.setattr(likeness, "BLOCK", 7)
    assert sorted(likeness.similar_communes(measures, funded, 3).collect()) == whole
    assert len(whole) == 36
    assert likeness.similar_communes(measures.limit(1), funded, 3).count() == 0


def test_held_out_titles_find_their_measure(spark):
    # invented titles: each measure has its own works, and both share words with ordinary projects
    works = {"Nature": ["plantation de haies", "renaturation du ruisseau"], "Sobriété": ["éclairage LED", "isolation des combles"]}
    places = ["école", "mairie", "stade", "parc", "gymnase", "crèche", "marché", "port", "pont", "halle"]
    green = [(m, f"{w} {p}") for m, texts in works.items() for w in texts for p in places[:7] for _ in range(2)]
    labelled = green_spending.labelled_titles(
        spark.createDataFrame([(2024, m, t) for m, t in green] + [(2024, "", "haies"), (2024, "Nature", None)],
                              "vintage smallint, demarche string, nom_du_projet string")
    )
    held_out = {f"{w.upper()} - {p}": m for m, texts in works.items() for w in texts for p in places[7:]}
    usual = [f"{work} {p}" for work in ("réfection de toiture", "extension") for p in places] * 20
    ledger = ledger_frame(spark, [dict(intitule=t) for t in [*held_out, *usual, None, "?"]])
    found = green_spending.green_investments(labelled, ledger).collect()
    assert {r.intitule: r.mesure for r in found} == held_out
    assert len(found) == len(held_out)
    assert green_spending.green_investments(labelled.limit(0), ledger).count() == 0
