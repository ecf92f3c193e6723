"""Operators that must stay right when ranges, chains and amounts grow."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from grantscope.operators import benchmark, beneficiaries, communes
from grantscope.operators.components import connected_components
from grantscope.operators.context import load_income
from grantscope.operators.quantiles import exact_median
from grantscope.operators.ranking import global_rank
from grantscope.plans.ledger_jobs import partition_rows, read_ledger, refresh_partition, write_ledger
from grantscope.schemas import LEDGER_SCHEMA
from grantscope.sources.store import Run
from grantscope.sources.tables import RawTables
from tests.frames import ledger_frame, strings


def test_a_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(2000, 2001), (5, 5), (None, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(1000), 0), 2000: 2000, 2001: 2000}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_and_medians_of_many_rows(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rng = random.Random(2)
        values = [float(rng.randrange(30_000)) for _ in range(50_000)]
        rows = spark.createDataFrame([(i, i % 2, v, "x" * 20) for i, v in enumerate(values)], "id long, g int, v double, extra string")
        ranks = global_rank(rows, [F.col("v").desc()]).select("v", "rang").distinct().collect()
        place = {}
        for i, v in enumerate(sorted(values, reverse=True)):
            place.setdefault(v, i + 1)
        assert {r.v: r.rang for r in ranks} == place
        medians = {r.g: r["median"] for r in exact_median(rows, ["g"], "v").collect()}
        for g in (0, 1):
            part = sorted(values[g::2])
            assert medians[g] == (part[12_499] + part[12_500]) / 2
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_one_huge_amount_leaves_the_other_sums_exact(spark):
    ledger = ledger_frame(
        spark,
        [dict(code_insee="04070", subvention=1e40), dict(code_insee="04070", subvention=1.0),
         dict(code_insee="05061", subvention=0.1, taux=0.12345678), dict(code_insee="05061", subvention=0.2, taux=0.12345678)],
    )
    found = {r.code_insee: r for r in communes.commune_scheme_year(ledger).collect()}
    assert found["04070"].total_subvention == 1e40
    assert found["05061"].total_subvention == 0.3
    assert abs(found["05061"].taux_moyen - 0.12345678) < 1e-12


def test_commune_name_prefers_dgcl_rows(spark):
    name = lambda commune, source, text: dict(code_insee=commune, source=source, beneficiaire_nom=text)
    ledger = ledger_frame(
        spark,
        [name("04070", "ADEME", "A")] * 3 + [name("04070", "DGCL", "B")] + [name("05061", "DGCL", None), name("05061", "ADEME", "")]
        + [name("06004", "DGCL", "Z"), name("06004", "DGCL", "Y"), name("13001", "DGCL", None)],
    )
    summary = communes.commune_summary(ledger)
    assert {r.code_insee: r.nom_commune for r in summary.collect()} == {"04070": "B", "05061": "", "06004": "Y", "13001": None}


def test_titles_that_differ_in_case_accents_or_spacing(spark):
    title = lambda text, year, amount=None: dict(beneficiaire_nom=" Mairie ", intitule=text, exercice=year, subvention=amount)
    ledger = ledger_frame(
        spark,
        [title("École  neuve", 2021, 5.0), title("ECOLE NEUVE ", 2020), title("École  neuve", 2021, 1.0),
         title("École neuve 2", 2021), title("Pont", 2021), title("Pont", 2022), title(" ", 2021), title(None, 2021)],
    )
    (row,) = beneficiaries.repeat_projects(ledger).collect()
    assert (row.nom, row.title_key, row.n, row.subv) == ("Mairie", "ECOLE NEUVE", 3, 6.0)
    assert (row.titres, row.exercices) == (["ECOLE NEUVE ", "École  neuve"], [2020, 2021])


def test_a_partition_without_rows_is_emptied(spark, sf0001):
    raw = RawTables.load(spark, sf0001)
    run = Run.start(spark, "emptied_partition")
    before = write_ledger(run, partition_rows(raw, "DGCL", 2022).unionByName(partition_rows(raw, "DGCL", 2021)))
    assert before.where("exercice = 2022").count() > 0
    none_left = RawTables(
        dotations=raw.dotations.limit(0), fonds_vert=raw.fonds_vert, ademe_aides=raw.ademe_aides, dossier_overrides=raw.dossier_overrides
    )
    refresh_partition(run, none_left, "DGCL", 2022)
    after = read_ledger(spark, run.table("ledger"))
    assert {r.exercice for r in after.select("exercice").distinct().collect()} == {2021}
    assert after.columns == LEDGER_SCHEMA.fieldNames()


def test_an_unfinished_run_is_continued_over_the_same_files(spark, sf0001):
    inputs = [f"{sf0001}/dotations.parquet"]
    first = Run.resume(spark, "continued", inputs)
    first.write(spark.range(1), "part")
    assert Run.resume(spark, "continued", inputs).path == first.path
    assert Run.resume(spark, "continued", [f"{sf0001}/fonds_vert.parquet"]).path != first.path
    first.commit()
    assert Run.resume(spark, "continued", inputs).path != first.path


def test_grants_far_from_the_usual(spark):
    grant = lambda amount, year=2021: dict(exercice=year, subvention=amount, intitule=str(amount))
    ledger = ledger_frame(
        spark, [grant(a) for a in (100.0, 200.0, 400.0, 100_000.0, 50.0, -5.0, None)] + [grant(7.0, 2022)] * 3 + [grant(9e9, 2022)]
    )
    (row,) = benchmark.unusual_grants(ledger).collect()
    assert row.subvention == 100_000.0 and abs(row.usuel - 200.0) < 1e-9
    assert abs(row.ecart - math.log(500) / math.log(2)) < 1e-9


def test_published_income_headers_are_found(spark):
    headers = [
        "Code géographique", "Libellé géographique", "[DEC] Médiane (€)", "[DISP] dont revenus d'activité salariée (%)",
        "[DISP] Médiane (€)", "[DISP] Nbre de ménages fiscaux", "[DISP] Indice de Gini", "[DISP] Part des pensions, retraites (%)",
        "[DISP] Part des prestations sociales (%)", "[DISP] Part des revenus d'activité (%)", "[DISP] Rapport interdécile",
    ]
    values = [("4070", "x", *map(str, range(2, 11)))]
    table = spark.createDataFrame(values, [f"c{i}" for i in range(11)]).toDF(*headers)
    (row,) = load_income(table).collect()
    assert tuple(row) == ("04070", 4.0, 5.0, 6.0, 7.0, 8.0, 9.0)
