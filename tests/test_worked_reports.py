"""Reports over small invented tables, with results worked out by hand."""

from __future__ import annotations

from grantscope.operators import benchmark, communes, reports
from grantscope.schemas import FILOSOFI_DDL, OFGL_DDL, QUARANTINE_SCHEMA, TRACED_LEDGER_SCHEMA, ZONAGES_DDL, schema_of
from tests.frames import ledger_frame, strings

FILOSOFI, OFGL, ZONAGES = map(schema_of, (FILOSOFI_DDL, OFGL_DDL, ZONAGES_DDL))


def table(spark, schema, rows: list[dict]):
    """Rows under ``schema``; columns that a row doesn't name are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def test_load_audit_counts_lines_by_file_and_repair(spark):
    lines = [
        {"source": "DGCL", "vintage": 2022, "repair": "84000", "assumed_year": False},
        {"source": "DGCL", "vintage": 2022, "assumed_year": False},
        {"source": "FONDS_VERT", "vintage": 2023, "repair": "district", "assumed_year": False},
        {"source": "ADEME", "repair": "ademe_marseille", "assumed_year": True},
        {"source": "ADEME", "repair": "district", "assumed_year": False},
    ]
    vintages = lambda *years: spark.createDataFrame([(y,) for y in years], "vintage int")
    audit = reports.load_audit(
        table(spark, TRACED_LEDGER_SCHEMA, lines),
        table(spark, QUARANTINE_SCHEMA, [{"reason": "exercice"}]),
        vintages(2021, 2022, 2022, 2022),
        vintages(2023),
        strings(spark, ["dossier"], [("1",), ("2",)]),
        table(spark, ZONAGES, [{"code_insee": "13001"}, {"code_insee": "13001"}, {"code_insee": "13002"}]),
        spark.createDataFrame([("13001", 5.0)], "code_insee string, population double"),
        table(spark, FILOSOFI, [{"code_insee": "13001", "revenu_median": 1.0}, {"code_insee": "13002"}]),
    )
    assert {r.metric: r.value for r in audit.collect()} == {
        "loaded.DGCL.2021": 0,
        "loaded.DGCL.2022": 2,
        "loaded.FONDS_VERT.2023": 1,
        "loaded.ADEME": 2,
        "overrides": 2,
        "repaired.84000": 1,
        "repaired.district": 2,
        "repaired.ademe_marseille": 1,
        "quarantined": 1,
        "ademe.default_year": 1,
        "zonages.rows": 3,
        "population.communes": 1,
        "income.with_median": 1,
        "zonages.duplicate_codes": 1,
        "filosofi.duplicate_codes": 0,
    }


def test_per_capita_counts_each_commune_once_and_skips_unknown_populations(spark):
    ledger = ledger_frame(
        spark,
        [
            {"code_insee": "13001", "subvention": 100.0},
            {"code_insee": "13001", "subvention": None},
            {"code_insee": "13002", "subvention": 50.0},
            {"code_insee": "13003", "subvention": 999.0},
        ],
    )
    finance = table(
        spark,
        OFGL,
        [
            {"code_insee": "13001", "population": 10.0},
            {"code_insee": "13001", "population": 20.0},
            {"code_insee": "13002", "population": 5.0},
            {"code_insee": "13003", "population": 0.0},
        ],
    )
    (row,) = benchmark.department_per_capita(ledger, finance).collect()
    assert tuple(row) == ("13", 2023, 150.0, 25.0, 6.0)


def test_position_against_the_mean_of_yearly_medians(spark):
    grants = [("13001", 2022, 10.0), ("13002", 2022, 30.0), ("13001", 2023, 60.0)]
    ledger = ledger_frame(spark, [{"code_insee": c, "exercice": y, "subvention": s} for c, y, s in grants])
    rollup = benchmark.benchmark_rollup(benchmark.department_benchmark(ledger))
    found = benchmark.benchmark_position(communes.commune_scheme_year(ledger), rollup).collect()
    # yearly medians 20 and 60, so 40 for the département
    assert {r.code_insee: (r.nb_projets, r.total, r.moyenne, r.med_dep, r.ratio) for r in found} == {
        "13001": (2, 70.0, 35.0, 40.0, 0.875),
        "13002": (1, 30.0, 30.0, 40.0, 0.75),
    }


def test_bands_take_the_greatest_label_and_leave_out_communes_without(spark):
    grants = [("13001", 1.0), ("13001", None), ("13002", 4.0), ("13003", 9.0)]
    ledger = ledger_frame(spark, [{"code_insee": c, "subvention": s} for c, s in grants])
    bands = [("13001", "1"), ("13001", "2"), ("13002", "2"), ("13003", "")]
    finance = table(spark, OFGL, [{"code_insee": c, "strate": s} for c, s in bands])
    (row,) = benchmark.strate_benchmark(ledger, finance).collect()
    assert tuple(row) == ("2", "DETR", 2, 3, 2.5)


def test_programmes_and_income_bands_of_funded_communes(spark):
    ledger = ledger_frame(spark, [{"code_insee": c, "subvention": 10.0} for c in ("13001", "13001", "13002", "13003")])
    summary = communes.commune_summary(ledger)
    zones = [{"code_insee": "13001", "pvd": 0}, {"code_insee": "13001", "pvd": 1}, {"code_insee": "13009", "acv": 1}]
    found = {r[0]: tuple(r)[1:] for r in reports.zoning_programme_grants(summary, table(spark, ZONAGES, zones)).collect()}
    assert found == {"PVD": (1, 2, 20.0)} | {p: (0, 0, 0.0) for p in ("ACV", "VA", "TI", "FS", "Cité édu.")}

    incomes = [("13001", 17999.0), ("13001", 18000.0), ("13002", 24000.0), ("13003", None)]
    income = table(spark, FILOSOFI, [{"code_insee": c, "revenu_median": m} for c, m in incomes])
    found = {r[0]: tuple(r)[1:] for r in reports.income_band_grants(summary, income).collect()}
    assert found == {"18000_20999": (1, 2, 20.0), "24000_up": (1, 1, 10.0), "unknown": (1, 1, 10.0)}


def test_override_audit_uses_the_winning_batch(spark):
    overrides = spark.createDataFrame(
        [("7 ", 2023, "13001", "13"), ("7", 2024, "84007", "13"), ("8", 2023, "13002", "13")],
        "dossier string, batch int, code_commune string, dept string",
    )
    lines = strings(spark, ["numero_dossier_ds", "code_commune"], [(" 7", "1001"), ("7", "99999"), ("9", "01001")])
    finance = table(spark, OFGL, [{"code_insee": "01001"}, {"code_insee": "01001"}])
    found = {r.dossier: tuple(r)[1:] for r in reports.override_audit(overrides, lines, finance).collect()}
    assert found == {"7": ("84007", 2024, 2, True, True), "8": ("13002", 2023, 0, False, False)}
