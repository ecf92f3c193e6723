"""Round trips through delimited text and a JSON object."""

from __future__ import annotations

import os
import tempfile

import pytest
from collections import Counter

from pyspark.sql import functions as F

from grantscope.plans import jobs
from grantscope.sources.delimited import read_delimited, write_delimited
from grantscope import config
from grantscope.operators import context
from grantscope.sources.overrides_json import OVERRIDE_TABLE_DDL, read_overrides_object, write_overrides_object
from grantscope.sources.published import SEPARATORS, published_tables
from grantscope.sources.tables import read_table


def _values(df):
    out = Counter()
    for row in df.collect():
        for c, v in row.asDict().items():
            if v not in (None, ""):
                out[(c, v)] += 1
    return out


def test_feed_text_roundtrip_keeps_values(spark, sf001):
    back = jobs.feed_csv_roundtrip(spark, sf001)
    orig = read_table(spark, sf001, "dotations").select(*jobs.DOTATIONS_TEXT_COLUMNS)
    assert back.count() == orig.count()
    assert _values(back) == _values(orig)


def test_quoted_line_breaks_survive(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # invented titles with a separator, quotes and a line break
    df = spark.createDataFrame([("a;b", 'say "hi"'), ("two\nlines", None)], "x string, y string")
    write_delimited(df, f"{folder}/t")
    back = read_delimited(spark, f"{folder}/t", ["x", "y"])
    assert sorted(back.collect(), key=lambda r: r.x) == sorted(df.collect(), key=lambda r: r.x)


def test_overrides_object_roundtrip(spark, sf001):
    back = jobs.overrides_json_roundtrip(spark, sf001)
    orig = read_table(spark, sf001, "dossier_overrides").where(F.col("batch") == 2023).drop("batch")
    assert sorted(back.collect()) == sorted(orig.select(*back.columns).collect())


def test_overrides_object_is_one_json_object(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # an invented placement with accents
    df = spark.createDataFrame(
        [("1", "04070", "Digne-les-Bains", 'benef:"CC"', 1.5, "04"), ("2", "13055", "Marseille é", "dept_fallback:13", None, "13")],
        "dossier string, code_commune string, commune string, source string, montant double, dept string",
    )
    write_overrides_object(df, f"{folder}/o")
    import json

    parts = [f for f in os.listdir(f"{folder}/o") if f.startswith("part-")]
    assert len(parts) == 1
    doc = json.loads(open(f"{folder}/o/{parts[0]}", encoding="utf-8").read())
    assert doc["2"]["commune"] == "Marseille é" and doc["1"]["montant"] == 1.5
    assert sorted(read_overrides_object(spark, f"{folder}/o").collect()) == sorted(df.collect())
    assert read_overrides_object(spark, f"{folder}/missing").count() == 0


def test_ragged_rows_are_dropped(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # an invented file with one short and one long row
    with open(f"{folder}/feed.csv", "w", encoding="utf-8") as fh:
        fh.write('a;b;c\n1;2;3\n4;5\n6;7;8;9\n"x;y";"line\nbreak";z\n')
    back = read_delimited(spark, f"{folder}/feed.csv", ["a", "b", "c"])
    assert sorted(tuple(r) for r in back.collect()) == [("1", "2", "3"), ("x;y", "line\nbreak", "z")]


def test_vintages_map_drifting_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # two invented yearly files whose measure column changed its name
    with open(f"{folder}/y2023.csv", "w", encoding="utf-8") as fh:
        fh.write("dossier,nom_demarche_ds,montant\n1,Mesure A,\"1 000,5\"\n")
    with open(f"{folder}/y2024.csv", "w", encoding="utf-8") as fh:
        fh.write("dossier,demarche,montant,extra\n2,Mesure B,7,x\n")
    from grantscope.sources.delimited import read_vintages

    df = read_vintages(
        spark,
        {2023: f"{folder}/y2023.csv", 2024: f"{folder}/y2024.csv"},
        {2023: ["dossier", "nom_demarche_ds", "montant"], 2024: ["dossier", "demarche", "montant", "extra"]},
        aliases={2023: {"nom_demarche_ds": "measure"}, 2024: {"demarche": "measure"}},
    )
    rows = sorted((r.vintage, r.dossier, r.measure, r.montant, r.extra) for r in df.collect())
    assert rows == [(2023, "1", "Mesure A", "1 000,5", None), (2024, "2", "Mesure B", "7", "x")]


def test_published_files_become_raw_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # invented files: dirty texts, and a column that only one year has
    texts = ['  a;b, "c"\r\nd ', "\t", '"', "\\", "é\rf"]
    for name in ("ademe_aides", "anct_zonages", "ofgl_communes", "filosofi_revenus", "dotations/2021", "fonds_vert/fv_2023.csv"):
        table = spark.createDataFrame([(t, "0" + str(i)) for i, t in enumerate(texts)], "x string, id string")
        write_delimited(table, f"{folder}/{name}", SEPARATORS[name.split("/")[0]])
    write_delimited(spark.createDataFrame([("n", "9")], "y string, id string"), f"{folder}/fonds_vert/fv_2024.csv", ",")
    raw = published_tables(spark, folder)
    for name in SEPARATORS:
        rows = getattr(raw, name).where("id <> '9'").orderBy("id").collect()
        assert [r.x for r in rows] == texts, name
    assert {(r.vintage, r.y) for r in raw.fonds_vert.select("vintage", "y").collect()} == {(2023, None), (2024, "n")}
    assert raw.dossier_overrides.count() == 0
    placed = spark.createDataFrame([("1", "04070", None, "x", None, None)], OVERRIDE_TABLE_DDL)
    write_overrides_object(placed, f"{folder}/overrides/2023.json")
    (row,) = published_tables(spark, folder).dossier_overrides.collect()
    assert (row.dossier, row.code_commune, row.batch) == ("1", "04070", 2023)


def test_every_published_file_is_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # invented files: two of one year, with their columns in another order
    for name in ("ademe_aides", "anct_zonages", "ofgl_communes", "filosofi_revenus", "fonds_vert/2023"):
        write_delimited(spark.createDataFrame([("1",)], "id string"), f"{folder}/{name}", SEPARATORS[name.split("/")[0]])
    write_delimited(spark.createDataFrame([("a", "1")], "x string, id string"), f"{folder}/dotations/2023-a.csv")
    write_delimited(spark.createDataFrame([("2", "b")], "id string, x string"), f"{folder}/dotations/2023-b.csv")
    found = published_tables(spark, folder).dotations.collect()
    assert sorted((r.vintage, r.id, r.x) for r in found) == [(2023, "1", "a"), (2023, "2", "b")]
    write_delimited(spark.createDataFrame([("3",)], "id string"), f"{folder}/dotations/addendum.csv")
    with pytest.raises(ValueError, match="addendum"):
        published_tables(spark, folder)


def test_entries_of_one_object_are_read_in_parts(spark):
    import json

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # invented placements, with braces and quotes inside their values
    tricky = ["plain", "a } b", '"}"', "}}{", "back\\slash\\", '\\"}', "é }"]
    fields = lambda i: {"code_commune": f"{i:05}", "commune": tricky[i % 7], "source": tricky[i % 5], "montant": i / 4, "dept": None}
    entries = {f'{i}{"}" * (i % 3)}': fields(i) for i in range(2000)}
    for indent in (2, None):
        with open(f"{folder}/{indent}.json", "w", encoding="utf-8") as fh:
            json.dump(entries, fh, indent=indent, ensure_ascii=False)
        size = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        try:
            assert spark.read.text(f"{folder}/{indent}.json", lineSep="}").rdd.getNumPartitions() > 5
            rows = read_overrides_object(spark, f"{folder}/{indent}.json").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert {r.dossier: r.asDict() for r in rows} == {k: {"dossier": k, **v} for k, v in entries.items()}
        assert len(rows) == len(entries)


def test_income_headers(spark):
    rule = {r.output: r for r in config.INCOME_RULES}["pct_activite"]
    find = lambda *names: context.resolve_column(names, rule)
    assert find("disp_revenus_hors_activite", "disp_dont_revenus_activite", "disp_part_revenus_activite_pct") == "disp_part_revenus_activite_pct"
    assert find("[DISP] Part des revenus d'activité (%)") == "[DISP] Part des revenus d'activité (%)"
    assert find("Gini", "Part des revenus d\x92activité (%)") == "Part des revenus d\x92activité (%)"
    assert find("disp_revenus_hors_activite") is None
