"""Whole-run laws: reruns, stopped runs, partition refresh, serving files."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest

from grantscope.plans import ledger_jobs, refresh
from grantscope import __main__ as command_line
from grantscope.plans.release import CurrentRelease
from grantscope.sources.store import Run, latest_committed_run
from grantscope.sources.tables import RawTables
from tests.compare import spark_rows


def test_full_refresh_reruns_identically_and_ignores_stopped_runs(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = refresh.full_refresh(spark, sf0001, root)
    first_rows = spark_rows(first)
    # a run that stopped part-way: a folder with a table and no commit mark
    stopped = Run.start(spark, "full_refresh", root)
    stopped.write(spark.createDataFrame([("x", 1)], "metric string, value bigint"), "load_audit")
    second = refresh.full_refresh(spark, sf0001, root)
    assert spark_rows(second) == first_rows
    latest = latest_committed_run(spark, f"{root}/full_refresh")
    assert latest is not None and latest != stopped.path
    assert os.path.exists(f"{latest}/_run_committed")
    for name in refresh.SERVING_DATASETS:
        assert glob.glob(f"{latest}/serving/{name}/part-*")


def test_serving_json_omits_nulls_and_keeps_accents(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.full_refresh(spark, sf0001, root)
    latest = latest_committed_run(spark, f"{root}/full_refresh")
    lines = []
    for f in glob.glob(f"{latest}/serving/communes/part-*"):
        with open(f, encoding="utf-8") as fh:
            lines += [json.loads(x) for x in fh if x.strip()]
    assert lines and all(None not in card.values() for card in lines)
    assert all({"code", "nom", "dep", "projets", "subv", "rang"} <= set(card) for card in lines)
    with_zones = [c for c in lines if "zonages" in c]
    assert all(c["zonages"] for c in with_zones)


def _files(folder):
    out = {}
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        out[os.path.relpath(path, folder)] = os.path.getmtime(path)
    return out


def test_partition_refresh_touches_only_its_partition(spark, sf0001):
    raw = RawTables.load(spark, sf0001, context=False)
    run = Run.start(spark, "partition-test", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    built = ledger_jobs.build_and_store_ledger(spark, raw, run)
    before = spark_rows(built)
    path = run.table("ledger")
    files_before = _files(path)
    after = ledger_jobs.refresh_partition(run, raw, "DGCL", 2023)
    assert spark_rows(after) == before
    files_after = _files(path)
    untouched = {k: v for k, v in files_before.items() if "source=DGCL/exercice=2023" not in k}
    assert all(files_after.get(k) == v for k, v in untouched.items())
    assert any("source=DGCL/exercice=2023" in k for k in files_after)
    again = ledger_jobs.refresh_partition(run, raw, "DGCL", 2023)
    assert spark_rows(again) == before


def test_a_release_replaces_the_one_before(spark, sf0001):
    raw = RawTables.load(spark, sf0001)
    place = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/current"
    release = CurrentRelease(spark, place)
    tables = {name: getattr(raw, name) for name in RawTables.NAMES}
    release.publish(RawTables(**tables | {"dotations": raw.dotations.where("vintage < 2022")}))
    old = os.listdir(place)
    fewer = release.views()["dgcl"].count()
    release.publish(raw)
    assert len(os.listdir(place)) == 1 and os.listdir(place) != old
    views = release.views()
    assert views["dgcl"].count() > fewer
    assert views["v_commune_resume"].agg({"nb_projets_total": "sum"}).first()[0] == views["dgcl"].count()
    # a refresh that stopped part-way changes nothing for readers
    stopped = Run.start(spark, "current", os.path.dirname(place))
    stopped.write(spark.range(1), "ledger")
    assert spark_rows(CurrentRelease(spark, place).views()["dgcl"]) == spark_rows(views["dgcl"])


def test_what_an_earlier_run_wrote_is_never_changed(spark):
    run = Run.start(spark, "earlier", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    run.write(spark.range(3), "kept")
    later = Run(spark, run.path, run.run_id)
    with pytest.raises(ValueError):
        later.discard()
    with pytest.raises(ValueError):
        later.replace(spark.range(1), "kept")
    assert run.read("kept").count() == 3


def test_command_line_keeps_one_current_release(spark, sf0001, capsys, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda master: spark)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    command_line.main([sf0001, "--out", out])
    first = os.listdir(f"{out}/current")
    command_line.main([sf0001, "--out", out])
    assert f"can be removed: {out}/current/{first[0]}\n" in capsys.readouterr().out
    assert CurrentRelease(spark, f"{out}/current").views()["dgcl"].count() > 0
