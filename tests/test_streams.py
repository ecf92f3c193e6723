"""Streaming jobs: batching, restarts and agreement with the batch results."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from grantscope.functions.text import strip_whitespace
from grantscope.operators import stats
from grantscope.operators.conform import conform_fonds_vert, dgcl_quarantine
from grantscope.operators.ledger import build_ledger, repair_codes
from grantscope.operators.overrides import merge_overrides
from grantscope.sources.tables import RawTables
from grantscope.streaming import jobs, placements
from grantscope.streaming.upserts import UpsertLog
from tests.compare import spark_rows

FEEDS = ("dotations", "fonds_vert", "ademe_aides")


@pytest.fixture(scope="module")
def split_tables(spark, sf001):
    """The sf0.01 feeds re-written as folders of several files each."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(root, "staged")
    for name in FEEDS + ("dossier_overrides",):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        df.repartition(4).write.parquet(f"{staged}/{name}.parquet")
    return root, staged


def _parts(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _feed_copy(staged, live, names, keep):
    """Copy the first ``keep`` files of each feed into the live folder."""
    for name in names:
        src, dst = f"{staged}/{name}.parquet", f"{live}/{name}.parquet"
        os.makedirs(dst, exist_ok=True)
        for f in _parts(src)[:keep]:
            if not os.path.exists(f"{dst}/{f}"):
                shutil.copy(f"{src}/{f}", f"{dst}/{f}")


def test_ledger_stream_survives_restart(spark, split_tables):
    root, staged = split_tables
    live = tempfile.mkdtemp(prefix="live-", dir=root)
    _feed_copy(staged, live, ("dossier_overrides",), 99)
    ledger, quarantine, ckpt = f"{live}/out/ledger", f"{live}/out/quarantine", f"{live}/out/ckpt"
    _feed_copy(staged, live, FEEDS, 2)
    for q in jobs.start_ledger_stream(spark, live, ledger, quarantine, ckpt, max_files=1):
        jobs.run_to_end(q)
    _feed_copy(staged, live, FEEDS, 4)
    for q in jobs.start_ledger_stream(spark, live, ledger, quarantine, ckpt, max_files=1):
        jobs.run_to_end(q)
    streamed = jobs.read_stream_ledger(spark, ledger)
    raw = RawTables.load(spark, staged, context=False)
    assert spark_rows(streamed) == spark_rows(build_ledger(raw))
    assert spark_rows(spark.read.parquet(quarantine)) == spark_rows(dgcl_quarantine(raw.dotations))


def test_running_totals_survive_restart(spark, split_tables):
    root, staged = split_tables
    work = tempfile.mkdtemp(prefix="totals-", dir=root)
    ledger = build_ledger(RawTables.load(spark, staged, context=False))
    full = f"{work}/ledger_all"
    ledger.repartition(6).write.parquet(full)
    live = f"{work}/ledger_live"
    os.makedirs(live)
    files = _parts(full)
    for f in files[:3]:
        shutil.copy(f"{full}/{f}", f"{live}/{f}")
    q, log = jobs.start_scheme_year_stats(spark, live, f"{work}/log", f"{work}/ckpt", max_files=1)
    jobs.run_to_end(q)
    for f in files[3:]:
        shutil.copy(f"{full}/{f}", f"{live}/{f}")
    q, log = jobs.start_scheme_year_stats(spark, live, f"{work}/log", f"{work}/ckpt", max_files=2)
    jobs.run_to_end(q)
    assert spark_rows(jobs.scheme_year_stats(spark, log)) == spark_rows(stats.scheme_year_stats(ledger))

    q, log2 = jobs.start_commune_totals(spark, live, f"{work}/log2", f"{work}/ckpt2", max_files=1)
    jobs.run_to_end(q)
    by_code = ledger.groupBy("code_insee").count().collect()
    got = {r.code_insee: r.n for r in jobs.commune_totals(spark, log2).collect()}
    assert got == {r.code_insee: r["count"] for r in by_code}


def test_late_lines_survive_restart(spark, split_tables):
    root, staged = split_tables
    live = tempfile.mkdtemp(prefix="late-", dir=root)
    _feed_copy(staged, live, ("dotations",), 1)
    path = f"{live}/dotations.parquet"
    q, log = jobs.start_late_lines(spark, path, f"{live}/log", f"{live}/ckpt", max_files=1)
    jobs.run_to_end(q)
    _feed_copy(staged, live, ("dotations",), 4)
    q, log = jobs.start_late_lines(spark, path, f"{live}/log", f"{live}/ckpt", max_files=1)
    jobs.run_to_end(q)
    got = {r.vintage: (r.n_lines, r.n_late, r.n_prior_year) for r in jobs.late_lines(spark, log).collect()}
    raw = spark.read.parquet(f"{staged}/dotations.parquet")
    total = {r.vintage: r["count"] for r in raw.groupBy("vintage").count().collect()}
    assert {v: x[0] for v, x in got.items()} == total
    assert all(0 <= late <= n and 0 <= prior <= n for n, late, prior in got.values())


def test_upsert_log_snapshots_keep_latest_rows(spark):
    from grantscope.streaming.upserts import UpsertLog

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = UpsertLog(f"{root}/log", ["k"], "k string, n bigint", snapshot_every=2)
    # invented running counts: key a updated in most batches, b once, c late
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("a", 3)], [("c", 1)], [("a", 5)]]
    for i, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, "k string, n bigint"), i)
    log.write_batch(spark.createDataFrame([("a", 3)], "k string, n bigint"), 2)  # a replayed batch
    assert sorted(tuple(r) for r in log.current(spark).collect()) == [("a", 5), ("b", 1), ("c", 1)]
    assert os.listdir(f"{root}/log/snapshots")
    assert sorted(tuple(r) for r in log.current(spark, upto=2).collect()) == [("a", 3), ("b", 1)]


def test_late_overrides_move_placed_lines(spark, split_tables):
    root, staged = split_tables
    live = tempfile.mkdtemp(prefix="live-", dir=root)
    names = ("fonds_vert", "dossier_overrides")
    sources = [f"{live}/{name}.parquet" for name in names]

    def caught_up():
        query, log = placements.start_placements(spark, *sources, f"{live}/placed", f"{live}/checkpoint", max_files=1)
        jobs.run_to_end(query)
        return spark_rows(placements.current_placements(spark, log), ["dossier", *placements.PLACED_COLUMNS])

    def expected():
        lines, overrides = (spark.read.parquet(path) for path in sources)
        placed = repair_codes(conform_fonds_vert(lines, merge_overrides(overrides), carry=("numero_dossier_ds",)))
        return spark_rows(placed.withColumn("dossier", strip_whitespace(F.col("numero_dossier_ds"))), ["dossier", *placements.PLACED_COLUMNS])

    steps = []
    for lines, overrides in ((4, 1), (4, 2), (4, 4)):  # overrides come after the lines they move
        _feed_copy(staged, live, names[:1], lines)
        _feed_copy(staged, live, names[1:], overrides)
        steps.append(caught_up())
        assert steps[-1] == expected()
    assert steps[0] != steps[1] != steps[2]
    assert caught_up() == steps[-1]  # started again without new input


def test_totals_of_no_lines_have_their_types(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = UpsertLog(folder, ["code"], "code string, n bigint, total double")
    assert log.current(spark).dtypes == [("code", "string"), ("n", "bigint"), ("total", "double")]
