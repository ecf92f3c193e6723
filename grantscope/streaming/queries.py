"""Streaming jobs as ``(spark, tables_dir)`` queries: run to the end of the
available input, then return the table they maintain.

A job stopped part-way and called again over the same files goes on from its
checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.plans.ledger_jobs import stored_ledger_path
from grantscope.sources.store import Run
from grantscope.sources.tables import GRANT_TABLES, table_path
from grantscope.streaming import jobs, placements

# Files per micro-batch when catching up on a backlog: large enough that
# batch overhead is small, small enough that one batch fits the cluster.
BATCH_FILES = 1000


def ledger_incremental_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run.resume(spark, "ledger_incremental_stream", [table_path(tables_dir, t) for t in GRANT_TABLES])
    for q in jobs.start_ledger_stream(
        spark, tables_dir, run.table("ledger"), run.table("quarantine"), run.table("_checkpoints")
    ):
        jobs.run_to_end(q)
    run.commit()
    return jobs.read_stream_ledger(spark, run.table("ledger"))


def stream_commune_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = stored_ledger_path(spark, tables_dir)
    run = Run.resume(spark, "stream_commune_totals", [ledger])
    q, log = jobs.start_commune_totals(spark, ledger, run.table("totals"), run.table("_checkpoint"), BATCH_FILES)
    jobs.run_to_end(q)
    run.commit()
    return jobs.commune_totals(spark, log)


def stream_scheme_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = stored_ledger_path(spark, tables_dir)
    run = Run.resume(spark, "stream_scheme_year_stats", [ledger])
    q, log = jobs.start_scheme_year_stats(spark, ledger, run.table("stats"), run.table("_checkpoint"), BATCH_FILES)
    jobs.run_to_end(q)
    run.commit()
    return jobs.scheme_year_stats(spark, log)


def late_line_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run.resume(spark, "late_line_tracking", [table_path(tables_dir, "dotations")])
    q, log = jobs.start_late_lines(
        spark, table_path(tables_dir, "dotations"), run.table("releases"), run.table("_checkpoint")
    )
    jobs.run_to_end(q)
    run.commit()
    return jobs.late_lines(spark, log)


def live_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green-fund projects on their communes, kept right by overrides that arrive late."""
    sources = [table_path(tables_dir, t) for t in ("fonds_vert", "dossier_overrides")]
    run = Run.resume(spark, "live_placements", sources)
    query, log = placements.start_placements(spark, *sources, run.table("placements"), run.table("_checkpoint"), BATCH_FILES)
    jobs.run_to_end(query)
    run.commit()
    return placements.current_placements(spark, log)
