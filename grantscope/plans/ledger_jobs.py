"""Ledger construction jobs that write tables.

Each job writes under a fresh run folder of the shared store and returns
the written table read back, so what a caller sees is what was stored.
"""

from __future__ import annotations

import hashlib
import inspect
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import config, schemas
from grantscope.config import DEFAULT_RULES, LedgerRules
from grantscope.functions import codes, dates, numbers, text
from grantscope.operators import conform, overrides
from grantscope.operators import ledger as ledger_operators
from grantscope.operators.conform import dgcl_quarantine, enforce_ledger
from grantscope.operators.ledger import build_ledger_corrected, build_traced_ledger, traced_feed
from grantscope.schemas import LEDGER_PARTITIONS, LEDGER_SCHEMA, QUARANTINE_SCHEMA, TRACED_LEDGER_SCHEMA
from grantscope.sources.store import Run, input_fingerprint, latest_committed_run, shared_root
from grantscope.sources.tables import GRANT_TABLES, RawTables, table_path


def in_even_files(ledger: DataFrame) -> DataFrame:
    """Rows brought together by partition; adaptive execution splits large ones."""
    return ledger.hint("rebalance", *map(F.col, LEDGER_PARTITIONS))


def write_ledger(run: Run, ledger: DataFrame, name: str = "ledger") -> DataFrame:
    """Store the ledger partitioned by source and fiscal year; return it read back.

    Rows are rebalanced on the partition columns: small (source, year)
    partitions become one file, large ones several of even size.
    """
    run.write(in_even_files(ledger), name, LEDGER_PARTITIONS)
    return read_ledger(run.spark, run.table(name))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored ledger with its declared types, partition columns included."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_SCHEMA.fieldNames())


def read_traced_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A stored ledger with the columns that trace each row."""
    return spark.read.schema(TRACED_LEDGER_SCHEMA).parquet(path).select(*TRACED_LEDGER_SCHEMA.fieldNames())


def build_and_store_ledger(
    spark: SparkSession,
    raw: RawTables,
    run: Run,
    rules: LedgerRules = DEFAULT_RULES,
    extra: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Write the ledger, its quarantine and any ``extra`` tables for one run.

    The writes are independent, so they run as concurrent jobs. The stored
    ledger is then checked for NULLs in its required columns; a violation
    fails the load before the run is committed.
    """
    tables = {
        "ledger": in_even_files(build_traced_ledger(raw, rules)),
        "quarantine": dgcl_quarantine(raw.dotations, rules.territory),
        **(extra or {}),
    }
    run.write_all(tables, partition_by={"ledger": LEDGER_PARTITIONS})
    return enforce_ledger(read_ledger(spark, run.table("ledger")), "error")


@lru_cache(maxsize=1)
def cleaning_code() -> str:
    """A digest of the modules that decide what a ledger row is."""
    modules = (config, schemas, codes, dates, numbers, text, conform, ledger_operators, overrides)
    return hashlib.sha256("".join(map(inspect.getsource, modules)).encode()).hexdigest()


def ledger_key(spark: SparkSession, tables_dir: str, rules: LedgerRules = DEFAULT_RULES) -> str:
    """Fingerprint of the grant tables, rules and cleaning code behind a ledger."""
    paths = [table_path(tables_dir, n) for n in GRANT_TABLES]
    return input_fingerprint(spark, paths, f"{cleaning_code()}|{rules!r}")


def ledger_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, validate and store the consolidated ledger; the stored rows.

    Every call rebuilds the whole ledger into a new run folder, filed under
    the fingerprint of its inputs, so later jobs over the same inputs read
    it instead of parsing the feeds again.
    """
    raw = RawTables.load(spark, tables_dir, context=False)
    run = Run.start(spark, ledger_key(spark, tables_dir), f"{shared_root(spark)}/ledger")
    ledger = build_and_store_ledger(spark, raw, run)
    run.commit()
    return ledger


def stored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of the current inputs, built and stored only if not yet there.

    Looks for a committed ledger run filed under the fingerprint of the
    grant tables; any change to an input file changes the fingerprint, so
    a stale ledger is never read.
    """
    return read_ledger(spark, stored_ledger_path(spark, tables_dir))


def stored_ledger_path(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the stored ledger of the current inputs, building it if needed."""
    return f"{stored_ledger_run(spark, tables_dir)}/ledger"


def stored_ledger_run(spark: SparkSession, tables_dir: str) -> str:
    """Folder that holds the current ledger and its quarantine, building them if needed."""
    key = ledger_key(spark, tables_dir)
    found = latest_committed_run(spark, f"{shared_root(spark)}/ledger/{key}")
    if found is None:
        ledger_build(spark, tables_dir)
        found = latest_committed_run(spark, f"{shared_root(spark)}/ledger/{key}")
    return found


def ledger_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return the in-territory DGCL lines rejected by validation."""
    raw = RawTables.load(spark, tables_dir, context=False)
    run = Run.start(spark, "ledger_quarantine")
    run.write(dgcl_quarantine(raw.dotations), "quarantine")
    run.commit()
    return run.read("quarantine", QUARANTINE_SCHEMA)


def ledger_corrected_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store, as its own table, the ledger with agency ids decoded correctly."""
    raw = RawTables.load(spark, tables_dir, context=False)
    run = Run.start(spark, "ledger_corrected_layout")
    ledger = write_ledger(run, build_ledger_corrected(raw), "ledger_corrected")
    run.commit()
    return ledger


def partition_rows(
    raw: RawTables, source: str, exercice: int, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """The rows that the ledger build would produce now for one partition."""
    return traced_feed(raw, source, rules).where(F.col("exercice") == exercice)


def refresh_partition(
    run: Run, raw: RawTables, source: str, exercice: int, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Replace one (source, exercice) partition of the ledger that ``run`` wrote.

    The partition's own folder is overwritten, with an empty table if it has
    no rows any more; every other partition keeps its files. Rerunning gives
    the same ledger.
    """
    fresh = partition_rows(raw, source, exercice, rules).drop(*LEDGER_PARTITIONS)
    values = dict(source=source, exercice=exercice)
    folder = "/".join(f"{c}={values[c]}" for c in LEDGER_PARTITIONS)
    run.replace(fresh.hint("rebalance"), f"ledger/{folder}")
    return read_ledger(run.spark, run.table("ledger"))


def ledger_partition_refresh(
    spark: SparkSession, tables_dir: str, source: str = "DGCL", exercice: int = 2023
) -> DataFrame:
    """Build a ledger, then refresh its DGCL 2023 partition in place; the whole ledger."""
    raw = RawTables.load(spark, tables_dir, context=False)
    run = Run.start(spark, "ledger_partition_refresh")
    build_and_store_ledger(spark, raw, run)
    ledger = refresh_partition(run, raw, source, exercice)
    run.commit()
    return ledger
