"""Streaming jobs over the raw feeds and the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_RULES, LedgerRules
from grantscope.functions.numbers import money_sum0, round_half_even
from grantscope.functions.text import trim_spaces
from grantscope.operators.conform import (
    conform_ademe,
    conform_dgcl,
    conform_fonds_vert,
    dgcl_quarantine,
    to_ledger,
)
from grantscope.operators.ledger import repair_codes, union_feeds
from grantscope.operators.overrides import merge_overrides
from grantscope.schemas import LEDGER_PARTITIONS, LEDGER_SCHEMA
from grantscope.sources.tables import table_path
from grantscope.streaming.sources import static_schema, stream_table
from grantscope.streaming.upserts import UpsertLog


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_ledger_stream(
    spark: SparkSession,
    tables_dir: str,
    ledger_path: str,
    quarantine_path: str,
    checkpoint: str,
    rules: LedgerRules = DEFAULT_RULES,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Append conformed, repaired feed lines to the partitioned ledger.

    The three feeds are read as streams and the overrides whole, at start;
    the file sink commits each micro-batch exactly once through its own
    log, so a restart from ``checkpoint`` neither loses nor repeats a line.
    Returns the ledger and quarantine queries.
    """

    def feed(name: str) -> DataFrame:
        path = table_path(tables_dir, name)
        return stream_table(spark, path, static_schema(spark, path), max_files)

    merged = merge_overrides(spark.read.parquet(table_path(tables_dir, "dossier_overrides")))
    dotations = feed("dotations")
    ledger = to_ledger(
        repair_codes(
            union_feeds(
                conform_dgcl(dotations, rules.territory),
                conform_fonds_vert(feed("fonds_vert"), merged, rules),
                conform_ademe(feed("ademe_aides"), rules),
            )
        )
    )

    def sink(df: DataFrame, path: str, ckpt: str, parts=()):
        w = df.writeStream.format("parquet").option("checkpointLocation", ckpt).option("path", path)
        if parts:
            w = w.partitionBy(*parts)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.outputMode("append").start()

    return (
        sink(ledger, ledger_path, f"{checkpoint}/ledger", LEDGER_PARTITIONS),
        sink(dgcl_quarantine(dotations, rules.territory), quarantine_path, f"{checkpoint}/quarantine"),
    )


def read_stream_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The rows committed to a streamed ledger (the file sink's own log)."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).select(*LEDGER_SCHEMA.fieldNames())


def start_running_totals(
    spark: SparkSession,
    source: DataFrame,
    keys: list[str],
    aggs: list,
    log: UpsertLog,
    checkpoint: str,
    available_now: bool = True,
):
    """Maintain grouped totals of a stream in an upsert log."""
    agg = source.groupBy(*keys).agg(*aggs)
    w = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.write_batch)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_commune_totals(spark, ledger_path, log_path, checkpoint, max_files=None, available_now=True):
    """Running project count and grant total per commune over a streamed ledger."""
    rows = stream_table(spark, ledger_path, LEDGER_SCHEMA, max_files)
    log = UpsertLog(log_path, ["code_insee"], "code_insee string, n bigint, subventions double")
    q = start_running_totals(
        spark,
        rows,
        ["code_insee"],
        [F.count(F.lit(1)).alias("n"), money_sum0(F.col("subvention")).alias("subventions")],
        log,
        checkpoint,
        available_now,
    )
    return q, log


def commune_totals(spark: SparkSession, log: UpsertLog) -> DataFrame:
    return log.current(spark)


def start_scheme_year_stats(spark, ledger_path, log_path, checkpoint, max_files=None, available_now=True):
    """Running count and exact grant sum per scheme and year; no row is too late.

    There is no watermark: the state holds one row per scheme and year, a
    bounded set, so a line for an old year always updates that year.
    """
    rows = stream_table(spark, ledger_path, LEDGER_SCHEMA, max_files)
    log = UpsertLog(log_path, ["dispositif", "exercice"], "dispositif string, exercice smallint, n bigint, s_exact double")
    q = start_running_totals(
        spark,
        rows,
        ["dispositif", "exercice"],
        [F.count(F.lit(1)).alias("n"), money_sum0(F.col("subvention")).alias("s_exact")],
        log,
        checkpoint,
        available_now,
    )
    return q, log


def scheme_year_stats(spark: SparkSession, log: UpsertLog) -> DataFrame:
    cur = log.current(spark)
    return cur.select("dispositif", "exercice", "n", round_half_even(F.col("s_exact")).alias("s"))


def start_late_lines(spark, dotations_path, log_path, checkpoint, max_files=None, available_now=True):
    """Per vintage and release time: lines and lines for an earlier fiscal year.

    The state is one row per (vintage, release), a small set; the final
    per-vintage figures are derived when read, since "late" depends on the
    vintage's first release, which a stream only knows at the end.
    """
    schema = static_schema(spark, dotations_path)
    rows = stream_table(spark, dotations_path, schema, max_files)
    year = trim_spaces(F.col("exercice"))
    prior = F.coalesce(year.rlike(r"^[0-9]{4}\z") & (year.cast("int") < F.col("vintage")), F.lit(False))
    log = UpsertLog(log_path, ["vintage", "published_at"], "vintage smallint, published_at timestamp, n bigint, n_prior bigint")
    q = start_running_totals(
        spark,
        rows,
        ["vintage", "published_at"],
        [F.count(F.lit(1)).alias("n"), F.count_if(prior).alias("n_prior")],
        log,
        checkpoint,
        available_now,
    )
    return q, log


def late_lines(spark: SparkSession, log: UpsertLog) -> DataFrame:
    cur = log.current(spark)
    per_vintage = cur.groupBy("vintage").agg(
        F.min("published_at").alias("first_release"),
        F.max("published_at").alias("last_release"),
    )
    joined = cur.join(per_vintage, "vintage")
    return joined.groupBy("vintage", "first_release", "last_release").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("published_at") > F.col("first_release"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("n_late"),
        F.sum("n_prior").cast("bigint").alias("n_prior_year"),
    ).select(
        F.col("vintage").cast("smallint").alias("vintage"),
        "first_release",
        "last_release",
        "n_lines",
        "n_late",
        "n_prior_year",
    )
