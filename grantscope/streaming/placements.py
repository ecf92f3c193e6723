"""Green-fund projects on their communes while lines and overrides keep arriving.

Lines and overrides are one stream of events per application. Its state is the
application's lines and its latest override. Whenever either changes, all its
placements are worked out anew and replace the former ones in the written
table, so a late override moves a line, brings it in or takes it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_RULES, LedgerRules
from grantscope.functions.text import strip_whitespace
from grantscope.operators.conform import conform_fonds_vert, fv_in_region
from grantscope.operators.ledger import repair_codes
from grantscope.streaming.sources import static_schema, stream_table
from grantscope.streaming.upserts import UpsertLog

PLACED = "exercice smallint, code_insee string, beneficiaire_nom string, intitule string, subvention double"
PLACED_COLUMNS = [field.split()[0] for field in PLACED.split(", ")]


def _events(lines: DataFrame, overrides: DataFrame, rules: LedgerRules) -> DataFrame:
    """One row per line or override, with the application it belongs to.

    Lines without an application number can't be moved; each is a group of its
    own (``apart``), as together they could grow without bound.
    """
    line = F.struct(*lines.columns)
    placed = F.struct(F.col("batch").cast("smallint").alias("batch"), "code_commune")
    dossier = strip_whitespace(F.col("numero_dossier_ds"))
    left = fv_in_region(lines, rules).select(
        dossier.alias("dossier"),
        F.when(dossier.isNull(), F.xxhash64(*lines.columns)).alias("apart"),
        line.alias("line"),
        F.lit(None).cast("struct<batch: smallint, code_commune: string>").alias("placed"),
    )
    right = overrides.where(F.col("dossier").isNotNull()).select(
        strip_whitespace(F.col("dossier")).alias("dossier"),
        F.lit(None).cast("bigint").alias("apart"),
        F.lit(None).cast(left.schema["line"].dataType).alias("line"),
        placed.alias("placed"),
    )
    return left.unionByName(right)


def place(changed: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """All placements of each application in ``changed``, which may be none."""
    key = F.struct("dossier", "apart")
    lines = changed.select(key.alias("key"), F.explode("lines").alias("line")).select("key", "line.*")
    overrides = changed.where("placed IS NOT NULL").select("dossier", "placed.code_commune")
    rows = repair_codes(conform_fonds_vert(lines, overrides, rules, carry=("key",)))
    found = rows.groupBy("key").agg(F.collect_list(F.struct(*PLACED_COLUMNS)).alias("placements"))
    return changed.select(key.alias("key")).join(found, "key", "left").select("key.*", "placements")


def start_placements(
    spark: SparkSession,
    lines_path: str,
    overrides_path: str,
    log_path: str,
    checkpoint: str,
    max_files: int | None = None,
    rules: LedgerRules = DEFAULT_RULES,
    available_now: bool = True,
):
    """Maintain the table of placements from both streams; the query and its log."""
    lines, overrides = (stream_table(spark, p, static_schema(spark, p), max_files) for p in (lines_path, overrides_path))
    state = (
        _events(lines, overrides, rules)
        .groupBy("dossier", "apart")
        .agg(F.collect_list("line").alias("lines"), F.max("placed").alias("placed"))
    )
    log = UpsertLog(log_path, ["dossier", "apart"], f"dossier string, apart bigint, placements array<struct<{PLACED.replace(' ', ': ').replace(',:', ',')}>>")
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changed, batch: log.write_batch(place(changed, rules), batch))
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start(), log


def current_placements(spark: SparkSession, log: UpsertLog) -> DataFrame:
    """One row per line that has a place now."""
    return log.current(spark).select("dossier", F.explode("placements").alias("p")).select("dossier", "p.*")
