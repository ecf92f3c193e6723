"""Location overrides delivered as one JSON object keyed by application number.

The object is one file by definition. Writing streams the entries through a
single writer task in key order (the task never holds them all). Reading
splits the file at closing braces, so tasks share a large one, however its
entries are laid out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OVERRIDE_FIELDS_DDL = (
    "code_commune string, commune string, source string, montant double, dept string"
)
OVERRIDE_TABLE_DDL = "dossier string, " + OVERRIDE_FIELDS_DDL
OVERRIDE_MAP_TYPE = (
    "map<string, struct<code_commune:string, commune:string, source:string, "
    "montant:double, dept:string>>"
)


def write_overrides_object(overrides: DataFrame, path: str) -> None:
    """Write ``{"<dossier>": {code_commune, commune, source, montant, dept}, ...}``.

    Every entry is one text line and the braces are lines of their own.
    Entries after the first (the least key, found by an aggregate) start
    with a comma, so the lines in key order form one JSON object.
    """
    first_key = overrides.agg(F.min("dossier")).first()[0]
    key = F.regexp_extract(F.to_json(F.array(F.col("dossier"))), r"^\[(.*)\]$", 1)
    value = F.to_json(
        F.struct("code_commune", "commune", "source", "montant", "dept"),
        {"ignoreNullFields": "false"},
    )
    body = overrides.select(
        F.lit(1).alias("_part"),
        F.col("dossier").alias("_key"),
        F.concat(
            F.when(F.col("dossier") == F.lit(first_key), F.lit("")).otherwise(F.lit(",")),
            key,
            F.lit(":"),
            value,
        ).alias("value"),
    )
    braces = overrides.sparkSession.createDataFrame(
        [(0, "", "{"), (2, "", "}")], "_part int, _key string, value string"
    )
    (
        body.unionByName(braces)
        .repartition(1)
        .sortWithinPartitions("_part", "_key")
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )


def _entries(spark: SparkSession, path: str) -> DataFrame:
    """The text of each entry of the object, without its last brace.

    A brace inside a quoted value is no end: after it the quotes opened so far
    are odd in number. They are counted for each block of a file first, so that
    blocks only need their predecessors' sums.
    """
    pieces = spark.read.text(path, lineSep="}").select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("at"),
        "value",
    )
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    pieces = pieces.withColumn("quotes", F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit(""))))

    def before(df: DataFrame, column: str) -> DataFrame:
        """``df`` with the sum of ``column`` over all earlier pieces of the file."""
        earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        inside = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        blocks = df.groupBy("file", "block").agg(F.sum(column).alias("_all"))
        blocks = blocks.select("file", "block", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_blocks"))
        total = F.col("_blocks") + F.coalesce(F.sum(column).over(inside), F.lit(0))
        return df.join(blocks, ["file", "block"]).withColumn(f"{column}_before", total).drop("_blocks")

    starts = before(pieces, "quotes").withColumn("starts", (F.col("quotes_before") % 2 == 0).cast("int"))
    entry = F.col("starts_before") + F.col("starts")
    return (
        before(starts, "starts")
        .groupBy("file", entry.alias("entry"))
        .agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
        .select(F.array_join("parts.value", "}").alias("entry"))
        .where(F.col("entry").contains('"'))
    )


def read_overrides_object(spark: SparkSession, path: str) -> DataFrame:
    """One row per key of the JSON object: the dossier and its fields.

    A missing file gives no rows; text that is no such object is an error.
    """
    empty = spark.createDataFrame([], OVERRIDE_TABLE_DDL)
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file):
        return empty
    entry = F.concat(F.lit("{"), F.regexp_replace("entry", r"^[\s,{]+", ""), F.lit("}}"))
    parsed = F.from_json(entry, OVERRIDE_MAP_TYPE, {"mode": "FAILFAST"})
    return _entries(spark, path).select(F.explode(parsed).alias("dossier", "v")).select("dossier", "v.*")
