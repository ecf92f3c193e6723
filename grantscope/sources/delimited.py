"""Delimited text files as the feeds publish them (``;``, quoted, UTF-8)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write a header file per partition; values needing it are double-quoted.

    A quote inside a value is doubled, as spreadsheet exports do, NULL is
    written as an empty field, and edge spaces are kept: the feed's dirt is
    part of what it publishes.
    """
    (
        df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        .write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    sep: str = ";",
    multiline: bool = True,
    on_bad: str = "DROPMALFORMED",
) -> DataFrame:
    """Read delimited text with every column as a string.

    Without ``columns``, the file's header names them. No type is inferred
    (``007`` stays ``007``).
    ``multiline`` keeps quoted values with line breaks whole; such files
    cannot be split inside, so a large feed should arrive as many files.
    Ragged rows are dropped by default.
    """
    reader = spark.read
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType(), True) for c in columns]))
    return (
        reader.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("multiLine", multiline)
        .option("mode", on_bad)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_vintages(
    spark: SparkSession,
    paths: dict[int, str | Sequence[str]],
    columns: dict[int, Sequence[str]] | None = None,
    aliases: dict[int, dict[str, str]] | None = None,
    sep: str = ",",
    multiline: bool = True,
    on_bad: str = "PERMISSIVE",
) -> DataFrame:
    """Read the delimited files of each vintage into one table with a ``vintage`` column.

    A year has one file or several. Each is read with its own header layout (``columns``, else
    the file's header), its drifting column names are mapped by ``aliases`` and the year is stamped;
    the years are then unioned by name, a column missing from a year
    reading as NULL. Ragged rows are kept by default, as the green-fund
    files need.
    """
    out = None
    files = [(year, path) for year in sorted(paths) for path in ([paths[year]] if isinstance(paths[year], str) else paths[year])]
    for year, path in files:
        df = read_delimited(spark, path, columns and columns[year], sep, multiline, on_bad)
        renames = (aliases or {}).get(year, {})
        if renames:
            df = df.withColumnsRenamed(renames)
        df = df.withColumn("vintage", F.lit(year).cast("smallint"))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no vintage to read")
    return out
