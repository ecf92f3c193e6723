"""The raw tables read from the files as their publishers deliver them.

A folder holds ``dotations`` and ``fonds_vert``, with one or more delimited files
per vintage; ``overrides``, with JSON objects for each batch; and ``ademe_aides``,
``anct_zonages``, ``ofgl_communes`` and ``filosofi_revenus``. Only the year
in a file's name says which vintage or batch it is. Each may also be a
folder of files with the same header, with or without an ending such as
``.csv``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.sources.delimited import read_delimited, read_vintages
from grantscope.sources.overrides_json import OVERRIDE_TABLE_DDL, read_overrides_object
from grantscope.sources.tables import RawTables

SEPARATORS = {
    "dotations": ";",
    "fonds_vert": ",",
    "ademe_aides": ",",
    "anct_zonages": ",",
    "ofgl_communes": ";",
    "filosofi_revenus": ",",
}


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []


def _by_year(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """All files of each year; one whose name holds no year is an error."""
    files: dict[int, list[str]] = {}
    for name in sorted(_names(spark, folder)):
        if name.startswith((".", "_")):  # marks that file systems and Spark leave
            continue
        year = re.search(r"(?<!\d)\d{4}(?!\d)", name)
        if not year:
            raise ValueError(f"no year in the name of {folder}/{name}")
        files.setdefault(int(year[0]), []).append(f"{folder}/{name}")
    return files


def published_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """The placements of every batch; no rows without override files."""
    out = spark.createDataFrame([], f"{OVERRIDE_TABLE_DDL}, batch smallint")
    for batch, paths in _by_year(spark, folder).items():
        for path in paths:
            out = out.unionByName(read_overrides_object(spark, path).withColumn("batch", F.lit(batch).cast("smallint")))
    return out


def published_tables(spark: SparkSession, folder: str) -> RawTables:
    """The seven raw tables, every column of a delimited file as text."""
    folder = folder.rstrip("/")
    found = {name.split(".")[0]: f"{folder}/{name}" for name in _names(spark, folder)}
    frames = {"dossier_overrides": published_overrides(spark, f"{folder}/overrides")}
    for name, sep in SEPARATORS.items():
        if name not in found:
            raise FileNotFoundError(f"no {name} in {folder}")
        if name == "dotations":
            frames[name] = read_vintages(spark, _by_year(spark, found[name]), sep=sep, on_bad="DROPMALFORMED")
        elif name == "fonds_vert":
            frames[name] = read_vintages(spark, _by_year(spark, found[name]), sep=sep)
        else:
            frames[name] = read_delimited(spark, found[name], sep=sep)
    return RawTables(**frames)
