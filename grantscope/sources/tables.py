"""The raw input tables of one load, read as the feeds deliver them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GRANT_TABLES = ("dotations", "fonds_vert", "ademe_aides", "dossier_overrides")
CONTEXT_TABLES = ("anct_zonages", "ofgl_communes", "filosofi_revenus")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one raw table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table; columns keep their delivered types."""
    return spark.read.parquet(table_path(tables_dir, name))


class RawTables:
    """The seven raw tables of a load, each read on first use.

    ``dotations``, ``fonds_vert`` and ``ademe_aides`` are the grant feeds,
    ``dossier_overrides`` the manual placements of green-fund applications,
    and ``anct_zonages``, ``ofgl_communes`` and ``filosofi_revenus`` the
    national context tables. A job only lists and opens the tables it uses.
    """

    NAMES = GRANT_TABLES + CONTEXT_TABLES

    def __init__(self, spark: SparkSession | None = None, tables_dir: str | None = None, **frames: DataFrame):
        self._spark = spark
        self._dir = tables_dir
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, context: bool = True) -> RawTables:
        return cls(spark, tables_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._spark is None:
                raise AttributeError(f"no table {name}")
            self._frames[name] = read_table(self._spark, self._dir, name)
        return self._frames[name]
