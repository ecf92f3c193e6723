"""Idempotent sinks for streaming aggregations.

An aggregation in ``update`` mode emits, per micro-batch, the keys whose
totals changed. ``UpsertLog`` stores each batch's rows under its batch id, each
attempt in a folder of its own: a batch replayed after a failure is read from
its first complete attempt. The current table is, per key, the row of the
greatest batch id. Because the
state store restarts from the checkpoint, a replayed batch emits the same
rows, so nothing is lost or counted twice.

Every ``snapshot_every`` batches the current table is written as a
snapshot, so readers combine the latest snapshot with the batches after it
instead of every batch ever written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class UpsertLog:
    """``columns`` is the table's schema as DDL, ``name type, ...``."""

    def __init__(self, path: str, keys: Sequence[str], columns: str, snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = StructType.fromDDL(columns)
        self.columns = self.schema.fieldNames()
        self.snapshot_every = snapshot_every

    # -- file-system helpers -------------------------------------------------

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(conf)

    def _complete(self, spark: SparkSession, folder: str) -> bool:
        jvm, fs = self._fs(spark)
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS"))

    def _stored(self, spark: SparkSession, kind: str) -> dict[int, str]:
        """Folder of one complete copy of each batch or snapshot, by batch id."""
        jvm, fs = self._fs(spark)
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        names = sorted(st.getPath().getName() for st in fs.listStatus(folder)) if fs.exists(folder) else []
        found: dict[int, str] = {}
        for name in names:
            number, path = int(name.split("-")[0]), f"{self.path}/{kind}/{name}"
            if number not in found and self._complete(spark, path):
                found[number] = path
        return found

    def _store(self, df: DataFrame, kind: str, number: int) -> None:
        df.write.parquet(f"{self.path}/{kind}/{number}-{uuid.uuid4().hex[:8]}")

    # -- sink and readers ----------------------------------------------------

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` target: store one batch's changed rows."""
        spark = df.sparkSession
        if batch_id not in self._stored(spark, "batches"):
            self._store(df.select(*self.columns), "batches", batch_id)
        if batch_id - max(self._stored(spark, "snapshots"), default=-1) >= self.snapshot_every:
            self.snapshot(spark, batch_id)

    def snapshot(self, spark: SparkSession, upto: int) -> None:
        """Write the current table as of batch ``upto``; an existing one is kept."""
        if upto not in self._stored(spark, "snapshots"):
            self._store(self.current(spark, upto), "snapshots", upto)

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The latest row of every key (as of batch ``upto`` when given)."""

        def wanted(kind: str) -> dict[int, str]:
            return {n: path for n, path in self._stored(spark, kind).items() if upto is None or n <= upto}

        snapshots = wanted("snapshots")
        base = max(snapshots, default=-1)
        sources = {n: path for n, path in wanted("batches").items() if n > base}
        if snapshots:
            sources[base] = snapshots[base]
        parts = [
            spark.read.parquet(path).withColumn("_batch", F.lit(n).cast("bigint")) for n, path in sources.items()
        ]
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        values = [c for c in self.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
