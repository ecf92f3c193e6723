"""Run-scoped table store.

Every job run writes its tables under a fresh folder of its own,
``<root>/<job>/<run id>/<table>``, and marks the run complete last, so a run
stopped part-way is never mistaken for a finished one and a rerun never
mixes with earlier output. Only what a run wrote itself can be replaced or
removed, and only while it lasts.

The root is the shared folder that the session names in
``spark.checkpoint.dir``; on a cluster that setting must point at storage
every executor sees. Only a local session without the setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_MARKER = "_run_committed"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="grantscope-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: it writes under the shared root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")
    return sc.getCheckpointDir()


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Run:
    """One job run and the folder that holds everything it writes."""

    spark: SparkSession
    path: str
    run_id: str
    new: bool = False

    @classmethod
    def start(cls, spark: SparkSession, job: str, root: str | None = None) -> Run:
        base = (root or shared_root(spark)).rstrip("/")
        run_id = new_run_id()
        return cls(spark, f"{base}/{job}/{run_id}", run_id, new=True)

    @classmethod
    def resume(cls, spark: SparkSession, job: str, inputs: list[str]) -> Run:
        """The unfinished run of a job over the same input files, else a new one.

        Runs are filed under a fingerprint of the inputs, so a run over files
        that were since replaced is never continued.
        """
        base = f"{shared_root(spark)}/{job}/{input_fingerprint(spark, inputs)}"
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(base)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        runs = sorted(st.getPath().getName() for st in fs.listStatus(folder)) if fs.exists(folder) else []
        if runs:
            mark = jvm.org.apache.hadoop.fs.Path(f"{base}/{runs[-1]}/{COMMIT_MARKER}/_SUCCESS")
            if not fs.exists(mark):
                return cls(spark, f"{base}/{runs[-1]}", runs[-1])
        return cls.start(spark, input_fingerprint(spark, inputs), f"{shared_root(spark)}/{job}")

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: tuple[str, ...] = (),
        fmt: str = "parquet",
    ) -> str:
        """Write a table of this run; the folder is new, so nothing is replaced."""
        path = self.table(name)
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def replace(self, df: DataFrame, name: str) -> None:
        """Write a table, or a partition's folder, over what this run wrote there."""
        self._check_new()
        df.write.mode("overwrite").parquet(self.table(name))

    def discard(self) -> None:
        """Remove everything this run wrote; DataFrames read from it stop working."""
        self._check_new()
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def _check_new(self) -> None:
        if not self.new:
            raise ValueError(f"{self.path} was written by an earlier run, which is never changed")

    def write_all(
        self, tables: dict[str, DataFrame | Callable[[], DataFrame]], fmt: str = "parquet", partition_by: dict | None = None
    ) -> None:
        """Write independent tables concurrently, one Spark job per table.

        Each write is submitted from its own driver thread, so small jobs
        share the cluster instead of waiting for each other; a failure of
        any write is raised after all have finished. A table may be given as
        a function, called in that thread: some plans run jobs of their own
        while they are put together.
        """
        from concurrent.futures import ThreadPoolExecutor

        parts = partition_by or {}

        def write(table: DataFrame | Callable[[], DataFrame], name: str) -> None:
            df = table() if callable(table) else table
            self.write(df, name, tuple(parts.get(name, ())), fmt)

        with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
            futures = [
                pool.submit(write, table, name)
                for name, table in tables.items()
            ]
        for f in futures:
            f.result()

    def read(self, name: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(self.table(name))
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def commit(self) -> None:
        """Mark the run complete; readers only trust committed runs."""
        marker = self.spark.createDataFrame(
            [(self.run_id, _dt.datetime.now(_dt.timezone.utc).isoformat())],
            "run_id string, committed_at string",
        )
        marker.coalesce(1).write.mode("errorifexists").json(self.table(COMMIT_MARKER))


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A key that changes whenever any input file is added, removed or rewritten.

    Lists the files under each path through the Hadoop file system and
    hashes their names, sizes and modification times; no data is read.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    digest = hashlib.sha256("\n".join(sorted(entries) + [salt]).encode("utf-8"))
    return digest.hexdigest()[:24]


def folders(spark: SparkSession, place: str) -> list[str]:
    """The folders directly under ``place``, by name; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(path) if fs.exists(path) else []
    return sorted(f"{place}/{st.getPath().getName()}" for st in found if st.isDirectory())


def latest_committed_run(spark: SparkSession, job_root: str) -> str | None:
    """Folder of the newest committed run under ``<root>/<job>``, if any.

    Only file-system metadata is read: run folders are listed and the one
    with the greatest id that holds a complete commit mark wins.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(job_root.rstrip("/"))
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    runs = sorted(
        (st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()),
        reverse=True,
    )
    for name in runs:
        mark = jvm.org.apache.hadoop.fs.Path(f"{job_root.rstrip('/')}/{name}/{COMMIT_MARKER}/_SUCCESS")
        if fs.exists(mark):
            return f"{job_root.rstrip('/')}/{name}"
    return None
