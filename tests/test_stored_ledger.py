"""The stored ledger is rebuilt whenever an input file changes."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from grantscope.operators.ledger import build_ledger
from grantscope.plans import ledger_jobs
from grantscope.sources.tables import GRANT_TABLES, RawTables
from tests.compare import spark_rows


def test_stored_ledger_follows_its_inputs(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in GRANT_TABLES:
        shutil.copy(f"{sf0001}/{name}.parquet", f"{tables}/{name}.parquet")
    first = ledger_jobs.stored_ledger(spark, tables)
    assert spark_rows(first) == spark_rows(build_ledger(RawTables.load(spark, tables)))
    again = ledger_jobs.stored_ledger_path(spark, tables)
    assert again == ledger_jobs.stored_ledger_path(spark, tables)

    # replace one feed by its 2024 file only: the fingerprint must change
    fewer = spark.read.parquet(f"{sf0001}/dotations.parquet").where(F.col("vintage") == 2024)
    fewer.coalesce(1).write.parquet(f"{tables}/dotations_2024")
    os.remove(f"{tables}/dotations.parquet")
    part = [f for f in os.listdir(f"{tables}/dotations_2024") if f.endswith(".parquet")][0]
    shutil.copy(f"{tables}/dotations_2024/{part}", f"{tables}/dotations.parquet")
    rebuilt = ledger_jobs.stored_ledger(spark, tables)
    assert ledger_jobs.stored_ledger_path(spark, tables) != again
    assert spark_rows(rebuilt) == spark_rows(build_ledger(RawTables.load(spark, tables)))
    assert rebuilt.where("source = 'DGCL' AND exercice < 2023").count() == 0
