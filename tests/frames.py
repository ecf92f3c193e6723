"""Small hand-built frames for rule tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.schemas import LEDGER_SCHEMA


def ledger_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A ledger DataFrame; unspecified columns are NULL."""
    names = LEDGER_SCHEMA.fieldNames()
    defaults = {"exercice": 2023, "dispositif": "DETR", "source": "DGCL", "code_insee": "13001", "beneficiaire_dep": "13"}
    data = [tuple({**defaults, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def strings(spark: SparkSession, columns: list[str], rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
