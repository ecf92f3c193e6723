"""Named tables and views over one published refresh, for SQL users.

After ``register_views`` a session can query the four published tables,
``dgcl`` (the grant ledger), ``zonages``, ``ofgl`` and ``filosofi``, and six
views: ``v_commune_dispositif_annee`` (counts and totals per commune, scheme
and year), ``v_commune_resume`` (commune summary), ``v_benchmark_dep`` (yearly
département benchmark), ``v_ofgl_pop`` (one population row per commune),
``v_ofgl_finance`` (four finance columns per commune) and
``v_commune_context`` (the 31-column context). All answer from what was
published; the raw tables are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import benchmark, communes, context
from grantscope.plans.ledger_jobs import read_ledger
from grantscope.schemas import CONTEXT_SCHEMA
from grantscope.sources.store import latest_committed_run


def published_views(spark: SparkSession, place: str) -> dict[str, DataFrame]:
    """The named tables and views of the newest complete refresh under ``place``."""
    release = latest_committed_run(spark, place)
    if release is None:
        raise FileNotFoundError(f"no complete refresh under {place}")
    ledger = read_ledger(spark, f"{release}/ledger")
    finance = spark.read.parquet(f"{release}/ofgl")
    return {
        "dgcl": ledger,
        "zonages": spark.read.parquet(f"{release}/zonages"),
        "ofgl": finance,
        "filosofi": spark.read.parquet(f"{release}/filosofi"),
        "v_commune_dispositif_annee": communes.commune_scheme_year(ledger),
        "v_commune_resume": communes.commune_summary(ledger),
        "v_benchmark_dep": benchmark.department_benchmark(ledger),
        "v_ofgl_pop": context.commune_population(finance),
        "v_ofgl_finance": context.pivot_finances(finance),
        "v_commune_context": spark.read.schema(CONTEXT_SCHEMA).parquet(f"{release}/commune_context"),
    }


def register_views(spark: SparkSession, place: str) -> dict[str, DataFrame]:
    """Register ``published_views`` as temporary views."""
    views = published_views(spark, place)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
