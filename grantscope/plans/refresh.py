"""The full refresh: rebuild every output from the raw tables in one run.

Stages, in order: the ledger and its quarantine; the zoning, finance and
income tables; the commune context; the seven serving datasets; the load
audit. Later stages read the tables the earlier ones stored, so the raw
feeds are parsed once and each branch reads only the columns it needs.
Everything lands in a fresh run folder that is marked committed last: a run
stopped part-way leaves an uncommitted folder that readers ignore, and a
rerun starts a new folder, so outputs never mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import benchmark, communes, context, documents, stats
from grantscope.operators.overrides import merge_overrides
from grantscope.operators.reports import load_audit
from grantscope.plans.jobs import build_beneficiary_index
from grantscope.plans.ledger_jobs import build_and_store_ledger, read_traced_ledger
from grantscope.schemas import CONTEXT_SCHEMA, QUARANTINE_SCHEMA
from grantscope.sources.store import Run
from grantscope.sources.tables import RawTables

SERVING_DATASETS = (
    "global_stats",
    "communes",
    "detail",
    "projets",
    "benchmark",
    "disp_stats",
    "porteurs",
)


def serving_datasets(ledger: DataFrame, commune_context: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The seven published datasets by name, each as a function that plans it."""

    def benchmark_map() -> DataFrame:
        return documents.benchmark_map(benchmark.benchmark_rollup(benchmark.department_benchmark(ledger)))

    def scheme_years() -> DataFrame:
        counted = stats.scheme_year_stats(ledger)
        return counted.select(F.col("dispositif").alias("d"), F.col("exercice").alias("y"), "n", "s")

    return {
        "global_stats": lambda: stats.global_stats(ledger),
        "communes": lambda: documents.commune_cards(commune_context),
        "detail": lambda: documents.commune_detail(communes.commune_scheme_year(ledger)),
        "projets": lambda: documents.commune_projects(communes.top_commune_projects(ledger)),
        "benchmark": benchmark_map,
        "disp_stats": scheme_years,
        "porteurs": lambda: build_beneficiary_index(ledger),
    }


def export_serving(run: Run, datasets: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Write each dataset as UTF-8 JSON Lines (NULL fields omitted); a manifest.

    The manifest lists each dataset with its record count, read back from
    what was written.
    """
    run.write_all({f"serving/{name}": df for name, df in datasets.items()}, fmt="json")
    counts = [
        run.spark.read.json(run.table(f"serving/{name}"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(F.lit(name).alias("dataset"), F.lit(run.table(f"serving/{name}")).alias("path"), "n_records")
        for name in datasets
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_full_refresh(spark: SparkSession, raw: RawTables, run: Run) -> DataFrame:
    """Run every stage into ``run``; returns the stored load audit."""
    ledger = build_and_store_ledger(
        spark,
        raw,
        run,
        extra={
            "zonages": context.load_zonages(raw.anct_zonages),
            "ofgl": context.load_finance(raw.ofgl_communes),
            "filosofi": context.load_income(raw.filosofi_revenus),
        },
    )
    zonages, finance, income = run.read("zonages"), run.read("ofgl"), run.read("filosofi")
    population = context.commune_population(finance)

    ctx = context.commune_context(
        communes.commune_summary(ledger),
        zonages,
        population,
        context.pivot_finances(finance),
        income,
    )
    audit = load_audit(
        read_traced_ledger(spark, run.table("ledger")),
        run.read("quarantine", QUARANTINE_SCHEMA),
        raw.dotations,
        raw.fonds_vert,
        merge_overrides(raw.dossier_overrides),
        zonages,
        population,
        income,
    )
    run.write_all({"commune_context": ctx, "load_audit": audit})
    commune_context = run.read("commune_context", CONTEXT_SCHEMA)
    serving = {f"serving/{n}": df for n, df in serving_datasets(ledger, commune_context).items()}
    run.write_all(serving, fmt="json")
    run.commit()
    return run.read("load_audit")


def full_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild everything from the raw tables; the run's load audit."""
    raw = RawTables.load(spark, tables_dir)
    return run_full_refresh(spark, raw, Run.start(spark, "full_refresh", root))


def serving_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the ledger and context, then write the seven serving datasets."""
    raw = RawTables.load(spark, tables_dir)
    run = Run.start(spark, "serving_export")
    ledger = build_and_store_ledger(spark, raw, run)
    finance = context.load_finance(raw.ofgl_communes)
    ctx = context.commune_context(
        communes.commune_summary(ledger),
        context.load_zonages(raw.anct_zonages),
        context.commune_population(finance),
        context.pivot_finances(finance),
        context.load_income(raw.filosofi_revenus),
    )
    run.write(ctx, "commune_context")
    manifest = export_serving(run, serving_datasets(ledger, run.read("commune_context", CONTEXT_SCHEMA)))
    run.commit()
    return manifest
