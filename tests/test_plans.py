"""Physical plans: no Python UDFs, no cartesian products, early top-k limits,
and filters pushed to the scan."""

from __future__ import annotations

import pytest

from grantscope.plans import jobs

READ_ONLY_JOBS = [
    "commune_scheme_year",
    "commune_summary",
    "department_benchmark",
    "global_stats",
    "top_commune_projects",
    "top_beneficiary_projects",
    "top_beneficiary_communes",
    "commune_cards",
    "beneficiary_ranking",
    "commune_ranking",
    "strate_benchmark",
    "department_per_capita",
    "override_audit",
    "locate_unplaced_projects",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_or_cartesian(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


@pytest.mark.parametrize("name", ["top_commune_projects", "top_beneficiary_projects"])
def test_top_k_limits_before_the_shuffle(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.code_quality_report(spark, sf001))
    assert "ReadSchema: struct<beneficiaire_code_insee:string>" in plan or "struct<beneficiaire_code_insee:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["department_benchmark", "strate_benchmark", "commune_summary", "top_commune_projects", "beneficiary_totals"],
)
def test_no_single_partition_exchange_of_rows(spark, sf001, name):
    """One partition may only receive partial aggregates (one row per task)."""
    lines = plan_of(getattr(jobs, name)(spark, sf001)).split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1], f"{name} moves rows to one partition: {lines[i + 1].strip()}"
