"""The conformers and the ledger against their reference SQL."""

from __future__ import annotations

import pytest

from grantscope.operators import ledger_sql as S
from grantscope.plans import jobs, ledger_jobs
from tests.compare import assert_same, duck

CASES = {
    "conform_dgcl": (jobs.conform_dgcl_job, S.CONFORM_DGCL_SQL),
    "conform_fonds_vert": (jobs.conform_fonds_vert_job, S.CONFORM_FONDS_VERT_SQL),
    "conform_ademe": (jobs.conform_ademe_job, S.CONFORM_ADEME_SQL),
    "overrides_merge": (jobs.overrides_merge, S.OVERRIDES_MERGE_SQL),
    "ledger_build": (ledger_jobs.ledger_build, S.LEDGER_SQL),
    "ledger_quarantine": (ledger_jobs.ledger_quarantine, S.LEDGER_QUARANTINE_SQL),
    "ledger_corrected_layout": (ledger_jobs.ledger_corrected_layout, S.LEDGER_CORRECTED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)
