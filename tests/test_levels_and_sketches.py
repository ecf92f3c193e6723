"""Levels of yearly funding, and quartiles from merged sketches."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantscope.operators import funding_levels, grant_sketches
from grantscope.plans import jobs
from tests.frames import ledger_frame


def cost(totals, starts, worth, lasting):
    """What a cut costs, in parts of the deviation from one mean."""
    bounds = [*starts, len(totals)]
    if len(starts) > 1 and min(b - a for a, b in zip(bounds, bounds[1:])) < lasting:
        return float("inf")
    spread = sum(((part := totals[a:b]) - part.mean()) @ (part - part.mean()) for a, b in zip(bounds, bounds[1:]))
    whole = totals - totals.mean()
    return spread / (whole @ whole) + worth * (len(starts) - 1)


@pytest.mark.parametrize("worth, lasting", [(0.25, 2), (0.02, 1), (0.05, 3)])
def test_no_other_cut_is_better(worth, lasting):
    rng = np.random.default_rng(5)
    for years in range(1, 9):
        totals = rng.gamma(1, 1e6, (20, years)) + 3e6 * rng.integers(0, 2, (20, years)).cumsum(axis=1)
        for row, found in zip(totals, funding_levels.level_starts(totals, worth, lasting)):
            if years == 1:
                assert found == [0]
                continue
            every = [[0, *cut] for n in range(years) for cut in combinations(range(1, years), n)]
            assert cost(row, found, worth, lasting) == pytest.approx(min(cost(row, cut, worth, lasting) for cut in every))


def test_breaks_of_known_communes(spark):
    yearly = {
        "13001": {2018: 10.0, 2019: 10.0, 2020: 10.0, 2021: 90.0, 2022: 100.0, 2023: 110.0},
        "13002": {y: 7.1 for y in range(2018, 2024)},
        "13003": {2020: 500.0},  # one large grant
        "13004": {2022: 50.0, 2023: 50.0, None: 9.0},
        "13005": {2019: None},
    }
    rows = [dict(code_insee=c, exercice=y, subvention=s) for c, years in yearly.items() for y, s in years.items()]
    found = sorted(map(tuple, funding_levels.funding_breaks(ledger_frame(spark, rows)).collect()))
    assert found == [("13001", 2021, 2018, 2023, 10.0, 100.0), ("13004", 2022, 2018, 2023, 0.0, 50.0)]
    assert funding_levels.funding_breaks(ledger_frame(spark, rows).limit(0)).count() == 0


def test_breaks_join_the_yearly_totals(spark, sf001):
    ledger = jobs._ledger(spark, sf001).where("source = 'DGCL'").groupBy("code_insee", "exercice").agg(F.sum("subvention").alias("s"))
    totals = {(r.code_insee, r.exercice): r.s or 0.0 for r in ledger.collect()}
    found = jobs.funding_breaks(spark, sf001).collect()
    assert found
    for r in found:
        before = [totals.get((r.code_insee, y), 0.0) for y in range(r.depuis, r.annee)]
        after = [totals.get((r.code_insee, y), 0.0) for y in range(r.annee, r.jusqu_a + 1)]
        assert (r.par_an_avant, r.par_an_apres) == (pytest.approx(np.mean(before)), pytest.approx(np.mean(after)))


def test_merged_ranks_are_near_the_exact_ones(spark):
    rng = random.Random(3)
    rows = [
        dict(code_insee=rng.choice(["13001", "04001", "83001"]), exercice=rng.choice([2021, 2022, 2023]), subvention=rng.lognormvariate(10, 2))
        for _ in range(30_000)
    ]
    ledger = ledger_frame(spark, [*rows, dict(subvention=None)])
    sketches = grant_sketches.grant_sketches(ledger)
    (whole,) = grant_sketches.typical_grants(sketches.where("exercice > 2021")).collect()
    values = np.sort([r["subvention"] for r in rows if r["exercice"] > 2021])
    assert whole.nb_projets == len(values)
    for rank, value in zip((0.25, 0.5, 0.75), whole[1:]):
        assert abs(np.searchsorted(values, value) / len(values) - rank) < 2 * grant_sketches.RANK_ERROR


def test_every_period_has_its_own_quartiles(spark, sf001, odd):
    for tables in (sf001, odd):
        grants = {}
        for r in jobs._ledger(spark, tables).where("subvention is not null and exercice is not null").collect():
            grants.setdefault((r.code_insee[:2], r.dispositif), []).append((r.exercice, r.subvention))
        years = sorted({y for group in grants.values() for y, _ in group})
        found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.benchmark_sketches(spark, tables).collect()}
        count = 0
        for group, rows in grants.items():
            for de in years:
                for a in (y for y in years if y >= de):
                    values = np.sort([s for y, s in rows if de <= y <= a])
                    if not len(values):
                        continue
                    count += 1
                    n, *quartiles = found[(*group, de, a)]
                    assert n == len(values)
                    for rank, value in zip((0.25, 0.5, 0.75), quartiles):
                        low, high = np.searchsorted(values, value), np.searchsorted(values, value, "right")
                        assert low / n - 0.02 <= rank <= high / n + 0.02
        assert count == len(found)
    assert grant_sketches.typical_grants(grant_sketches.by_period(grant_sketches.grant_sketches(ledger_frame(spark, []))), ("de",)).count() == 0
