"""Laws that hold over the whole sf0.01 tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from grantscope.operators import communes, reports, stats
from grantscope.operators.conform import conform_ademe, conform_dgcl, conform_fonds_vert, dgcl_located, dgcl_quarantine
from grantscope.operators.ledger import build_ledger, repair_codes
from grantscope.operators.overrides import merge_overrides
from grantscope.plans import jobs
from grantscope.sources.tables import RawTables


def test_ledger_counts_and_totals_reconcile(spark, sf001):
    raw = RawTables.load(spark, sf001, context=False)
    ledger = build_ledger(raw)
    n = ledger.count()
    merged = merge_overrides(raw.dossier_overrides)
    parts = conform_dgcl(raw.dotations).count() + conform_fonds_vert(raw.fonds_vert, merged).count() + conform_ademe(raw.ademe_aides).count()
    assert n == parts
    assert ledger.where("exercice IS NULL OR dispositif IS NULL OR beneficiaire_dep IS NULL OR code_insee IS NULL").count() == 0
    g = stats.global_stats(ledger).first()
    csy = communes.commune_scheme_year(ledger).agg(F.sum("nb_projets"), F.sum("total_subvention")).first()
    src = stats.source_totals(ledger).agg(F.sum("nb_projets")).first()[0]
    assert g.nb_projets == n == csy[0] == src
    assert abs(csy[1] - g.total_subventions) < 1e-3
    assert communes.commune_summary(ledger).count() == g.nb_communes


def test_quarantine_plus_ledger_is_located(spark, sf001):
    raw = RawTables.load(spark, sf001, context=False)
    located = dgcl_located(raw.dotations).count()
    assert conform_dgcl(raw.dotations).count() + dgcl_quarantine(raw.dotations).count() == located


def test_repair_is_idempotent(spark, sf001):
    ledger = build_ledger(RawTables.load(spark, sf001, context=False))
    assert repair_codes(ledger).exceptAll(ledger).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    ledger = build_ledger(RawTables.load(spark, sf001, context=False))
    a = communes.top_commune_projects(ledger)
    b = communes.top_commune_projects(ledger.repartition(3, "beneficiaire_nom"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_profiles_sum_to_line_counts(spark, sf001):
    raw = RawTables.load(spark, sf001, context=False)
    codes = {r.table_name: r[1] for r in reports.code_quality_report(raw.dotations, raw.fonds_vert).groupBy("table_name").sum("n_lines").collect()}
    assert codes == {"dotations": raw.dotations.count(), "fonds_vert": raw.fonds_vert.count()}
    amounts = reports.amount_parse_report(raw.dotations, raw.fonds_vert, raw.ademe_aides)
    per_col = {(r.table_name, r.column_name): r[2] for r in amounts.groupBy("table_name", "column_name").sum("n_lines").collect()}
    assert per_col[("dotations", "subvention")] == raw.dotations.count()
    assert per_col[("ademe_aides", "montant")] == raw.ademe_aides.count()


def test_shares_sum_to_one(spark, sf001):
    shares = jobs.scheme_share_by_department(spark, sf001)
    sums = shares.groupBy("departement", "exercice").agg(F.sum("share").alias("s")).where("s IS NOT NULL").collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_own_plus_hosted_is_all(spark, sf001):
    rows = jobs.own_vs_hosted_grants(spark, sf001).join(jobs.commune_summary(spark, sf001), "code_insee")
    assert rows.where("own_n + hosted_n != nb_projets_total").count() == 0


def test_views_answer_sql(spark, sf0001):
    from grantscope.plans.refresh import full_refresh
    from grantscope.plans.views import register_views

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full_refresh(spark, sf0001, root)
    views = register_views(spark, f"{root}/full_refresh")
    n = spark.sql("SELECT count(*) FROM dgcl").first()[0]
    assert spark.sql("SELECT sum(nb_projets_total) FROM v_commune_resume").first()[0] == n
    assert spark.sql("SELECT sum(nb_projets) FROM v_commune_dispositif_annee").first()[0] == n
    assert spark.sql("SELECT count(*) FROM v_commune_context").first()[0] >= views["v_commune_resume"].count()


def test_ledger_guard(spark, sf001):
    import pytest

    from grantscope.operators.conform import enforce_ledger
    from tests.frames import ledger_frame

    ledger = build_ledger(RawTables.load(spark, sf001, context=False))
    assert enforce_ledger(ledger) is ledger
    # an invented row without a commune code
    bad = ledger_frame(spark, [{"code_insee": None}, {}])
    with pytest.raises(ValueError):
        enforce_ledger(bad)
    assert enforce_ledger(bad, "drop").count() == 1
