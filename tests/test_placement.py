"""The unplaced-project locator, scored on held-out placed lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantscope.functions.text import strip_whitespace
from grantscope.operators.context import load_finance
from grantscope.operators.conform import fv_placed
from grantscope.operators.overrides import merge_overrides
from grantscope.operators.placement import locate_unplaced
from grantscope.sources.tables import RawTables


def test_locator_recovers_hidden_codes(spark, sf001):
    raw = RawTables.load(spark, sf001)
    merged = merge_overrides(raw.dossier_overrides)
    fv = raw.fonds_vert.withColumn("_row", F.monotonically_increasing_id()).cache()
    placed = fv_placed(fv, merged).select("_row", F.col("_code").alias("truth"))
    overridden = merged.select(F.col("dossier").alias("_d"))
    # hold out one placed line in four that no override covers: blank its code
    held = (
        placed.join(fv.select("_row", strip_whitespace(F.col("numero_dossier_ds")).alias("_d")), "_row")
        .join(overridden, "_d", "left_anti")
        .where(F.abs(F.hash("_row")) % 4 == 0)
        .select("_row", "truth")
        .cache()
    )
    hidden = fv.join(held.select("_row", F.lit(True).alias("_hide")), "_row", "left").withColumn(
        "code_commune", F.when(F.col("_hide"), F.lit("NULL")).otherwise(F.col("code_commune"))
    )
    proposals = locate_unplaced(hidden.drop("_hide"), merged, load_finance(raw.ofgl_communes), raw.ofgl_communes)
    scored = (
        proposals.join(
            hidden.select("_row", strip_whitespace(F.col("numero_dossier_ds")).alias("dossier")), "dossier"
        )
        .join(held, "_row")
        .select("proposed_code", "truth", "method")
    )
    n = held.count()
    assert n > 20
    rows = scored.collect()
    assert len(rows) >= n
    right = sum(1 for r in rows if r.proposed_code == r.truth)
    print("held out", n, "scored", len(rows), "right", right,
          {m: sum(1 for r in rows if r.method == m) for m in ("siren", "beneficiary", "title", "department", "none")})
    assert right / len(rows) > 0.5, (right, len(rows))
    assert all(r.method in ("siren", "beneficiary", "title", "department", "none") for r in rows)
    assert all((r.method == "none") == (r.proposed_code is None) for r in rows)
