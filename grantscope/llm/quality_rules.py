"""Quality rules kept as a ledger of failure bits.

``ledger`` reads each text once and stores its measurements and one bit per
failed rule. A policy is a named set of rules, so another policy, or the
effect of leaving a rule out, is a bitwise operation on the stored ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.statistics import MEASURES, measure
from grantscope.llm.texts import map_texts


#: Rules by name, each an SQL condition that is true where a text fails. Their
#: order gives the bits, so new ones go last.
RULES = {
    "few_words": "n_words < 50",
    "repeats": "100 * n_repeat_words > 50 * n_words",
    "symbols": "n_symbols > 0.3 * n_words",
    "marks": "n_marks > 0.5 * n_words",
    "capitals": "n_upper > 2 * n_lower + 20",
    "doubled_words": "n_doubled_words > 0.3 * n_words",
    "copied_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
}
BITS = {name: 1 << i for i, name in enumerate(RULES)}

#: Policies by version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeats"),
    "v1": ("few_words", "repeats", "symbols", "marks", "capitals"),
    "v2": tuple(name for name in RULES if name != "long_words"),  # some scripts write no blanks
}


def mask(policy: str) -> int:
    return sum(BITS[name] for name in POLICIES[policy])


def ledger(docs: DataFrame, **columns: str) -> DataFrame:
    """(id, measurements, failures) of every whole text.

    ``failures`` has the bit of each failed rule. A null text measures 0
    throughout, so it fails ``few_words`` only.
    """
    measured = map_texts(docs, lambda: measure, (), {name: "long" for name in MEASURES}, **columns)
    bits = sum((F.when(F.expr(failed), BITS[name]).otherwise(0) for name, failed in RULES.items()), F.lit(0))
    return measured.withColumn("failures", bits.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, failed_alone): texts each rule of ``policy`` rejects.

    ``failed_alone`` are those that would pass without the rule. Rows are
    first counted by their combination of bits, of which there are few.
    """
    combined = (
        rows.select(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("bits"))
        .groupBy("bits")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BITS[r]).cast("long").alias("bit")) for r in POLICIES[policy]])
    each = combined.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
    )
