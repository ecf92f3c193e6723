"""Allow or block URLs: listed rules first, a learned judgement for the rest.

A rule names a domain and a path, such as ``example.net/en/``; it fits that
domain and its subdomains where the URL's path starts with the rule's, and
the longest fitting rule decides. Other URLs are judged by logistic
regression on hashed character n-grams of host and path.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SIZES = (3, 4, 5)
#: Dimensions of the hashed n-grams.
FEATURES = 1 << 16


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in small letters."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def _rule_parts(rule: str) -> tuple[str, str]:
    domain, _, rest = rule.partition("/")
    return domain, "/" + rest


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits columns ``host`` and ``path``, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, start = _rule_parts(rule)
        inside = (F.col("host") == domain) | F.endswith(F.col("host"), F.lit("." + domain))
        fitting = F.when(inside & F.startswith(F.col("path"), F.lit(start)), rule).otherwise(fitting)
    return fitting


def _grams() -> Column:
    """Character n-grams of ``^host path$``, each marked with the part it lies in.

    Digits count as one another: page numbers say nothing about a site.
    """
    def of(part: str, size: int) -> Column:
        text = F.concat(F.lit("^"), F.regexp_replace(part, "[0-9]+", "0"), F.lit("$"))
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1))),
            lambda i: F.concat(F.lit(part[0]), F.substring(text, i, F.lit(size))),
        )

    return F.concat(*[of(part, size) for part in ("host", "path") for size in SIZES])


def fit(labelled: DataFrame, url_col: str = "url", label_col: str = "verdict") -> PipelineModel | None:
    """A model of P(block) from a small table of URLs marked ``allow`` or ``block``.

    Null if no row is marked; with one kind of mark it repeats that mark.
    """
    rows = labelled.where(F.col(label_col).isin("allow", "block")).select(
        host(F.col(url_col)).alias("host"),
        path(F.col(url_col)).alias("path"),
        (F.col(label_col) == "block").cast("double").alias("label"),
    ).select(_grams().alias("grams"), "label")
    if rows.isEmpty():
        return None
    return Pipeline(
        stages=[
            HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=100, standardization=False, family="binomial"),
        ]
    ).fit(rows)


def judge(
    pages: DataFrame,
    rules: dict[str, str],
    model: PipelineModel | None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """(id, host, path, rule, verdict, p_block) of every URL.

    A null URL, or one without ``://``, has an empty host and path and fits no
    rule. Without a model such URLs and all others outside the rules are
    allowed.
    """
    rows = pages.select(
        F.col(id_col), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path")
    ).withColumn("rule", longest_rule(rules))
    if model is None:
        scored = rows.withColumn("p_block", F.lit(0.0))
    else:
        scored = model.transform(rows.withColumn("grams", _grams())).withColumn(
            "p_block", vector_to_array("probability")[1]
        )
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    learned = F.when(F.col("p_block") >= 0.5, "block").otherwise("allow")
    verdict = learned if listed is None else F.coalesce(listed[F.col("rule")], learned)
    return scored.select(id_col, "host", "path", "rule", verdict.alias("verdict"), "p_block")
