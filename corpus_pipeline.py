"""From raw documents to packed training sequences, in four stages.

Each stage takes what the one before it kept. All but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import language, packing, quality_rules, similar_texts
from grantscope.llm.queries import POLICY
from grantscope.sources.store import Run


def _whole_rows(docs: DataFrame) -> DataFrame:
    """(row, text): a verdict on a text then comes with its own row, whatever its id."""
    return docs.select(F.struct("*").alias("row"), "text")


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names.

    Those without a letter go, and those much less likely in every language
    than its own texts. If no language could be learned, all stay.
    """
    model = language.fit(docs)
    least = language.least_evidence(docs, model)
    if not least:
        return docs
    needed = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])[F.col("lang_pred")]
    return language.predict(_whole_rows(docs), model, id_col="row").where(F.col("evidence") >= needed).select("row.*")


def passing_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every rule of the current policy."""
    return quality_rules.ledger(_whole_rows(docs), id_col="row").where(quality_rules.passes(POLICY)).select("row.*")


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its text."""
    return similar_texts.keep_first(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 2,048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language", in_known_language),
    ("quality rules", passing_quality_rules),
    ("similar texts", without_similar),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    made = Run.start(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        made.write(stage(spark, docs, sf_dir), name := f"stage_{i}")
        docs = made.read(name)
    return docs
