"""The operators applied to whole tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import (
    byte_pairs,
    exact_copies,
    language,
    nearest_vectors,
    packing,
    quality_classifier,
    quality_rules,
    similar_texts,
    token_counts,
)
from grantscope.sources.store import ensure_checkpoint_dir


POLICY = "v2"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under the unigram tokenizer."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"))


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-pair ids and of the text they decode to."""
    return byte_pairs.round_trip_digest(read(spark, tables_dir, "documents"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy."""
    rows = quality_rules.ledger(read(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        (quality_rules.passes("base") & quality_rules.passes(POLICY)).alias("kept"),
        "failures",
    )


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality, learned from the labels outside fold 1 of 3."""
    ensure_checkpoint_dir(spark)
    stats = quality_classifier.statistics(read(spark, tables_dir, "documents")).checkpoint()
    held_out = fold(3) == 1
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(stats.where(~held_out).join(labels, "doc_id"))
    scored = quality_classifier.predict(stats, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from those outside fold 2 of 4."""
    docs = read(spark, tables_dir, "documents")
    held_out = fold(4) == 2
    model = language.fit(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens."""
    return packing.pack(read(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of each document among those with similar text."""
    return similar_texts.link_similar(read(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, in steps of 1/64."""
    vector = F.col("embedding")
    whole = F.transform(vector, lambda x: F.floor(64 * x.cast("double")))
    data = read(spark, tables_dir, "embeddings").where(nearest_vectors.usable(vector)).select(
        F.col("vec_id").alias("id"), whole.alias("vector")
    )
    return nearest_vectors.top_products(data, data.where("id % 20 = 0"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document kept of each group of equal texts, and the size of the group."""
    return exact_copies.group_equal(read(spark, tables_dir, "documents"))
