"""What project titles tell: the phases of one project, and precedents for some words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantscope.functions.numbers import money_sum0
from grantscope.functions.text import fold_for_search
from grantscope.operators.cofunding import title_words
from grantscope.schemas import LEDGER_SCHEMA, schema_of

WORDS = r"[\p{L}\p{Nd}]+"
#: A phase and its number, from 1 to 99, among words joined by blanks.
PHASE = r"(?<![^ ])(?:PHASE|TRANCHE) (0[1-9]|[1-9][0-9]?)(?![^ ])"


def project_phases(ledger: DataFrame) -> DataFrame:
    """Projects of a commune funded in several numbered phases.

    Titles that differ only in their first "phase" or "tranche" and its number
    name one project. ``manquantes`` are the phases before the last that got
    nothing.
    """
    words = F.array_join(F.regexp_extract_all(fold_for_search(F.col("intitule")), F.lit(WORDS), F.lit(0)), " ")
    number = F.regexp_extract("words", PHASE, 1)
    others = F.array_join(F.filter(F.transform(F.split("words", PHASE, 2), lambda part: F.trim(part)), lambda part: part != ""), " ")
    phases = (
        ledger.withColumn("words", words)
        .withColumn("number", number)
        .where("number <> ''")
        .select("code_insee", others.alias("projet"), F.col("number").cast("int").alias("phase"), "exercice", "subvention")
        .where("projet <> ''")
    )
    return (
        phases.groupBy("code_insee", "projet")
        .agg(
            F.array_sort(F.collect_set("phase")).alias("phases"),
            F.count(F.lit(1)).alias("n"),
            F.min("exercice").alias("premiere_annee"),
            F.max("exercice").alias("derniere_annee"),
            money_sum0(F.col("subvention")).alias("subv"),
        )
        .where(F.size("phases") > 1)
        .withColumn("manquantes", F.array_except(F.sequence(F.lit(1), F.array_max("phases")), "phases"))
        .select("code_insee", "projet", "phases", "manquantes", "n", "premiere_annee", "derniere_annee", "subv")
    )


# ------------------------------------------------------------------- search

SHOWN = ("exercice", "dispositif", "code_insee", "beneficiaire_nom", "intitule", "subvention")
SHARDS = 256
INDEX_SCHEMA = StructType([*(LEDGER_SCHEMA[c] for c in SHOWN), *schema_of("line bigint, word string, shard int")])


def shard_of(word: Column) -> Column:
    """The part of the index that holds a word."""
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def title_index(ledger: DataFrame) -> DataFrame:
    """One row per word of each title, with what a search shows of the project.

    To be stored by ``shard``, so that a search only reads its own words.
    """
    numbered = ledger.select(F.monotonically_increasing_id().alias("line"), *SHOWN)
    return numbered.withColumn("word", F.explode(title_words(F.col("intitule")))).withColumn("shard", shard_of(F.col("word")))


def search_titles(index: DataFrame, projects: int, text: str, k: int = 20) -> DataFrame:
    """The ``k`` projects whose titles best fit ``text``, of ``projects`` in all.

    A title scores, for each word it shares with the text, the logarithm of
    how rare the word is; later years and larger grants come first among equals.
    """
    asked = index.sparkSession.range(1).select(title_words(F.lit(text)).alias("words"))
    words, shards = asked.select("words", F.transform("words", shard_of)).first()
    asked = index.where(F.col("shard").isin(shards) & F.col("word").isin(words))
    worth = asked.groupBy("word").agg(F.log(F.lit(float(projects)) / F.count(F.lit(1))).alias("worth"))
    scored = asked.join(F.broadcast(worth), "word").groupBy("line").agg(  # a row for each word of the text
        F.sum("worth").alias("score"), *[F.any_value(c).alias(c) for c in SHOWN]
    )
    best_first = [F.round("score", 9).desc(), F.desc("exercice"), F.desc_nulls_last("subvention"), "line"]
    best = scored.orderBy(*best_first).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*best_first)).alias("rang"), "score", *SHOWN)
