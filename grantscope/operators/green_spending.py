"""Which investments outside the green fund look like projects of its measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_RULES, LedgerRules
from grantscope.operators.cofunding import title_key, title_words
from grantscope.operators.conform import fv_measure


def labelled_titles(fonds_vert: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The ``mesure`` and title ``words`` of every green-fund line that has both."""
    return fonds_vert.select(
        fv_measure(fonds_vert, rules).alias("mesure"), title_words(F.col("nom_du_projet")).alias("words")
    ).where((F.col("mesure") != "") & (F.size("words") > 0))


def word_evidence(labelled: DataFrame, titles: DataFrame, prior: float) -> DataFrame:
    """How much each word speaks for each measure that uses it.

    The evidence is the logarithm of the titles of the measure that hold the
    word over those expected if it used the word as often as ``titles`` do.
    ``prior`` is added to both, so words seen a few times say little.
    """
    sizes = labelled.groupBy("mesure").agg(F.count(F.lit(1)).alias("n_titles"))
    held = (
        labelled.select("mesure", F.explode("words").alias("word"))
        .groupBy("mesure", "word")
        .agg(F.count(F.lit(1)).alias("held"))
    )
    usual = (
        titles.select("n", F.explode("words").alias("word")).groupBy("word").agg(F.sum("n").alias("usual"))
    )
    everything = titles.select(F.sum("n")).scalar()
    expected = F.col("n_titles") * F.col("usual") / everything
    return (
        held.join(sizes, "mesure")
        .join(usual, "word")
        .select("word", "mesure", F.log((F.col("held") + prior) / (expected + prior)).alias("evidence"))
    )


def green_investments(
    labelled: DataFrame, investments: DataFrame, odds: float = 10.0, prior: float = 5.0
) -> DataFrame:
    """Investments whose title speaks for a measure by at least these odds.

    ``mesure`` is the one the title speaks for most, ``indice`` the odds as a
    logarithm and ``mots`` the words behind it. Equal titles are judged once.
    Titles without a word, and words that the green fund never uses, say
    nothing; so a title that fits no measure gives no row.

    What a word says of all measures travels in one row, and is only told
    apart where a title's words have come together.
    """
    rows = investments.withColumn("title", title_key(title_words(F.col("intitule")))).where(F.col("title") != "")
    titles = rows.groupBy("title").agg(F.count(F.lit(1)).alias("n")).withColumn("words", F.split("title", " "))
    says = word_evidence(labelled, titles, prior).groupBy("word").agg(F.collect_list(F.struct("mesure", "evidence")).alias("says"))
    judged = (
        titles.select("title", F.explode("words").alias("word"))
        .join(says, "word")
        .groupBy("title")
        .agg(F.collect_list(F.struct("word", "says")).alias("said"))
        .select("title", F.inline("said"))
        .select("title", "word", F.inline("says"))
        .groupBy("title", "mesure")
        .agg(
            F.sum("evidence").alias("indice"),
            F.array_sort(F.collect_list(F.when(F.col("evidence") > 0, F.col("word")))).alias("mots"),
        )
        .where(F.col("indice") >= F.log(F.lit(odds)))
        .groupBy("title")
        .agg(F.max(F.struct("indice", "mesure", "mots")).alias("best"))
    )
    return rows.join(judged, "title").select(
        "exercice", "code_insee", "beneficiaire_nom", "intitule", "subvention", "best.mesure", "best.indice", "best.mots"
    )
