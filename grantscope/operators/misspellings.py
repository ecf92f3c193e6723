"""Beneficiary names so alike that one may be a misspelling of the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.numbers import money_sum0
from grantscope.functions.text import name_variant_key
from grantscope.operators.beneficiaries import beneficiary_rows
from grantscope.operators.cofunding import organisation_id
from grantscope.sources.store import ensure_checkpoint_dir

FARTHEST = 2
#: Characters of the runs by which longer names are compared.
RUN = 3


def _shortened(names: Column) -> Column:
    """``names`` and every text with one character less than one of them."""
    without_one = F.transform(
        names,
        lambda name: F.transform(
            F.sequence(F.lit(0), F.greatest(F.length(name) - 1, F.lit(0))),
            lambda i: F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name))),
        ),
    )
    return F.array_distinct(F.concat(names, F.flatten(without_one)))


def _meeting(held: DataFrame, on: str) -> DataFrame:
    """Close names that share a value of ``on``, with their distance.

    Sizes after an explode are underestimated, so neither side may be broadcast.
    """
    left, right = (held.select(F.col("nom").alias(name), F.length("nom").alias(f"length_{name}"), on) for name in ("nom_a", "nom_b"))
    return (
        left.join(right.hint("merge"), on)
        .where((F.col("nom_a") < F.col("nom_b")) & (F.abs(F.col("length_nom_a") - F.col("length_nom_b")) <= FARTHEST))
        .select("nom_a", "nom_b", F.levenshtein("nom_a", "nom_b", FARTHEST).alias("distance"))
        .where(F.col("distance") > 0)
    )


def close_names(names: DataFrame, name: str = "nom") -> DataFrame:
    """(nom_a, nom_b, distance): names one or two edits apart, each pair once.

    An edit inserts, deletes or replaces one character, and so changes at most
    three of a name's runs of three characters. Two edits leave a name and its
    neighbour one run in common among the seven rarest of each, on which they
    meet. Names with few different runs meet on what is left of them without
    one or two characters.
    """
    changed = FARTHEST * RUN
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length("nom") - RUN + 1, F.lit(1))), lambda i: F.substring("nom", i, F.lit(RUN)))
    known = names.select(F.col(name).alias("nom")).distinct().withColumn("runs", F.array_distinct(runs))
    held = known.where(F.size("runs") > changed).select("nom", F.explode("runs").alias("run"))
    counts = held.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("n", "run"))), 1, changed + 1)
    rare = held.join(counts, "run").groupBy("nom").agg(rarest.alias("rare")).select("nom", F.explode("rare.run").alias("run"))
    rest = F.explode(_shortened(_shortened(F.array("nom"))))
    remainders = known.where(F.size("runs") <= 2 * changed).select("nom", rest.alias("rest"))
    return _meeting(rare, "run").union(_meeting(remainders, "rest")).distinct()


def misspelled_beneficiaries(ledger: DataFrame) -> DataFrame:
    """Pairs of close names that may be one body, with what each received.

    Case, accents and spacing play no part. Names that both have organisation
    ids but share none are different bodies and left out. Names are written once
    when they are made: comparing them would otherwise fold each again for
    every run of its characters.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    rows = beneficiary_rows(ledger).select(
        name_variant_key(F.col("nom")).alias("nom"), organisation_id(F.col("beneficiaire_siren")).alias("org"), "subvention"
    )
    totals = rows.groupBy("nom").agg(
        F.count(F.lit(1)).alias("n"), money_sum0(F.col("subvention")).alias("subv"), F.count("org").alias("ids")
    ).checkpoint()
    ids = rows.where(F.col("org").isNotNull()).select("nom", "org").distinct().checkpoint()

    def of(side: str, table: DataFrame) -> DataFrame:
        return table.select(*[F.col(c).alias(c if c == "org" else f"{c}_{side}") for c in table.columns])

    pairs = close_names(totals)
    shared = (
        pairs.select("nom_a", "nom_b").join(of("a", ids), "nom_a").join(of("b", ids), ["nom_b", "org"])
        .select("nom_a", "nom_b", F.lit(True).alias("meme_id")).distinct()
    )
    return (
        pairs.join(of("a", totals), "nom_a")
        .join(of("b", totals), "nom_b")
        .join(shared, ["nom_a", "nom_b"], "left")
        .withColumn("meme_id", F.coalesce("meme_id", F.lit(False)))
        .where("meme_id OR ids_a = 0 OR ids_b = 0")
        .select("nom_a", "nom_b", "distance", "n_a", "n_b", "subv_a", "subv_b", "meme_id")
    )
