"""Propose communes for green-fund projects that could not be placed.

A line is unplaced when it passes the region test but has no override and
no usable commune code. Proposals are learned from the lines that were
placed (by an override or by a valid code), by four methods tried in order
of reliability:

1. ``siren``: the commune where the same beneficiary id was most often placed;
2. ``beneficiary``: the commune where the same beneficiary name (folded) was
   most often placed;
3. ``title``: a commune of the finance table whose folded name equals the
   last `` - `` segment of the project title, in the declared département
   when one is given;
4. ``department``: the commune with the most placed lines in the declared
   département.

Every method is an equi-join on a learned key table, each reduced to one
row per key before the join, so no line meets more than one candidate, and
no join is forced to broadcast: the tables learned from the feed grow with
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_RULES, LedgerRules
from grantscope.functions.codes import in_territory, pad_code_uncut
from grantscope.functions.text import fold_for_search, squeeze_whitespace, strip_whitespace
from grantscope.operators.conform import by_vintage, fv_in_region, fv_placed


def _key(c: Column) -> Column:
    k = squeeze_whitespace(fold_for_search(strip_whitespace(c)))
    return F.when(k != "", k)


def _ident() -> Column:
    siren, siret = F.col("siren"), F.col("siret_beneficiaire")
    ident = strip_whitespace(
        F.when(siren.isNotNull() & (siren != ""), siren).when(siret.isNotNull() & (siret != ""), siret)
    )
    return F.when(F.length(ident) >= 9, F.substring(ident, 1, 9))


def _most_frequent(df: DataFrame, key: str, value: str = "code") -> DataFrame:
    """Per key, the most frequent value (ties to the smallest) and its support."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(key).agg(
        F.min(F.struct((-F.col("_n")).alias("_m"), F.col(value))).alias("_b"),
        F.sum("_n").alias("_total"),
    )
    return best.select(
        key,
        F.col(f"_b.{value}").alias(f"{key}_code"),
        (-F.col("_b._m") / F.col("_total")).alias(f"{key}_share"),
    )


def locate_unplaced(
    fonds_vert: DataFrame,
    merged_overrides: DataFrame,
    finance: DataFrame,
    ofgl_raw: DataFrame,
    rules: LedgerRules = DEFAULT_RULES,
) -> DataFrame:
    """One proposal per unplaced in-region line: dossier, vintage, code, method, share."""
    benef = by_vintage(fonds_vert, rules.fv_vintage_columns, 1)
    base = fonds_vert.select(
        "*",
        strip_whitespace(F.col("numero_dossier_ds")).alias("dossier"),
        _ident().alias("sid"),
        _key(benef).alias("bkey"),
        strip_whitespace(F.col("code_departement")).alias("_dep"),
    )
    placed = fv_placed(base, merged_overrides, rules).select(
        "sid", "bkey", F.col("_code").alias("code"), F.substring("_code", 1, 2).alias("dep")
    )
    by_sid = _most_frequent(placed, "sid")
    by_name = _most_frequent(placed, "bkey")
    by_dep = _most_frequent(placed, "dep")

    names = (
        finance.select("code_insee")
        .distinct()
        .join(
            ofgl_raw.select(
                pad_code_uncut(strip_whitespace(F.col("com_code"))).alias("code_insee"),
                _key(F.col("com_name")).alias("tkey"),
            ).distinct(),
            "code_insee",
        )
        .where(in_territory(F.col("code_insee"), rules.territory))
        .select("tkey", F.col("code_insee").alias("tcode"), F.substring("code_insee", 1, 2).alias("tdep"))
    )
    names_in_dep = names.groupBy(F.col("tkey").alias("_tk"), F.col("tdep").alias("_td")).agg(
        F.min("tcode").alias("tcode_dep")
    )
    names_alone = (
        names.groupBy(F.col("tkey").alias("_ta"))
        .agg(F.min("tcode").alias("tcode_any"), F.countDistinct("tcode").alias("_k"))
        .where(F.col("_k") == 1)
    )

    overrides = merged_overrides.select(F.col("dossier").alias("_ov"))
    declared = strip_whitespace(F.col("code_commune"))
    usable = declared.isNotNull() & ~declared.isin("", *rules.fv_sentinels)
    lost = (
        fv_in_region(base, rules)
        .join(overrides, F.col("dossier") == F.col("_ov"), "left_anti")
        .where(~usable)
        .withColumn(
            "tkey",
            _key(F.element_at(F.split(F.col("nom_du_projet"), " - "), -1)),
        )
        .withColumn("dep", F.when(F.col("_dep").isin(list(rules.territory)), F.col("_dep")))
    )
    joined = (
        lost.join(by_sid, "sid", "left")
        .join(by_name, "bkey", "left")
        .join(by_dep, "dep", "left")
        .join(
            names_in_dep,
            (F.col("tkey") == F.col("_tk")) & (F.col("dep") == F.col("_td")),
            "left",
        )
        .join(names_alone, F.col("tkey") == F.col("_ta"), "left")
        .withColumn(
            "tcode",
            F.coalesce(F.col("tcode_dep"), F.when(F.col("dep").isNull(), F.col("tcode_any"))),
        )
    )
    def option(code: str, method: str, share) -> F.Column:
        return F.struct(
            F.col(code).alias("code"),
            F.lit(method).alias("method"),
            (share if isinstance(share, F.Column) else F.col(share)).alias("share"),
        )

    # methods in order of reliability; the first that has a code wins
    proposal = (
        F.when(F.col("sid_code").isNotNull(), option("sid_code", "siren", "sid_share"))
        .when(F.col("bkey_code").isNotNull(), option("bkey_code", "beneficiary", "bkey_share"))
        .when(F.col("tcode").isNotNull(), option("tcode", "title", F.lit(1.0)))
        .when(F.col("dep_code").isNotNull(), option("dep_code", "department", "dep_share"))
    )
    return joined.select(
        "dossier",
        F.col("vintage").cast("smallint").alias("vintage"),
        F.col("code_commune").alias("declared_code"),
        proposal.alias("p"),
    ).select(
        "dossier",
        "vintage",
        "declared_code",
        F.col("p.code").alias("proposed_code"),
        F.coalesce(F.col("p.method"), F.lit("none")).alias("method"),
        F.col("p.share").alias("support"),
    )
