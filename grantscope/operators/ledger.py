"""The consolidated grant ledger: the three feeds appended, codes repaired."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope import config
from grantscope.config import DEFAULT_RULES, LedgerRules
from grantscope.functions.dates import is_iso_date
from grantscope.functions.text import trim_spaces
from grantscope.operators.conform import (
    conform_ademe,
    conform_dgcl,
    conform_fonds_vert,
)
from grantscope.operators.overrides import merge_overrides
from grantscope.schemas import LEDGER_COLUMNS, TRACED_LEDGER_SCHEMA
from grantscope.sources.tables import RawTables


def district_rule(code: Column) -> Column:
    lo, hi = config.DISTRICT_RANGE
    return code.between(lo, hi)


def ademe_city_rule(code: Column) -> Column:
    return (
        (F.col("source") == "ADEME")
        & (code == config.ADEME_CITY_WRONG)
        & F.coalesce(F.lower(F.col("beneficiaire_nom")).contains(config.ADEME_CITY_NAME), F.lit(False))
    )


def code_repairs(code: Column) -> list[tuple[str, Column, str]]:
    """The three code repairs: name, which codes they change, the right code.

    ``84000`` becomes ``84007``; codes from ``13201`` to ``13216`` in text
    order (the city's districts) become ``13055``; an agency row on
    ``13005`` whose lower-cased beneficiary name contains ``marseille``
    becomes ``13055``. No rule's output is another rule's input, so one
    ``CASE`` equals applying them in turn, and applying it twice changes
    nothing.
    """
    wrong, right = config.CITY_CODE_FIX
    return [
        ("84000", code == wrong, right),
        ("district", district_rule(code), config.DISTRICT_CITY),
        ("ademe_marseille", ademe_city_rule(code), config.DISTRICT_CITY),
    ]


def repaired_code(code: Column) -> Column:
    """``code`` after the repairs."""
    return F.coalesce(*[F.when(wrong, F.lit(right)) for _, wrong, right in code_repairs(code)], code)


def repair_name(code: Column) -> Column:
    """Which repair changes ``code``, if any."""
    return F.coalesce(*[F.when(wrong, F.lit(name)) for name, wrong, _ in code_repairs(code)])


def repair_codes(ledger: DataFrame) -> DataFrame:
    """Apply the code repairs; every other column is left unchanged."""
    return ledger.select(
        *[
            repaired_code(F.col(c)).alias(c) if c == "code_insee" else F.col(c)
            for c in ledger.columns
        ]
    )


def union_feeds(*conformed: DataFrame) -> DataFrame:
    """Append conformed feeds; repeated lines stay repeated."""
    out = conformed[0]
    for df in conformed[1:]:
        out = out.unionByName(df)
    return out


def traced_feed(raw: RawTables, source: str, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """One feed's ledger rows, codes repaired, with the columns that trace them."""
    vintage = F.col("vintage").cast("smallint").alias("vintage")
    known, unknown = F.lit(False).alias("assumed_year"), F.lit(None).cast("smallint").alias("vintage")
    if source == "DGCL":
        lines = conform_dgcl(raw.dotations, rules.territory, (vintage, known))
    elif source == "FONDS_VERT":
        merged = merge_overrides(raw.dossier_overrides)
        lines = conform_fonds_vert(raw.fonds_vert, merged, rules, (vintage, known))
    elif source == "ADEME":
        assumed = ~is_iso_date(trim_spaces(F.col("dateConvention")))
        lines = conform_ademe(raw.ademe_aides, rules, (unknown, assumed.alias("assumed_year")))
    else:
        raise ValueError(f"unknown source {source!r}")
    traced = repair_codes(lines.withColumn("repair", repair_name(F.col("code_insee"))))
    return traced.select(*TRACED_LEDGER_SCHEMA.fieldNames())


def build_traced_ledger(raw: RawTables, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The ledger plan over the raw tables: conform, repair, append.

    Nothing is deduplicated. The plan has no shuffle of the feeds: the
    green-fund placements join as a broadcast when they are small enough.
    """
    return union_feeds(*[traced_feed(raw, source, rules) for source in ("DGCL", "FONDS_VERT", "ADEME")])


def build_ledger(raw: RawTables, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The 13 ledger columns of ``build_traced_ledger``."""
    return build_traced_ledger(raw, rules).select(*LEDGER_COLUMNS)


def build_ledger_corrected(raw: RawTables, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The ledger with agency ids decoded by the corrected layout."""
    return build_ledger(raw, replace(rules, ademe_layout="corrected"))
