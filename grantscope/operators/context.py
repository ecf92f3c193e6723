"""Context tables keyed by commune code: zoning, finance and income.

The three national tables describe a bounded commune universe, so every
aggregate here is small; the joins onto funded communes meet tables that
are already hash-partitioned on ``code_insee`` by their aggregation, and
adaptive execution picks the join strategy from their real sizes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope import config
from grantscope.config import IncomeRule
from grantscope.functions.codes import pad_code
from grantscope.functions.numbers import parse_dot_decimal
from grantscope.functions.text import fold_text, strip_whitespace, trim_spaces
from grantscope.schemas import CONTEXT_SCHEMA

SUMMARY_SCALARS = (
    "code_insee",
    "nom_commune",
    "departement",
    "nb_projets_total",
    "subventions_total",
    "cout_total",
    "premiere_annee",
    "derniere_annee",
    "nb_dispositifs_utilises",
)
FLAGS = tuple(p[0] for p in config.ZONING_PROGRAMMES)
POPULATION_COLUMNS = ("population", "strate", "region", "rural", "montagne", "touristique")
FINANCE_COLUMNS = tuple(p[0] for p in config.FINANCE_PATTERNS)
INCOME_COLUMNS = tuple(r.output for r in config.INCOME_RULES)


def _present(c: Column) -> Column:
    return (F.coalesce(trim_spaces(c), F.lit("")) != "").cast("int")


def load_zonages(anct: DataFrame, programmes=config.ZONING_PROGRAMMES) -> DataFrame:
    """One row of 0/1 programme flags per listed code; repeats are kept.

    A flag is 1 when its programme reference is non-blank (``0`` counts).
    """
    return anct.where(F.col("insee_com").isNotNull()).select(
        pad_code(trim_spaces(F.col("insee_com"))).alias("code_insee"),
        *[_present(F.col(raw)).alias(flag) for flag, raw, _ in programmes],
    )


def latest_year(ofgl: DataFrame) -> DataFrame:
    """One-row table holding the greatest four-digit fiscal year present."""
    year = trim_spaces(F.col("exer"))
    return ofgl.select(year.alias("latest_exer")).where(
        F.col("latest_exer").rlike(r"^[0-9]{4}\z")
    ).agg(F.max("latest_exer").alias("latest_exer"))


def load_finance(ofgl: DataFrame) -> DataFrame:
    """The latest fiscal year of municipal finance, long format, typed.

    The latest year is a one-row aggregate, so keeping its rows is a
    broadcast semi-join that never shuffles the finance table.
    """
    latest = F.broadcast(latest_year(ofgl))
    t = trim_spaces
    kept = ofgl.join(latest, t(ofgl["exer"]) == latest["latest_exer"], "left_semi")
    return kept.where(F.col("com_code").isNotNull()).select(
        pad_code(t(F.col("com_code"))).alias("code_insee"),
        t(F.col("reg_name")).alias("region"),
        parse_dot_decimal(t(F.col("ptot"))).alias("population"),
        t(F.col("tranche_population")).alias("strate"),
        F.coalesce(F.col("rural"), F.lit("")).alias("rural"),
        F.coalesce(F.col("montagne"), F.lit("")).alias("montagne"),
        F.coalesce(F.col("touristique"), F.lit("")).alias("touristique"),
        t(F.col("agregat")).alias("agregat"),
        parse_dot_decimal(t(F.col("montant"))).alias("montant"),
    )


def resolve_column(columns: Sequence[str], rule: IncomeRule) -> str | None:
    """First column whose name satisfies the header rule.

    Names are compared in small letters, without accents, and with ``_`` for
    every run of other characters: ``[DISP] Médiane (€)`` is ``disp_mediane``.
    """
    for name in columns:
        low = re.sub("[^a-z0-9]+", "_", fold_text(name).lower()).strip("_")
        wanted = all(w in low for w in rule.all_of) and (not rule.any_of or any(w in low for w in rule.any_of))
        if wanted and not any(w in low for w in rule.none_of):
            return name
    return next((name for name in columns if rule.garbled and rule.garbled in name.lower()), None)


def load_income(
    filosofi: DataFrame,
    code_rule: IncomeRule = config.INCOME_CODE_RULE,
    rules: Sequence[IncomeRule] = config.INCOME_RULES,
) -> DataFrame:
    """Household income per commune from a wide table, columns found by keywords.

    The code column is required; an unmatched measure is a NULL column. A
    measure that is not a dot-decimal number (``s``, ``nd``, ``0,287``)
    reads as NULL.
    """
    code_col = resolve_column(filosofi.columns, code_rule)
    if code_col is None:
        raise ValueError(f"no commune code column among {filosofi.columns}")
    measures = []
    for rule in rules:
        name = resolve_column(filosofi.columns, rule)
        value = (
            parse_dot_decimal(trim_spaces(F.col(f"`{name}`")))
            if name
            else F.lit(None).cast("double")
        )
        measures.append(value.alias(rule.output))
    return filosofi.where(F.col(f"`{code_col}`").isNotNull()).select(
        pad_code(trim_spaces(F.col(f"`{code_col}`"))).alias("code_insee"), *measures
    )


def commune_population(finance: DataFrame) -> DataFrame:
    """One population and profile row per commune with a population above 0.

    All six fields come from a single row of the commune: the one with the
    greatest population, then the greatest texts, a NULL text ranking below
    any text, so the choice never depends on row order.
    """
    key = F.struct(
        F.col("population"),
        *[
            F.struct(F.col(c).isNotNull().alias("present"), F.coalesce(F.col(c), F.lit("")).alias("v"))
            for c in POPULATION_COLUMNS[1:]
        ],
    )
    best = (
        finance.where(F.col("population") > 0)
        .groupBy("code_insee")
        .agg(F.max_by(F.struct(*POPULATION_COLUMNS), key).alias("p"))
    )
    return best.select("code_insee", *[F.col(f"p.{c}").alias(c) for c in POPULATION_COLUMNS])


def pivot_finances(
    finance: DataFrame, patterns=config.FINANCE_PATTERNS, keys: Sequence[str] = ("code_insee",)
) -> DataFrame:
    """Four finance columns per commune (or ``keys``) from the long rows.

    Each column is the largest amount among the labels containing its
    pattern, case-sensitively. A label may feed several columns, so this is
    a conditional aggregate rather than a pivot.
    """
    return finance.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("agregat").contains(p), F.col("montant"))).alias(name)
            for name, p in patterns
        ]
    )


def commune_context(
    summary: DataFrame,
    zonages: DataFrame,
    population: DataFrame,
    finances: DataFrame,
    income: DataFrame,
) -> DataFrame:
    """The 31-column context of each funded commune.

    Four left joins on ``code_insee``: unmatched context is NULL, flags
    included, and a code repeated in the zoning or income table yields one
    row per combination.
    """
    out = summary.select(*SUMMARY_SCALARS)
    for dim in (zonages, population, finances, income):
        out = out.join(dim, "code_insee", "left")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CONTEXT_SCHEMA.fields])


def default_context(summary: DataFrame) -> DataFrame:
    """Context used when no context table exists: flags 0, the rest NULL."""
    fills = {flag: F.lit(0) for flag in FLAGS}
    out = summary.select(*SUMMARY_SCALARS).withColumns(fills)
    for f in CONTEXT_SCHEMA.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CONTEXT_SCHEMA.fields])


def duplicate_keys(zonages: DataFrame, income: DataFrame) -> DataFrame:
    """Codes that occur in more than one row of the zoning or income table."""

    def dups(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy("code_insee")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(name).alias("table_name"), "code_insee", "n_rows")
        )

    return dups(zonages, "zonages").unionByName(dups(income, "filosofi"))


def context_coverage(
    summary: DataFrame,
    zonages: DataFrame,
    population: DataFrame,
    finances: DataFrame,
    income: DataFrame,
) -> DataFrame:
    """Which context sources describe each funded commune."""
    z = zonages.select("code_insee").distinct().withColumn("has_zoning", F.lit(True))
    p = population.select("code_insee").withColumn("has_population", F.lit(True))
    f = (
        finances.where(" OR ".join(f"{c} IS NOT NULL" for c in FINANCE_COLUMNS))
        .select("code_insee")
        .withColumn("has_finances", F.lit(True))
    )
    i = (
        income.where(F.col("revenu_median").isNotNull())
        .select("code_insee")
        .distinct()
        .withColumn("has_income", F.lit(True))
    )
    out = summary.select("code_insee")
    for dim in (z, p, f, i):
        out = out.join(dim, "code_insee", "left")
    return out.select(
        "code_insee",
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c)
            for c in ("has_zoning", "has_population", "has_finances", "has_income")
        ],
    )


def lookup_commune(context: DataFrame, code: str) -> DataFrame:
    """All context rows of one commune code (none when absent)."""
    return context.where(F.col("code_insee") == code)
