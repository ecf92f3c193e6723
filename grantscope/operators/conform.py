"""Feed conformers: each raw grant feed becomes rows of the ledger schema.

The three feeds are shaped differently and each has its own cleaning rules;
every conformer is a narrow plan (filters and projections, plus one join for
the green-fund placements), so it runs inside the scan's stage without a
shuffle of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import (
    DEFAULT_RULES,
    SIREN_KIND_OTHER,
    SIREN_KIND_PREFIXES,
    LedgerRules,
)
from grantscope.functions.codes import (
    classify_siren,
    commune_from_siren,
    department_of,
    in_territory,
    normalize_department,
    pad_code,
    pad_code_uncut,
)
from grantscope.functions.dates import four_digit_year, year_of_iso_date
from grantscope.functions.numbers import (
    integral_smallint,
    parse_comma_decimal,
    parse_dot_decimal,
    parse_french_amount,
)
from grantscope.functions.text import blank_to_null, strip_whitespace, trim_spaces
from grantscope.schemas import LEDGER_SCHEMA

def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


def to_ledger(df: DataFrame) -> DataFrame:
    """Project onto the 13 ledger columns with their ledger types."""
    return df.select(*_typed(*[F.col(f.name) for f in LEDGER_SCHEMA.fields]))


def _typed(*exprs: Column) -> list[Column]:
    """The 13 ledger expressions, in ledger order, cast and named."""
    return [e.cast(f.dataType).alias(f.name) for e, f in zip(exprs, LEDGER_SCHEMA.fields, strict=True)]


# ---------------------------------------------------------------- DGCL feed


def dgcl_located(dotations: DataFrame, territory=DEFAULT_RULES.territory) -> DataFrame:
    """DGCL lines with a non-blank code whose padded form lies in the territory."""
    code = trim_spaces(F.col("beneficiaire_code_insee"))
    return dotations.where(
        code.isNotNull() & (code != "") & in_territory(pad_code(code), territory)
    )


def dgcl_reject_reason() -> Column:
    year_ok = F.coalesce(trim_spaces(F.col("exercice")).rlike(r"^[0-9]{4}\z"), F.lit(False))
    return (
        F.when(~year_ok, F.lit("exercice"))
        .when(F.col("dispositif").isNull(), F.lit("dispositif"))
        .when(F.col("beneficiaire_dep").isNull(), F.lit("beneficiaire_dep"))
    )


def dgcl_quarantine(dotations: DataFrame, territory=DEFAULT_RULES.territory) -> DataFrame:
    """In-territory DGCL lines that fail validation, with the reason.

    A line is rejected when its year is not exactly four digits (NULL
    included), else when its scheme is NULL, else when its département is
    NULL. The raw values are kept so the line can be fixed at the source.
    """
    located = dgcl_located(dotations, territory).withColumn("reason", dgcl_reject_reason())
    return located.where(F.col("reason").isNotNull()).select(
        F.col("vintage").cast("smallint").alias("vintage"),
        "exercice",
        "dispositif",
        "beneficiaire_dep",
        "beneficiaire_code_insee",
        "beneficiaire_nom",
        "reason",
    )


def conform_dgcl(
    dotations: DataFrame, territory=DEFAULT_RULES.territory, carry: Sequence[str | Column] = ()
) -> DataFrame:
    """DGCL grant lines of the territory as ledger rows, then the ``carry`` columns.

    Text is trimmed of Unicode spaces (tabs stay); the scheme is upper-cased
    and the beneficiary kind lower-cased; the code is padded to five and cut
    to five; amounts use a decimal comma and anything else reads as NULL.
    Lines that fail validation go to ``dgcl_quarantine`` instead. The plan
    is one filter and one projection.
    """
    t = trim_spaces
    code = t(F.col("beneficiaire_code_insee"))
    keep = (
        code.isNotNull()
        & (code != "")
        & in_territory(pad_code(code), territory)
        & dgcl_reject_reason().isNull()
    )
    return dotations.where(keep).select(
        *_typed(
            four_digit_year(t(F.col("exercice"))),
            F.upper(t(F.col("dispositif"))),
            integral_smallint(t(F.col("programme"))),
            F.lower(t(F.col("beneficiaire_type"))),
            t(F.col("beneficiaire_siren")),
            normalize_department(t(F.col("beneficiaire_dep"))),
            t(F.col("beneficiaire_nom")),
            pad_code(code),
            t(F.col("intitule")),
            parse_comma_decimal(t(F.col("cout_ht"))),
            parse_comma_decimal(t(F.col("subvention"))),
            parse_comma_decimal(t(F.col("taux"))),
            F.lit("DGCL"),
        ),
        *carry,
    )


LEDGER_REQUIRED = ("exercice", "dispositif", "beneficiaire_dep", "code_insee")


def enforce_ledger(ledger: DataFrame, on_violation: str = "error") -> DataFrame:
    """Check the ledger's required columns before it is stored.

    ``exercice``, ``dispositif``, ``beneficiaire_dep`` and ``code_insee``
    must never be NULL. With ``on_violation='error'`` a violating row makes
    the load fail (the check reads at most one violating row); with
    ``'drop'`` such rows are left out. The DGCL conformer already routes
    invalid lines to the quarantine, so this is a guard for other feeds.
    """
    bad = " OR ".join(f"{c} IS NULL" for c in LEDGER_REQUIRED)
    if on_violation == "error":
        if ledger.where(bad).limit(1).count():
            raise ValueError(f"ledger rows violate NOT NULL on {', '.join(LEDGER_REQUIRED)}")
        return ledger
    if on_violation == "drop":
        return ledger.where(f"NOT ({bad})")
    raise ValueError(f"on_violation must be error or drop, not {on_violation!r}")


# ---------------------------------------------------------- green-fund feed


def by_vintage(df: DataFrame, mapping: dict[int, tuple[str, str]], slot: int) -> Column:
    """The vintage's own column for the measure (slot 0) or beneficiary (1).

    The green-fund files name these columns differently each year; a
    vintage that is not listed uses the latest listed layout, and a column
    absent from the table reads as NULL.
    """
    vintages = sorted(mapping)
    latest = mapping[vintages[-1]][slot]

    def pick(name: str) -> Column:
        return F.col(name) if name in df.columns else _null("string")

    expr = pick(latest)
    for v in vintages[:-1]:
        expr = F.when(F.col("vintage") == v, pick(mapping[v][slot])).otherwise(expr)
    return expr


def fv_in_region(fonds_vert: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Green-fund lines declared in the region or in one of its départements."""
    region = strip_whitespace(F.col("nom_region"))
    dept = strip_whitespace(F.col("code_departement"))
    return fonds_vert.where(
        F.coalesce(region == rules.region_name, F.lit(False))
        | F.coalesce(dept.isin(list(rules.territory)), F.lit(False))
    )


def fv_with_overrides(
    fonds_vert: DataFrame, merged_overrides: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """In-region green-fund lines, each with its override's columns as ``_ov_...``.

    The placements grow with the data, so no broadcast is forced: the
    planner broadcasts them when their size estimate is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides
    otherwise.
    """
    lookup = merged_overrides.select(*[F.col(c).alias(f"_ov_{c}") for c in merged_overrides.columns])
    fv = fv_in_region(fonds_vert, rules)
    return fv.join(lookup, strip_whitespace(fv["numero_dossier_ds"]) == lookup["_ov_dossier"], "left")


def placed_code(override: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Commune code of a green-fund line, NULL if it has no place in the territory.

    An override replaces the declared code, even a valid one; otherwise a
    missing or sentinel code gives no place. The code is padded to five
    (never cut) and must lie in the territory.
    """
    declared = strip_whitespace(F.col("code_commune"))
    usable = F.when(~declared.isin("", *rules.fv_sentinels), declared)
    code = pad_code_uncut(F.coalesce(override, usable))
    return F.when(in_territory(code, rules.territory), code)


def fv_placed(
    fonds_vert: DataFrame, merged_overrides: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Green-fund lines with a place in the territory, its code as ``_code``."""
    lines = fv_with_overrides(fonds_vert, merged_overrides, rules)
    code = placed_code(F.col("_ov_code_commune"), rules)
    return lines.where(code.isNotNull()).select(*fonds_vert.columns, code.alias("_code"))


def conform_fonds_vert(
    fonds_vert: DataFrame,
    merged_overrides: DataFrame,
    rules: LedgerRules = DEFAULT_RULES,
    carry: Sequence[str | Column] = (),
) -> DataFrame:
    """Green-fund lines of the territory as ledger rows, then the ``carry`` columns.

    The committed amount is read the French way and must be finite and
    positive. The beneficiary id is the first of ``siren`` and
    ``siret_beneficiaire`` that is neither NULL nor empty (a lone space
    counts, and hides a valid SIRET), stripped and cut to nine; its first
    two digits give the beneficiary kind. The title is
    ``[measure] project — beneficiary`` without its empty parts.
    """
    s = strip_whitespace
    placed = fv_placed(fonds_vert, merged_overrides, rules)
    amount = parse_french_amount(F.col("montant_engage"))
    siren, siret = F.col("siren"), F.col("siret_beneficiaire")
    ident = s(
        F.when(siren.isNotNull() & (siren != ""), siren)
        .when(siret.isNotNull() & (siret != ""), siret)
        .otherwise(F.lit(""))
    )
    measure = F.coalesce(s(by_vintage(placed, rules.fv_vintage_columns, 0)), F.lit(""))
    benef = F.coalesce(s(by_vintage(placed, rules.fv_vintage_columns, 1)), F.lit(""))
    project = F.coalesce(s(F.col("nom_du_projet")), F.lit(""))
    title = F.concat_ws(
        " ",
        F.when(measure != "", F.concat(F.lit("["), measure, F.lit("]"))),
        blank_to_null(project),
        F.when(benef != "", F.concat(F.lit("— "), benef)),
    )
    return placed.where(amount > 0).select(
        *_typed(
            F.col("vintage"),
            F.lit("FONDS VERT"),
            _null("smallint"),
            classify_siren(ident, SIREN_KIND_PREFIXES, SIREN_KIND_OTHER),
            F.substring(ident, 1, 9),
            department_of(F.col("_code")),
            benef,
            F.col("_code"),
            title,
            _null("double"),
            amount,
            _null("double"),
            F.lit("FONDS_VERT"),
        ),
        *carry,
    )


def fv_measure(df: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """The measure column of a green-fund line, whichever file it came from."""
    return F.coalesce(strip_whitespace(by_vintage(df, rules.fv_vintage_columns, 0)), F.lit(""))


# -------------------------------------------------------- agency aid feed


def ademe_kept(ademe: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Agency aid lines to communes of the territory, with ``_id`` and ``_amount``.

    Kept when the amount is a finite dot-decimal number above 0 and the
    trimmed id starts with ``21`` (a commune), has at least nine characters
    and carries an in-territory département in characters 3-4.
    """
    ident = trim_spaces(F.col("idBeneficiaire"))
    amount = parse_dot_decimal(trim_spaces(F.col("montant")))
    keep = (
        (amount > 0)
        & ident.startswith("21")
        & (F.length(ident) >= 9)
        & F.substring(ident, 3, 2).isin(list(rules.territory))
    )
    return ademe.where(keep).select("*", ident.alias("_id"), amount.alias("_amount"))


def conform_ademe(
    ademe: DataFrame, rules: LedgerRules = DEFAULT_RULES, carry: Sequence[str | Column] = ()
) -> DataFrame:
    """Agency aid lines to communes of the territory as ledger rows, then the ``carry`` columns.

    The commune code is decoded from the beneficiary's SIREN with
    ``rules.ademe_layout`` (see ``commune_from_siren``); the year is that of
    a valid ``YYYY-MM-DD`` agreement date, else ``rules.ademe_default_year``.
    """
    t = trim_spaces
    kept = ademe_kept(ademe, rules)
    return kept.select(
        *_typed(
            year_of_iso_date(t(F.col("dateConvention")), rules.ademe_default_year),
            F.lit("ADEME"),
            _null("smallint"),
            F.lit("commune"),
            F.substring("_id", 1, 9),
            F.substring("_id", 3, 2),
            t(F.col("nomBeneficiaire")),
            commune_from_siren(F.col("_id"), rules.ademe_layout),
            t(F.col("objet")),
            _null("double"),
            F.col("_amount"),
            _null("double"),
            F.lit("ADEME"),
        ),
        *carry,
    )
