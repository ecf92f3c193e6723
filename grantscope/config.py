"""Default parameters of the grant ledger.

Every rule that depends on the territory or on the published files is a
parameter here, so the same jobs run for another region or nationally.
The defaults describe the PACA region and the files as published.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Départements of the PACA region, the default territory.
TERRITORY: tuple[str, ...] = ("04", "05", "06", "13", "83", "84")

# Region name as declared in the green-fund files.
REGION_NAME = "Provence-Alpes-Côte d'Azur"

# Codes of the green-fund files that stand for "no commune".
FV_CODE_SENTINELS: tuple[str, ...] = ("NULL", "nan", "0")

# Beneficiary kind by the first two digits of its SIREN.
SIREN_KIND_PREFIXES: dict[str, str] = {
    "21": "commune",
    "20": "epci",
    "24": "epci",
    "25": "epci",
    "26": "epci",
    "22": "departement",
    "23": "region",
}
SIREN_KIND_OTHER = "autre"

# Default year of an agency aid whose agreement date is unusable.
ADEME_DEFAULT_YEAR = 2023

# Green-fund columns holding the measure and the beneficiary, per file vintage.
# A vintage that is not listed uses the layout of the latest listed vintage.
FV_VINTAGE_COLUMNS: dict[int, tuple[str, str]] = {
    2023: ("nom_demarche_ds", "nom_beneficiaire_principal"),
    2024: ("demarche", "raison_sociale_beneficiaire"),
}

# Commune-code repairs of the ledger, applied in this order.
CITY_CODE_FIX = ("84000", "84007")
DISTRICT_RANGE = ("13201", "13216")
DISTRICT_CITY = "13055"
ADEME_CITY_WRONG = "13005"
ADEME_CITY_NAME = "marseille"

# Finance aggregate patterns (case-sensitive substrings), output column first.
FINANCE_PATTERNS: tuple[tuple[str, str], ...] = (
    ("epargne_brute", "pargne brute"),
    ("dette", "ncours de dette"),
    ("depenses_equip", "quipement brut"),
    ("recettes_fonct", "ecettes de fonctionnement"),
)

# Zoning programmes: output flag, raw reference column, badge label.
ZONING_PROGRAMMES: tuple[tuple[str, str, str], ...] = (
    ("pvd", "id_pvd", "PVD"),
    ("acv", "id_acv", "ACV"),
    ("va", "id_va", "VA"),
    ("ti", "id_ti", "TI"),
    ("fs", "id_fs", "FS"),
    ("cite_edu", "id_cite", "Cité édu."),
)

# Commune traits of the finance table: column, badge label.
TRAITS: tuple[tuple[str, str], ...] = (
    ("rural", "Rurale"),
    ("montagne", "Montagne"),
    ("touristique", "Touristique"),
)
TRUTHY_TEXTS: tuple[str, ...] = ("oui", "1", "true")

# Caps of the published lists.
COMMUNE_PROJECTS_CAP = 50
BENEFICIARY_PROJECTS_CAP = 30
BENEFICIARY_COMMUNES_CAP = 20


@dataclass(frozen=True)
class IncomeRule:
    """Header keywords that locate one income measure in the wide table.

    A column matches when its lower-cased name contains every word of
    ``all_of``, one of ``any_of`` (if given) and none of ``none_of``; the first
    matching column wins. Without one, a header that holds ``garbled``, read
    with the wrong encoding, is taken.
    """

    output: str
    all_of: tuple[str, ...]
    none_of: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    garbled: str | None = None


# Header rules of the income table, for snake_case and for published headers.
INCOME_CODE_RULE = IncomeRule("code_insee", ("code", "geo"))
INCOME_RULES: tuple[IncomeRule, ...] = (
    IncomeRule("revenu_median", ("disp_mediane",)),
    IncomeRule("nb_menages", ("disp", "nbre", "menages")),
    IncomeRule("gini", ("gini", "disp")),
    IncomeRule("pct_retraites", ("pensions", "retraites", "disp")),
    IncomeRule("pct_prestations", ("prestations", "sociales", "disp")),
    IncomeRule("pct_activite", ("disp",), ("dont",), ("revenus_activite", "revenus_d_activite"), "revenus d\x92activit"),
)


@dataclass(frozen=True)
class LedgerRules:
    """All the parameters of one ledger load."""

    territory: tuple[str, ...] = TERRITORY
    region_name: str = REGION_NAME
    fv_sentinels: tuple[str, ...] = FV_CODE_SENTINELS
    fv_vintage_columns: dict[int, tuple[str, str]] = field(
        default_factory=lambda: dict(FV_VINTAGE_COLUMNS)
    )
    ademe_default_year: int = ADEME_DEFAULT_YEAR
    ademe_layout: str = "published"


DEFAULT_RULES = LedgerRules()
