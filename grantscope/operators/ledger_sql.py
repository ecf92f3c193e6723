"""Reference SQL (DuckDB dialect) for the conformed feeds and the ledger.

These statements restate, independently of the Spark code, what the feed
conformers and the ledger build return; the tests run them over the raw
tables registered as views under their own names and compare. The text
rules are spelled out as regular expressions: ``ZS`` strips Unicode space
separators (the SQL-feed trim, tabs kept) and ``WS`` strips every
whitespace character (the green-fund strip).
"""

from __future__ import annotations

from grantscope.config import REGION_NAME, TERRITORY

TERRITORY_LIST = "(" + ", ".join(f"'{d}'" for d in TERRITORY) + ")"
REGION_LITERAL = "'" + REGION_NAME.replace("'", "''") + "'"

_ZS_CLASS = r"[\p{Zs}]"
_WS_CLASS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
DOT_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
COMMA_DECIMAL_RE = r"-?[0-9]+(,[0-9]+)?"


def zs(expr: str) -> str:
    """SQL that trims Unicode space separators from both ends."""
    return f"regexp_replace({expr}, '^{_ZS_CLASS}+|{_ZS_CLASS}+$', '', 'g')"


def ws(expr: str) -> str:
    """SQL that strips whitespace of any kind from both ends."""
    return f"regexp_replace({expr}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')"


def dot_number(expr: str) -> str:
    """SQL reading a finite dot-decimal literal, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{DOT_DECIMAL_RE}') "
        f"AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END)"
    )


def comma_number(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{COMMA_DECIMAL_RE}') "
        f"THEN CAST(replace({expr}, ',', '.') AS DOUBLE) END)"
    )


def _kind(ident: str) -> str:
    return (
        f"(CASE WHEN length({ident}) >= 2 THEN CASE substr({ident}, 1, 2) "
        "WHEN '21' THEN 'commune' WHEN '20' THEN 'epci' WHEN '24' THEN 'epci' "
        "WHEN '25' THEN 'epci' WHEN '26' THEN 'epci' WHEN '22' THEN 'departement' "
        "WHEN '23' THEN 'region' ELSE 'autre' END ELSE 'autre' END)"
    )


_PROG = zs("programme")
_DEP = zs("beneficiaire_dep")

DGCL_LOCATED_CTE = f"""
dgcl_located AS (
    SELECT *, {zs('beneficiaire_code_insee')} AS _c, {zs('exercice')} AS _ex
    FROM dotations
    WHERE {zs('beneficiaire_code_insee')} IS NOT NULL
      AND {zs('beneficiaire_code_insee')} <> ''
      AND substr(lpad({zs('beneficiaire_code_insee')}, 5, '0'), 1, 2) IN {TERRITORY_LIST}
),
dgcl_checked AS (
    SELECT *,
        CASE WHEN NOT coalesce(regexp_full_match(_ex, '[0-9]{{4}}'), false) THEN 'exercice'
             WHEN dispositif IS NULL THEN 'dispositif'
             WHEN beneficiaire_dep IS NULL THEN 'beneficiaire_dep' END AS reason
    FROM dgcl_located
)"""

DGCL_CTE = f"""
dgcl AS (
    SELECT
        CAST(_ex AS SMALLINT) AS exercice,
        upper({zs('dispositif')}) AS dispositif,
        CASE WHEN {dot_number(_PROG)} = floor({dot_number(_PROG)})
              AND abs({dot_number(_PROG)}) <= 32767
             THEN CAST({dot_number(_PROG)} AS SMALLINT) END AS programme,
        lower({zs('beneficiaire_type')}) AS beneficiaire_type,
        {zs('beneficiaire_siren')} AS beneficiaire_siren,
        CASE WHEN regexp_full_match({_DEP}, '[0-9]+')
             THEN lpad(ltrim({_DEP}, '0'), 2, '0') ELSE {_DEP} END AS beneficiaire_dep,
        {zs('beneficiaire_nom')} AS beneficiaire_nom,
        lpad(_c, 5, '0') AS code_insee,
        {zs('intitule')} AS intitule,
        {comma_number(zs('cout_ht'))} AS cout_ht,
        {comma_number(zs('subvention'))} AS subvention,
        {comma_number(zs('taux'))} AS taux,
        'DGCL' AS source
    FROM dgcl_checked
    WHERE reason IS NULL
)"""

OVERRIDES_MERGE_CTE = f"""
overrides_merged AS (
    SELECT {ws('dossier')} AS dossier,
           arg_max(code_commune, batch) AS code_commune,
           CAST(max(batch) AS SMALLINT) AS batch
    FROM dossier_overrides
    WHERE {ws('dossier')} IS NOT NULL
    GROUP BY 1
)"""

_FV_AMOUNT = dot_number(
    ws("replace(replace(replace(montant_engage, ' ', ''), chr(160), ''), ',', '.')")
)

FV_CTE = f"""
fv_in AS (
    SELECT *, {ws('numero_dossier_ds')} AS _dossier, {ws('code_commune')} AS _decl
    FROM fonds_vert
    WHERE coalesce({ws('nom_region')} = {REGION_LITERAL}, false)
       OR coalesce({ws('code_departement')} IN {TERRITORY_LIST}, false)
),
fv_placed AS (
    SELECT f.*, o.code_commune AS _ov,
        CASE WHEN length(coalesce(o.code_commune, f._decl)) < 5
             THEN lpad(coalesce(o.code_commune, f._decl), 5, '0')
             ELSE coalesce(o.code_commune, f._decl) END AS _code
    FROM fv_in f LEFT JOIN overrides_merged o ON f._dossier = o.dossier
    WHERE o.code_commune IS NOT NULL
       OR (f._decl IS NOT NULL AND f._decl NOT IN ('', 'NULL', 'nan', '0'))
),
fv_parts AS (
    SELECT *,
        {_FV_AMOUNT} AS _amount,
        {ws("CASE WHEN siren IS NOT NULL AND siren <> '' THEN siren WHEN siret_beneficiaire IS NOT NULL AND siret_beneficiaire <> '' THEN siret_beneficiaire ELSE '' END")} AS _id,
        coalesce({ws('CASE WHEN vintage = 2023 THEN nom_demarche_ds ELSE demarche END')}, '') AS _dem,
        coalesce({ws('CASE WHEN vintage = 2023 THEN nom_beneficiaire_principal ELSE raison_sociale_beneficiaire END')}, '') AS _ben,
        coalesce({ws('nom_du_projet')}, '') AS _proj
    FROM fv_placed
    WHERE substr(_code, 1, 2) IN {TERRITORY_LIST}
),
fv AS (
    SELECT
        CAST(vintage AS SMALLINT) AS exercice,
        'FONDS VERT' AS dispositif,
        CAST(NULL AS SMALLINT) AS programme,
        {_kind('_id')} AS beneficiaire_type,
        substr(_id, 1, 9) AS beneficiaire_siren,
        substr(_code, 1, 2) AS beneficiaire_dep,
        _ben AS beneficiaire_nom,
        _code AS code_insee,
        concat_ws(' ',
            CASE WHEN _dem <> '' THEN '[' || _dem || ']' END,
            CASE WHEN _proj <> '' THEN _proj END,
            CASE WHEN _ben <> '' THEN '— ' || _ben END) AS intitule,
        CAST(NULL AS DOUBLE) AS cout_ht,
        _amount AS subvention,
        CAST(NULL AS DOUBLE) AS taux,
        'FONDS_VERT' AS source
    FROM fv_parts
    WHERE _amount > 0
)"""


def _ademe_cte(corrected: bool) -> str:
    code = "substr(_id, 3, 2) || substr(_id, 6, 3)" if corrected else "substr(_id, 3, 5)"
    date = zs('"dateConvention"')
    return f"""
ademe_kept AS (
    SELECT *, {zs('"idBeneficiaire"')} AS _id, {dot_number(zs('montant'))} AS _amount
    FROM ademe_aides
    WHERE {dot_number(zs('montant'))} > 0
      AND starts_with({zs('"idBeneficiaire"')}, '21')
      AND length({zs('"idBeneficiaire"')}) >= 9
      AND substr({zs('"idBeneficiaire"')}, 3, 2) IN {TERRITORY_LIST}
),
ademe AS (
    SELECT
        CAST(CASE WHEN coalesce(regexp_full_match({date}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)
                   AND try_strptime({date}, '%Y-%m-%d') IS NOT NULL
             THEN CAST(substr({date}, 1, 4) AS INTEGER) ELSE 2023 END AS SMALLINT) AS exercice,
        'ADEME' AS dispositif,
        CAST(NULL AS SMALLINT) AS programme,
        'commune' AS beneficiaire_type,
        substr(_id, 1, 9) AS beneficiaire_siren,
        substr(_id, 3, 2) AS beneficiaire_dep,
        {zs('"nomBeneficiaire"')} AS beneficiaire_nom,
        {code} AS code_insee,
        {zs('objet')} AS intitule,
        CAST(NULL AS DOUBLE) AS cout_ht,
        _amount AS subvention,
        CAST(NULL AS DOUBLE) AS taux,
        'ADEME' AS source
    FROM ademe_kept
)"""


def _ledger_ctes(corrected: bool = False) -> str:
    return f"""{DGCL_LOCATED_CTE},{DGCL_CTE},{OVERRIDES_MERGE_CTE},{FV_CTE},{_ademe_cte(corrected)},
unrepaired AS (
    SELECT * FROM dgcl UNION ALL SELECT * FROM fv UNION ALL SELECT * FROM ademe
),
ledger AS (
    SELECT exercice, dispositif, programme, beneficiaire_type, beneficiaire_siren,
        beneficiaire_dep, beneficiaire_nom,
        CASE WHEN code_insee = '84000' THEN '84007'
             WHEN code_insee BETWEEN '13201' AND '13216' THEN '13055'
             WHEN source = 'ADEME' AND code_insee = '13005'
              AND coalesce(contains(lower(beneficiaire_nom), 'marseille'), false) THEN '13055'
             ELSE code_insee END AS code_insee,
        intitule, cout_ht, subvention, taux, source
    FROM unrepaired
)"""


# Common table expressions ending in ``ledger``; other statements build on it.
LEDGER_CTES = _ledger_ctes(False)
LEDGER_CORRECTED_CTES = _ledger_ctes(True)

CONFORM_DGCL_SQL = f"WITH {DGCL_LOCATED_CTE},{DGCL_CTE} SELECT * FROM dgcl"
CONFORM_FONDS_VERT_SQL = f"WITH {OVERRIDES_MERGE_CTE},{FV_CTE} SELECT * FROM fv"
CONFORM_ADEME_SQL = f"WITH {_ademe_cte(False)} SELECT * FROM ademe"
OVERRIDES_MERGE_SQL = f"WITH {OVERRIDES_MERGE_CTE} SELECT * FROM overrides_merged"
LEDGER_SQL = f"WITH {LEDGER_CTES} SELECT * FROM ledger"
LEDGER_CORRECTED_SQL = f"WITH {LEDGER_CORRECTED_CTES} SELECT * FROM ledger"
LEDGER_QUARANTINE_SQL = f"""WITH {DGCL_LOCATED_CTE}
SELECT CAST(vintage AS SMALLINT) AS vintage, exercice, dispositif, beneficiaire_dep,
       beneficiaire_code_insee, beneficiaire_nom, reason
FROM dgcl_checked WHERE reason IS NOT NULL"""
