"""Reference SQL (DuckDB dialect) for the ledger analytics, context tables,
documents and reports.

Each constant is one statement over the raw tables (registered as views
under their own names), built on the ledger CTEs of ``ledger_sql``. Money
is summed as an exact decimal, as the Spark jobs do, and ties in rankings
are broken on the same columns, so results can be compared exactly.
"""

from __future__ import annotations

from grantscope.operators.ledger_sql import (
    LEDGER_CTES,
    OVERRIDES_MERGE_CTE,
    FV_CTE,
    _ademe_cte,
    comma_number,
    dot_number,
    ws,
    zs,
)

_WS_RUN = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)


def msum(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


def msum0(x: str) -> str:
    return f"coalesce({msum(x)}, 0.0)"


def bround0(x: str) -> str:
    return f"CAST(round_even({x}, 0) AS BIGINT)"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


SCHEME_YEAR_CTE = f"""
scheme_year AS (
    SELECT code_insee, dispositif, exercice, count(*) AS nb_projets,
        {msum0('subvention')} AS total_subvention,
        {msum0('cout_ht')} AS total_cout_ht,
        {msum('taux')} / count(taux) AS taux_moyen
    FROM ledger GROUP BY code_insee, dispositif, exercice
)"""

SUMMARY_CTE = f"""
dgcl_names AS (
    SELECT code_insee, first(nom ORDER BY n DESC, nom ASC) AS nom FROM (
        SELECT code_insee, beneficiaire_nom AS nom, count(*) AS n FROM ledger
        WHERE source = 'DGCL' AND beneficiaire_nom IS NOT NULL GROUP BY 1, 2
    ) GROUP BY code_insee
),
all_names AS (
    SELECT code_insee, first(nom ORDER BY n DESC, nom ASC) AS nom FROM (
        SELECT code_insee, beneficiaire_nom AS nom, count(*) AS n FROM ledger
        WHERE beneficiaire_nom IS NOT NULL GROUP BY 1, 2
    ) GROUP BY code_insee
),
summary_aggs AS (
    SELECT code_insee, count(*) AS nb_projets_total,
        {msum0('subvention')} AS subventions_total,
        {msum0('cout_ht')} AS cout_total,
        min(exercice) AS premiere_annee, max(exercice) AS derniere_annee,
        count(DISTINCT dispositif) AS nb_dispositifs_utilises,
        list_sort(list(DISTINCT dispositif)) AS dispositifs_utilises,
        list_sort(list(DISTINCT source)) AS sources
    FROM ledger GROUP BY code_insee
),
summary AS (
    SELECT a.code_insee, coalesce(d.nom, n.nom) AS nom_commune,
        substr(a.code_insee, 1, 2) AS departement, a.nb_projets_total,
        a.subventions_total, a.cout_total, a.premiere_annee, a.derniere_annee,
        a.nb_dispositifs_utilises, a.dispositifs_utilises, a.sources
    FROM summary_aggs a
    LEFT JOIN dgcl_names d ON a.code_insee = d.code_insee
    LEFT JOIN all_names n ON a.code_insee = n.code_insee
)"""

BENCHMARK_CTE = f"""
benchmark AS (
    SELECT substr(code_insee, 1, 2) AS departement, dispositif, exercice,
        count(DISTINCT code_insee) AS nb_communes_beneficiaires,
        count(*) AS nb_projets,
        {msum0('subvention')} AS total_subventions,
        median(subvention) AS mediane_subvention,
        {msum('subvention')} / count(subvention) AS moyenne_subvention
    FROM ledger GROUP BY 1, 2, 3
),
rollup AS (
    SELECT departement, dispositif, {msum('total_subventions')} AS total,
        CAST(sum(nb_communes_beneficiaires) AS BIGINT) AS nb,
        avg(mediane_subvention) AS med
    FROM benchmark GROUP BY 1, 2
)"""

NAMED_CTE = f"""
named AS (
    SELECT *, {ws('beneficiaire_nom')} AS nom, coalesce(subvention, 0.0) AS g
    FROM ledger
    WHERE {ws('beneficiaire_nom')} IS NOT NULL AND {ws('beneficiaire_nom')} <> ''
)"""

_INCOME_COLUMNS = (
    ("revenu_median", "disp_mediane_eur"),
    ("nb_menages", "disp_nbre_menages_fiscaux"),
    ("gini", "disp_indice_gini"),
    ("pct_retraites", "disp_part_pensions_retraites_pct"),
    ("pct_prestations", "disp_part_prestations_sociales_pct"),
    ("pct_activite", "disp_part_revenus_activite_pct"),
)
_FLAGS = (("pvd", "id_pvd"), ("acv", "id_acv"), ("va", "id_va"), ("ti", "id_ti"), ("fs", "id_fs"), ("cite_edu", "id_cite"))

CONTEXT_TABLE_CTES = f"""
zonages AS (
    SELECT lpad({zs('insee_com')}, 5, '0') AS code_insee,
        {", ".join(f"CASE WHEN coalesce({zs(raw)}, '') <> '' THEN 1 ELSE 0 END AS {flag}" for flag, raw in _FLAGS)}
    FROM anct_zonages WHERE insee_com IS NOT NULL
),
latest_year AS (
    SELECT max({zs('exer')}) AS y FROM ofgl_communes
    WHERE regexp_full_match({zs('exer')}, '[0-9]{{4}}')
),
ofgl AS (
    SELECT lpad({zs('com_code')}, 5, '0') AS code_insee, {zs('reg_name')} AS region,
        {dot_number(zs('ptot'))} AS population, {zs('tranche_population')} AS strate,
        coalesce(rural, '') AS rural, coalesce(montagne, '') AS montagne,
        coalesce(touristique, '') AS touristique, {zs('agregat')} AS agregat,
        {dot_number(zs('montant'))} AS montant
    FROM ofgl_communes
    WHERE {zs('exer')} = (SELECT y FROM latest_year) AND com_code IS NOT NULL
),
filosofi AS (
    SELECT lpad({zs('code_geo')}, 5, '0') AS code_insee,
        {", ".join(f"{dot_number(zs(raw))} AS {out}" for out, raw in _INCOME_COLUMNS)}
    FROM filosofi_revenus WHERE code_geo IS NOT NULL
),
population AS (
    SELECT code_insee, p.population, p.strate, p.region, p.rural, p.montagne, p.touristique FROM (
        SELECT code_insee, arg_max({{'population': population, 'strate': strate, 'region': region,
            'rural': rural, 'montagne': montagne, 'touristique': touristique}},
            {{'p': population,
              's': {{'present': strate IS NOT NULL, 'v': coalesce(strate, '')}},
              'r': {{'present': region IS NOT NULL, 'v': coalesce(region, '')}},
              'ru': {{'present': rural IS NOT NULL, 'v': coalesce(rural, '')}},
              'm': {{'present': montagne IS NOT NULL, 'v': coalesce(montagne, '')}},
              't': {{'present': touristique IS NOT NULL, 'v': coalesce(touristique, '')}}}}) AS p
        FROM ofgl WHERE population > 0 GROUP BY code_insee
    )
),
finances AS (
    SELECT code_insee,
        max(CASE WHEN contains(agregat, 'pargne brute') THEN montant END) AS epargne_brute,
        max(CASE WHEN contains(agregat, 'ncours de dette') THEN montant END) AS dette,
        max(CASE WHEN contains(agregat, 'quipement brut') THEN montant END) AS depenses_equip,
        max(CASE WHEN contains(agregat, 'ecettes de fonctionnement') THEN montant END) AS recettes_fonct
    FROM ofgl GROUP BY code_insee
)"""

CONTEXT_CTE = """
context AS (
    SELECT s.code_insee, s.nom_commune, s.departement, s.nb_projets_total,
        s.subventions_total, s.cout_total, s.premiere_annee, s.derniere_annee,
        s.nb_dispositifs_utilises, z.pvd, z.acv, z.va, z.ti, z.fs, z.cite_edu,
        p.population, p.strate, p.region, p.rural, p.montagne, p.touristique,
        f.epargne_brute, f.dette, f.depenses_equip, f.recettes_fonct,
        i.revenu_median, i.nb_menages, i.gini, i.pct_retraites, i.pct_prestations, i.pct_activite
    FROM summary s
    LEFT JOIN zonages z ON s.code_insee = z.code_insee
    LEFT JOIN population p ON s.code_insee = p.code_insee
    LEFT JOIN finances f ON s.code_insee = f.code_insee
    LEFT JOIN filosofi i ON s.code_insee = i.code_insee
)"""

_L = LEDGER_CTES
_LS = LEDGER_CTES + "," + SUMMARY_CTE
_LSC = _LS + "," + CONTEXT_TABLE_CTES + "," + CONTEXT_CTE

COMMUNE_SCHEME_YEAR_SQL = f"{_with(_L, SCHEME_YEAR_CTE)} SELECT * FROM scheme_year"
COMMUNE_SUMMARY_SQL = f"{_with(_LS)} SELECT * FROM summary"
DEPARTMENT_BENCHMARK_SQL = f"{_with(_L, BENCHMARK_CTE)} SELECT * FROM benchmark"
BENCHMARK_ROLLUP_SQL = f"{_with(_L, BENCHMARK_CTE)} SELECT * FROM rollup"
GLOBAL_STATS_SQL = f"""{_with(_L)}
SELECT count(*) AS nb_projets, count(DISTINCT code_insee) AS nb_communes,
    {msum('subvention')} AS total_subventions, min(exercice) AS annee_min,
    max(exercice) AS annee_max, count(DISTINCT substr(code_insee, 1, 2)) AS nb_departements
FROM ledger"""
SOURCE_TOTALS_SQL = f"""{_with(_L)}
SELECT source, count(*) AS nb_projets, {msum0('subvention')} / 1000000 AS total_meur
FROM ledger GROUP BY source"""
SCHEME_YEAR_STATS_SQL = f"""{_with(_L)}
SELECT dispositif, exercice, count(*) AS n, {bround0(msum0('subvention'))} AS s
FROM ledger GROUP BY 1, 2"""

COMMUNE_RANKING_SQL = f"""{_with(_LS)}
SELECT code_insee, subventions_total, rank() OVER (ORDER BY subventions_total DESC) AS rang
FROM summary"""

TOP_COMMUNE_PROJECTS_CTE = """
top_projects AS (
    SELECT * FROM (
        SELECT code_insee, CAST(row_number() OVER (PARTITION BY code_insee ORDER BY
            exercice DESC, subvention DESC NULLS LAST, dispositif ASC NULLS FIRST,
            intitule ASC NULLS FIRST, cout_ht ASC NULLS FIRST, taux ASC NULLS FIRST,
            beneficiaire_type ASC NULLS FIRST, beneficiaire_nom ASC NULLS FIRST,
            source ASC NULLS FIRST) AS INTEGER) AS rang,
            exercice, dispositif, intitule, cout_ht, subvention, taux,
            beneficiaire_type, beneficiaire_nom, source
        FROM ledger
    ) WHERE rang <= 50
)"""
TOP_COMMUNE_PROJECTS_SQL = f"{_with(_L, TOP_COMMUNE_PROJECTS_CTE)} SELECT * FROM top_projects"

COMMUNE_YEAR_TREND_SQL = f"""{_with(_L)}, yearly AS (
    SELECT code_insee, exercice, {msum0('subvention')} AS total FROM ledger GROUP BY 1, 2
)
SELECT code_insee, exercice, total,
    lag(exercice) OVER w AS prev_exercice, lag(total) OVER w AS prev_total,
    total - lag(total) OVER w AS change
FROM yearly WINDOW w AS (PARTITION BY code_insee ORDER BY exercice)"""

OWN_VS_HOSTED_SQL = f"""{_with(_L)}, typed AS (
    SELECT *, coalesce(beneficiaire_type, 'commune') = 'commune' AS own,
        coalesce(subvention, 0.0) AS g FROM ledger
)
SELECT code_insee, count(*) FILTER (WHERE own) AS own_n,
    {msum0('CASE WHEN own THEN g END')} AS own_subv,
    count(*) FILTER (WHERE NOT own) AS hosted_n,
    {msum0('CASE WHEN NOT own THEN g END')} AS hosted_subv
FROM typed GROUP BY code_insee"""

MULTI_FEED_SQL = f"""{_with(_LS)}
SELECT array_to_string(sources, '+') AS feeds, count(*) AS nb_communes,
    {msum0('subventions_total')} AS subventions
FROM summary GROUP BY 1"""

TOP_COMMUNES_PER_DEPARTMENT_SQL = f"""{_with(_LS)}
SELECT * FROM (
    SELECT departement, rank() OVER (PARTITION BY departement ORDER BY subventions_total DESC) AS rang,
        code_insee, nom_commune, subventions_total FROM summary
) WHERE rang <= 10"""

SCHEME_SHARE_SQL = f"""{_with(_L)}, totals AS (
    SELECT substr(code_insee, 1, 2) AS departement, exercice, dispositif,
        {msum0('subvention')} AS total FROM ledger GROUP BY 1, 2, 3
)
SELECT *, total / nullif(sum(total) OVER (PARTITION BY departement, exercice), 0) AS share
FROM totals"""

BENCHMARK_POSITION_SQL = f"""{_with(_L, SCHEME_YEAR_CTE, BENCHMARK_CTE)}, per_scheme AS (
    SELECT code_insee, dispositif, CAST(sum(nb_projets) AS BIGINT) AS nb_projets,
        {msum('total_subvention')} AS total FROM scheme_year GROUP BY 1, 2
)
SELECT p.code_insee, p.dispositif, p.nb_projets, p.total, p.total / p.nb_projets AS moyenne,
    r.med AS med_dep,
    CASE WHEN r.med <> 0 THEN (p.total / p.nb_projets) / r.med END AS ratio
FROM per_scheme p LEFT JOIN rollup r
  ON substr(p.code_insee, 1, 2) = r.departement AND p.dispositif = r.dispositif"""

_YEARS = range(2017, 2027)
SCHEME_YEAR_CROSSTAB_SQL = f"""{_with(_L, SCHEME_YEAR_CTE)}
SELECT code_insee, dispositif,
    {", ".join(f"max(CASE WHEN exercice = {y} THEN total_subvention END) AS y{y}" for y in _YEARS)},
    {msum('total_subvention')} AS total
FROM scheme_year GROUP BY 1, 2"""

PROJECT_FILTER_SQL = f"""{_with(_L)}
SELECT exercice, dispositif, intitule, subvention,
    coalesce(beneficiaire_type, 'commune') AS badge, beneficiaire_nom, source
FROM ledger WHERE code_insee = '13055' AND coalesce(beneficiaire_type, 'commune') <> 'commune'"""

DUPLICATE_LEDGER_LINES_SQL = f"""{_with(_L)}
SELECT *, count(*) AS n FROM ledger GROUP BY ALL HAVING count(*) >= 2"""

BENEFICIARY_TOTALS_CTE = f"""
totals AS (
    SELECT nom, {msum0('g')} AS subv, count(*) AS n, min(exercice) AS an_min,
        max(exercice) AS an_max FROM named GROUP BY nom
)"""
BENEFICIARY_TOTALS_SQL = f"{_with(_L, NAMED_CTE, BENEFICIARY_TOTALS_CTE)} SELECT * FROM totals"

BENEFICIARY_TYPE_CTE = f"""
types AS (
    SELECT nom, coalesce((min({{'e': exercice, 's': g, 'k': {ws('beneficiaire_type')}}})
        FILTER (WHERE {ws('beneficiaire_type')} <> '')).k, '') AS type
    FROM named GROUP BY nom
)"""
BENEFICIARY_TYPE_SQL = f"{_with(_L, NAMED_CTE, BENEFICIARY_TYPE_CTE)} SELECT * FROM types"


def _breakdown(by: str) -> str:
    return f"""
by_{by} AS (
    SELECT nom, {by}, count(*) AS n, {msum0('g')} AS s,
        max({{'e': exercice, 'g': g}}) AS latest
    FROM named GROUP BY nom, {by}
)"""


BENEFICIARY_BY_COMMUNE_SQL = f"{_with(_L, NAMED_CTE, _breakdown('code_insee'))} SELECT nom, code_insee, n, s FROM by_code_insee"
BENEFICIARY_BY_SCHEME_SQL = f"{_with(_L, NAMED_CTE, _breakdown('dispositif'))} SELECT nom, dispositif, n, s FROM by_dispositif"

TOP_BENEFICIARY_COMMUNES_CTE = """
top_communes AS (
    SELECT r.nom, r.rang, r.code_insee, coalesce(m.nom_commune, '') AS nom_commune, r.n, r.s FROM (
        SELECT nom, CAST(row_number() OVER (PARTITION BY nom ORDER BY
            round_even(s, 0) DESC, latest.e DESC, latest.g DESC, code_insee ASC) AS INTEGER) AS rang,
            code_insee, n, CAST(round_even(s, 0) AS BIGINT) AS s
        FROM by_code_insee
    ) r LEFT JOIN summary m ON r.code_insee = m.code_insee
    WHERE r.rang <= 20
)"""
SCHEME_RANKING_CTE = """
scheme_ranking AS (
    SELECT nom, CAST(row_number() OVER (PARTITION BY nom ORDER BY
        round_even(s, 0) DESC, latest.e DESC, latest.g DESC, dispositif ASC) AS INTEGER) AS rang,
        dispositif, n, CAST(round_even(s, 0) AS BIGINT) AS s
    FROM by_dispositif
)"""
TOP_BENEFICIARY_PROJECTS_CTE = f"""
top_benef_projects AS (
    SELECT * FROM (
        SELECT nom, CAST(row_number() OVER (PARTITION BY nom ORDER BY exercice DESC, g DESC,
            dispositif ASC NULLS FIRST, coalesce({ws('intitule')}, '') ASC, code_insee ASC) AS INTEGER) AS rang,
            exercice AS y, dispositif AS d, coalesce({ws('intitule')}, '') AS t,
            CAST(round_even(g, 0) AS BIGINT) AS s, code_insee AS c
        FROM named
    ) WHERE rang <= 30
)"""
_BENEF = _with(
    _LS,
    NAMED_CTE,
    BENEFICIARY_TOTALS_CTE,
    BENEFICIARY_TYPE_CTE,
    _breakdown("code_insee"),
    _breakdown("dispositif"),
    TOP_BENEFICIARY_COMMUNES_CTE,
    SCHEME_RANKING_CTE,
    TOP_BENEFICIARY_PROJECTS_CTE,
)
TOP_BENEFICIARY_COMMUNES_SQL = f"{_BENEF} SELECT * FROM top_communes"
BENEFICIARY_SCHEME_RANKING_SQL = f"{_BENEF} SELECT * FROM scheme_ranking"
TOP_BENEFICIARY_PROJECTS_SQL = f"{_BENEF} SELECT * FROM top_benef_projects"
BENEFICIARY_RANKING_SQL = f"""{_BENEF}
SELECT nom, subv, row_number() OVER (ORDER BY subv DESC, nom ASC) AS rang FROM totals"""
BENEFICIARY_INDEX_SQL = f"""{_BENEF},
c AS (SELECT nom, list({{'code': code_insee, 'nom': nom_commune, 'n': n, 's': s}} ORDER BY rang) AS communes FROM top_communes GROUP BY nom),
d AS (SELECT nom, list({{'d': dispositif, 'n': n, 's': s}} ORDER BY rang) AS dispositifs FROM scheme_ranking GROUP BY nom),
p AS (SELECT nom, list({{'y': y, 'd': d, 't': t, 's': s, 'c': c}} ORDER BY rang) AS projets FROM top_benef_projects GROUP BY nom)
SELECT t.nom, coalesce(ty.type, '') AS type, {bround0('t.subv')} AS subv, t.n, t.an_min, t.an_max,
    c.communes, d.dispositifs, p.projets
FROM totals t LEFT JOIN types ty ON t.nom = ty.nom LEFT JOIN c ON t.nom = c.nom
LEFT JOIN d ON t.nom = d.nom LEFT JOIN p ON t.nom = p.nom"""

NAME_VARIANTS_SQL = f"""{_with(_L, NAMED_CTE)}
SELECT regexp_replace(strip_accents(upper(nom)), '{_WS_RUN}', ' ', 'g') AS variant_key,
    list_sort(list(DISTINCT nom)) AS names, count(*) AS n, {msum0('g')} AS subv
FROM named GROUP BY 1"""

FREQUENT_BENEFICIARIES_SQL = f"""{_with(_L, NAMED_CTE)}, per_scheme AS (
    SELECT dispositif, count(*) AS total FROM ledger GROUP BY 1
)
SELECT n.dispositif, n.nom, count(*) AS est_n FROM named n JOIN per_scheme p USING (dispositif)
GROUP BY n.dispositif, n.nom, p.total HAVING count(*) >= 0.01 * p.total"""

COMMUNE_DETAIL_SQL = f"""{_with(_L, SCHEME_YEAR_CTE)}
SELECT code_insee, list({{'d': dispositif, 'y': exercice, 'n': nb_projets,
    's': {bround0('total_subvention')}}} ORDER BY exercice, dispositif, nb_projets) AS detail
FROM scheme_year GROUP BY code_insee"""

COMMUNE_PROJECTS_SQL = f"""{_with(_L, TOP_COMMUNE_PROJECTS_CTE)}
SELECT code_insee, list({{'y': exercice, 'd': dispositif, 't': coalesce(intitule, ''),
    'c': {bround0('coalesce(cout_ht, 0.0)')}, 's': {bround0('coalesce(subvention, 0.0)')},
    'r': round_even(coalesce(taux, 0.0), 4),
    'b': CASE WHEN coalesce({ws('beneficiaire_type')}, 'commune') NOT IN ('', 'commune') THEN {ws('beneficiaire_type')} END,
    'bn': CASE WHEN {ws('beneficiaire_nom')} <> '' AND source IN ('FONDS_VERT', 'ADEME') THEN {ws('beneficiaire_nom')} END
    }} ORDER BY rang) AS projets
FROM top_projects GROUP BY code_insee"""

BENCHMARK_MAP_SQL = f"""{_with(_L, BENCHMARK_CTE)}
SELECT departement, map_from_entries(list({{'k': dispositif, 'v': {{
    'total': {bround0('coalesce(total, 0.0)')}, 'nb': coalesce(nb, 0),
    'med': {bround0('coalesce(med, 0.0)')}}}}} ORDER BY dispositif)) AS benchmark
FROM rollup GROUP BY departement"""

ZONING_LOAD_SQL = f"{_with(CONTEXT_TABLE_CTES)} SELECT * FROM zonages"
FINANCE_LOAD_SQL = f"{_with(CONTEXT_TABLE_CTES)} SELECT * FROM ofgl"
INCOME_LOAD_SQL = f"{_with(CONTEXT_TABLE_CTES)} SELECT * FROM filosofi"
COMMUNE_POPULATION_SQL = f"{_with(CONTEXT_TABLE_CTES)} SELECT * FROM population"
FINANCE_PIVOT_SQL = f"{_with(CONTEXT_TABLE_CTES)} SELECT * FROM finances"
COMMUNE_CONTEXT_SQL = f"{_with(_LSC)} SELECT * FROM context"
COMMUNE_LOOKUP_SQL = f"{_with(_LSC)} SELECT * FROM context WHERE code_insee = '13055'"
COMMUNE_CONTEXT_DEFAULT_SQL = f"""{_with(_LS)}
SELECT code_insee, nom_commune, departement, nb_projets_total, subventions_total, cout_total,
    premiere_annee, derniere_annee, nb_dispositifs_utilises,
    0 AS pvd, 0 AS acv, 0 AS va, 0 AS ti, 0 AS fs, 0 AS cite_edu,
    CAST(NULL AS DOUBLE) AS population, CAST(NULL AS VARCHAR) AS strate, CAST(NULL AS VARCHAR) AS region,
    CAST(NULL AS VARCHAR) AS rural, CAST(NULL AS VARCHAR) AS montagne, CAST(NULL AS VARCHAR) AS touristique,
    CAST(NULL AS DOUBLE) AS epargne_brute, CAST(NULL AS DOUBLE) AS dette,
    CAST(NULL AS DOUBLE) AS depenses_equip, CAST(NULL AS DOUBLE) AS recettes_fonct,
    CAST(NULL AS DOUBLE) AS revenu_median, CAST(NULL AS DOUBLE) AS nb_menages, CAST(NULL AS DOUBLE) AS gini,
    CAST(NULL AS DOUBLE) AS pct_retraites, CAST(NULL AS DOUBLE) AS pct_prestations,
    CAST(NULL AS DOUBLE) AS pct_activite
FROM summary"""
CONTEXT_DUPLICATE_KEYS_SQL = f"""{_with(CONTEXT_TABLE_CTES)}
SELECT 'zonages' AS table_name, code_insee, count(*) AS n_rows FROM zonages GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'filosofi', code_insee, count(*) FROM filosofi GROUP BY 2 HAVING count(*) > 1"""
CONTEXT_COVERAGE_SQL = f"""{_with(_LS, CONTEXT_TABLE_CTES)}
SELECT s.code_insee,
    s.code_insee IN (SELECT code_insee FROM zonages) AS has_zoning,
    s.code_insee IN (SELECT code_insee FROM population) AS has_population,
    s.code_insee IN (SELECT code_insee FROM finances WHERE epargne_brute IS NOT NULL
        OR dette IS NOT NULL OR depenses_equip IS NOT NULL OR recettes_fonct IS NOT NULL) AS has_finances,
    s.code_insee IN (SELECT code_insee FROM filosofi WHERE revenu_median IS NOT NULL) AS has_income
FROM summary s"""


def _positive(c: str, digits: int, name: str) -> str:
    r = f"CAST(round_even({c}, 0) AS BIGINT)" if digits == 0 else f"round_even({c}, {digits})"
    return f"CASE WHEN {c} > 0 THEN {r} END AS {name}"


def _present(c: str, name: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL THEN CAST(round_even({c}, 0) AS BIGINT) END AS {name}"


_METRICS = ", ".join(
    [
        _positive("population", 0, "pop"),
        _present("epargne_brute", "epargne"),
        _present("dette", "dette"),
        _present("depenses_equip", "dep_equip"),
        _present("recettes_fonct", "rec_fonct"),
        _positive("revenu_median", 0, "rev_med"),
        _positive("nb_menages", 0, "menages"),
        _positive("gini", 3, "gini"),
        _positive("pct_retraites", 1, "pct_ret"),
        _positive("pct_prestations", 1, "pct_prest"),
        _positive("pct_activite", 1, "pct_act"),
    ]
)


def _truthy(c: str) -> str:
    return f"coalesce(lower({ws(c)}) IN ('oui', '1', 'true'), false)"


def _labels(pairs) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{label}' END" for cond, label in pairs)
    arr = f"list_filter([{items}], lambda x: x IS NOT NULL)"
    return f"CASE WHEN len({arr}) > 0 THEN {arr} END"


_CARAC = _labels([(_truthy("rural"), "Rurale"), (_truthy("montagne"), "Montagne"), (_truthy("touristique"), "Touristique")])
_ZONAGES = _labels(
    [("pvd = 1", "PVD"), ("acv = 1", "ACV"), ("va = 1", "VA"), ("ti = 1", "TI"), ("fs = 1", "FS"), ("cite_edu = 1", "Cité édu.")]
)

COMMUNE_CARD_LABELS_SQL = f"{_with(_LSC)} SELECT code_insee, {_CARAC} AS carac, {_ZONAGES} AS zonages FROM context"
COMMUNE_CARD_METRICS_SQL = f"{_with(_LSC)} SELECT code_insee, {_METRICS} FROM context"
CARDS_CTE = f"""
cards AS (
    SELECT code_insee AS code, coalesce(nom_commune, '') AS nom, departement AS dep,
        nb_projets_total AS projets, {bround0('coalesce(subventions_total, 0.0)')} AS subv,
        {bround0('coalesce(cout_total, 0.0)')} AS cout, premiere_annee AS an_min,
        derniere_annee AS an_max, nb_dispositifs_utilises AS nb_disp,
        CASE WHEN {ws('strate')} <> '' THEN {ws('strate')} END AS strate,
        CASE WHEN {ws('region')} <> '' THEN {ws('region')} END AS region,
        {_CARAC} AS carac, {_ZONAGES} AS zonages, {_METRICS},
        rank() OVER (ORDER BY subventions_total DESC) AS rang
    FROM context
)"""
COMMUNE_CARDS_SQL = f"{_with(_LSC, CARDS_CTE)} SELECT * FROM cards"
COMMUNE_SEARCH_SQL = f"""{_with(_LSC, CARDS_CTE)}
SELECT code, nom, dep, zonages, pop, rev_med FROM cards
WHERE starts_with(strip_accents(upper(code)), 'MONT') OR contains(strip_accents(upper(nom)), 'MONT')"""
COMMUNE_KPIS_SQL = f"""{_with(_LSC)}
SELECT code_insee, nb_projets_total AS projets, subventions_total AS subv,
    CASE WHEN population > 0 THEN subventions_total / population END AS subv_par_hab,
    cout_total AS cout, revenu_median AS rev_med FROM context"""

DEPARTMENT_PER_CAPITA_SQL = f"""{_with(_L, CONTEXT_TABLE_CTES)},
pops AS (SELECT code_insee, max(population) AS population FROM ofgl WHERE population > 0 GROUP BY 1),
per_commune AS (SELECT code_insee, exercice, {msum0('subvention')} AS s FROM ledger GROUP BY 1, 2)
SELECT substr(c.code_insee, 1, 2) AS departement, c.exercice, {msum0('c.s')} AS subventions,
    sum(p.population) AS population, {msum0('c.s')} / sum(p.population) AS per_capita
FROM per_commune c JOIN pops p ON c.code_insee = p.code_insee GROUP BY 1, 2"""

STRATE_BENCHMARK_SQL = f"""{_with(_L, CONTEXT_TABLE_CTES)},
bands AS (SELECT code_insee, max(strate) AS strate FROM ofgl WHERE strate IS NOT NULL AND strate <> '' GROUP BY 1)
SELECT b.strate, l.dispositif, count(DISTINCT l.code_insee) AS nb_communes, count(*) AS nb_projets,
    median(l.subvention) AS mediane_subvention
FROM ledger l JOIN bands b ON l.code_insee = b.code_insee GROUP BY 1, 2"""

GRANTS_VS_EQUIPMENT_SQL = f"""{_with(_LS, CONTEXT_TABLE_CTES)},
g AS (SELECT code_insee, {msum('coalesce(subvention, 0.0)')} AS grants FROM ledger
      WHERE exercice = (SELECT CAST(y AS INTEGER) FROM latest_year) GROUP BY 1)
SELECT s.code_insee, coalesce(g.grants, 0.0) AS grants, f.depenses_equip,
    coalesce(g.grants, 0.0) / f.depenses_equip AS ratio
FROM summary s JOIN finances f ON s.code_insee = f.code_insee
LEFT JOIN g ON s.code_insee = g.code_insee
WHERE f.depenses_equip IS NOT NULL AND f.depenses_equip <> 0"""


def _rollup(flags_cte: str, labels) -> str:
    rows = " UNION ALL ".join(
        f"""SELECT '{label}' AS {{name}}, count(*) FILTER (WHERE {flag}) AS nb_communes,
            CAST(coalesce(sum(nb_projets_total) FILTER (WHERE {flag}), 0) AS BIGINT) AS nb_projets,
            {msum0(f'CASE WHEN {flag} THEN subventions_total END')} AS subventions FROM joined"""
        for flag, label in labels
    )
    return f"""{flags_cte},
joined AS (SELECT s.*, {", ".join(f"coalesce(f.{flag}, false) AS {flag}" for flag, _ in labels)}
           FROM summary s LEFT JOIN flags f ON s.code_insee = f.code_insee)
{rows}"""


_ZONING_LABELS = [("pvd", "PVD"), ("acv", "ACV"), ("va", "VA"), ("ti", "TI"), ("fs", "FS"), ("cite_edu", "Cité édu.")]
ZONING_PROGRAMME_GRANTS_SQL = f"{_with(_LS, CONTEXT_TABLE_CTES)}," + _rollup(
    "flags AS (SELECT code_insee, " + ", ".join(f"bool_or({f} = 1) AS {f}" for f, _ in _ZONING_LABELS) + " FROM zonages GROUP BY 1)",
    _ZONING_LABELS,
).replace("{name}", "programme")
_TRAIT_LABELS = [("rural", "Rurale"), ("montagne", "Montagne"), ("touristique", "Touristique")]
TRAIT_GRANTS_SQL = f"{_with(_LS, CONTEXT_TABLE_CTES)}," + _rollup(
    "flags AS (SELECT code_insee, " + ", ".join(f"bool_or({_truthy(f)}) AS {f}" for f, _ in _TRAIT_LABELS) + " FROM ofgl GROUP BY 1)",
    _TRAIT_LABELS,
).replace("{name}", "trait")

INCOME_BAND_GRANTS_SQL = f"""{_with(_LS, CONTEXT_TABLE_CTES)},
med AS (SELECT code_insee, max(revenu_median) AS m FROM filosofi GROUP BY 1)
SELECT CASE WHEN m IS NULL THEN 'unknown' WHEN m >= 24000 THEN '24000_up'
            WHEN m >= 21000 THEN '21000_23999' WHEN m >= 18000 THEN '18000_20999'
            ELSE 'below_18000' END AS band,
    count(*) AS nb_communes, CAST(sum(nb_projets_total) AS BIGINT) AS nb_projets,
    {msum0('subventions_total')} AS subventions
FROM summary s LEFT JOIN med ON s.code_insee = med.code_insee GROUP BY 1"""

_STATUS = """CASE WHEN code IS NULL OR code = '' THEN 'missing'
    WHEN code IN ('NULL', 'nan', '0') THEN 'sentinel'
    WHEN length(code) > 5 THEN 'long' WHEN length(code) < 5 THEN 'unpadded'
    WHEN code BETWEEN '13201' AND '13216' THEN 'district'
    WHEN code = '84000' THEN 'city_84000' ELSE 'five' END"""
CODE_QUALITY_REPORT_SQL = f"""
SELECT 'dotations' AS table_name, {_STATUS} AS status, count(*) AS n_lines
FROM (SELECT {zs('beneficiaire_code_insee')} AS code FROM dotations) GROUP BY 2
UNION ALL
SELECT 'fonds_vert', {_STATUS}, count(*)
FROM (SELECT {ws('code_commune')} AS code FROM fonds_vert) GROUP BY 2"""


def _amount(table: str, col: str, parsed: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name,
    CASE WHEN {col} IS NULL THEN 'null' WHEN {parsed} IS NULL THEN 'unparsed'
         WHEN {parsed} <= 0 THEN 'not_positive' ELSE 'positive' END AS status,
    count(*) AS n_lines FROM {table} GROUP BY 3"""


AMOUNT_PARSE_REPORT_SQL = " UNION ALL ".join(
    [
        _amount("dotations", "cout_ht", comma_number(zs("cout_ht"))),
        _amount("dotations", "subvention", comma_number(zs("subvention"))),
        _amount(
            "fonds_vert",
            "montant_engage",
            dot_number(ws("replace(replace(replace(montant_engage, ' ', ''), chr(160), ''), ',', '.')")),
        ),
        _amount("ademe_aides", "montant", dot_number(zs("montant"))),
    ]
)

SIREN_DECODE_CHECK_SQL = f"""{_with(_ademe_cte(False), CONTEXT_TABLE_CTES)},
pairs AS (SELECT substr(_id, 3, 5) AS published, substr(_id, 3, 2) || substr(_id, 6, 3) AS corrected,
          count(*) AS n FROM ademe_kept GROUP BY 1, 2),
known AS (SELECT DISTINCT code_insee FROM ofgl)
SELECT published, corrected, n, published = corrected AS same,
    published IN (SELECT code_insee FROM known) AS published_known,
    corrected IN (SELECT code_insee FROM known) AS corrected_known
FROM pairs"""

OVERRIDE_AUDIT_SQL = f"""{_with(CONTEXT_TABLE_CTES)},
merged AS (
    SELECT {ws('dossier')} AS dossier, arg_max(code_commune, batch) AS code_commune,
        CAST(max(batch) AS SMALLINT) AS batch, arg_max(dept, batch) AS dept
    FROM dossier_overrides WHERE {ws('dossier')} IS NOT NULL GROUP BY 1
),
lines AS (
    SELECT {ws('numero_dossier_ds')} AS dossier,
        CASE WHEN length({ws('code_commune')}) < 5 THEN lpad({ws('code_commune')}, 5, '0')
             ELSE {ws('code_commune')} END AS code
    FROM fonds_vert
),
per AS (
    SELECT dossier, count(*) AS n_lines,
        bool_or(code IN (SELECT code_insee FROM ofgl)) AS usable
    FROM lines GROUP BY 1
)
SELECT m.dossier, m.code_commune, m.batch, coalesce(p.n_lines, 0) AS n_lines,
    coalesce(p.usable, false) AS declared_usable,
    substr(m.code_commune, 1, 2) IS DISTINCT FROM m.dept AS moved_dept
FROM merged m LEFT JOIN per p ON m.dossier = p.dossier"""

GREEN_FUND_MEASURES_SQL = f"""{_with(OVERRIDES_MERGE_CTE, FV_CTE)}
SELECT CAST(vintage AS SMALLINT) AS vintage, _dem AS measure, count(*) AS n,
    {msum('_amount')} AS subventions
FROM fv_parts WHERE _amount > 0 GROUP BY 1, 2"""

LATE_LINE_TRACKING_SQL = f"""
WITH firsts AS (SELECT vintage, min(published_at) AS f FROM dotations GROUP BY 1)
SELECT d.vintage, min(d.published_at) AS first_release, max(d.published_at) AS last_release,
    count(*) AS n_lines, count(*) FILTER (WHERE d.published_at > f.f) AS n_late,
    count(*) FILTER (WHERE regexp_full_match({zs('d.exercice')}, '[0-9]{{4}}')
        AND TRY_CAST({zs('d.exercice')} AS INTEGER) < d.vintage) AS n_prior_year
FROM dotations d JOIN firsts f ON d.vintage = f.vintage GROUP BY 1"""

STREAM_COMMUNE_TOTALS_SQL = f"""{_with(_L)}
SELECT code_insee, count(*) AS n, {msum0('subvention')} AS subventions FROM ledger GROUP BY 1"""


COMMUNE_FEED_MIX_SQL = f"""{_with(_L)}, per_feed AS (
    SELECT code_insee, source, count(*) AS nb_projets, {msum0('subvention')} AS subventions
    FROM ledger GROUP BY 1, 2
)
SELECT *, subventions / nullif(sum(subventions) OVER (PARTITION BY code_insee), 0) AS share
FROM per_feed"""

BENEFICIARY_DEPARTMENT_SPREAD_SQL = f"""{_with(_L, NAMED_CTE)}
SELECT nom, count(DISTINCT substr(code_insee, 1, 2)) AS n_departements,
    count(DISTINCT code_insee) AS n_communes,
    list_sort(list(DISTINCT substr(code_insee, 1, 2))) AS departements,
    count(*) AS n, {msum0('g')} AS subv
FROM named GROUP BY nom"""

__all__ = [n for n in dir() if n.endswith("_SQL")]

_DATE = zs('"dateConvention"')
LOAD_AUDIT_SQL = f"""{_with(_L, CONTEXT_TABLE_CTES)},
dgcl_files AS (
    SELECT v.vintage, count(c.reason) AS q, count(c.vintage) - count(c.reason) AS loaded
    FROM (SELECT DISTINCT vintage FROM dotations) v
    LEFT JOIN dgcl_checked c ON v.vintage = c.vintage GROUP BY v.vintage
),
fv_files AS (
    SELECT v.vintage, count(f.exercice) AS loaded
    FROM (SELECT DISTINCT vintage FROM fonds_vert) v
    LEFT JOIN fv f ON v.vintage = f.exercice GROUP BY v.vintage
)
SELECT 'loaded.DGCL.' || vintage AS metric, loaded AS value FROM dgcl_files
UNION ALL SELECT 'loaded.FONDS_VERT.' || vintage, loaded FROM fv_files
UNION ALL SELECT 'loaded.ADEME', count(*) FROM ademe
UNION ALL SELECT 'overrides', count(*) FROM overrides_merged
UNION ALL SELECT 'repaired.84000', count(*) FILTER (WHERE code_insee = '84000') FROM unrepaired
UNION ALL SELECT 'repaired.district', count(*) FILTER (WHERE code_insee BETWEEN '13201' AND '13216') FROM unrepaired
UNION ALL SELECT 'repaired.ademe_marseille', count(*) FILTER (WHERE source = 'ADEME' AND code_insee = '13005'
    AND coalesce(contains(lower(beneficiaire_nom), 'marseille'), false)) FROM unrepaired
UNION ALL SELECT 'quarantined', sum(q) FROM dgcl_files
UNION ALL SELECT 'ademe.default_year', count(*) FILTER (WHERE NOT (
    coalesce(regexp_full_match({_DATE}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)
    AND try_strptime({_DATE}, '%Y-%m-%d') IS NOT NULL)) FROM ademe_kept
UNION ALL SELECT 'zonages.rows', count(*) FROM zonages
UNION ALL SELECT 'population.communes', count(*) FROM population
UNION ALL SELECT 'income.with_median', count(*) FROM filosofi WHERE revenu_median IS NOT NULL
UNION ALL SELECT 'zonages.duplicate_codes', count(*) FROM (SELECT code_insee FROM zonages GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'filosofi.duplicate_codes', count(*) FROM (SELECT code_insee FROM filosofi GROUP BY 1 HAVING count(*) > 1)"""

__all__ = [n for n in dir() if n.endswith("_SQL")]

SCHEME_YEAR_GROWTH_SQL = f"""{_with(_L)}, totals AS (
    SELECT substr(code_insee, 1, 2) AS departement, dispositif, exercice,
        {msum0('subvention')} AS total FROM ledger GROUP BY 1, 2, 3
)
SELECT departement, dispositif, exercice, total,
    lag(exercice) OVER w AS prev_exercice,
    total - lag(total) OVER w AS change,
    CASE WHEN lag(total) OVER w <> 0 THEN (total - lag(total) OVER w) / lag(total) OVER w END AS growth
FROM totals WINDOW w AS (PARTITION BY departement, dispositif ORDER BY exercice)"""

__all__ = [n for n in dir() if n.endswith("_SQL")]

COMMUNE_PEER_BENCHMARK_SQL = f"""{_with(_LS, CONTEXT_TABLE_CTES)},
per_head AS (
    SELECT s.code_insee, s.departement, p.strate, s.subventions_total / p.population AS subv_par_hab
    FROM summary s JOIN population p ON s.code_insee = p.code_insee
),
peers AS (
    SELECT departement, strate, count(*) AS nb_peers, median(subv_par_hab) AS peer_median
    FROM per_head GROUP BY 1, 2
)
SELECT h.code_insee, h.departement, h.strate, h.subv_par_hab, p.nb_peers, p.peer_median,
    CASE WHEN p.peer_median <> 0 THEN h.subv_par_hab / p.peer_median END AS ratio
FROM per_head h JOIN peers p
  ON h.departement = p.departement AND h.strate IS NOT DISTINCT FROM p.strate"""

__all__ = [n for n in dir() if n.endswith("_SQL")]
