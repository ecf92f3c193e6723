"""Reference SQL (DuckDB dialect) for the jobs that compare feeds, releases,
placements and communes.

As in ``analytics_sql``, each constant is one statement over the raw tables.
These compare all pairs where the jobs do not, so they suit small tables.
"""

from __future__ import annotations

from grantscope.operators.analytics_sql import CONTEXT_TABLE_CTES, SUMMARY_CTE, msum0
from grantscope.operators.ledger_sql import FV_CTE, LEDGER_CTES, OVERRIDES_MERGE_CTE, ws

_REPAIRED = """CASE WHEN _code = '84000' THEN '84007'
    WHEN _code BETWEEN '13201' AND '13216' THEN '13055' ELSE _code END"""


def _organisation(siren: str) -> str:
    return f"CASE WHEN regexp_full_match(substr({siren}, 1, 9), '[0-9]{{9}}') THEN substr({siren}, 1, 9) END"


def _words(title: str) -> str:
    return f"list_sort(list_distinct(regexp_extract_all(strip_accents(upper({title})), '[\\p{{L}}\\p{{Nd}}]+')))"


_PROJECTS = f"""
projects AS MATERIALIZED (
    SELECT row_number() OVER () AS line, _dossier AS dossier, CAST(vintage AS SMALLINT) AS exercice,
        {_REPAIRED} AS code_insee, _ben AS beneficiaire_nom, _amount AS subvention,
        {_organisation('_id')} AS org, {_words('nom_du_projet')} AS words
    FROM fv_parts WHERE _amount > 0
),
others AS MATERIALIZED (
    SELECT *, {_organisation('beneficiaire_siren')} AS org, {_words('intitule')} AS words
    FROM ledger WHERE source <> 'FONDS_VERT'
)"""

PRIOR_FUNDING_SQL = f"""WITH {LEDGER_CTES},{_PROJECTS},
by_commune AS (
    SELECT p.line, count(*) AS n, {msum0('o.subvention')} AS subv
    FROM projects p JOIN others o ON o.code_insee = p.code_insee AND o.exercice <= p.exercice GROUP BY p.line
),
by_org AS (
    SELECT p.line, count(*) AS n, {msum0('o.subvention')} AS subv
    FROM projects p JOIN others o ON o.org = p.org AND o.exercice <= p.exercice GROUP BY p.line
)
SELECT p.dossier, p.exercice, p.code_insee, p.beneficiaire_nom, p.subvention,
    coalesce(c.n, 0) AS commune_n, coalesce(c.subv, 0.0) AS commune_subv,
    coalesce(b.n, 0) AS porteur_n, coalesce(b.subv, 0.0) AS porteur_subv
FROM projects p LEFT JOIN by_commune c ON c.line = p.line LEFT JOIN by_org b ON b.line = p.line"""

COFUNDED_PROJECTS_SQL = f"""WITH {LEDGER_CTES},{_PROJECTS},
pairs AS (
    SELECT p.line, o.subvention, o.source, len(list_intersect(p.words, o.words)) AS shared,
        len(p.words) + len(o.words) AS total
    FROM projects p JOIN others o ON o.code_insee = p.code_insee
    WHERE len(p.words) > 0 AND len(o.words) > 0
),
found AS (
    SELECT line, count(*) AS n_matches, {msum0('subvention')} AS autres_subv,
        list_sort(list(DISTINCT source)) AS sources, max(shared / (total - shared)) AS similarite
    FROM pairs WHERE 5 * shared >= 4 * (total - shared) GROUP BY line
)
SELECT dossier, exercice, code_insee, subvention, n_matches, autres_subv, sources, similarite
FROM projects JOIN found USING (line)"""


def _first_release(table: str) -> str:
    return f"""{table} AS (
        SELECT * FROM main.{table} t
        WHERE published_at = (SELECT min(published_at) FROM main.{table} f WHERE f.vintage = t.vintage)
    )"""


RELEASE_CHANGES_SQL = f"""
WITH early AS MATERIALIZED (
    WITH {_first_release('dotations')}, {_first_release('fonds_vert')}, {LEDGER_CTES} SELECT * FROM ledger
),
late AS MATERIALIZED (WITH {LEDGER_CTES} SELECT * FROM ledger),
before AS (
    SELECT code_insee, dispositif, exercice, count(*) AS n, {msum0('subvention')} AS subv FROM early GROUP BY ALL
),
after AS (
    SELECT code_insee, dispositif, exercice, count(*) AS n, {msum0('subvention')} AS subv FROM late GROUP BY ALL
),
added AS (
    SELECT code_insee, dispositif, exercice, {msum0('subvention')} AS subv
    FROM (SELECT * FROM late EXCEPT ALL SELECT * FROM early) GROUP BY ALL
)
SELECT code_insee, dispositif, exercice, coalesce(b.n, 0) AS n_first, a.n AS n_now,
    coalesce(b.subv, 0.0) AS subv_first, a.subv AS subv_now, d.subv AS subv_added
FROM after a JOIN added d USING (code_insee, dispositif, exercice)
LEFT JOIN before b USING (code_insee, dispositif, exercice)"""

_LINES = "fonds_vert AS (SELECT * FROM numbered)"
_PLACES = f"SELECT line, {_REPAIRED} AS code, _amount AS subvention, _dossier AS dossier FROM fv_parts WHERE _amount > 0"
OVERRIDE_IMPACT_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM main.fonds_vert),
{OVERRIDES_MERGE_CTE},
placed AS MATERIALIZED (WITH {_LINES}, {FV_CTE} {_PLACES}),
declared AS MATERIALIZED (
    WITH {_LINES}, no_overrides AS (SELECT * FROM overrides_merged WHERE false),
    {FV_CTE.replace('overrides_merged', 'no_overrides')} {_PLACES}
),
guesses AS (
    SELECT DISTINCT m.dossier FROM overrides_merged m
    JOIN dossier_overrides o ON {ws('o.dossier')} = m.dossier AND o.batch = m.batch
    WHERE starts_with(o.source, 'dept_fallback:')
),
moved AS (
    SELECT p.code AS new, d.code AS old, coalesce(p.subvention, d.subvention) AS subvention,
        coalesce(p.dossier, d.dossier) IN (SELECT dossier FROM guesses) AS guess
    FROM placed p FULL JOIN declared d ON p.line = d.line WHERE p.code IS DISTINCT FROM d.code
),
ends AS (
    SELECT new AS code_insee, true AS gained, guess, subvention FROM moved WHERE new IS NOT NULL
    UNION ALL SELECT old, false, guess, subvention FROM moved WHERE old IS NOT NULL
)
SELECT code_insee, count(*) FILTER (WHERE gained) AS n_in,
    {msum0('CASE WHEN gained THEN subvention END')} AS subv_in,
    count(*) FILTER (WHERE NOT gained) AS n_out,
    {msum0('CASE WHEN NOT gained THEN subvention END')} AS subv_out,
    count(*) FILTER (WHERE gained AND guess) AS n_guess,
    {msum0('CASE WHEN gained AND guess THEN subvention END')} AS subv_guess
FROM ends GROUP BY code_insee"""

_MEASURES = ("people", "revenu_median", "dette", "depenses_equip", "recettes_fonct")
_SCALED = ", ".join(
    f"coalesce(({m} - avg({m}) OVER ()) / nullif(stddev_pop({m}) OVER (), 0), 0) AS {m}" for m in _MEASURES
)
SIMILAR_COMMUNES_SQL = f"""WITH {LEDGER_CTES},{SUMMARY_CTE},{CONTEXT_TABLE_CTES},
people AS (SELECT code_insee, max(population) AS n FROM ofgl GROUP BY 1 HAVING max(population) > 0),
income AS (SELECT code_insee, max(revenu_median) AS revenu_median FROM filosofi GROUP BY 1),
measures AS (
    SELECT code_insee, ln(n) AS people, revenu_median, dette / n AS dette,
        depenses_equip / n AS depenses_equip, recettes_fonct / n AS recettes_fonct
    FROM people JOIN income USING (code_insee) JOIN finances USING (code_insee)
    WHERE revenu_median + dette + depenses_equip + recettes_fonct IS NOT NULL
),
profiles AS MATERIALIZED (SELECT code_insee, {_SCALED} FROM measures),
pairs AS (
    SELECT a.code_insee, b.code_insee AS voisin, sqrt({" + ".join(f"(a.{m} - b.{m}) ** 2" for m in _MEASURES)}) AS distance
    FROM profiles a JOIN profiles b ON a.code_insee <> b.code_insee
    WHERE a.code_insee IN (SELECT code_insee FROM summary)
)
SELECT code_insee, CAST(row_number() OVER w AS INTEGER) AS rang, voisin, distance FROM pairs
WINDOW w AS (PARTITION BY code_insee ORDER BY distance, voisin)
QUALIFY rang <= 10"""
