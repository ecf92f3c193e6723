"""Reference SQL (DuckDB dialect) for the jobs that help plan and compare grants.

As in ``analytics_sql``, each constant is one statement over the raw tables.
"""

from __future__ import annotations

from grantscope.functions.text import fold_text
from grantscope.operators.analytics_sql import CONTEXT_TABLE_CTES, msum0
from grantscope.operators.ledger_sql import CONFORM_DGCL_SQL, LEDGER_CTES, dot_number, ws, zs

_FOLDED_WORDS = "regexp_extract_all(strip_accents(upper(intitule)), '[\\p{L}\\p{Nd}]+')"

GRANT_CUBE_SQL = f"""WITH {LEDGER_CTES}
SELECT substr(code_insee, 1, 2) AS departement, dispositif, exercice, count(DISTINCT code_insee) AS nb_communes,
    count(*) AS nb_projets, {msum0('subvention')} AS subventions, median(subvention) AS mediane_subvention
FROM ledger GROUP BY CUBE (substr(code_insee, 1, 2), dispositif, exercice)"""

GRANTS_VS_PAST_FINANCES_SQL = f"""WITH {LEDGER_CTES},
yearly AS (
    SELECT lpad({zs('com_code')}, 5, '0') AS code_insee, CAST({zs('exer')} AS SMALLINT) AS annee_finance,
        max(CASE WHEN contains(agregat, 'pargne brute') THEN amount END) AS epargne_brute,
        max(CASE WHEN contains(agregat, 'ncours de dette') THEN amount END) AS dette,
        max(CASE WHEN contains(agregat, 'quipement brut') THEN amount END) AS depenses_equip,
        max(CASE WHEN contains(agregat, 'ecettes de fonctionnement') THEN amount END) AS recettes_fonct
    FROM (SELECT *, {dot_number(zs('montant'))} AS amount FROM ofgl_communes)
    WHERE com_code IS NOT NULL AND regexp_full_match({zs('exer')}, '[0-9]{{4}}') GROUP BY 1, 2
)
SELECT l.code_insee, l.exercice, l.dispositif, l.intitule, l.subvention, y.* EXCLUDE (code_insee),
    CASE WHEN y.recettes_fonct <> 0 THEN l.subvention / y.recettes_fonct END AS part
FROM ledger l ASOF LEFT JOIN yearly y ON l.code_insee = y.code_insee AND l.exercice >= y.annee_finance"""

FUNDING_CONCENTRATION_SQL = f"""WITH {LEDGER_CTES},
totals AS (
    SELECT dispositif, exercice, code_insee, {msum0('subvention')} AS x FROM ledger GROUP BY ALL HAVING x > 0
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY dispositif, exercice ORDER BY x DESC) AS place,
        count(*) OVER (PARTITION BY dispositif, exercice) AS n FROM totals
),
apart AS (
    SELECT a.dispositif, a.exercice, avg(abs(a.x - b.x)) / (2 * avg(a.x)) AS gini
    FROM totals a JOIN totals b ON a.dispositif = b.dispositif AND a.exercice = b.exercice GROUP BY ALL
)
SELECT dispositif, exercice, count(*) AS nb_communes, {msum0('x')} AS subventions,
    sum(x) FILTER (WHERE place <= ceil(n / 10)) / sum(x) AS part_dixieme, any_value(gini) AS gini
FROM placed JOIN apart USING (dispositif, exercice) GROUP BY dispositif, exercice"""

_PHASE = " (?:PHASE|TRANCHE) (0[1-9]|[1-9][0-9]?) "
PROJECT_PHASES_SQL = f"""WITH {LEDGER_CTES},
worded AS (SELECT *, ' ' || array_to_string({_FOLDED_WORDS}, ' ') || ' ' AS words FROM ledger),
parts AS (
    SELECT *, trim(regexp_replace(words, '{_PHASE}', ' ')) AS projet,
        TRY_CAST(regexp_extract(words, '{_PHASE}', 1) AS INTEGER) AS phase FROM worded
)
SELECT code_insee, projet, list_sort(list(DISTINCT phase)) AS phases,
    list_filter(range(1, CAST(max(phase) AS BIGINT)), lambda i: NOT list_contains(list(phase), i)) AS manquantes,
    count(*) AS n, min(exercice) AS premiere_annee, max(exercice) AS derniere_annee, {msum0('subvention')} AS subv
FROM parts WHERE phase IS NOT NULL AND projet <> '' GROUP BY code_insee, projet HAVING count(DISTINCT phase) > 1"""


def title_search_sql(text: str, k: int) -> str:
    """The best ``k`` projects for the words of ``text``, by scoring every title."""
    asked = ", ".join(f"'{word}'" for word in sorted(set(fold_text(text).split())))
    return f"""WITH {LEDGER_CTES},
    worded AS (SELECT *, row_number() OVER () AS line, list_distinct({_FOLDED_WORDS}) AS words FROM ledger),
    held AS (SELECT line, unnest(list_intersect(words, [{asked}])) AS word FROM worded),
    worth AS (SELECT word, ln((SELECT count(*) FROM ledger) / count(*)) AS worth FROM held GROUP BY word),
    scored AS (SELECT line, sum(worth) AS score FROM held JOIN worth USING (word) GROUP BY line)
    SELECT CAST(row_number() OVER w AS INTEGER) AS rang, score, exercice, subvention FROM scored JOIN worded USING (line)
    WINDOW w AS (ORDER BY round(score, 9) DESC, exercice DESC, subvention DESC NULLS LAST) QUALIFY rang <= {k}"""


PROJECT_TITLE_SEARCH_SQL = title_search_sql("rénovation énergétique école", 20)

_SCHEME = ws("dispositif")
TERRITORY_GAPS_SQL = f"""WITH {LEDGER_CTES},{CONTEXT_TABLE_CTES},
listed AS (SELECT code_insee FROM ofgl UNION SELECT code_insee FROM zonages UNION SELECT code_insee FROM filosofi),
people AS (SELECT code_insee, max(population) AS population FROM ofgl WHERE population > 0 GROUP BY 1),
got AS (
    SELECT code_insee, count(*) AS n, {msum0('subvention')} AS subv, max(exercice) AS derniere_annee FROM ledger GROUP BY 1
)
SELECT c.code_insee, population, coalesce(n, 0) AS n, coalesce(subv, 0.0) AS subv,
    coalesce(subv, 0.0) / population AS subv_par_hab, derniere_annee,
    coalesce((SELECT list(DISTINCT {_SCHEME} ORDER BY {_SCHEME}) FROM ledger a WHERE {_SCHEME} NOT IN
        (SELECT {_SCHEME} FROM ledger b WHERE b.code_insee = c.code_insee)), []) AS dispositifs_absents,
    coalesce((SELECT list(DISTINCT exercice ORDER BY exercice) FROM ledger a WHERE exercice NOT IN
        (SELECT exercice FROM ledger b WHERE b.code_insee = c.code_insee)), []) AS annees_absentes
FROM listed c LEFT JOIN people USING (code_insee) LEFT JOIN got USING (code_insee)
WHERE substr(c.code_insee, 1, 2) IN ('04', '05', '06', '13', '83', '84')"""


def ledger_as_of_sql(day: str) -> str:
    """Ledger rows known before ``day``; needs the table ``dotations_saisies`` too."""
    before = f"published_at < TIMESTAMP '{day}'"
    signed = f"CASE WHEN regexp_full_match({zs('dateConvention')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({zs('dateConvention')} AS DATE) END"
    known = f"""dotations AS (SELECT * FROM main.dotations WHERE {before}),
    fonds_vert AS (SELECT * FROM main.fonds_vert WHERE {before}),
    ademe_aides AS (SELECT * FROM main.ademe_aides WHERE coalesce({signed} < DATE '{day}', true))"""
    waiting = f"""dotations AS (SELECT * FROM main.dotations_saisies WHERE {before}
        AND vintage NOT IN (SELECT vintage FROM main.dotations WHERE {before}))"""
    return f"""SELECT *, false AS provisoire FROM (WITH {known}, {LEDGER_CTES} SELECT * FROM ledger)
    UNION ALL SELECT * REPLACE (CASE WHEN code_insee = '84000' THEN '84007'
        WHEN code_insee BETWEEN '13201' AND '13216' THEN '13055' ELSE code_insee END AS code_insee), true
    FROM (WITH {waiting}, {CONFORM_DGCL_SQL.removeprefix('WITH ')})"""


LEDGER_AS_OF_SQL = ledger_as_of_sql("2025-01-01")
