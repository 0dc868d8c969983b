"""Expected-result SQL (DuckDB) for the questions about partners and for the
release audit."""

from __future__ import annotations

from tradelens.operators.merge_sql import MERGE_LEGACY_FACTS_SQL
from tradelens.operators.release_sql import HEADER_MAPPING_SQL, REJECTED_DETAIL_LINES_SQL, SELECTED_LINES_CTE, month_sql
from tradelens.operators.series_sql import _idx

PARTNER_HISTORY_SQL = f"""
WITH legacy AS ({MERGE_LEGACY_FACTS_SQL}),
bears AS (SELECT country_name AS n, min(country_code) AS code FROM fact_store WHERE country_code IS NOT NULL GROUP BY 1 HAVING count(DISTINCT country_code) = 1),
f AS (SELECT coalesce(country_code, (SELECT code FROM bears WHERE n = country_name)) AS code, country_name, date, trade_type, value_cad FROM fact_store),
l AS (SELECT coalesce(country_code, (SELECT code FROM bears WHERE n = country_name)) AS code, country_name, date, trade_type, value_cad FROM legacy),
l_new AS (
    SELECT * FROM l WHERE NOT EXISTS (
        SELECT 1 FROM f WHERE f.date = l.date AND f.trade_type = l.trade_type AND (f.code = l.code OR (f.code IS NULL AND l.code IS NULL AND f.country_name = l.country_name)))),
called AS (
    SELECT country_code AS c, country_name AS partner FROM fact_store WHERE country_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY date DESC, country_name) = 1),
every AS (SELECT * FROM f UNION ALL SELECT * FROM l_new)
SELECT code AS country_code, coalesce(partner, country_name) AS partner, date,
       CAST(coalesce(sum(value_cad) FILTER (WHERE trade_type = 'Import'), 0) AS BIGINT) AS imports,
       CAST(coalesce(sum(value_cad) FILTER (WHERE trade_type = 'Export'), 0) AS BIGINT) AS exports,
       exports - imports AS balance
FROM every LEFT JOIN called ON c = code WHERE trade_type IN ('Import', 'Export') GROUP BY 1, 2, 3
"""

LATEST_YEAR_CTE = f"""
f AS (SELECT *, {_idx('date')} AS m FROM fact_store WHERE trade_type IN ('Import', 'Export')),
ends AS (SELECT min(m) AS m0, max(m) AS m1 FROM f),
cal AS (SELECT m0, m1, unnest(generate_series(m1 - 3, m1)) AS m FROM ends),
totals AS (SELECT c.m0, c.m1, c.m, coalesce(sum(f.value_cad), 0) AS v FROM cal c LEFT JOIN f ON f.m = c.m GROUP BY ALL),
latest AS (
    SELECT CASE WHEN any_value(m1 - m0) >= 5 AND median(v) FILTER (WHERE m < m1) > 0 AND max(v) FILTER (WHERE m = m1) < 0.5 * median(v) FILTER (WHERE m < m1)
                THEN any_value(m1) - 1 ELSE any_value(m1) END AS l FROM totals)
"""

PARTNER_OPPORTUNITIES_SQL = f"""
WITH {LATEST_YEAR_CTE},
w AS (SELECT f.* FROM f, latest WHERE m BETWEEN l - 11 AND l AND country_code IS NOT NULL AND hs2 IS NOT NULL),
p AS (SELECT country_code, sum(value_cad) AS e FROM w WHERE trade_type = 'Export' GROUP BY 1),
c AS (SELECT hs2, sum(value_cad) AS e FROM w WHERE trade_type = 'Export' GROUP BY 1),
grid AS (SELECT country_code, hs2, CAST(p.e AS DOUBLE) * c.e AS product, (SELECT sum(e) FROM p) AS everything FROM p, c),
v AS (
    SELECT g.*, CAST(coalesce(sum(value_cad) FILTER (WHERE trade_type = 'Export'), 0) AS BIGINT) AS exports,
           CAST(coalesce(sum(value_cad) FILTER (WHERE trade_type = 'Import'), 0) AS BIGINT) AS imports
    FROM grid g LEFT JOIN w USING (country_code, hs2) GROUP BY ALL)
SELECT country_code, hs2, exports, imports, exports - imports AS balance, CASE WHEN everything > 0 THEN product / everything END AS expected,
       CASE WHEN everything > 0 AND product > 0 THEN exports / (product / everything) END AS strength
FROM v
"""

RECENT_MONTH_ESTIMATES_SQL = f"""
WITH a AS (SELECT *, (SELECT max({_idx('date')}) FROM fact_store) - {_idx('date')} AS age FROM fact_store),
b AS (SELECT *, (SELECT max({_idx('date')}) FROM later_store) - {_idx('date')} AS age FROM later_store),
early AS (SELECT trade_type, age, any_value(date) AS date, sum(value_cad) AS v FROM a WHERE age < 12 GROUP BY 1, 2),
final AS (SELECT trade_type, date, sum(value_cad) AS v FROM later_store GROUP BY 1, 2),
factors AS (SELECT e.trade_type, e.age, CASE WHEN e.v > 0 AND f.v > 0 THEN CAST(f.v AS DOUBLE) / e.v ELSE 1.0 END AS factor FROM early e LEFT JOIN final f USING (trade_type, date))
SELECT trade_type, country_code, date AS month, CAST(age AS INTEGER) AS age, CAST(sum(value_cad) AS BIGINT) AS value,
       coalesce(any_value(factor), 1.0) AS factor, CAST(sum(value_cad) AS BIGINT) * coalesce(any_value(factor), 1.0) AS estimate
FROM b LEFT JOIN factors USING (trade_type, age) WHERE age < 12 GROUP BY 1, 2, 3, 4
"""

AUDIT_RELEASES_SQL = f"""
WITH {SELECTED_LINES_CTE},
feeds(kind, feed) AS (VALUES ('trade_imp', 'imports'), ('trade_totexp', 'total_exports'), ('trade_domexp', 'domestic_exports')),
years AS (
    SELECT DISTINCT CAST(regexp_extract(archive, '([0-9]{{4}})', 1) AS INTEGER) AS release_year FROM release_members
    WHERE regexp_matches(archive, '^trade_(imp|totexp|domexp)_[0-9]{{4}}\\.zip$')),
chosen AS (SELECT release_year, feed, archive, member FROM picked WHERE role = 'detail'),
l AS (
    SELECT c.release_year, c.feed, d.*, CAST(substr({month_sql('d.ym')}, 1, 4) AS INTEGER) AS y, substr({month_sql('d.ym')}, 6, 2) AS month
    FROM detail_lines d JOIN chosen c USING (archive, member)),
latest AS (SELECT release_year, max(month) AS month FROM l WHERE y = release_year GROUP BY 1),
rejected AS (SELECT archive, member, count(*) AS n FROM ({REJECTED_DETAIL_LINES_SQL}) GROUP BY 1, 2),
mapped AS (SELECT archive, member, target, count(*) AS n FROM ({HEADER_MAPPING_SQL}) GROUP BY 1, 2, 3)
SELECT y.release_year, f.feed, c.member,
       (SELECT count(*) FROM mapped m WHERE m.archive = c.archive AND m.member = c.member AND n = 1 AND target IN ('ym', 'hs_raw', 'country_code', 'value_cad')) = 4 AS header_ok,
       (SELECT count(*) FROM l WHERE l.release_year = y.release_year AND l.feed = f.feed) AS lines,
       (SELECT count(*) - count(DISTINCT line_no) FROM l WHERE l.release_year = y.release_year AND l.feed = f.feed) AS repeated_lines,
       CAST(coalesce((SELECT max(n) FROM rejected r WHERE r.archive = c.archive AND r.member = c.member), 0) AS BIGINT) AS rejected_lines,
       (SELECT count(*) FROM l WHERE l.release_year = y.release_year AND l.feed = f.feed
           AND (country IS NULL OR country NOT IN (SELECT code FROM year_names n WHERE n.release_year = y.release_year))) AS unnamed_lines,
       CAST(coalesce(CAST((SELECT month FROM latest t WHERE t.release_year = y.release_year) AS INTEGER), 0)
            - (SELECT count(DISTINCT month) FROM l WHERE l.release_year = y.release_year AND l.feed = f.feed AND l.y = l.release_year) AS INTEGER) AS missing_months
FROM years y CROSS JOIN feeds f LEFT JOIN chosen c ON c.release_year = y.release_year AND c.feed = f.feed
"""
