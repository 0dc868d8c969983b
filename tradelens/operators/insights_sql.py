"""Expected-result SQL (DuckDB) for the analysts' questions."""

from __future__ import annotations

from tradelens.operators.release_sql import SELECTED_LINES_CTE
from tradelens.operators.series_sql import SERIES_CTE, _idx, _label

PARTNER_CHAPTER_SERIES_SQL = f"""
WITH f AS (SELECT *, {_idx('date')} AS m FROM fact_store WHERE trade_type IN ('Import', 'Export')),
pm AS (
    SELECT country_code, hs2, m,
           coalesce(sum(value_cad) FILTER (WHERE trade_type = 'Import'), 0) AS imp,
           coalesce(sum(value_cad) FILTER (WHERE trade_type = 'Export'), 0) AS exp
    FROM f WHERE country_code IS NOT NULL AND hs2 IS NOT NULL GROUP BY ALL),
span AS (SELECT country_code, hs2, min(m) AS m0, max(m) AS m1 FROM pm GROUP BY ALL),
cal AS (SELECT country_code, hs2, unnest(generate_series(m0, m1)) AS m FROM span),
filled AS (
    SELECT c.country_code, c.hs2, c.m, coalesce(p.imp, 0) AS imp, coalesce(p.exp, 0) AS exp,
           c.m IN (SELECT m FROM f) AS present
    FROM cal c LEFT JOIN pm p ON p.country_code = c.country_code AND p.hs2 = c.hs2 AND p.m = c.m)
SELECT country_code, hs2, 'imports' AS series, {_label('m')} AS month, CAST(CASE WHEN present THEN imp END AS BIGINT) AS value FROM filled
UNION ALL
SELECT country_code, hs2, 'exports', {_label('m')}, CAST(CASE WHEN present THEN exp END AS BIGINT) FROM filled
"""

IMPORT_DEPENDENCE_SQL = f"""
WITH {SELECTED_LINES_CTE},
p AS (
    SELECT hs_code, country_code, CAST(sum(value_cad) AS BIGINT) AS v
    FROM clean WHERE feed = 'imports' GROUP BY ALL HAVING sum(value_cad) > 0),
shares AS (
    SELECT *, sum(v) OVER (PARTITION BY hs_code) AS imports, v / sum(v) OVER (PARTITION BY hs_code) AS share,
           row_number() OVER (PARTITION BY hs_code ORDER BY v DESC, country_code ASC NULLS LAST) AS place
    FROM p)
SELECT s.hs_code, coalesce(any_value(n.name), 'HS ' || substr(s.hs_code, 1, 6)) AS name, CAST(any_value(imports) AS BIGINT) AS imports,
       CAST(count(*) AS INTEGER) AS partners, max(country_code) FILTER (WHERE place = 1) AS top_country_code,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares s LEFT JOIN product_names n ON n.code = s.hs_code GROUP BY s.hs_code
"""

TRADE_CHANGE_DRIVERS_SQL = f"""
WITH f AS (SELECT *, {_idx('date')} AS m FROM fact_store WHERE trade_type IN ('Import', 'Export')),
ends AS (SELECT min(m) AS m0, max(m) AS m1 FROM f),
cal AS (SELECT m0, m1, unnest(generate_series(m0, m1)) AS m FROM ends),
totals AS (SELECT c.m0, c.m1, c.m, coalesce(sum(f.value_cad), 0) AS v FROM cal c LEFT JOIN f ON f.m = c.m GROUP BY ALL),
rule AS (
    SELECT m0, m1, max(v) FILTER (WHERE m = m1) AS last_value, median(v) FILTER (WHERE m BETWEEN m1 - 3 AND m1 - 1) AS med
    FROM totals GROUP BY ALL),
latest AS (SELECT CASE WHEN m1 - m0 >= 5 AND med > 0 AND last_value < 0.5 * med THEN m1 - 1 ELSE m1 END AS l FROM rule),
sums AS (
    SELECT trade_type, country_code, hs2,
           CAST(coalesce(sum(value_cad) FILTER (WHERE m > l - 12), 0) AS BIGINT) AS current_cad,
           CAST(coalesce(sum(value_cad) FILTER (WHERE m <= l - 12), 0) AS BIGINT) AS previous_cad
    FROM f, latest WHERE m BETWEEN l - 23 AND l GROUP BY ALL),
base AS (SELECT trade_type AS flow, sum(previous_cad) AS v FROM sums GROUP BY ALL)
SELECT trade_type, country_code, hs2, current_cad, previous_cad, current_cad - previous_cad AS change_cad,
       CASE WHEN v > 0 THEN CAST(current_cad - previous_cad AS DOUBLE) / CAST(v AS DOUBLE) * 100 END AS contribution_pct
FROM sums JOIN base ON flow = trade_type
"""

FORECAST_REALIZED_ERROR_SQL = f"""
WITH {SERIES_CTE.replace('fact_store', 'later_store')},
arrived AS (
    SELECT p.*, CAST(CASE p.series WHEN 'imports' THEN imp WHEN 'exports' THEN exp ELSE imp + exp END AS BIGINT) AS actual
    FROM published_forecasts p
    JOIN pm ON pm.country_code = p.country_code AND pm.m = {_idx('p.month')}
    JOIN flags g ON g.country_code = p.country_code AND g.series = p.series
    WHERE NOT (g.dropped AND g.mlast = pm.m))
SELECT run_id, country_code, series, month, CAST({_idx('month')} - {_idx('trained_through')} AS INTEGER) AS h, forecast, actual,
       forecast - actual AS error,
       CASE WHEN actual > 0 THEN abs(forecast - actual) / actual * 100 END AS pct_error,
       CASE WHEN actual > 0 THEN abs(naive - actual) / actual * 100 END AS naive_pct_error,
       actual BETWEEN lower80 AND upper80 AS within80, actual BETWEEN lower95 AND upper95 AS within95
FROM arrived
"""
