"""Expected result of refreshing the fact store, as SQL over the input tables."""

from __future__ import annotations

from tradelens.operators.merge_sql import YEARS_TO_REFRESH_SQL
from tradelens.operators.release_sql import INGEST_RELEASE_SQL, RESIDUAL_CTE

REFRESH_STORE_SQL = f"""
WITH {RESIDUAL_CTE},
chosen AS (SELECT year FROM ({YEARS_TO_REFRESH_SQL})),
covered AS (
    SELECT DISTINCT release_year AS year, CASE feed WHEN 'imports' THEN 'Import' ELSE 'Export' END AS flow
    FROM picked WHERE role = 'detail' AND feed IN ('imports', 'total_exports')
    AND release_year IN (SELECT year FROM chosen)),
fresh AS (
    SELECT date, trade_type, hs2, country_code, arg_max(country_name, release_year) AS country_name, province,
           CAST(sum(value_cad) AS BIGINT) AS value_cad
    FROM ({INGEST_RELEASE_SQL}) i JOIN covered c ON c.flow = i.trade_type AND c.year = TRY_CAST(substr(i.date, 1, 4) AS INTEGER)
    GROUP BY date, trade_type, hs2, country_code, province)
SELECT date, trade_type, hs2, country_code, country_name, province, value_cad FROM fact_store f
WHERE NOT EXISTS (SELECT 1 FROM fresh n WHERE n.date = f.date AND n.trade_type = f.trade_type)
UNION ALL
SELECT * FROM fresh
"""
