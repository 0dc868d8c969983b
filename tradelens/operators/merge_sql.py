"""Expected-result SQL (DuckDB) for the store, batch and upsert queries."""

from __future__ import annotations

from tradelens.operators.release_sql import dollars_sql, strip_sql

SCAN_FACTS_SQL = """
SELECT date, trade_type, hs2, country_code, country_name, province, value_cad FROM fact_store
"""

MONTHS_PRESENT_SQL = """
SELECT DISTINCT date FROM fact_store WHERE date IS NOT NULL
"""

YEARS_WITHOUT_PROVINCE_CTE = f"""
no_province AS (
    SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year
    FROM fact_store WHERE trade_type = 'Export'
    GROUP BY 1
    HAVING NOT bool_or(province IS NOT NULL AND {strip_sql("province")} <> '' AND province <> 'None'))
"""

YEARS_WITHOUT_PROVINCE_SQL = f"""
WITH {YEARS_WITHOUT_PROVINCE_CTE}
SELECT year FROM no_province
"""

# Defaults: start year 2018, as-of date 2026-12-15, no forced reprocessing.
YEARS_TO_REFRESH_SQL = f"""
WITH {YEARS_WITHOUT_PROVINCE_CTE},
years AS (SELECT CAST(y AS INTEGER) AS year FROM range(2018, 2027) t(y)),
cal AS (SELECT year, printf('%04d-%02d', year, m) AS date FROM years, range(1, 13) s(m)),
present AS (SELECT DISTINCT date FROM fact_store),
missing AS (
    SELECT c.year, CAST(count(*) FILTER (WHERE p.date IS NULL) AS INTEGER) AS missing_months
    FROM cal c LEFT JOIN present p ON p.date = c.date GROUP BY c.year),
flags AS (
    SELECT m.year, m.missing_months, (n.year IS NOT NULL) AS no_province, (m.year = 2026) AS current
    FROM missing m LEFT JOIN no_province n ON n.year = m.year)
SELECT year, missing_months, no_province, current FROM flags
WHERE current OR missing_months > 0 OR no_province
"""

COERCE_BATCH_VALUES_SQL = f"""
SELECT file_name, row_index, value_cad AS value_text, {dollars_sql("value_cad")} AS value_cad
FROM staged_batches
"""

LEGACY_CTE = f"""
legacy AS (
    SELECT file_name, row_index, month AS date,
           upper(substr(flow, 1, 1)) || lower(substr(flow, 2)) AS trade_type,
           CAST(NULL AS VARCHAR) AS hs2, CAST(NULL AS VARCHAR) AS country_code, partner AS country_name,
           CAST(NULL AS VARCHAR) AS province, {dollars_sql("value_cad")} AS value_cad
    FROM legacy_batches)
"""

NORMALIZE_LEGACY_SQL = f"""
WITH {LEGACY_CTE}
SELECT * FROM legacy
"""

BATCHES_CTE = f"""
{LEGACY_CTE},
batches AS (
    SELECT file_name, row_index, date, trade_type, hs2, country_code, country_name, province,
           {dollars_sql("value_cad")} AS value_cad
    FROM staged_batches
    UNION ALL SELECT * FROM legacy)
"""

SCAN_BATCHES_SQL = f"""
WITH {BATCHES_CTE}
SELECT * FROM batches
"""

MERGE_LEGACY_FACTS_SQL = f"""
WITH {LEGACY_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, trade_type, country_name
                                 ORDER BY file_name DESC, row_index DESC) AS rn
    FROM legacy)
SELECT date, trade_type, hs2, country_code, country_name, province, value_cad FROM ranked WHERE rn = 1
"""


def upsert_sql(batches: str) -> str:
    """Stored facts then ``batches``: last arrival per key wins."""
    return f"""
rows AS (
    SELECT 0 AS src, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS row_index,
           date, trade_type, hs2, country_code, country_name, province, value_cad FROM fact_store
    UNION ALL
    SELECT 1, file_name, row_index, date, trade_type, hs2, country_code, country_name, province, value_cad
    FROM {batches}),
keyed AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY date, trade_type, hs2 IS NULL, hs2,
                            CASE WHEN hs2 IS NOT NULL THEN country_code END,
                            CASE WHEN hs2 IS NOT NULL THEN province END,
                            CASE WHEN hs2 IS NULL THEN country_name END
               ORDER BY src DESC, file_name DESC NULLS LAST, row_index DESC NULLS LAST) AS rn
    FROM rows)
SELECT date, trade_type, hs2, country_code, country_name, province, value_cad FROM keyed WHERE rn = 1
"""


MERGE_FACTS_SQL = f"""
WITH {BATCHES_CTE},
{upsert_sql("batches")}
"""


REVISION_IMPACT_SQL = f"""
WITH {BATCHES_CTE},
rows AS (
    SELECT 0 AS src, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS row_index,
           date, trade_type, hs2, country_code, country_name, province, value_cad FROM fact_store
    UNION ALL
    SELECT 1, file_name, row_index, date, trade_type, hs2, country_code, country_name, province, value_cad
    FROM batches),
keyed AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY date, trade_type, hs2 IS NULL, hs2,
                            CASE WHEN hs2 IS NOT NULL THEN country_code END,
                            CASE WHEN hs2 IS NOT NULL THEN province END,
                            CASE WHEN hs2 IS NULL THEN country_name END
               ORDER BY src DESC, file_name DESC NULLS LAST, row_index DESC NULLS LAST) AS rn,
           max(CASE WHEN src = 0 THEN value_cad END) OVER (
               PARTITION BY date, trade_type, hs2 IS NULL, hs2,
                            CASE WHEN hs2 IS NOT NULL THEN country_code END,
                            CASE WHEN hs2 IS NOT NULL THEN province END,
                            CASE WHEN hs2 IS NULL THEN country_name END) AS stored_value,
           bool_or(src = 0) OVER (
               PARTITION BY date, trade_type, hs2 IS NULL, hs2,
                            CASE WHEN hs2 IS NOT NULL THEN country_code END,
                            CASE WHEN hs2 IS NOT NULL THEN province END,
                            CASE WHEN hs2 IS NULL THEN country_name END) AS in_store
    FROM rows),
touched AS (SELECT * FROM keyed WHERE rn = 1 AND src = 1)
SELECT date, trade_type,
       CAST(count(*) FILTER (WHERE NOT in_store) AS BIGINT) AS new_keys,
       CAST(count(*) FILTER (WHERE in_store AND stored_value <> value_cad) AS BIGINT) AS revised_keys,
       CAST(count(*) FILTER (WHERE in_store AND stored_value = value_cad) AS BIGINT) AS unchanged_keys,
       CAST(coalesce(sum(stored_value), 0) AS BIGINT) AS stored_value,
       CAST(sum(value_cad) AS BIGINT) AS merged_value,
       CAST(sum(value_cad) - coalesce(sum(stored_value), 0) AS BIGINT) AS delta
FROM touched GROUP BY date, trade_type
"""

# The stream must end with the batch merge of the fact table and the staged
# batches (no legacy rows): the last arrival per fact key wins.
INCREMENTAL_INGEST_SQL = """
WITH staged AS (
    SELECT file_name, row_index, date, trade_type, hs2, country_code, country_name, province,
           CASE WHEN regexp_matches(regexp_replace(value_cad, '^\\s+|\\s+$', '', 'g'),
                                    '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(trunc(CAST(regexp_replace(value_cad, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) AS BIGINT)
                ELSE 0 END AS value_cad
    FROM staged_batches),
rows AS (
    SELECT 0 AS src, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS row_index,
           date, trade_type, hs2, country_code, country_name, province, value_cad FROM fact_store
    UNION ALL
    SELECT 1, file_name, row_index, date, trade_type, hs2, country_code, country_name, province, value_cad
    FROM staged),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, trade_type, hs2, country_code, province
                                 ORDER BY src DESC, file_name DESC NULLS LAST, row_index DESC NULLS LAST) AS rn
    FROM rows)
SELECT date, trade_type, hs2, country_code, country_name, province, value_cad FROM ranked WHERE rn = 1
"""

CURRENT_TOTALS_SQL = f"""
WITH final AS ({INCREMENTAL_INGEST_SQL}),
code AS (SELECT *, trim(province, ' ' || chr(9) || chr(10)) AS p FROM final WHERE trade_type IN ('Import', 'Export')),
m AS (
    SELECT 'partner' AS dimension, country_name AS member, date, trade_type, value_cad FROM code
    UNION ALL SELECT 'chapter', hs2, date, trade_type, value_cad FROM code
    UNION ALL SELECT 'province', CASE WHEN p IS NULL OR lower(p) IN ('', 'none', 'nan') THEN 'ZZ' ELSE p END, date, trade_type, value_cad FROM code)
SELECT dimension, member, date, CAST(coalesce(sum(value_cad) FILTER (WHERE trade_type = 'Import'), 0) AS BIGINT) AS imports,
       CAST(coalesce(sum(value_cad) FILTER (WHERE trade_type = 'Export'), 0) AS BIGINT) AS exports
FROM m GROUP BY 1, 2, 3
"""
