"""Expected-result SQL (DuckDB) for the reporting queries over the fact store."""

from __future__ import annotations

from tradelens.operators.release_sql import strip_sql

FLOWS = """
CAST(sum(CASE WHEN trade_type = 'Import' THEN value_cad ELSE 0 END) AS BIGINT) AS imports,
CAST(sum(CASE WHEN trade_type = 'Export' THEN value_cad ELSE 0 END) AS BIGINT) AS exports
"""

COMMODITY = "CASE WHEN f.hs2 IS NULL THEN 'Total' ELSE coalesce(c.commodity, 'HS ' || f.hs2) END"

CODE = (f"CASE WHEN province IS NULL OR {strip_sql('province')} = '' "
        f"OR lower({strip_sql('province')}) IN ('none', 'nan') THEN 'ZZ' ELSE {strip_sql('province')} END")

PROVINCE_NAME = "CASE WHEN s.code = 'ZZ' THEN 'Unspecified (re-exports)' ELSE coalesce(p.name, s.code) END"


def _idx(d: str) -> str:
    return f"(CAST(substr({d}, 1, 4) AS INTEGER) * 12 + CAST(substr({d}, 6, 2) AS INTEGER) - 1)"


def _label(i: str) -> str:
    return f"printf('%04d-%02d', ({i}) // 12, ({i}) % 12 + 1)"


WINDOW_CTE = f"""
win AS (SELECT max({_idx('date')}) AS last FROM fact_store),
recent AS (SELECT f.* FROM fact_store f, win WHERE {_idx('f.date')} BETWEEN win.last - 11 AND win.last)
"""

LABELLED_CTE = f"""
labelled AS (
    SELECT f.*, {COMMODITY} AS commodity FROM fact_store f LEFT JOIN chapter_names c ON c.hs2 = f.hs2),
has_chapter AS (SELECT bool_or(hs2 IS NOT NULL) AS ok FROM fact_store)
"""

DISPLAY_COLUMNS_SQL = f"""
SELECT f.date, f.trade_type, f.hs2, f.country_code, f.country_name, f.province, f.value_cad,
       coalesce(f.country_name, 'Unknown') AS partner, {COMMODITY} AS commodity
FROM fact_store f LEFT JOIN chapter_names c ON c.hs2 = f.hs2
"""

BUCKET_PROVINCE_SQL = f"""
SELECT date, trade_type, hs2, country_code, country_name, province, value_cad, {CODE} AS code
FROM fact_store WHERE trade_type IN ('Import', 'Export')
"""

LABEL_PROVINCE_SQL = f"""
WITH s AS (SELECT DISTINCT {CODE} AS code FROM fact_store WHERE trade_type IN ('Import', 'Export'))
SELECT s.code, {PROVINCE_NAME} AS name FROM s LEFT JOIN province_names p ON p.code = s.code
"""

TRAILING_MONTHS_SQL = f"""
WITH {WINDOW_CTE}
SELECT date, trade_type, hs2, country_code, country_name, province, value_cad FROM recent
"""

MONTHLY_SQL = f"""
SELECT date, imports, exports, exports - imports AS balance
FROM (SELECT date, {FLOWS} FROM fact_store WHERE date IS NOT NULL GROUP BY date)
"""

COUNTRIES_SQL = f"""
SELECT partner, imports, exports, imports + exports AS total
FROM (SELECT country_name AS partner, {FLOWS} FROM fact_store WHERE country_name IS NOT NULL GROUP BY 1)
"""

TOP_PARTNERS_CTE = """
partner_totals AS (
    SELECT country_name AS partner,
           CAST(sum(CASE WHEN trade_type IN ('Import', 'Export') THEN value_cad ELSE 0 END) AS BIGINT) AS total
    FROM fact_store WHERE country_name IS NOT NULL GROUP BY 1),
top_p AS (
    SELECT CAST(row_number() OVER (ORDER BY total DESC, partner ASC) AS INTEGER) AS rank, partner, total
    FROM partner_totals QUALIFY rank <= 20)
"""

TOP_PARTNERS_SQL = f"""
WITH {TOP_PARTNERS_CTE}
SELECT rank, partner, total FROM top_p
"""

COUNTRIES_MONTHLY_SQL = f"""
WITH {TOP_PARTNERS_CTE}
SELECT date, partner, imports, exports, imports + exports AS total
FROM (SELECT date, country_name AS partner, {FLOWS} FROM fact_store
      WHERE country_name IN (SELECT partner FROM top_p) GROUP BY 1, 2)
"""

COMMODITIES_SQL = f"""
WITH {LABELLED_CTE}
SELECT commodity, imports, exports, imports + exports AS total
FROM (SELECT commodity, {FLOWS} FROM labelled GROUP BY commodity)
WHERE (SELECT ok FROM has_chapter)
"""

TOP_COMMODITIES_CTE = f"""
{LABELLED_CTE},
commodity_totals AS (
    SELECT commodity,
           CAST(sum(CASE WHEN trade_type IN ('Import', 'Export') THEN value_cad ELSE 0 END) AS BIGINT) AS total
    FROM labelled GROUP BY 1),
top_c AS (
    SELECT CAST(row_number() OVER (ORDER BY total DESC, commodity ASC) AS INTEGER) AS rank, commodity, total
    FROM commodity_totals WHERE (SELECT ok FROM has_chapter) QUALIFY rank <= 20)
"""

TOP_COMMODITIES_SQL = f"""
WITH {TOP_COMMODITIES_CTE}
SELECT rank, commodity, total FROM top_c
"""

COMMODITIES_MONTHLY_SQL = f"""
WITH {TOP_COMMODITIES_CTE}
SELECT date, commodity, imports, exports, imports + exports AS total
FROM (SELECT date, commodity, {FLOWS} FROM labelled
      WHERE commodity IN (SELECT commodity FROM top_c) GROUP BY 1, 2)
"""

PROVINCES_SQL = f"""
WITH {WINDOW_CTE},
s AS (SELECT {CODE} AS code, {FLOWS} FROM recent WHERE trade_type IN ('Import', 'Export') GROUP BY 1)
SELECT s.code, s.imports, s.exports, {PROVINCE_NAME} AS name, s.imports + s.exports AS total,
       {_label('win.last - 11')} AS period_start, {_label('win.last')} AS period_end
FROM s LEFT JOIN province_names p ON p.code = s.code, win
"""

PROVINCES_COMMODITIES_SQL = f"""
WITH {WINDOW_CTE},
s AS (SELECT {CODE} AS code, hs2, {FLOWS} FROM recent
      WHERE trade_type IN ('Import', 'Export') AND hs2 IS NOT NULL GROUP BY 1, 2)
SELECT s.code, s.hs2, s.imports, s.exports, coalesce(c.commodity, 'HS ' || s.hs2) AS commodity,
       s.imports + s.exports AS total
FROM s LEFT JOIN chapter_names c ON c.hs2 = s.hs2
"""

PROVINCES_MONTHLY_SQL = f"""
WITH s AS (SELECT date, {CODE} AS code, {FLOWS} FROM fact_store
           WHERE trade_type IN ('Import', 'Export') AND date IS NOT NULL GROUP BY 1, 2)
SELECT s.date, s.code, s.imports, s.exports, {PROVINCE_NAME} AS name, s.imports + s.exports AS total
FROM s LEFT JOIN province_names p ON p.code = s.code
"""

PROVINCES_COMMODITIES_MONTHLY_SQL = f"""
WITH s AS (SELECT date, {CODE} AS code, hs2, {FLOWS} FROM fact_store
           WHERE trade_type IN ('Import', 'Export') AND date IS NOT NULL AND hs2 IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.date, s.code, s.hs2, s.imports, s.exports, coalesce(c.commodity, 'HS ' || s.hs2) AS commodity,
       s.imports + s.exports AS total
FROM s LEFT JOIN chapter_names c ON c.hs2 = s.hs2
"""

# Run stamp and source label are the published defaults of the query.
METADATA_SQL = """
SELECT '2026-12-15T06:00:00Z' AS last_updated,
       'Official monthly merchandise trade releases' AS data_source,
       min(date) AS first_period, max(date) AS last_period, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(CASE WHEN trade_type = 'Export' AND province IS NOT NULL THEN value_cad END), 0) AS BIGINT)
           AS export_domestic_by_province_cad,
       CAST(coalesce(sum(CASE WHEN trade_type = 'Export' AND province IS NULL THEN value_cad END), 0) AS BIGINT)
           AS export_re_export_not_allocated_cad
FROM fact_store
"""

HS2_SUMMARY_SQL = f"""
WITH s AS (SELECT hs2, {FLOWS} FROM fact_store WHERE hs2 IS NOT NULL GROUP BY hs2)
SELECT s.hs2, coalesce(c.commodity, 'HS ' || s.hs2) AS hs2_name, s.imports, s.exports, s.imports + s.exports AS total
FROM s LEFT JOIN chapter_names c ON c.hs2 = s.hs2
"""

# Default range: 2025-01 to 2025-12, inclusive.
PERIOD_TOTALS_SQL = f"""
SELECT partner, imports, exports, imports + exports AS total
FROM (SELECT country_name AS partner, {FLOWS} FROM fact_store
      WHERE country_name IS NOT NULL AND date BETWEEN '2025-01' AND '2025-12' GROUP BY 1)
"""

# Default partner of the profile.
PARTNER_PROFILE_SQL = f"""
SELECT date, imports, exports, imports + exports AS total, exports - imports AS balance
FROM (SELECT date, {FLOWS} FROM fact_store WHERE country_name = 'Federated Republic of Orvania' GROUP BY date)
"""

PARTNER_COMMODITY_FLOWS_SQL = f"""
WITH s AS (SELECT country_name AS partner, hs2, {FLOWS} FROM fact_store
           WHERE country_name IS NOT NULL AND hs2 IS NOT NULL GROUP BY 1, 2)
SELECT s.partner, s.hs2, coalesce(c.commodity, 'HS ' || s.hs2) AS commodity, s.imports, s.exports,
       s.imports + s.exports AS total, s.exports - s.imports AS balance
FROM s LEFT JOIN chapter_names c ON c.hs2 = s.hs2
"""
