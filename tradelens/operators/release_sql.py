"""Expected-result SQL (DuckDB) for the release, cleaning and reconciliation
queries, written independently of the DataFrame code as a check on it.
Tables are read as views named after them."""

from __future__ import annotations


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def dollars_sql(x: str) -> str:
    """Decimal text truncated toward zero; anything else 0."""
    t = strip_sql(x)
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN CAST(trunc(CAST({t} AS DOUBLE)) AS BIGINT) ELSE 0 END")


def month_sql(ym: str) -> str:
    return f"(substr(lpad({ym}, 6, '0'), 1, 4) || '-' || substr(lpad({ym}, 6, '0'), 5, 2))"


# Member choice: per archive and role the smallest position whose name holds
# the role's code (and ends in .csv for detail and control members).
SELECTED_MEMBERS_CTE = """
roles(kind, role, pattern, csv_only, feed, trade_type, width) AS (VALUES
    ('trade_imp', 'detail', 'TRDF014_', true, 'imports', 'Import', 10),
    ('trade_totexp', 'detail', 'TRDF017_', true, 'total_exports', 'Export', 8),
    ('trade_domexp', 'detail', 'TRDF020_', true, 'domestic_exports', 'Export', 2),
    ('trade_imp', 'control', 'TRDF022_', true, 'imports', 'Import', NULL),
    ('trade_totexp', 'control', 'TRDF021_', true, 'total_exports', 'Export', NULL),
    (NULL, 'lookup', 'CtyDesc', false, NULL, NULL, NULL)),
members_kind AS (
    SELECT DISTINCT archive, position, member,
           regexp_extract(archive, '^(.*)_[0-9]{4}\\.zip$', 1) AS kind
    FROM release_members),
role_hits AS (
    SELECT m.archive, r.role, m.member, m.position, r.feed, r.trade_type, r.width
    FROM members_kind m JOIN roles r
      ON (r.kind IS NULL OR r.kind = m.kind)
     AND contains(m.member, r.pattern)
     AND (NOT r.csv_only OR ends_with(m.member, '.csv'))),
picked AS (
    SELECT archive, role,
           CAST(regexp_extract(archive, '([0-9]{4})', 1) AS INTEGER) AS release_year,
           arg_min(member, position) AS member, min(position) AS position,
           any_value(feed) AS feed, any_value(trade_type) AS trade_type, any_value(width) AS width
    FROM role_hits GROUP BY archive, role)
"""

SELECT_MEMBERS_SQL = f"""
WITH {SELECTED_MEMBERS_CTE}
SELECT archive, role, release_year, member, position FROM picked
"""

HEADER_MAPPING_SQL = """
WITH h AS (
    SELECT archive, member, arg_min(header, position) AS header
    FROM release_members WHERE header IS NOT NULL GROUP BY archive, member),
c AS (
    SELECT archive, member,
           string_split(CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END, ',') AS names
    FROM h),
e AS (
    SELECT archive, member, generate_subscripts(names, 1) AS column_no, unnest(names) AS name FROM c),
t AS (
    SELECT *, CASE
        WHEN contains(lower(name), 'year') OR contains(lower(name), 'mois') THEN 'ym'
        WHEN starts_with(lower(name), 'hs') THEN 'hs_raw'
        WHEN contains(lower(name), 'country') OR contains(lower(name), 'pays') THEN 'country_code'
        WHEN contains(lower(name), 'province') THEN 'province'
        WHEN contains(lower(name), 'state') OR contains(lower(name), 'tat') THEN 'state'
        WHEN contains(lower(name), 'value') OR contains(lower(name), 'valeur') THEN 'value_cad'
      END AS target
    FROM e)
SELECT archive, member, CAST(column_no AS INTEGER) AS column_no, name, target,
       (target IS NOT NULL AND count(*) OVER (PARTITION BY archive, member, target) > 1) AS duplicate_target
FROM t
"""

_LOOKUP_RE = "^([A-Z]{2})\\s+[0-9]+\\s+[0-9]{6}\\s+[0-9]{6}\\s+(.+?)(?:\\s{3,}|$)"

COUNTRY_LOOKUP_CTE = f"""
lookup_lines AS (
    SELECT archive, line_no,
           CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
    FROM country_lines),
lookup_parsed AS (
    SELECT archive, line_no,
           regexp_extract(line, '{_LOOKUP_RE}', 1) AS code,
           {strip_sql(f"regexp_extract(line, '{_LOOKUP_RE}', 2)")} AS name
    FROM lookup_lines
    WHERE length(line) >= 10 AND regexp_matches(line, '{_LOOKUP_RE}')),
lookup AS (
    SELECT archive, code, arg_max(name, line_no) AS name FROM lookup_parsed GROUP BY archive, code),
year_names AS (
    SELECT CAST(regexp_extract(archive, '([0-9]{{4}})', 1) AS INTEGER) AS release_year, code, name
    FROM lookup WHERE regexp_matches(archive, '^trade_imp_[0-9]{{4}}\\.zip$'))
"""

COUNTRY_LOOKUP_SQL = f"""
WITH {COUNTRY_LOOKUP_CTE}
SELECT archive, code, name FROM lookup
"""

SELECTED_LINES_CTE = f"""
{SELECTED_MEMBERS_CTE},
{COUNTRY_LOOKUP_CTE},
sel_lines AS (
    SELECT d.*, p.release_year, p.feed, p.width
    FROM detail_lines d JOIN picked p ON p.archive = d.archive AND p.member = d.member AND p.role = 'detail'),
clean AS (
    SELECT l.archive, l.member, l.line_no, l.release_year, l.feed,
           {month_sql("l.ym")} AS date,
           lpad(l.hs_code, l.width, '0') AS hs_code,
           substr(lpad(l.hs_code, l.width, '0'), 1, 2) AS hs2,
           l.country AS country_code,
           coalesce(n.name, 'Other (' || coalesce(l.country, 'nan') || ')') AS country_name,
           CASE WHEN l.feed = 'total_exports' THEN NULL
                WHEN l.province IN ('nan', '<NA>') THEN NULL ELSE l.province END AS province,
           {dollars_sql("l.value")} AS value_cad
    FROM sel_lines l LEFT JOIN year_names n ON n.release_year = l.release_year AND n.code = l.country
    WHERE l.hs_code IS NOT NULL AND length(l.hs_code) <= l.width),
rollup AS (
    SELECT release_year, feed, date,
           CASE WHEN feed = 'imports' THEN 'Import' ELSE 'Export' END AS trade_type,
           hs2, country_code, country_name, province, CAST(sum(value_cad) AS BIGINT) AS value_cad
    FROM clean GROUP BY ALL)
"""

CLEAN_DETAIL_LINES_SQL = f"""
WITH {SELECTED_LINES_CTE}
SELECT * FROM clean
"""

REJECTED_DETAIL_LINES_SQL = f"""
WITH {SELECTED_LINES_CTE}
SELECT archive, member, line_no, hs_code, value,
       CASE WHEN hs_code IS NULL THEN 'null_code' ELSE 'too_long' END AS reason
FROM sel_lines WHERE hs_code IS NULL OR length(hs_code) > width
"""

LABEL_COUNTRY_SQL = f"""
WITH {SELECTED_LINES_CTE},
codes AS (SELECT DISTINCT release_year, country FROM sel_lines)
SELECT c.release_year, c.country AS country_code,
       coalesce(n.name, 'Other (' || coalesce(c.country, 'nan') || ')') AS country_name
FROM codes c LEFT JOIN year_names n ON n.release_year = c.release_year AND n.code = c.country
"""

ROLLUP_DETAIL_SQL = f"""
WITH {SELECTED_LINES_CTE}
SELECT release_year, feed, date, trade_type, hs2, country_code, country_name, province, value_cad FROM rollup
"""

RESIDUAL_CTE = f"""
{SELECTED_LINES_CTE},
both_years AS (
    SELECT release_year FROM picked WHERE role = 'detail' AND feed IN ('total_exports', 'domestic_exports')
    GROUP BY release_year HAVING count(DISTINCT feed) = 2),
dom AS (SELECT * FROM rollup WHERE feed = 'domestic_exports' AND release_year IN (SELECT release_year FROM both_years)),
tot AS (SELECT * FROM rollup WHERE feed = 'total_exports' AND release_year IN (SELECT release_year FROM both_years)),
tot_k AS (SELECT release_year, date, hs2, country_code, country_name, sum(value_cad) AS v FROM tot GROUP BY ALL),
dom_k AS (SELECT release_year, date, hs2, country_code, country_name, sum(value_cad) AS v FROM dom GROUP BY ALL),
residual AS (
    SELECT t.release_year, t.date, t.hs2, t.country_code, t.country_name, CAST(NULL AS VARCHAR) AS province,
           true AS is_residual, CAST(t.v - coalesce(d.v, 0) AS BIGINT) AS value_cad
    FROM tot_k t LEFT JOIN dom_k d
      ON t.release_year = d.release_year AND t.date IS NOT DISTINCT FROM d.date
     AND t.hs2 IS NOT DISTINCT FROM d.hs2 AND t.country_code IS NOT DISTINCT FROM d.country_code
     AND t.country_name IS NOT DISTINCT FROM d.country_name),
split AS (
    SELECT release_year, date, hs2, country_code, country_name, province, false AS is_residual, value_cad FROM dom
    UNION ALL SELECT * FROM residual)
"""

ALLOCATE_RESIDUAL_SQL = f"""
WITH {RESIDUAL_CTE}
SELECT * FROM split
"""

CONTROL_CTE = f"""
{SELECTED_MEMBERS_CTE},
control AS (
    SELECT p.release_year, p.trade_type, {month_sql("c.ym")} AS date,
           CAST(sum({dollars_sql("c.value")}) AS BIGINT) AS ref_total
    FROM control_lines c JOIN picked p ON p.archive = c.archive AND p.member = c.member AND p.role = 'control'
    GROUP BY ALL)
"""

CONTROL_TOTALS_SQL = f"""
WITH {CONTROL_CTE}
SELECT * FROM control
"""

RECONCILE_CTE = f"""
{SELECTED_LINES_CTE},
control AS (
    SELECT p.release_year, p.trade_type, {month_sql("c.ym")} AS date,
           CAST(sum({dollars_sql("c.value")}) AS BIGINT) AS ref_total
    FROM control_lines c JOIN picked p ON p.archive = c.archive AND p.member = c.member AND p.role = 'control'
    GROUP BY ALL),
controlled AS (SELECT DISTINCT release_year, trade_type FROM picked WHERE role = 'control'),
detail AS (
    SELECT release_year, CASE WHEN feed = 'imports' THEN 'Import' ELSE 'Export' END AS trade_type, date,
           CAST(sum(value_cad) AS BIGINT) AS detail_total
    FROM clean WHERE feed IN ('imports', 'total_exports') GROUP BY ALL),
matched AS (
    SELECT coalesce(d.release_year, c.release_year) AS release_year,
           coalesce(d.trade_type, c.trade_type) AS trade_type,
           coalesce(d.date, c.date) AS date,
           coalesce(d.detail_total, 0) AS detail_total,
           coalesce(c.ref_total, 0) AS ref_total
    FROM detail d FULL OUTER JOIN control c
      ON d.release_year = c.release_year AND d.trade_type = c.trade_type AND d.date IS NOT DISTINCT FROM c.date),
report AS (
    SELECT m.release_year, m.trade_type, m.date, CAST(m.detail_total AS BIGINT) AS detail_total,
           CAST(CASE WHEN k.release_year IS NOT NULL THEN m.ref_total END AS BIGINT) AS ref_total
    FROM matched m LEFT JOIN controlled k ON k.release_year = m.release_year AND k.trade_type = m.trade_type),
reconciled AS (
    SELECT release_year, trade_type, date, detail_total, ref_total,
           CAST(ref_total - detail_total AS BIGINT) AS gap_cad,
           round_even(CAST(ref_total - detail_total AS DOUBLE)
                      / CASE WHEN ref_total = 0 THEN 1 ELSE ref_total END * 100, 2) AS gap_pct
    FROM report)
"""

RECONCILE_RELEASE_SQL = f"""
WITH {RECONCILE_CTE}
SELECT * FROM reconciled
"""

RECONCILE_SUMMARY_SQL = f"""
WITH {RECONCILE_CTE},
s AS (SELECT trade_type, CAST(sum(detail_total) AS BIGINT) AS detail_total,
             CAST(sum(ref_total) AS BIGINT) AS ref_total
      FROM reconciled GROUP BY trade_type)
SELECT trade_type, detail_total, ref_total,
       CASE WHEN ref_total IS NOT NULL AND ref_total <> 0 THEN CAST(ref_total - detail_total AS BIGINT) END AS gap_cad,
       CASE WHEN ref_total IS NOT NULL AND ref_total <> 0
            THEN CAST(ref_total - detail_total AS DOUBLE) / ref_total * 100 END AS gap_pct
FROM s
"""

INGEST_RELEASE_SQL = f"""
WITH {RESIDUAL_CTE},
dom_years AS (SELECT DISTINCT release_year FROM picked WHERE role = 'detail' AND feed = 'domestic_exports'),
exports AS (
    SELECT release_year, date, hs2, country_code, country_name, province, value_cad FROM split
    UNION ALL
    SELECT release_year, date, hs2, country_code, country_name, province, value_cad FROM rollup
    WHERE feed = 'total_exports' AND release_year NOT IN (SELECT release_year FROM dom_years)),
facts AS (
    SELECT release_year, date, 'Import' AS trade_type, hs2, country_code, country_name, province, value_cad
    FROM rollup WHERE feed = 'imports'
    UNION ALL
    SELECT release_year, date, 'Export', hs2, country_code, country_name, province, value_cad FROM exports)
SELECT release_year, date, trade_type, hs2, country_code, country_name, province,
       CAST(sum(value_cad) AS BIGINT) AS value_cad
FROM facts GROUP BY ALL
"""

TOP_PRODUCTS_SQL = f"""
WITH {SELECTED_LINES_CTE},
p AS (
    SELECT hs_code,
           CAST(sum(CASE WHEN feed = 'imports' THEN value_cad ELSE 0 END) AS BIGINT) AS imports,
           CAST(sum(CASE WHEN feed = 'total_exports' THEN value_cad ELSE 0 END) AS BIGINT) AS exports
    FROM clean WHERE feed IN ('imports', 'total_exports') GROUP BY hs_code),
f AS (
    SELECT hs_code, imports, exports, imports + exports AS total,
           CASE WHEN length(hs_code) = 10
                THEN substr(hs_code, 1, 4) || '.' || substr(hs_code, 5, 2) || '.' || substr(hs_code, 7, 2) || ' ' || substr(hs_code, 9, 2)
                ELSE substr(hs_code, 1, 4) || '.' || substr(hs_code, 5, 2) || '.' || substr(hs_code, 7, 2) END AS hs
    FROM p)
SELECT f.hs, coalesce(n.name, 'HS ' || substr(f.hs_code, 1, 6)) AS name, f.imports, f.exports, f.total
FROM f LEFT JOIN product_names n ON n.code = f.hs_code
ORDER BY f.total DESC, f.hs ASC
LIMIT 100
"""


RECONCILE_CHAPTERS_SQL = f"""
WITH {SELECTED_LINES_CTE},
controlled AS (SELECT DISTINCT release_year, trade_type FROM picked WHERE role = 'control'),
detail AS (
    SELECT release_year, CASE WHEN feed = 'imports' THEN 'Import' ELSE 'Export' END AS trade_type, date, hs2,
           sum(value_cad) AS v
    FROM clean WHERE feed IN ('imports', 'total_exports') GROUP BY ALL),
control AS (
    SELECT p.release_year, p.trade_type, {month_sql("c.ym")} AS date,
           CASE WHEN length(c.hs2) <= 2 THEN lpad(c.hs2, 2, '0') END AS hs2,
           sum({dollars_sql("c.value")}) AS v
    FROM control_lines c JOIN picked p ON p.archive = c.archive AND p.member = c.member AND p.role = 'control'
    GROUP BY ALL),
matched AS (
    SELECT coalesce(d.release_year, c.release_year) AS release_year,
           coalesce(d.trade_type, c.trade_type) AS trade_type,
           coalesce(d.date, c.date) AS date, coalesce(d.hs2, c.hs2) AS hs2,
           CAST(coalesce(d.v, 0) AS BIGINT) AS detail_total, CAST(coalesce(c.v, 0) AS BIGINT) AS ref_total
    FROM detail d FULL OUTER JOIN control c
      ON d.release_year = c.release_year AND d.trade_type = c.trade_type
     AND d.date IS NOT DISTINCT FROM c.date AND d.hs2 IS NOT DISTINCT FROM c.hs2)
SELECT m.release_year, m.trade_type, m.date, m.hs2, m.detail_total, m.ref_total,
       CAST(m.ref_total - m.detail_total AS BIGINT) AS gap_cad
FROM matched m JOIN controlled k ON k.release_year = m.release_year AND k.trade_type = m.trade_type
"""
