"""Expected-result SQL (DuckDB) for the partner series and backtest layout.

Series are built in long form here (one row per partner, series and month,
interior months filled with 0), unlike the array form of the DataFrame code.
"""

from __future__ import annotations


def _idx(d: str) -> str:
    return f"(CAST(substr({d}, 1, 4) AS INTEGER) * 12 + CAST(substr({d}, 6, 2) AS INTEGER) - 1)"


def _label(i: str) -> str:
    return f"printf('%04d-%02d', ({i}) // 12, ({i}) % 12 + 1)"


SERIES_CTE = f"""
pm AS (
    SELECT country_code, {_idx('date')} AS m,
           CAST(sum(CASE WHEN trade_type = 'Import' THEN value_cad ELSE 0 END) AS DOUBLE) AS imp,
           CAST(sum(CASE WHEN trade_type = 'Export' THEN value_cad ELSE 0 END) AS DOUBLE) AS exp
    FROM fact_store WHERE country_code IS NOT NULL GROUP BY 1, 2),
span AS (SELECT country_code, min(m) AS m0, max(m) AS m1 FROM pm GROUP BY 1),
cal AS (SELECT country_code, m0, unnest(generate_series(m0, m1)) AS m FROM span),
filled AS (
    SELECT c.country_code, c.m0, c.m, coalesce(p.imp, 0) AS imp, coalesce(p.exp, 0) AS exp
    FROM cal c LEFT JOIN pm p ON p.country_code = c.country_code AND p.m = c.m),
long AS (
    SELECT country_code, 'imports' AS series, m, imp AS v FROM filled
    UNION ALL SELECT country_code, 'exports', m, exp FROM filled
    UNION ALL SELECT country_code, 'total', m, imp + exp FROM filled),
stats AS (
    SELECT country_code, series, count(*) AS n, max(m) AS mlast,
           max(v) FILTER (WHERE m = mlast_w) AS lastv,
           median(v) FILTER (WHERE m BETWEEN mlast_w - 3 AND mlast_w - 1) AS med
    FROM (SELECT *, max(m) OVER (PARTITION BY country_code, series) AS mlast_w FROM long)
    GROUP BY 1, 2),
flags AS (
    SELECT country_code, series, n, mlast, coalesce(n >= 6 AND med > 0 AND lastv < 0.5 * med, false) AS dropped
    FROM stats),
kept AS (
    SELECT l.* FROM long l JOIN flags f USING (country_code, series)
    WHERE NOT (f.dropped AND l.m = f.mlast)),
kept_span AS (SELECT country_code, series, min(m) AS k0, max(m) AS k1, count(*) AS nk FROM kept GROUP BY 1, 2)
"""

BILATERAL_SERIES_SQL = f"""
WITH {SERIES_CTE}
SELECT p.country_code, s.series, {_label('p.m')} AS month,
       CASE s.series WHEN 'imports' THEN p.imp WHEN 'exports' THEN p.exp ELSE p.imp + p.exp END AS value
FROM pm p, (VALUES ('imports'), ('exports'), ('total')) s(series)
"""

DROP_PARTIAL_MONTH_SQL = f"""
WITH {SERIES_CTE}
SELECT country_code, series, CAST(n AS INTEGER) AS n_points, {_label('mlast')} AS last_month, dropped FROM flags
"""

RECENT_HISTORY_SQL = f"""
WITH {SERIES_CTE}
SELECT country_code, series, {_label('m')} AS month, CAST(round_even(v, 0) AS BIGINT) AS actual
FROM kept
QUALIFY row_number() OVER (PARTITION BY country_code, series ORDER BY m DESC) <= 36
"""

SEASONAL_NAIVE_SQL = f"""
WITH {SERIES_CTE}
SELECT a.country_code, a.series, {_label('a.m')} AS month, a.v AS value, b.v AS naive
FROM long a LEFT JOIN long b ON b.country_code = a.country_code AND b.series = a.series AND b.m = a.m - 12
"""

NAIVE_FORECAST_SQL = f"""
WITH {SERIES_CTE},
targets AS (SELECT country_code, series, k1, CAST(h AS INTEGER) AS h FROM kept_span, range(1, 7) t(h))
SELECT t.country_code, t.series, t.h, {_label('t.k1 + t.h')} AS month,
       CASE WHEN k.v IS NULL THEN NULL ELSE CAST(round_even(greatest(k.v, 0), 0) AS BIGINT) END AS naive
FROM targets t LEFT JOIN kept k
  ON k.country_code = t.country_code AND k.series = t.series AND k.m = t.k1 + t.h - 12
"""

# Training starts of the model search and their minimum training lengths.
GRID_CTE = f"""
grid(start, min_train) AS (VALUES ('2019-01', 48), ('2021-01', 36)),
elig AS (
    SELECT s.country_code, s.series, g.start, g.min_train,
           CAST(count(k.m) AS INTEGER) AS n_points
    FROM kept_span s CROSS JOIN grid g
    LEFT JOIN kept k ON k.country_code = s.country_code AND k.series = s.series AND k.m >= {_idx('g.start')}
    GROUP BY ALL),
cutp AS (
    SELECT k.country_code, k.series, e.start, e.min_train, e.n_points AS n,
           CAST(row_number() OVER (PARTITION BY k.country_code, k.series, e.start ORDER BY k.m) - 1 AS INTEGER) AS pos,
           k.m, k.v
    FROM kept k JOIN elig e ON e.country_code = k.country_code AND e.series = k.series
    WHERE e.n_points >= e.min_train + 8 AND k.m >= {_idx('e.start')}),
folds AS (
    SELECT o.country_code, o.series, o.start, o.pos AS origin, CAST(h AS INTEGER) AS h, o.m AS m_origin
    FROM cutp o, range(1, 7) t(h)
    WHERE o.pos BETWEEN o.min_train AND o.n - 2 AND h <= least(6, o.n - 1 - o.pos))
"""

MODEL_ELIGIBILITY_SQL = f"""
WITH {SERIES_CTE},
{GRID_CTE}
SELECT country_code, series, start, min_train, n_points, n_points >= min_train + 8 AS eligible FROM elig
"""

ROLLING_ORIGINS_SQL = f"""
WITH {SERIES_CTE},
{GRID_CTE}
SELECT f.country_code, f.series, f.start, f.origin, f.h, {_label('f.m_origin')} AS train_end,
       {_label('t.m')} AS target_month, t.v AS actual
FROM folds f JOIN cutp t
  ON t.country_code = f.country_code AND t.series = f.series AND t.start = f.start AND t.pos = f.origin + f.h
"""

BASELINE_BACKTEST_SQL = f"""
WITH {SERIES_CTE},
{GRID_CTE},
errs AS (
    SELECT f.country_code, f.series, f.start, f.h,
           CASE WHEN t.v > 0 AND b.v IS NOT NULL THEN abs(t.v - b.v) / t.v * 100 END AS err
    FROM folds f
    JOIN cutp t ON t.country_code = f.country_code AND t.series = f.series AND t.start = f.start
               AND t.pos = f.origin + f.h
    LEFT JOIN cutp b ON b.country_code = f.country_code AND b.series = f.series AND b.start = f.start
                    AND b.pos = f.origin + f.h - 12)
SELECT country_code, series, start, h, avg(err) AS baseline_mape, CAST(count(err) AS INTEGER) AS n_errors
FROM errs GROUP BY ALL
"""
