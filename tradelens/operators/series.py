"""Partner time series and their backtest layout.

A series is one row per (partner code, flow series) holding its monthly
values as an array that starts at month index ``m0``; interior months with
no rows are filled with 0 so that positions and calendar months agree. The
array is bounded by the number of months in the data, not by its volume, so
even a partner holding a third of all facts stays a single modest row; the
facts are pre-aggregated to one row per partner and month before they are
gathered. After that, trimming, seasonal lags, history and fold layout are
array expressions on that row: no further shuffle, and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import EXPORT, IMPORT, month_index, month_label
from tradelens.session import literal_frame

HORIZON = 6
HISTORY_MONTHS = 36
SEASON = 12
SERIES = ("imports", "exports", "total")


@dataclass(frozen=True)
class Start:
    """A candidate training start and the minimum training length there."""

    start: str
    min_train: int


TRAINING_STARTS: tuple[Start, ...] = (Start("2019-01", 48), Start("2021-01", 36))


def partner_months(facts: DataFrame) -> DataFrame:
    """Imports and exports per partner code and month (a missing flow is 0)."""
    rows = facts.where(F.col("country_code").isNotNull())
    v, t = F.col("value_cad"), F.col("trade_type")
    return rows.groupBy("country_code", "date").agg(
        F.sum(F.when(t == IMPORT, v).otherwise(0)).cast("double").alias("imports"),
        F.sum(F.when(t == EXPORT, v).otherwise(0)).cast("double").alias("exports"),
    )


def absent_months(facts: DataFrame) -> list[int]:
    """Month indexes between the first and the last month of the facts that no
    partner has rows for: data that is missing, not trade (a short list)."""
    present = {r.m for r in facts.select(month_index("date").alias("m")).distinct().collect()} - {None}
    return sorted(set(range(min(present), max(present))) - present) if present else []


def _three(imports: Column, exports: Column) -> Column:
    return F.array(
        F.struct(F.lit("imports").alias("series"), imports.alias("v")),
        F.struct(F.lit("exports").alias("series"), exports.alias("v")),
        F.struct(F.lit("total").alias("series"), (imports + exports).alias("v")),
    )


def bilateral_series(facts: DataFrame) -> DataFrame:
    """Long table of the three series per partner code; months without rows
    are absent here."""
    pm = partner_months(facts)
    return pm.select("country_code", F.col("date").alias("month"),
                     F.explode(_three(F.col("imports"), F.col("exports"))).alias("s")).select(
        "country_code", "s.series", "month", F.col("s.v").alias("value"))


def series_table(facts: DataFrame) -> DataFrame:
    """One row per partner series with filled values and the partial-month test.

    Columns: country_code, series, m0 (month index of the first value),
    values (filled), n_points, last_month, dropped (the last month looks
    partial: at least 6 points and below half the median of the three before
    it), kept (values without that month) and nk (its length).
    """
    rows = facts.where(F.col("country_code").isNotNull())
    v, t = F.col("value_cad"), F.col("trade_type")
    pm = rows.groupBy("country_code", month_index("date").alias("m")).agg(
        F.sum(F.when(t == IMPORT, v).otherwise(0)).cast("double").alias("imports"),
        F.sum(F.when(t == EXPORT, v).otherwise(0)).cast("double").alias("exports"),
    ).where(F.col("m").isNotNull())
    per = pm.groupBy("country_code").agg(
        F.min("m").alias("m0"),
        F.max("m").alias("m1"),
        F.map_from_entries(F.collect_list(F.struct("m", F.struct("imports", "exports")))).alias("by_month"),
    )
    zero = F.struct(F.lit(0.0).alias("imports"), F.lit(0.0).alias("exports"))
    filled = per.select(
        "country_code", "m0",
        F.transform(F.sequence("m0", "m1"), lambda k: F.coalesce(F.col("by_month")[k], zero)).alias("pts"),
    )
    imports = F.transform("pts", lambda p: p["imports"])
    exports = F.transform("pts", lambda p: p["exports"])
    both = F.array(
        F.struct(F.lit("imports").alias("series"), imports.alias("values")),
        F.struct(F.lit("exports").alias("series"), exports.alias("values")),
        F.struct(F.lit("total").alias("series"),
                 F.transform(F.arrays_zip(imports.alias("i"), exports.alias("e")),
                             lambda z: z["i"] + z["e"]).alias("values")),
    )
    s = filled.select("country_code", "m0", F.explode(both).alias("s")).select(
        "country_code", "s.series", "m0", "s.values")
    n = F.size("values")
    last = F.try_element_at("values", F.lit(-1))
    median3 = F.try_element_at(F.array_sort(F.slice("values", F.greatest(n - 3, F.lit(1)), 3)), F.lit(2))
    dropped = (n >= 6) & (median3 > 0) & (last < 0.5 * median3)
    s = s.withColumn("n_points", n.cast("int")).withColumn("dropped", F.coalesce(dropped, F.lit(False)))
    s = s.withColumn("last_month", month_label(F.col("m0") + n - 1))
    kept = F.when(F.col("dropped"), F.slice("values", 1, n - 1)).otherwise(F.col("values"))
    return s.withColumn("kept", kept).withColumn("nk", F.size("kept").cast("int"))


def drop_partial_month(series: DataFrame) -> DataFrame:
    return series.select("country_code", "series", "n_points", "last_month", "dropped")


def recent_history(series: DataFrame, months: int = HISTORY_MONTHS) -> DataFrame:
    """The last ``months`` kept points per series, rounded half-even."""
    first = F.greatest(F.col("nk") - (months - 1), F.lit(1))
    tail = series.select("country_code", "series", "m0", first.alias("p1"),
                         F.posexplode(F.slice("kept", first, months)).alias("pos", "v"))
    return tail.select(
        "country_code", "series",
        month_label(F.col("m0") + F.col("p1") - 1 + F.col("pos")).alias("month"),
        F.bround("v").cast("bigint").alias("actual"),
    )


def history_array(months: int = HISTORY_MONTHS) -> Column:
    """The same history as an array of (month, actual), built in place."""
    first = F.greatest(F.col("nk") - (months - 1), F.lit(1))
    length = F.col("nk") - first + 1
    return F.transform(
        F.sequence(F.lit(0), length - 1),
        lambda i: F.struct(
            month_label(F.col("m0") + first - 1 + i).alias("month"),
            F.bround(F.try_element_at("kept", first + i)).cast("bigint").alias("actual"),
        ),
    )


def seasonal_naive(series: DataFrame) -> DataFrame:
    """Every point with the value twelve months earlier (null before the start)."""
    pts = series.select("country_code", "series", "m0", "values", F.posexplode("values").alias("pos", "value"))
    naive = F.when(F.col("pos") >= SEASON, F.try_element_at("values", F.col("pos") - (SEASON - 1)))
    return pts.select("country_code", "series", month_label(F.col("m0") + F.col("pos")).alias("month"),
                      "value", naive.alias("naive"))


def naive_forecast(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Seasonal-naive values for the ``horizon`` months after the last kept
    month, clamped at 0 and rounded half-even."""
    h = series.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    back = F.col("nk") - 1 + F.col("h") - SEASON  # 0-based position a season back
    value = F.when((back >= 0) & (back < F.col("nk")), F.try_element_at("kept", back + 1))
    return h.select(
        "country_code", "series", F.col("h").cast("int").alias("h"),
        month_label(F.col("m0") + F.col("nk") - 1 + F.col("h")).alias("month"),
        F.bround(F.when(value.isNotNull(), F.greatest(value, F.lit(0.0)))).cast("bigint").alias("naive"),
    )


def starts_frame(spark, starts: tuple[Start, ...] = TRAINING_STARTS) -> DataFrame:
    return literal_frame(spark, [(i, s.start, s.min_train) for i, s in enumerate(starts)],
                         "start_no int, start string, min_train int")


def model_eligibility(series: DataFrame, starts: tuple[Start, ...] = TRAINING_STARTS) -> DataFrame:
    """Per series and training start: kept points from the start on, and
    whether they reach ``min_train + 8``."""
    grid = F.broadcast(starts_frame(series.sparkSession, starts))  # a parameter list
    s = series.crossJoin(grid)
    offset = F.greatest(month_index(F.col("start")) - F.col("m0"), F.lit(0))
    s = s.withColumn("offset", offset.cast("int"))
    s = s.withColumn("n_cut", F.greatest(F.col("nk") - F.col("offset"), F.lit(0)).cast("int"))
    return s.withColumn("eligible", F.col("n_cut") >= F.col("min_train") + 8)


def cut_series(series: DataFrame, starts: tuple[Start, ...] = TRAINING_STARTS) -> DataFrame:
    """Eligible (series, start) pairs with the kept values from the start on
    (``cut``) and the month index of their first point (``c0``)."""
    e = model_eligibility(series, starts).where("eligible")
    return e.select(
        "country_code", "series", "start_no", "start", "min_train", "n_cut", "m0", "nk", "kept",
        (F.col("m0") + F.col("offset")).alias("c0"),
        F.slice("kept", F.col("offset") + 1, F.col("n_cut")).alias("cut"),
    )


def rolling_origins(cuts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Backtest folds: origins ``min_train .. n-2``, each predicting
    ``1 .. min(horizon, n-1-o)`` steps; with the actual and the seasonal-naive
    value (the cut series twelve positions before the target)."""
    o = cuts.select("*", F.explode(F.sequence("min_train", F.col("n_cut") - 2)).alias("origin"))
    f = o.select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(horizon), F.col("n_cut") - 1 - F.col("origin"))))
                 .alias("h"))
    target = F.col("origin") + F.col("h")
    return f.select(
        "country_code", "series", "start_no", "start",
        F.col("origin").cast("int").alias("origin"), F.col("h").cast("int").alias("h"),
        month_label(F.col("c0") + F.col("origin")).alias("train_end"),
        month_label(F.col("c0") + target).alias("target_month"),
        F.try_element_at("cut", target + 1).alias("actual"),
        F.when(target >= SEASON, F.try_element_at("cut", target - SEASON + 1)).alias("naive"),
    )


def baseline_backtest(folds: DataFrame) -> DataFrame:
    """Seasonal-naive MAPE per series, start and horizon over every fold."""
    a, nv = F.col("actual"), F.col("naive")
    err = F.when((a > 0) & nv.isNotNull(), F.abs(a - nv) / a * 100.0)
    return folds.groupBy("country_code", "series", "start", "h").agg(
        F.avg(err).alias("baseline_mape"), F.count(err).cast("int").alias("n_errors")
    )
