"""Model search, backtest scoring and forecasts for every partner series.

Series × training start × model order is a table of independent fits. Each
row carries its own training array (bounded by the number of months), so the
fits run as one ``mapInPandas`` stage over an explicitly repartitioned
table: the rows are tiny but costly, and adaptive execution would otherwise
coalesce them into a single task. One fit row covers all rolling origins of
its candidate plus a refit on the whole cut series. The winning model of each
series is then fitted once more, by exact likelihood. Everything
around the fits (fold layout, errors, scores, selection, labels, report) is
DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import likelihood, sarima
from tradelens.functions.columns import month_label
from tradelens.session import literal_frame
from tradelens.operators.series import HORIZON, SEASON, TRAINING_STARTS, Start, history_array

RELIABLE_MAPE = 15.0


@dataclass(frozen=True)
class Order:
    """A seasonal ARIMA order (p,1,1)(0,1,1)12; ``ar`` selects p = 1."""

    ar: bool

    @property
    def label(self) -> str:
        return f"SARIMA({1 if self.ar else 0},1,1)(0,1,1)12 on log"


MODEL_ORDERS: tuple[Order, ...] = (Order(False), Order(True))

FIT_SCHEMA = (
    "country_code string, series string, start string, cand_no int, origin int, h int, ok boolean, "
    "forecast double, lower80 double, upper80 double, lower95 double, upper95 double, "
    "phi double, theta double, seasonal_theta double, sigma2 double, actual double, naive double"
)


def candidates(spark, starts: tuple[Start, ...] = TRAINING_STARTS, orders: tuple[Order, ...] = MODEL_ORDERS) -> DataFrame:
    """The model grid in search order: every order for each start in turn;
    ties in score go to the earlier candidate."""
    rows = []
    for i, s in enumerate(starts):
        for j, o in enumerate(orders):
            rows.append((i * len(orders) + j, i, o.ar, f"{o.label}, train from {s.start[:4]}"))
    return literal_frame(spark, rows, "cand_no int, start_no int, ar boolean, model string")


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["country_code", "series", "start", "cand_no", "origin", "h", "ok",
            "forecast", "lower80", "upper80", "lower95", "upper95", "phi", "theta", "seasonal_theta", "sigma2", "actual", "naive"]
    for pdf in batches:
        parts = []
        for r in pdf.itertuples(index=False):
            y = np.asarray(r.cut, dtype=float)
            n = len(y)
            origins = np.arange(int(r.min_train), n)
            horizons = np.minimum(HORIZON, n - 1 - origins)
            horizons[-1] = HORIZON  # the final refit forecasts past the data
            results = sarima.fit_and_forecast(y, origins, horizons, bool(r.ar))
            o_col, h_col, ok_col, vals = [], [], [], []
            for o, h, res in zip(origins, horizons, results):
                o_col.append(np.full(h, o))
                h_col.append(np.arange(1, h + 1))
                ok_col.append(np.full(h, res is not None))
                if res is None:
                    vals.append(np.full((h, 9), np.nan))
                else:
                    bands, params, sigma2 = res
                    vals.append(np.column_stack([bands, np.tile(np.r_[params, sigma2], (h, 1))]))
            v = np.vstack(vals)
            # Months without data count as 0 here, and those beyond the series are unknown.
            known = np.concatenate([np.full(SEASON, np.nan), np.nan_to_num(y), np.full(HORIZON, np.nan)])
            target = np.concatenate(o_col) + np.concatenate(h_col) + SEASON
            parts.append(pd.DataFrame({
                "country_code": r.country_code, "series": r.series, "start": r.start,
                "cand_no": np.int32(r.cand_no),
                "origin": np.concatenate(o_col).astype(np.int32), "h": np.concatenate(h_col).astype(np.int32),
                "ok": np.concatenate(ok_col),
                "forecast": v[:, 0], "lower80": v[:, 1], "upper80": v[:, 2], "lower95": v[:, 3], "upper95": v[:, 4],
                "phi": v[:, 5], "theta": v[:, 6], "seasonal_theta": v[:, 7], "sigma2": v[:, 8],
                "actual": known[target], "naive": known[target - SEASON],
            }))
        yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=cols)


def _with_gaps(cuts: DataFrame, absent: list[int] | None) -> DataFrame:
    """Training values with nan in the months of which the store holds nothing."""
    if not absent:
        return cuts
    return cuts.withColumn("cut", F.transform("cut", lambda v, i: F.when((F.col("c0") + i).isin(absent), F.lit(float("nan"))).otherwise(v)))


def fit_table(cuts: DataFrame, tasks: int | None = None,
              orders: tuple[Order, ...] = MODEL_ORDERS, starts: tuple[Start, ...] = TRAINING_STARTS,
              absent: list[int] | None = None) -> DataFrame:
    """Point forecasts and 80%/95% bands for every candidate and origin.

    ``absent`` lists the months (see :func:`month_index`) of which the store
    holds nothing at all. The fits skip them; any other month without rows is
    one without trade.

    Origins ``min_train .. n-2`` are the backtest folds; origin ``n-1`` is the
    final refit on the whole cut series, forecasting ``HORIZON`` months.
    ``ok`` is false for a failed fit (non-positive value in the window or a
    non-finite result). ``actual`` and ``naive`` are the target month's value
    and that of a year before, where the cut series has them.
    """
    spark = cuts.sparkSession
    grid = F.broadcast(candidates(spark, starts, orders))  # a parameter list
    cuts = _with_gaps(cuts, absent)
    work = cuts.join(grid, "start_no").select("country_code", "series", "start", "cand_no", "ar", "min_train", "cut")
    tasks = tasks or max(2 * spark.sparkContext.defaultParallelism, 2)
    return work.repartition(tasks).mapInPandas(_fit_batches, FIT_SCHEMA)


def sarima_forecast(fits: DataFrame, cuts: DataFrame, spark_candidates: DataFrame) -> DataFrame:
    """Fits with their training end and target months, the model name, and
    each window's fitted coefficients and residual variance."""
    months = cuts.select("country_code", "series", "start", "c0")
    out = fits.join(months, ["country_code", "series", "start"]).join(
        F.broadcast(spark_candidates.select("cand_no", "model")), "cand_no")
    return out.select(
        "country_code", "series", "start", "cand_no", "model", "origin", "h",
        month_label(F.col("c0") + F.col("origin")).alias("train_end"),
        month_label(F.col("c0") + F.col("origin") + F.col("h")).alias("target_month"),
        F.col("ok").alias("fit_ok"), "forecast", "lower80", "upper80", "lower95", "upper95",
        "phi", "theta", "seasonal_theta", "sigma2",
    )


def backtest_metrics(fits: DataFrame) -> DataFrame:
    """Per series, candidate and horizon: model MAPE and MAE and baseline MAPE
    over the folds whose fit succeeded (a failed fit drops its origin for the
    baseline too). Folds with a non-positive actual are skipped; a horizon
    without errors is null."""
    f, a = fits.where("actual is not null"), F.col("actual")
    use = F.col("ok") & (a > 0)
    return f.groupBy("country_code", "series", "start", "cand_no", "h").agg(
        (F.avg(F.when(use, F.abs(F.col("forecast") - a) / a)) * 100.0).alias("mape"),
        F.avg(F.when(use, F.abs(F.col("forecast") - a))).alias("mae"),
        (F.avg(F.when(use & F.col("naive").isNotNull(), F.abs(F.col("naive") - a) / a)) * 100.0).alias("baseline_mape"),
        F.count(F.when(use, 1)).cast("int").alias("n_errors"),
    )


def candidate_scores(metrics: DataFrame, grid: DataFrame) -> DataFrame:
    """Unweighted mean of the non-null per-horizon MAPEs (not a pooled mean),
    with the candidate's model name from ``grid``."""
    names = F.broadcast(grid.select("cand_no", "model"))  # a parameter list
    return metrics.groupBy("country_code", "series", "start", "cand_no").agg(
        F.avg("mape").alias("score"),
        F.avg("baseline_mape").alias("baseline_score"),
        F.map_from_entries(F.collect_list(F.struct("h", "mape"))).alias("mape_by_h"),
        F.map_from_entries(F.collect_list(F.struct("h", "mae"))).alias("mae_by_h"),
        F.map_from_entries(F.collect_list(F.struct("h", "baseline_mape"))).alias("baseline_by_h"),
    ).join(names, "cand_no")


def select_model(scores: DataFrame) -> DataFrame:
    """Per series the candidate with the lowest score; ties to the earlier
    candidate. Series whose every candidate lacks a score have no row."""
    scored = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    best = scored.groupBy("country_code", "series").agg(
        F.min_by(F.struct(*[c for c in scored.columns if c not in ("country_code", "series")]),
                 F.struct("score", "cand_no")).alias("b")
    )
    return best.select("country_code", "series", "b.*")


def _refit(fits: DataFrame, cuts: DataFrame) -> DataFrame:
    """Final refits: origin n-1 of each candidate, with its success flag."""
    last = cuts.select("country_code", "series", "start", (F.col("n_cut") - 1).alias("origin"))
    return fits.drop("actual", "naive").join(last, ["country_code", "series", "start", "origin"])


def _likelihood_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.split()[0] for f in FIT_SCHEMA.split(", ")]
    for pdf in batches:
        parts = [pd.DataFrame(columns=names)]
        for r in pdf.itertuples(index=False):
            plain = pd.DataFrame([p.asDict() if hasattr(p, "asDict") else dict(p) for p in r.plain])
            start = plain.loc[0, ["phi", "theta", "seasonal_theta"]].to_numpy(float)
            exact = likelihood.fit_and_forecast(r.cut, len(plain), bool(r.ar), start)
            if exact:
                bands, params, variance = exact
                plain[["forecast", "lower80", "upper80", "lower95", "upper95"]] = bands
                plain[["phi", "theta", "seasonal_theta"]], plain["sigma2"] = params, variance
            parts.append(plain.assign(country_code=r.country_code, series=r.series, start=r.start, cand_no=r.cand_no, origin=r.origin,
                                      ok=True, actual=np.nan, naive=np.nan)[names])
        yield pd.concat(parts[1:] or parts, ignore_index=True)


def refit_winners(chosen: DataFrame, fits: DataFrame, cuts: DataFrame, grid: DataFrame, absent: list[int] | None = None,
                  tasks: int | None = None) -> DataFrame:
    """The final refit of each series' winning model by exact likelihood, in
    the columns of :func:`fit_table`. The search starts from the coefficients of
    the plain refit, whose forecast stays where the likelihood has none."""
    keys = ["country_code", "series", "start", "cand_no"]
    plain = F.struct("h", "forecast", "lower80", "upper80", "lower95", "upper95", "phi", "theta", "seasonal_theta", "sigma2")
    rows = _refit(fits, cuts).join(chosen.where("refit_ok").select(*keys), keys)
    rows = rows.groupBy(*keys, "origin").agg(F.sort_array(F.collect_list(plain)).alias("plain"))
    rows = rows.join(_with_gaps(cuts, absent).select("country_code", "series", "start", "cut"), keys[:3])
    rows = rows.join(F.broadcast(grid.select("cand_no", "ar")), "cand_no")  # a parameter list
    tasks = tasks or max(2 * fits.sparkSession.sparkContext.defaultParallelism, 2)
    return rows.repartition(tasks).mapInPandas(_likelihood_batches, FIT_SCHEMA)


def winners(selected: DataFrame, fits: DataFrame, cuts: DataFrame) -> DataFrame:
    """Selected candidates whose final refit succeeded, with ``refit_ok``."""
    refit = _refit(fits, cuts).groupBy("country_code", "series", "cand_no").agg(F.min("ok").alias("refit_ok"))
    return selected.join(refit, ["country_code", "series", "cand_no"], "left").withColumn(
        "refit_ok", F.coalesce(F.col("refit_ok"), F.lit(False)))


def forecast_confidence(series: DataFrame, chosen: DataFrame) -> DataFrame:
    """``low`` without a usable model or unless it beats the seasonal-naive
    baseline; otherwise ``reliable`` when MAPE at h=3 (the score when that is
    missing or zero) is at most 15, else ``directional``."""
    c = series.select("country_code", "series").join(chosen, ["country_code", "series"], "left")
    usable = F.coalesce(F.col("refit_ok"), F.lit(False))
    beats = usable & F.coalesce(F.col("score") < F.col("baseline_score"), F.lit(False))
    h3 = F.col("mape_by_h")[3]
    m3 = F.coalesce(F.when(h3 != 0, h3), F.col("score"))
    confidence = F.when(~beats, "low").when(m3 <= RELIABLE_MAPE, "reliable").otherwise("directional")
    return c.select(
        "country_code", "series", confidence.alias("confidence"), beats.alias("beats_baseline"),
        F.when(usable, F.col("model")).alias("model"), F.when(usable, F.col("score")).alias("score"),
        F.when(usable, F.col("baseline_score")).alias("baseline_score"), F.when(usable, h3).alias("mape_h3"),
    )


def final_forecast(chosen: DataFrame, fits: DataFrame, cuts: DataFrame, naive: DataFrame) -> DataFrame:
    """Six future months of the winning model, clamped at 0 and rounded
    half-even, with the seasonal-naive value for the same month."""
    ok = chosen.where("refit_ok").select("country_code", "series", "cand_no", "start")
    rows = _refit(fits, cuts).join(ok, ["country_code", "series", "start", "cand_no"])
    rows = rows.join(naive, ["country_code", "series", "h"], "left")

    def clamp(c: str) -> F.Column:
        return F.bround(F.greatest(F.col(c), F.lit(0.0))).cast("bigint").alias(c)

    return rows.select("country_code", "series", "h", "month", clamp("forecast"), clamp("lower80"),
                       clamp("upper80"), clamp("lower95"), clamp("upper95"), "naive")


def degraded_series(series: DataFrame, cuts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Series that fall back to ``low`` and model ``n/a`` with history kept:
    too short for any start, no candidate with a backtest score, or a failed
    final refit."""
    eligible = cuts.select("country_code", "series").distinct().withColumn("eligible", F.lit(True))
    s = series.select("country_code", "series", "nk").join(eligible, ["country_code", "series"], "left").join(
        chosen.select("country_code", "series", "refit_ok"), ["country_code", "series"], "left")
    reason = (
        F.when(F.col("eligible").isNull(), "too_short")
        .when(F.col("refit_ok").isNull(), "no_backtest_score")
        .when(~F.col("refit_ok"), "refit_failed")
    )
    return s.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "country_code", "series", "reason", F.lit("low").alias("confidence"), F.lit("n/a").alias("model"),
        F.least(F.col("nk"), F.lit(36)).cast("int").alias("history_points"),
    )


SERIES_LABELS = {"imports": "Imports", "exports": "Exports", "total": "Total trade"}


def forecast_report(series: DataFrame, chosen: DataFrame, confidence: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One nested row per series: history, forecast and model metadata."""
    label = F.concat(
        F.coalesce(*[F.when(F.col("series") == k, F.lit(v)) for k, v in SERIES_LABELS.items()], F.col("series")),
        F.lit(" ("), F.col("country_code"), F.lit(")"),
    )
    fc = forecasts.groupBy("country_code", "series").agg(
        F.array_sort(F.collect_list(F.struct("month", "forecast", "lower80", "upper80", "lower95", "upper95", "naive")))
        .alias("forecast"))
    base = series.select("country_code", "series", "dropped", "m0", "nk", "kept", label.alias("label"))
    won = chosen.where("refit_ok").select("country_code", "series", "mape_by_h", "mae_by_h", "baseline_by_h")
    r = base.join(confidence, ["country_code", "series"]).join(won, ["country_code", "series"], "left").join(
        fc, ["country_code", "series"], "left")

    def one(c: str) -> F.Column:
        return F.bround(F.col(c), 1)

    meta = F.struct(
        F.col("label"),
        F.col("confidence"),
        F.coalesce(F.col("model"), F.lit("n/a")).alias("model"),
        month_label(F.col("m0") + F.col("nk") - 1).alias("trained_through"),
        F.col("dropped").alias("last_month_excluded_partial"),
        F.col("mape_by_h").alias("backtest_mape_by_horizon"),
        F.col("mae_by_h").alias("backtest_mae_by_horizon"),
        F.col("baseline_by_h").alias("baseline_mape_by_horizon"),
        one("score").alias("backtest_mape_avg"),
        one("baseline_score").alias("baseline_mape_avg"),
        F.col("beats_baseline"),
        F.when(F.col("mape_h3") != 0, one("mape_h3")).alias("mape_h3"),
    )
    return r.select(
        "country_code", "series",
        history_array().alias("history"),
        F.coalesce(F.col("forecast"), F.array().cast(fc.schema["forecast"].dataType)).alias("forecast"),
        meta.alias("meta"),
    )

