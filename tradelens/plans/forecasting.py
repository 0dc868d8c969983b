"""The forecasting run: every intermediate table of the model search, built
lazily from one checkpointed series table and one checkpointed fit table."""

from __future__ import annotations

import datetime as dt
import json
from functools import cached_property

from pyspark.sql import DataFrame

from tradelens.operators import forecast as fc
from tradelens.operators import series as sr
from tradelens.session import cut_lineage, work_dir
from tradelens.sources.store import write_json

RUN_METADATA = {
    "partner": "all partner codes",
    "horizon_months": sr.HORIZON,
    "transform": "log",
    "backtest_estimator": "conditional_sum_of_squares",
    "forecast_estimator": "exact_likelihood",
    "selection": "lowest_backtest_mape",
    "baseline": "same_month_last_year",
}


class ForecastRun:
    """Model search and forecasts for every partner series of ``facts``.

    The series table is written once so the facts are scanned once; the fit
    table because every score, the selection and the final forecasts read it;
    the chosen models because the labels, forecasts and report read them.
    """

    def __init__(self, facts: DataFrame, starts=sr.TRAINING_STARTS, orders=fc.MODEL_ORDERS,
                 tasks: int | None = None):
        self.facts = facts
        self.starts = starts
        self.orders = orders
        self.tasks = tasks

    @cached_property
    def series(self) -> DataFrame:
        return cut_lineage(sr.series_table(self.facts), "forecast_series")

    @cached_property
    def cuts(self) -> DataFrame:
        return sr.cut_series(self.series, self.starts)

    @cached_property
    def absent(self) -> list[int]:
        return sr.absent_months(self.facts)

    @cached_property
    def fits(self) -> DataFrame:
        return cut_lineage(fc.fit_table(self.cuts, self.tasks, self.orders, self.starts, self.absent), "forecast_fits")

    @cached_property
    def metrics(self) -> DataFrame:
        return fc.backtest_metrics(self.fits)

    @cached_property
    def scores(self) -> DataFrame:
        return fc.candidate_scores(self.metrics, fc.candidates(self.facts.sparkSession, self.starts, self.orders))

    @cached_property
    def selected(self) -> DataFrame:
        return fc.select_model(self.scores)

    @cached_property
    def chosen(self) -> DataFrame:
        # One row per series; the confidence labels, the final forecasts and
        # the report all read it, so the scoring chain runs once.
        return cut_lineage(fc.winners(self.selected, self.fits, self.cuts), "forecast_chosen")

    @cached_property
    def confidence(self) -> DataFrame:
        return fc.forecast_confidence(self.series, self.chosen)

    @cached_property
    def final(self) -> DataFrame:
        grid = fc.candidates(self.facts.sparkSession, self.starts, self.orders)
        refits = fc.refit_winners(self.chosen, self.fits, self.cuts, grid, self.absent, self.tasks)
        return fc.final_forecast(self.chosen, refits, self.cuts, sr.naive_forecast(self.series))

    @cached_property
    def degraded(self) -> DataFrame:
        return fc.degraded_series(self.series, self.cuts, self.chosen)

    @cached_property
    def report(self) -> DataFrame:
        return fc.forecast_report(self.series, self.chosen, self.confidence, self.final)

    def sarima_forecast(self) -> DataFrame:
        cands = fc.candidates(self.facts.sparkSession, self.starts, self.orders)
        return fc.sarima_forecast(self.fits, self.cuts, cands)


def write_forecast_report(run: ForecastRun, out: str, generated_at: dt.datetime,
                          report: DataFrame | None = None) -> str:
    """Write the nested report (one JSON line per series) and the run
    metadata beside it; returns the folder."""
    spark = run.facts.sparkSession
    report = run.report if report is None else report
    write_json(report.orderBy("country_code", "series"), f"{out}/series")
    meta = {"generated_at": generated_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), **RUN_METADATA,
            "training_starts": [str(s) for s in run.starts], "model_orders": [str(o) for o in run.orders],
            "history_months": sr.HISTORY_MONTHS,
            "months_without_data": [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in run.absent]}
    spark.createDataFrame([(json.dumps(meta, ensure_ascii=False),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{out}/metadata")
    return out


def forecast_report_job(facts: DataFrame, generated_at: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Run the model search, write the report, and return the report as
    written once (Parquet keeps its nested types) rather than recomputing it."""
    run = ForecastRun(facts)
    report = cut_lineage(run.report, "forecast_report")
    out = out or work_dir(facts.sparkSession, "forecast_report")
    write_forecast_report(run, out, generated_at or dt.datetime.now(dt.timezone.utc), report)
    return report
