"""Every query as a function of a session and the folder holding the input
tables (``<folder>/<table>.parquet``).

Each function returns a lazy DataFrame with the query's published columns.
Jobs whose purpose is to write (ingestion, merge, publishing, the forecast
report, the reconciliation report) perform their writes in a fresh folder
under the session's ``spark.checkpoint.dir`` and return what they wrote.
Parameters take their documented defaults; the operator modules accept them
as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import audit, clean, coherent, coverage, insights, merge, partners, reconcile, reports, series
from tradelens.plans import deliveries
from tradelens.plans.forecasting import ForecastRun, forecast_report_job
from tradelens.plans.ingest import Release, ingest_release_job, read_staged, write_reconciliation
from tradelens.plans.publish import publish_datasets as publish
from tradelens.plans.refresh import refresh_store as refresh
from tradelens.schema import FACT_COLUMNS
from tradelens.session import cut_lineage, work_dir
from tradelens.sources import release as rel
from tradelens.sources import release_text
from tradelens.sources.store import create_store, merge_into_store, read_store
from tradelens.sources.tables import Tables, scan_facts as read_facts
from tradelens.streaming import arrivals, incremental, totals

DEFAULT_AS_OF = dt.date(2026, 12, 15)
DEFAULT_RUN_TIME = dt.datetime(2026, 12, 15, 6, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_PARTNER = "Federated Republic of Orvania"


def _release(t: Tables) -> Release:
    return Release(t.release_members, t.detail_lines, t.control_lines, t.country_lines)


def _facts(t: Tables) -> DataFrame:
    return t.fact_store


# ----------------------------------------------------------- release files --

def select_members(spark: SparkSession, base: str) -> DataFrame:
    return rel.select_members(Tables(spark, base).release_members)


def header_mapping(spark: SparkSession, base: str) -> DataFrame:
    return rel.header_mapping(Tables(spark, base).release_members)


def country_lookup(spark: SparkSession, base: str) -> DataFrame:
    return rel.country_lookup(Tables(spark, base).country_lines)


def clean_detail_lines(spark: SparkSession, base: str) -> DataFrame:
    return _release(Tables(spark, base)).clean


def rejected_detail_lines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return clean.rejected_lines(t.release_members, t.detail_lines)


def label_country(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return clean.label_country(t.release_members, t.detail_lines, t.country_lines)


def rollup_detail(spark: SparkSession, base: str) -> DataFrame:
    return _release(Tables(spark, base)).rollup


def allocate_residual(spark: SparkSession, base: str) -> DataFrame:
    r = _release(Tables(spark, base))
    return clean.allocate_residual(r.rollup, r.members)


def control_totals(spark: SparkSession, base: str) -> DataFrame:
    return _release(Tables(spark, base)).control


def reconcile_release(spark: SparkSession, base: str) -> DataFrame:
    """The reconciliation report, also written as CSV by flow and month."""
    report = cut_lineage(_release(Tables(spark, base)).reconciliation, "reconcile_release")
    write_reconciliation(report, work_dir(spark, "reconcile_release"))
    return report


def reconcile_summary(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.reconcile_summary(_release(Tables(spark, base)).reconciliation)


def reconcile_chapters(spark: SparkSession, base: str) -> DataFrame:
    """The control gap by release year, flow, month and chapter."""
    t = Tables(spark, base)
    lines = clean.kept_line_values(t.release_members, t.detail_lines)
    return reconcile.reconcile_chapters(lines, t.release_members, t.control_lines)


def ingest_release(spark: SparkSession, base: str) -> DataFrame:
    """Stage every release year and flow, write the reconciliation beside it,
    and return the staged facts as written."""
    paths = ingest_release_job(_release(Tables(spark, base)), work_dir(spark, "ingest_release"))
    return read_staged(spark, paths["staged"])


def audit_releases(spark: SparkSession, base: str) -> DataFrame:
    """Check every release before it is loaded, and write which archives hold
    no detail member."""
    t = Tables(spark, base)
    clean.missing_detail(t.release_members).write.parquet(f"{work_dir(spark, 'audit_releases')}/errors")
    return audit.audit_releases(t.release_members, t.detail_lines, t.country_lines)


def read_release_text(spark: SparkSession, base: str) -> DataFrame:
    """The detail lines of every delivered release, as fields."""
    return release_text.read_release_text(Tables(spark, base).release_text)


def load_release_text(spark: SparkSession, base: str) -> DataFrame:
    """Stage the last delivery of every release straight from its text."""
    release = deliveries.latest_release(Tables(spark, base).release_text)
    return read_staged(spark, ingest_release_job(release, work_dir(spark, "load_release_text"))["staged"])


def revised_months(spark: SparkSession, base: str) -> DataFrame:
    """The months that later deliveries revised; the release years to load
    again are written beside the state that the next run compares with."""
    root = work_dir(spark, "revised_months")
    revised = deliveries.revised_months(spark, Tables(spark, base).release_text, f"{root}/state")
    deliveries.years_to_load_again(revised).write.parquet(f"{root}/years")
    return revised


# ------------------------------------------------------------------ store --

def scan_facts(spark: SparkSession, base: str) -> DataFrame:
    return read_facts(spark, Tables(spark, base).path("fact_store"))


def months_present(spark: SparkSession, base: str) -> DataFrame:
    return coverage.months_present(_facts(Tables(spark, base)))


def years_without_province(spark: SparkSession, base: str) -> DataFrame:
    """Read with the store's own columns: a store without a province column
    has no such years."""
    return coverage.years_without_province(Tables(spark, base).as_stored("fact_store"))


def years_to_refresh(spark: SparkSession, base: str) -> DataFrame:
    return coverage.years_to_refresh(Tables(spark, base).as_stored("fact_store"), 2018, DEFAULT_AS_OF, False)


def coerce_batch_values(spark: SparkSession, base: str) -> DataFrame:
    return merge.coerce_batch_values(Tables(spark, base).staged_batches)


def normalize_legacy(spark: SparkSession, base: str) -> DataFrame:
    return merge.normalize_legacy(Tables(spark, base).legacy_batches)


def scan_batches(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return merge.scan_batches(t.staged_batches, t.legacy_batches)


def merge_legacy_facts(spark: SparkSession, base: str) -> DataFrame:
    return merge.merge_legacy_facts(Tables(spark, base).legacy_batches)


def revision_impact(spark: SparkSession, base: str) -> DataFrame:
    """Per month and flow, what merging the pending batches would change."""
    t = Tables(spark, base)
    return merge.revision_impact(t.fact_store, merge.scan_batches(t.staged_batches, t.legacy_batches))


def merge_facts(spark: SparkSession, base: str) -> DataFrame:
    """Build a year-partitioned store from the fact table, upsert every staged
    and legacy batch into it (rewriting only touched years) and return it."""
    t = Tables(spark, base)
    root = work_dir(spark, "merge_facts")
    store = f"{root}/store"
    create_store(t.fact_store, store)
    merge_into_store(spark, store, merge.scan_batches(t.staged_batches, t.legacy_batches), root)
    return read_store(spark, store).select(*FACT_COLUMNS)


def incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Fold the staged batches into a store, built from the fact table, as they
    stream in file by file, and return it."""
    t = Tables(spark, base)
    root = work_dir(spark, "incremental_ingest")
    create_store(t.fact_store, f"{root}/store")
    incremental.incremental_ingest(spark, t.path("staged_batches"), f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return incremental.store_facts(spark, f"{root}/store")


def current_totals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly totals by partner, chapter and province, kept current while the
    staged batches stream in."""
    t = Tables(spark, base)
    root = work_dir(spark, "current_totals")
    create_store(t.fact_store, f"{root}/store")
    totals.keep_totals(spark, t.path("staged_batches"), f"{root}/store", f"{root}/totals", f"{root}/checkpoint").awaitTermination()
    return totals.current_totals(spark, f"{root}/totals")


def incomplete_months(spark: SparkSession, base: str) -> DataFrame:
    """Months whose feeds did not all arrive in time, by the stream of releases."""
    root = work_dir(spark, "incomplete_months")
    arrivals.watch_arrivals(spark, Tables(spark, base).path("release_text"), root, f"{root}/checkpoint").awaitTermination()
    return arrivals.incomplete_months(spark, root)


def refresh_store(spark: SparkSession, base: str) -> DataFrame:
    """Build a store from the fact table, load the release years that it needs
    and return it."""
    t = Tables(spark, base)
    root = work_dir(spark, "refresh_store")
    store = f"{root}/store"
    create_store(t.fact_store, store)
    refresh(spark, _release(t), store, root, f"{root}/staging", as_of=DEFAULT_AS_OF)
    return read_store(spark, store).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- reports --

def display_columns(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.display_columns(t.fact_store, t.chapter_names)


def bucket_province(spark: SparkSession, base: str) -> DataFrame:
    return reports.bucket_province(_facts(Tables(spark, base)))


def label_province(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.label_province(t.fact_store, t.province_names)


def trailing_months(spark: SparkSession, base: str) -> DataFrame:
    return reports.trailing_months(_facts(Tables(spark, base)))


def monthly(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly(_facts(Tables(spark, base)))


def countries(spark: SparkSession, base: str) -> DataFrame:
    return reports.countries(_facts(Tables(spark, base))).orderBy(F.col("total").desc(), "partner")


def countries_monthly(spark: SparkSession, base: str) -> DataFrame:
    return reports.countries_monthly(_facts(Tables(spark, base)))


def commodities(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.commodities(t.fact_store, t.chapter_names)


def commodities_monthly(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.commodities_monthly(t.fact_store, t.chapter_names)


def provinces(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.provinces(t.fact_store, t.province_names)


def provinces_commodities(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.provinces_commodities(t.fact_store, t.chapter_names)


def provinces_monthly(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.provinces_monthly(t.fact_store, t.province_names)


def provinces_commodities_monthly(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.provinces_commodities_monthly(t.fact_store, t.chapter_names)


def metadata(spark: SparkSession, base: str) -> DataFrame:
    return reports.metadata(_facts(Tables(spark, base)), DEFAULT_RUN_TIME, "Official monthly merchandise trade releases")


def hs2_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.hs2_summary(t.fact_store, t.chapter_names)


def top_products(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.top_products(clean.kept_line_values(t.release_members, t.detail_lines), t.product_names)


def period_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.period_totals(_facts(Tables(spark, base)), "2025-01", "2025-12")


def partner_profile(spark: SparkSession, base: str) -> DataFrame:
    return reports.partner_profile(_facts(Tables(spark, base)), DEFAULT_PARTNER)


def top_partners(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_partners(_facts(Tables(spark, base)))


def top_commodities(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.top_commodities(t.fact_store, t.chapter_names)


def partner_commodity_flows(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.partner_commodity_flows(t.fact_store, t.chapter_names)


def publish_datasets(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return publish(t.fact_store, t.chapter_names, t.province_names, work_dir(spark, "publish_datasets"),
                   DEFAULT_RUN_TIME)


# --------------------------------------------------------------- insights --

def partner_chapter_series(spark: SparkSession, base: str) -> DataFrame:
    """Monthly series per partner and chapter, the finer grain to forecast."""
    return insights.partner_chapter_series(_facts(Tables(spark, base)))


def import_dependence(spark: SparkSession, base: str) -> DataFrame:
    """How far each imported product depends on few partners."""
    t = Tables(spark, base)
    return insights.import_dependence(clean.typed_lines(t.release_members, t.detail_lines), t.product_names)


def trade_change_drivers(spark: SparkSession, base: str) -> DataFrame:
    """The partners and chapters behind the last year's change in trade."""
    return insights.trade_change_drivers(_facts(Tables(spark, base)))


def forecast_realized_error(spark: SparkSession, base: str) -> DataFrame:
    """The errors of published forecasts, once their months have arrived."""
    t = Tables(spark, base)
    return insights.forecast_realized_error(t.published_forecasts, t.later_store)


def partner_history(spark: SparkSession, base: str) -> DataFrame:
    """One continuous history per partner, across names and legacy years."""
    t = Tables(spark, base)
    return partners.partner_history(t.fact_store, merge.merge_legacy_facts(t.legacy_batches))


def partner_opportunities(spark: SparkSession, base: str) -> DataFrame:
    """Where exports exceed or fall short of overall export strength."""
    return partners.partner_opportunities(_facts(Tables(spark, base)))


def recent_month_estimates(spark: SparkSession, base: str) -> DataFrame:
    """What recent months will finally be worth. How far such estimates and the
    raw values were off in the earlier snapshot is written beside."""
    t = Tables(spark, base)
    partners.estimate_errors(t.fact_store, t.later_store).write.parquet(f"{work_dir(spark, 'recent_month_estimates')}/errors")
    return partners.recent_month_estimates(t.fact_store, t.later_store)


# ----------------------------------------------------------------- series --

def _series(spark: SparkSession, base: str) -> DataFrame:
    return series.series_table(_facts(Tables(spark, base)))


def bilateral_series(spark: SparkSession, base: str) -> DataFrame:
    return series.bilateral_series(_facts(Tables(spark, base)))


def drop_partial_month(spark: SparkSession, base: str) -> DataFrame:
    return series.drop_partial_month(_series(spark, base))


def recent_history(spark: SparkSession, base: str) -> DataFrame:
    return series.recent_history(_series(spark, base))


def seasonal_naive(spark: SparkSession, base: str) -> DataFrame:
    return series.seasonal_naive(_series(spark, base))


def naive_forecast(spark: SparkSession, base: str) -> DataFrame:
    return series.naive_forecast(_series(spark, base))


def model_eligibility(spark: SparkSession, base: str) -> DataFrame:
    return series.model_eligibility(_series(spark, base)).select(
        "country_code", "series", "start", "min_train", F.col("n_cut").alias("n_points"), "eligible")


def rolling_origins(spark: SparkSession, base: str) -> DataFrame:
    folds = series.rolling_origins(series.cut_series(_series(spark, base)))
    return folds.select("country_code", "series", "start", "origin", "h", "train_end", "target_month", "actual")


def baseline_backtest(spark: SparkSession, base: str) -> DataFrame:
    return series.baseline_backtest(series.rolling_origins(series.cut_series(_series(spark, base))))


# --------------------------------------------------------------- forecast --

def _run(spark: SparkSession, base: str) -> ForecastRun:
    return ForecastRun(_facts(Tables(spark, base)))


def sarima_forecast(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).sarima_forecast()


def backtest_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).metrics


def candidate_scores(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).scores.select("country_code", "series", "start", "cand_no", "score", "baseline_score")


def select_model(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).chosen.select(
        "country_code", "series", "cand_no", "start", "model", "score", "baseline_score", "refit_ok")


def forecast_confidence(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).confidence


def final_forecast(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).final


def degraded_series(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).degraded


def coherent_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts by partner, chapter and flow that add up to their totals. The
    error of a backtest, before and after they were made to agree, is written beside."""
    facts = _facts(Tables(spark, base))
    coherent.coherence_backtest(facts).write.parquet(f"{work_dir(spark, 'coherent_forecast')}/backtest")
    return coherent.coherent_forecast(facts)


def forecast_report(spark: SparkSession, base: str) -> DataFrame:
    return forecast_report_job(_facts(Tables(spark, base)), DEFAULT_RUN_TIME)
