"""Analysts' questions on small made-up facts, and one scan of the facts for the
reports of the largest partners and commodities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradelens.operators import insights, reports
from tradelens.schema import FACTS
from tradelens.sources.tables import Tables


def test_missing_months_are_null_and_quiet_months_zero(spark):
    facts = spark.createDataFrame([("2025-01", "Import", "01", "A", "P", None, 5), ("2025-04", "Export", "01", "A", "P", None, 7),
                                   ("2025-02", "Import", "02", "B", "Q", None, 1)], FACTS)
    got = {(r.series, r.month): r.value for r in insights.partner_chapter_series(facts).where("country_code = 'A'").collect()}
    assert got == {("imports", "2025-01"): 5, ("imports", "2025-02"): 0, ("imports", "2025-03"): None, ("imports", "2025-04"): 0,
                   ("exports", "2025-01"): 0, ("exports", "2025-02"): 0, ("exports", "2025-03"): None, ("exports", "2025-04"): 7}


def test_contributions_add_up_to_growth(spark, small_dir):
    rows = insights.trade_change_drivers(Tables(spark, small_dir).fact_store).groupBy("trade_type").agg(
        F.sum("contribution_pct").alias("parts"), (F.sum("change_cad") / F.sum("previous_cad") * 100).alias("growth")).collect()
    assert len(rows) == 2 and all(r.parts == pytest.approx(r.growth) for r in rows)
    assert insights.trade_change_drivers(spark.createDataFrame([], FACTS)).count() == 0


def test_top_reports_scan_the_facts_once(spark, small_dir):
    t = Tables(spark, small_dir)
    for report in (reports.countries_monthly(t.fact_store), reports.commodities(t.fact_store, t.chapter_names),
                   reports.commodities_monthly(t.fact_store, t.chapter_names)):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("value_cad#") and sum("Relation [date" in line for line in plan.splitlines()) == 1
