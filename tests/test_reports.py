"""Reporting datasets: value conservation across datasets, the trailing
window, guards, and the publishing job's files."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tradelens.operators import reports as rp
from tradelens.plans.publish import publish_datasets
from tradelens.schema import FACTS
from tradelens.sources.tables import Tables


def _totals(df):
    r = df.agg(F.sum("imports").alias("i"), F.sum("exports").alias("e")).first()
    return r.i, r.e


def test_datasets_conserve_value(spark, small_dir):
    t = Tables(spark, small_dir)
    facts, chapters, provinces = t.fact_store, t.chapter_names, t.province_names
    named = facts.where(F.col("country_name").isNotNull())
    assert _totals(rp.monthly(facts)) == _totals(rp.commodities(facts, chapters)) == _totals(
        rp.provinces_monthly(facts, provinces))
    assert _totals(rp.countries(facts)) == _totals(rp.monthly(named))
    recent = rp.trailing_months(facts)
    assert _totals(rp.provinces(facts, provinces)) == _totals(rp.monthly(recent))
    months = sorted({r.date for r in recent.select("date").distinct().collect()})
    p = rp.provinces(facts, provinces).first()
    assert p.period_start <= months[0] and p.period_end == months[-1]


def test_window_and_top_lists(spark):
    rows = [(f"2025-{m:02d}", "Import", "01", "A", f"P{m % 3}", None, m) for m in range(1, 13)]
    rows += [("2026-05", "Export", None, "A", "P0", " on ", 7), ("2024-06", "Import", "02", "B", None, "x", 1000)]
    facts = spark.createDataFrame(rows, FACTS)
    p = {r.code: (r.imports, r.exports, r.period_start, r.period_end) for r in
         rp.provinces(facts, spark.createDataFrame([], "code string, name string")).collect()}
    assert p == {"ZZ": (6 + 7 + 8 + 9 + 10 + 11 + 12, 0, "2025-06", "2026-05"), "on": (0, 7, "2025-06", "2026-05")}
    top = [(r.rank, r.partner) for r in rp.top_partners(facts, n=2).collect()]
    assert top == [(1, "P0"), (2, "P2")]


def test_commodities_empty_when_every_label_is_total(spark):
    facts = spark.createDataFrame([("2025-01", "Import", None, "A", "P", None, 5)], FACTS)
    chapters = spark.createDataFrame([("01", "Things")], "hs2 string, commodity string")
    assert rp.commodities(facts, chapters).count() == 0
    assert rp.top_commodities(facts, chapters).count() == 0


def test_publish_writes_every_dataset(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    out = os.path.join(scratch, "site")
    summary = publish_datasets(t.fact_store, t.chapter_names, t.province_names, out,
                               dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    counts = {(r.dataset, r.format): r.rows for r in summary.collect()}
    assert len(counts) == 20
    for name in ("monthly", "countries", "provinces", "metadata"):
        assert counts[(name, "json")] == counts[(name, "csv")] > 0
    meta = spark.read.text(os.path.join(out, "json", "metadata")).first()[0]
    assert json.loads(meta)["last_updated"] == "2026-01-01T00:00:00Z"
    folder = os.path.join(out, "json", "monthly")
    monthly = []
    for part in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, part), encoding="utf-8") as fh:
            monthly += [json.loads(line) for line in fh if line.strip()]
    assert len(monthly) == counts[("monthly", "json")]
    assert [m["date"] for m in monthly] == sorted(m["date"] for m in monthly)


def test_partner_profile_by_month_and_chapter(spark):
    facts = spark.createDataFrame([
        ("2025-01", "Import", "01", "A", "P", None, 5), ("2025-01", "Export", "02", "A", "P", None, 7),
        ("2025-02", "Export", None, "A", "P", None, 1), ("2025-01", "Import", "01", "B", "Q", None, 100),
    ], FACTS)
    by_month = {r.date: (r.imports, r.exports, r.total, r.balance) for r in rp.partner_profile(facts, "P").collect()}
    assert by_month == {"2025-01": (5, 7, 12, 2), "2025-02": (0, 1, 1, 1)}
    by_chapter = {r.hs2: (r.imports, r.exports) for r in rp.partner_profile(facts, "P", by="hs2").collect()}
    assert by_chapter == {"01": (5, 0), "02": (0, 7)}
