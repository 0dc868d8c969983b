"""Plan shapes that matter at scale: pruned columns, pushed filters, the
large side of each join streamed, partition pruning."""

from __future__ import annotations

import os
import re

from tradelens.operators import clean, reports
from tradelens.plans.ingest import Release
from tradelens.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.monthly(Tables(spark, small_dir).fact_store))
    (scan,) = _scans(plan, "fact_store")
    assert re.search(r"FileScan parquet \[date#\d+,trade_type#\d+,value_cad#\d+L?\]", scan)


def test_filters_reach_the_scan(spark, small_dir):
    facts = Tables(spark, small_dir).fact_store
    (scan,) = _scans(_plan(reports.period_totals(facts, "2025-01", "2025-12")), "fact_store")
    assert "GreaterThanOrEqual(date,2025-01)" in scan and "LessThanOrEqual(date,2025-12)" in scan
    (scan,) = _scans(_plan(reports.trailing_months(facts)), "fact_store")
    assert "GreaterThanOrEqual(date," in scan


def test_detail_lines_are_streamed_not_broadcast(spark, small_dir):
    t = Tables(spark, small_dir)
    rel = Release(t.release_members, t.detail_lines, t.control_lines, t.country_lines)
    plan = _plan(clean.ingest_facts(rel.clean, rel.members))
    lines = plan.splitlines()
    (i,) = [k for k, line in enumerate(lines) if "FileScan" in line and "detail_lines.parquet" in line]
    depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
    ancestors = [line for line in lines[:i] if len(line) - len(line.lstrip(" :+-")) < depth]
    assert not any("BroadcastExchange" in a for a in ancestors[-3:])
