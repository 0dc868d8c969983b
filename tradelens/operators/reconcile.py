"""Reconciliation of detail lines against the official control totals.

Both sides are reduced to one row per release year, flow and month before
they meet, and they meet through a union and a single aggregation (a full
outer match without a join), so the step costs one small shuffle whatever
the size of the detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import month_from_ym, whole_dollars
from tradelens.operators.clean import IMPORTS, TOTAL_EXPORTS
from tradelens.session import small
from tradelens.sources.release import selected_members

RECONCILE_COLUMNS = ["release_year", "trade_type", "date", "detail_total", "ref_total", "gap_cad", "gap_pct"]


def control_members(members: DataFrame) -> DataFrame:
    return selected_members(members).where(F.col("role") == "control").select(
        "archive", "member", "release_year", "trade_type"
    )


def control_totals(members: DataFrame, control_lines: DataFrame) -> DataFrame:
    """Official totals per release year, flow and month; only the selected
    control member counts, and null or non-numeric values count 0."""
    lines = control_lines.join(small(control_members(members)), ["archive", "member"])
    return (
        lines.groupBy("release_year", "trade_type", month_from_ym("ym").alias("date"))
        .agg(F.sum(whole_dollars("value")).cast("bigint").alias("ref_total"))
    )


def detail_monthly(rows: DataFrame) -> DataFrame:
    """Detail totals per release year, flow and month: imports and total
    exports, before any domestic split. ``rows`` are cleaned lines or their
    rollup (sums are the same); the output is tiny, so the map-side partial
    aggregation leaves almost nothing to shuffle."""
    trade_type = F.when(F.col("feed") == IMPORTS, F.lit("Import")).otherwise(F.lit("Export"))
    return (
        rows.where(F.col("feed").isin(IMPORTS, TOTAL_EXPORTS))
        .groupBy("release_year", trade_type.alias("trade_type"), "date")
        .agg(F.sum("value_cad").cast("bigint").alias("detail_total"))
    )


def reconcile_release(detail: DataFrame, control: DataFrame, members: DataFrame) -> DataFrame:
    """Per release year, flow and month: detail total, control total and gap.

    Where the release has a control member a missing side counts 0 and
    ``gap_pct`` is the gap over the control total (1 when that is 0) in
    percent, rounded half-even to two places. Without a control member the
    control total and both gaps are null.
    """
    has_control = small(
        control_members(members).select("release_year", "trade_type").distinct().withColumn("has_control", F.lit(True))
    )
    sides = detail.select(
        "release_year", "trade_type", "date", "detail_total", F.lit(None).cast("bigint").alias("ref_total")
    ).unionByName(
        control.select("release_year", "trade_type", "date", F.lit(None).cast("bigint").alias("detail_total"), "ref_total")
    )
    matched = (
        sides.groupBy("release_year", "trade_type", "date")
        .agg(F.sum("detail_total").alias("detail_total"), F.sum("ref_total").alias("ref_total"))
        .join(has_control, ["release_year", "trade_type"], "left")
    )
    controlled = F.coalesce(F.col("has_control"), F.lit(False))
    detail_total = F.coalesce(F.col("detail_total"), F.lit(0)).cast("bigint")
    ref_total = F.when(controlled, F.coalesce(F.col("ref_total"), F.lit(0))).cast("bigint")
    out = matched.select("release_year", "trade_type", "date", detail_total.alias("detail_total"),
                         ref_total.alias("ref_total"))
    gap = F.col("ref_total") - F.col("detail_total")
    divisor = F.when(F.col("ref_total") == 0, F.lit(1)).otherwise(F.col("ref_total"))
    return out.withColumn("gap_cad", gap.cast("bigint")).withColumn(
        "gap_pct", F.bround(F.col("gap_cad").cast("double") / divisor * 100.0, 2)
    ).select(*RECONCILE_COLUMNS)


def reconcile_summary(report: DataFrame) -> DataFrame:
    """Per flow over all release years: detail and control totals and the
    gap; no gap when the control total is missing or zero."""
    sums = report.groupBy("trade_type").agg(
        F.sum("detail_total").cast("bigint").alias("detail_total"),
        F.sum("ref_total").cast("bigint").alias("ref_total"),
    )
    usable = F.col("ref_total").isNotNull() & (F.col("ref_total") != 0)
    gap = F.when(usable, F.col("ref_total") - F.col("detail_total")).cast("bigint")
    return sums.withColumn("gap_cad", gap).withColumn(
        "gap_pct", F.when(usable, F.col("gap_cad").cast("double") / F.col("ref_total") * 100.0)
    )


def _flow(feed: F.Column) -> F.Column:
    return F.when(feed == IMPORTS, F.lit("Import")).otherwise(F.lit("Export"))


def reconcile_chapters(lines: DataFrame, members: DataFrame, control_lines: DataFrame) -> DataFrame:
    """Where a monthly gap comes from: per release year, flow, month and
    chapter, the detail total against the control total and the gap, for
    releases that have a control member. ``lines`` are the kept detail lines
    (:func:`~tradelens.operators.clean.kept_line_values`). Control chapters
    arrive as unpadded integers and are padded to two digits; a side missing
    for a chapter counts 0. Like the monthly report this is a union and one
    aggregation, not a join."""
    detail = lines.where(F.col("feed").isin(IMPORTS, TOTAL_EXPORTS)).select(
        "release_year", _flow(F.col("feed")).alias("trade_type"), "date", "hs2",
        F.col("value_cad").alias("detail_value"), F.lit(None).cast("bigint").alias("ref_value"))
    ctl = control_lines.join(small(control_members(members)), ["archive", "member"]).select(
        "release_year", "trade_type", month_from_ym("ym").alias("date"),
        F.when(F.length("hs2") <= 2, F.lpad("hs2", 2, "0")).alias("hs2"),
        F.lit(None).cast("bigint").alias("detail_value"), whole_dollars("value").alias("ref_value"))
    controlled = small(control_members(members).select("release_year", "trade_type").distinct())
    both = detail.unionByName(ctl).join(controlled, ["release_year", "trade_type"], "left_semi")
    out = both.groupBy("release_year", "trade_type", "date", "hs2").agg(
        F.coalesce(F.sum("detail_value"), F.lit(0)).cast("bigint").alias("detail_total"),
        F.coalesce(F.sum("ref_value"), F.lit(0)).cast("bigint").alias("ref_total"),
    )
    return out.withColumn("gap_cad", (F.col("ref_total") - F.col("detail_total")).cast("bigint"))
