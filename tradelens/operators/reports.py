"""Reporting datasets over the fact store.

Each builder is a lazy ``DataFrame → DataFrame`` function. Flows are summed
with conditional sums in one aggregation (no pivot, no join of separately
summed flows); label tables are size-checked broadcasts joined after the
aggregation, when only one row per label is left. Ordering is applied by the
publishing job at the sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import (
    EXPORT,
    IMPORT,
    UNATTRIBUTED,
    UNATTRIBUTED_NAME,
    commodity_label,
    flow_sums,
    month_index,
    province_code,
    with_total,
)
from tradelens.schema import FACT_COLUMNS
from tradelens.session import small

TOP_N = 20
TRAILING_MONTHS = 12


# ---------------------------------------------------------------- labels --

def with_commodity(facts: DataFrame, chapters: DataFrame, name: str = "commodity") -> DataFrame:
    """Add the chapter's display label (``HS <chapter>`` when unnamed,
    ``Total`` without a chapter)."""
    names = small(chapters.select("hs2", F.col("commodity").alias("_chapter_name")))
    return facts.join(names, "hs2", "left").withColumn(name, commodity_label("hs2", "_chapter_name")).drop(
        "_chapter_name"
    )


def with_province_name(df: DataFrame, provinces: DataFrame) -> DataFrame:
    names = small(provinces.select("code", F.col("name").alias("_province_name")))
    name = F.when(F.col("code") == UNATTRIBUTED, F.lit(UNATTRIBUTED_NAME)).otherwise(
        F.coalesce(F.col("_province_name"), F.col("code"))
    )
    return df.join(names, "code", "left").withColumn("name", name).drop("_province_name")


def display_columns(facts: DataFrame, chapters: DataFrame) -> DataFrame:
    """Facts with ``partner`` (name, else ``Unknown``) and ``commodity``."""
    out = with_commodity(facts, chapters).withColumn("partner", F.coalesce(F.col("country_name"), F.lit("Unknown")))
    return out.select(*FACT_COLUMNS, "partner", "commodity")


def bucket_province(facts: DataFrame) -> DataFrame:
    """Facts of the two flows with a reporting province ``code``; unattributed
    value goes to ``ZZ``."""
    return facts.where(F.col("trade_type").isin(IMPORT, EXPORT)).withColumn("code", province_code("province"))


def label_province(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    codes = bucket_province(facts).select("code").distinct()
    return with_province_name(codes, provinces).select("code", "name")


# ---------------------------------------------------------------- window --

def window_bounds(facts: DataFrame, months: int = TRAILING_MONTHS) -> tuple[int, int] | None:
    """First and last month index of the trailing window ending at the latest
    month in the data (one scalar read), or None when there are no months."""
    last = facts.agg(F.max(month_index("date")).alias("last")).first()["last"]
    return None if last is None else (last - (months - 1), last)


def _label(idx: int) -> str:
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


def between_months(facts: DataFrame, first: int, last: int) -> DataFrame:
    """Facts of the months with these indexes, both included. The bounds reach
    the scan as month text (Parquet pushdown, and partition pruning on a
    year-partitioned store); the month-number test keeps the exact meaning."""
    in_text_range = F.col("date").between(_label(first), _label(last))
    return facts.where(in_text_range & month_index("date").between(first, last))


def trailing_months(facts: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Facts of the last ``months`` calendar months present in the data."""
    bounds = window_bounds(facts, months)
    return facts.where(F.lit(False)) if bounds is None else between_months(facts, *bounds)


# -------------------------------------------------------------- datasets --

def monthly(facts: DataFrame) -> DataFrame:
    """Monthly imports, exports and balance (exports − imports)."""
    agg = facts.where(F.col("date").isNotNull()).groupBy("date").agg(*flow_sums())
    return agg.withColumn("balance", F.col("exports") - F.col("imports"))


def _by_partner(facts: DataFrame, *keys: str) -> DataFrame:
    rows = facts.where(F.col("country_name").isNotNull()).withColumnRenamed("country_name", "partner")
    return with_total(rows.groupBy(*keys, "partner").agg(*flow_sums()))


def countries(facts: DataFrame) -> DataFrame:
    """Flows and total per partner name over the whole history."""
    return _by_partner(facts)


def _two_flow_total() -> F.Column:
    """Import plus export value; other flow values count 0."""
    both = F.col("trade_type").isin(IMPORT, EXPORT)
    return F.sum(F.when(both, F.col("value_cad")).otherwise(0)).cast("bigint").alias("total")


def _ranked(totals: DataFrame, key: str, n: int) -> DataFrame:
    """Top ``n`` keys by total, ties to the smaller key; ``rank`` from 1."""
    top = totals.orderBy(F.col("total").desc(), F.col(key).asc()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col(key).asc())).cast("int"))


def top_partners(facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` partners with the largest all-time trade."""
    rows = facts.where(F.col("country_name").isNotNull())
    totals = rows.groupBy(F.col("country_name").alias("partner")).agg(_two_flow_total())
    return _ranked(totals, "partner", n).select("rank", "partner", "total")


def _top_months(months: DataFrame, key: str, n: int) -> DataFrame:
    """The rows of the ``n`` keys with the largest total over all months, ties
    to the smaller key. Each key's months are gathered in its row, so the facts
    behind ``months`` are summed only once."""
    columns = [c for c in months.columns if c != key]
    keys = months.groupBy(key).agg(F.sum("total").alias("_all"), F.collect_list(F.struct(*columns)).alias("_months"))
    return keys.orderBy(F.col("_all").desc(), F.col(key).asc()).limit(n).select(key, F.inline("_months"))


def countries_monthly(facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Monthly flows of the top ``n`` partners; months without rows stay absent."""
    top = _top_months(_by_partner(facts, "date"), "partner", n)
    return top.select("date", "partner", "imports", "exports", "total")


def _by_commodity(facts: DataFrame, chapters: DataFrame, *keys: str) -> DataFrame:
    """Flows and total per commodity label (chapters sharing a name share a
    row). No rows at all when no fact has a chapter: every label would be
    ``Total``. The facts are summed by chapter before they are labelled."""
    sums = with_commodity(facts.groupBy(*keys, "hs2").agg(*flow_sums()), chapters)
    labels = sums.groupBy(*keys, "commodity").agg(
        F.sum("imports").cast("bigint").alias("imports"), F.sum("exports").cast("bigint").alias("exports"),
        F.max(F.col("hs2").isNotNull()).alias("_chapter"))
    # A row per label, and month if asked for, is little enough for one window.
    labels = labels.withColumn("_any", F.max("_chapter").over(Window.partitionBy())).where("_any")
    return with_total(labels.drop("_chapter", "_any"))


def commodities(facts: DataFrame, chapters: DataFrame) -> DataFrame:
    """Flows and total per commodity label."""
    return _by_commodity(facts, chapters)


def top_commodities(facts: DataFrame, chapters: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` commodity labels with the largest all-time trade."""
    return _ranked(_by_commodity(facts, chapters), "commodity", n).select("rank", "commodity", "total")


def commodities_monthly(facts: DataFrame, chapters: DataFrame, n: int = TOP_N) -> DataFrame:
    """Monthly flows of the top ``n`` commodity labels."""
    top = _top_months(_by_commodity(facts, chapters, "date"), "commodity", n)
    return top.select("date", "commodity", "imports", "exports", "total")


def provinces(facts: DataFrame, province_names: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Flows per province code over the trailing window, with ``ZZ``."""
    first, last = window_bounds(facts, months) or (0, 0)
    rows = bucket_province(between_months(facts, first, last))
    sums = with_total(rows.groupBy("code").agg(*flow_sums()))
    named = with_province_name(sums, province_names)
    return named.select(
        "code", "imports", "exports", "name", "total",
        F.lit(_label(first)).alias("period_start"), F.lit(_label(last)).alias("period_end"),
    )


def provinces_commodities(facts: DataFrame, chapters: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Flows per province code and chapter over the trailing window."""
    rows = bucket_province(trailing_months(facts, months)).where(F.col("hs2").isNotNull())
    sums = with_total(rows.groupBy("code", "hs2").agg(*flow_sums()))
    return with_commodity(sums, chapters).select("code", "hs2", "imports", "exports", "commodity", "total")


def provinces_monthly(facts: DataFrame, province_names: DataFrame) -> DataFrame:
    """Flows per month and province code over the whole history."""
    rows = bucket_province(facts).where(F.col("date").isNotNull())
    sums = with_total(rows.groupBy("date", "code").agg(*flow_sums()))
    return with_province_name(sums, province_names).select("date", "code", "imports", "exports", "name", "total")


def provinces_commodities_monthly(facts: DataFrame, chapters: DataFrame) -> DataFrame:
    """Flows per month, province code and chapter over the whole history."""
    rows = bucket_province(facts).where(F.col("date").isNotNull() & F.col("hs2").isNotNull())
    sums = with_total(rows.groupBy("date", "code", "hs2").agg(*flow_sums()))
    return with_commodity(sums, chapters).select("date", "code", "hs2", "imports", "exports", "commodity", "total")


def metadata(facts: DataFrame, run_time: dt.datetime, source: str) -> DataFrame:
    """One summary row: run stamp, source, period, row count, and export
    value with and without a province."""
    stamp = run_time.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    export = F.col("trade_type") == EXPORT
    v = F.col("value_cad")
    return facts.agg(
        F.lit(stamp).alias("last_updated"),
        F.lit(source).alias("data_source"),
        F.min("date").alias("first_period"),
        F.max("date").alias("last_period"),
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(export & F.col("province").isNotNull(), v)), F.lit(0)).cast("bigint")
        .alias("export_domestic_by_province_cad"),
        F.coalesce(F.sum(F.when(export & F.col("province").isNull(), v)), F.lit(0)).cast("bigint")
        .alias("export_re_export_not_allocated_cad"),
    )


def hs2_summary(facts: DataFrame, chapters: DataFrame) -> DataFrame:
    """Flows per chapter code with its name; equal names stay apart."""
    sums = with_total(facts.where(F.col("hs2").isNotNull()).groupBy("hs2").agg(*flow_sums()))
    return with_commodity(sums, chapters, "hs2_name").select("hs2", "hs2_name", "imports", "exports", "total")


def period_totals(facts: DataFrame, from_month: str = "2025-01", to_month: str = "2025-12") -> DataFrame:
    """Partner flows over an inclusive range of months (filter pushed to the scan)."""
    return countries(facts.where(F.col("date").between(from_month, to_month)))


def partner_profile(facts: DataFrame, partner: str, by: str = "date") -> DataFrame:
    """One partner's flows, total and balance by month (``by="date"``) or by
    chapter (``by="hs2"``, rows without a chapter dropped). The partner
    filter reaches the scan."""
    if by not in ("date", "hs2"):
        raise ValueError(f"partner_profile groups by date or hs2, not {by!r}")
    rows = facts.where((F.col("country_name") == partner) & F.col(by).isNotNull())
    return with_total(rows.groupBy(by).agg(*flow_sums()), balance=True)


def partner_commodity_flows(facts: DataFrame, chapters: DataFrame) -> DataFrame:
    """Flows and balance of every partner with every chapter."""
    rows = facts.where(F.col("country_name").isNotNull() & F.col("hs2").isNotNull())
    sums = with_total(rows.groupBy(F.col("country_name").alias("partner"), "hs2").agg(*flow_sums()), balance=True)
    return with_commodity(sums, chapters).select(
        "partner", "hs2", "commodity", "imports", "exports", "total", "balance"
    )


def format_product_code(code) -> F.Column:
    """Ten digits as ``dddd.dd.dd dd``, eight as ``dddd.dd.dd``."""
    c = F.col(code)
    head = F.concat(F.substring(c, 1, 4), F.lit("."), F.substring(c, 5, 2), F.lit("."), F.substring(c, 7, 2))
    return F.when(F.length(c) == 10, F.concat(head, F.lit(" "), F.substring(c, 9, 2))).otherwise(head)


def top_products(clean: DataFrame, product_names: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` product codes with the largest import plus export value in
    the release detail (domestic lines excluded), formatted and named.
    ``clean`` needs only feed, padded ``hs_code`` and value of kept lines."""
    rows = clean.where(F.col("feed").isin("imports", "total_exports")).withColumn(
        "trade_type", F.when(F.col("feed") == "imports", F.lit(IMPORT)).otherwise(F.lit(EXPORT))
    )
    sums = with_total(rows.groupBy("hs_code").agg(*flow_sums()))
    sums = sums.withColumn("hs", format_product_code("hs_code"))
    top = sums.orderBy(F.col("total").desc(), F.col("hs").asc()).limit(n)
    names = small(product_names.select(F.col("code").alias("hs_code"), F.col("name").alias("_product")))
    fallback = F.concat(F.lit("HS "), F.substring("hs_code", 1, 6))
    return top.join(names, "hs_code", "left").select(
        "hs", F.coalesce(F.col("_product"), fallback).alias("name"), "imports", "exports", "total"
    )
