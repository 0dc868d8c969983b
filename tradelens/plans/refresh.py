"""Bringing the fact store up to date from the release archives.

Only the years that need it are ingested: those with missing months or without
export provinces, and the current one. What a release says of a month and flow
replaces everything stored for them, so a feed that was missing earlier is
never counted beside its replacement.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.columns import EXPORT, IMPORT
from tradelens.operators import clean
from tradelens.operators.coverage import years_to_refresh
from tradelens.plans.ingest import Release, write_reconciliation
from tradelens.schema import FACT_COLUMNS
from tradelens.session import cut_lineage, literal_frame
from tradelens.sources.store import finish_interrupted, read_store, replace_years, with_year

KEY = ["date", "trade_type", "hs2", "country_code", "province"]
MAIN_FEEDS = {IMPORT: clean.IMPORTS, EXPORT: clean.TOTAL_EXPORTS}


@dataclass
class Refresh:
    """What a refresh did. All lists are bounded by the calendar."""

    rewritten_years: list[int]
    without_release: list[tuple[int, str]]  # chosen year and flow that no release covers
    without_detail: list[str]  # archives that hold no detail member
    late_rows: int  # facts of the ingested releases dated in a year that was not chosen, left out


def _loadable(members: DataFrame) -> set[tuple[int, str]]:
    """Release years and flows whose main detail member exists."""
    found = clean.detail_members(members).select("release_year", "feed").distinct().collect()
    return {(r.release_year, flow) for r in found for flow, feed in MAIN_FEEDS.items() if r.feed == feed}


def refresh_store(spark: SparkSession, release: Release, store: str, out: str, staging_root: str,
                  start_year: int = 2018, as_of: dt.date | None = None, reprocess_all: bool = False) -> Refresh:
    """Refresh the year-partitioned ``store`` and write the reconciliation
    report of the ingested years to ``out``/reconciliation.

    A second run changes nothing. A run that dies while it swaps years in is
    completed by the next one with the same ``staging_root``.
    """
    finish_interrupted(spark, store, staging_root)
    stored = read_store(spark, store)
    chosen = [r.year for r in years_to_refresh(stored, start_year, as_of or dt.date.today(), reprocess_all).collect()]
    loadable = _loadable(release.members)
    covered = [(y, flow) for y in chosen for flow in MAIN_FEEDS if (y, flow) in loadable]
    missing = [(y, flow) for y in chosen for flow in MAIN_FEEDS if (y, flow) not in loadable]
    without_detail = sorted(r.archive for r in clean.missing_detail(release.members).collect())
    if not covered:
        return Refresh([], missing, without_detail, 0)

    # Only lines of the chosen years' months are summed, and late ones that their releases hold.
    lines = clean.typed_lines(release.members, release.detail_lines)
    in_chosen = F.coalesce(F.substring("date", 1, 4).try_cast("int").isin(chosen), F.lit(False))
    facts = cut_lineage(with_year(release.facts_of(lines.where(in_chosen | F.col("release_year").isin(chosen)))), "refresh-facts")
    is_covered = F.broadcast(literal_frame(spark, covered, "year int, trade_type string"))
    late = facts.where(~F.coalesce(F.col("year").isin(chosen), F.lit(False))).count()
    # A late line of a later release adds to its key; the newest release names the partner.
    new = facts.join(is_covered, ["year", "trade_type"], "left_semi").groupBy(*KEY).agg(
        F.max_by("country_name", "release_year").alias("country_name"), F.sum("value_cad").cast("bigint").alias("value_cad"))
    new = cut_lineage(new.select(*FACT_COLUMNS), "refresh-new")
    months = [(r.date, r.trade_type) for r in new.select("date", "trade_type").distinct().collect()]
    years = sorted({int(date[:4]) for date, _ in months})
    if months:
        replaced = F.broadcast(literal_frame(spark, months, "date string, trade_type string"))
        kept = stored.where(F.col("year").isin(years)).join(replaced, ["date", "trade_type"], "left_anti")
        replace_years(spark, store, kept.select(*FACT_COLUMNS).unionByName(new), staging_root)
    ingested = sorted({y for y, _ in covered})
    write_reconciliation(release.reconciliation.where(F.col("release_year").isin(ingested)), f"{out}/reconciliation")
    return Refresh(years, missing, without_detail, late)
