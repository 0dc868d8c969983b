"""Release ingestion: every release year and feed in one plan.

The staged batches come from one aggregation over the cleaned detail lines;
the reconciliation report sums the same lines per month. Each staged batch
(one per release year and flow) replaces its previous version; the report is
written beside them as CSV ordered by flow and month. A reconciliation gap
is reported, never fatal.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tradelens.operators import clean, reconcile
from tradelens.sources.store import write_csv, write_staged_batches

STAGED_COLUMNS = ["release_year", "date", "trade_type", "hs2", "country_code", "country_name", "province", "value_cad"]


@dataclass
class Release:
    """The release tables: archive members, detail, control and lookup lines."""

    members: DataFrame
    detail_lines: DataFrame
    control_lines: DataFrame
    country_lines: DataFrame
    names_by_month: bool = False  # name partners as they were called in each month

    @cached_property
    def clean(self) -> DataFrame:
        return clean.clean_lines(self.members, self.detail_lines, self.country_lines)

    @cached_property
    def rollup(self) -> DataFrame:
        return clean.rollup_detail(self.clean)

    @cached_property
    def facts(self) -> DataFrame:
        """Staged facts of every release year."""
        return self.facts_of(clean.typed_lines(self.members, self.detail_lines))

    def facts_of(self, lines: DataFrame) -> DataFrame:
        """Staged facts of some of the typed lines: summed by partner code, named last."""
        named = clean.with_name_of_month if self.names_by_month else clean.with_country_name
        return named(clean.ingest_facts(lines, self.members), self.country_lines).select(*STAGED_COLUMNS)

    @cached_property
    def control(self) -> DataFrame:
        return reconcile.control_totals(self.members, self.control_lines)

    @cached_property
    def reconciliation(self) -> DataFrame:
        detail = reconcile.detail_monthly(clean.kept_line_values(self.members, self.detail_lines))
        return reconcile.reconcile_release(detail, self.control, self.members)


class IncompleteRelease(RuntimeError):
    """Imports or total exports of some year are missing. All else was written."""


def ingest_release_job(release: Release, out: str) -> dict[str, str]:
    """Write the staged batches and the reconciliation report under ``out``.

    Archives without a detail member are listed in ``errors`` under ``out``
    (an empty table if there are none). If one holds the imports or the total
    exports of a year, that year and flow is left out, so that no partial year
    replaces a whole one, and :class:`IncompleteRelease` is raised once
    everything else is written. Exports without their domestic part are staged
    as totals without a province. A rerun into the same folder replaces what it
    stages, the report and the errors.

    The staged facts are one aggregation of the cleaned lines' contributions
    (no intermediate rollup: it would be nearly as large as the lines). The
    report sums the same lines per month from a second, column-pruned scan,
    which costs less than writing and re-reading an intermediate table.
    """
    facts = release.facts
    errors = clean.missing_detail(release.members)
    failed = sorted(r.archive for r in errors.where("is_main").collect())  # a few archives a year
    if failed:
        facts = facts.join(errors.where("is_main").select("release_year", "trade_type").distinct(), ["release_year", "trade_type"], "left_anti")
    paths = {name: f"{out}/{name}" for name in ("staged", "reconciliation", "errors")}
    write_staged_batches(facts.select(*STAGED_COLUMNS), paths["staged"])
    write_reconciliation(release.reconciliation, paths["reconciliation"])
    errors.drop("is_main").coalesce(1).write.mode("overwrite").parquet(paths["errors"])
    if failed:
        raise IncompleteRelease("no detail member in " + ", ".join(failed))
    return paths


def write_reconciliation(report: DataFrame, path: str) -> None:
    """The reconciliation report as CSV with a header, by flow then month."""
    ordered = report.orderBy("trade_type", "date", "release_year").select(
        "date", "detail_total", "ref_total", "gap_cad", "gap_pct", "trade_type", "release_year"
    )
    write_csv(ordered, path)


def read_staged(spark, path: str) -> DataFrame:
    schema = ("date string, hs2 string, country_code string, country_name string, province string, "
              "value_cad bigint, release_year int, trade_type string")
    return spark.read.schema(schema).parquet(path).select(*STAGED_COLUMNS)
