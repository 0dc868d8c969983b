"""Checks of a release before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import month_from_ym, month_index, release_year
from tradelens.operators.clean import detail_members, selected_lines
from tradelens.session import literal_frame, small
from tradelens.sources.release import RELEASE_ROLES, archive_kind, header_mapping, year_country_names

NEEDED_COLUMNS = ("ym", "hs_raw", "country_code", "value_cad")


def audit_releases(members: DataFrame, detail_lines: DataFrame, country_lines: DataFrame) -> DataFrame:
    """One row for each release year and feed: the member that will be read,
    whether its header can be used, and how many of its lines are repeated, lack
    a usable product code or a named partner. ``missing_months`` are months that
    another feed of the release covers, or that lie before such a month, but
    this feed doesn't.

    The lines are summed once, to a row per member and month.
    """
    detail = [r for r in RELEASE_ROLES if r.role == "detail"]
    feeds = F.broadcast(literal_frame(members.sparkSession, [(r.kind, r.feed) for r in detail], "kind string, feed string"))
    years = members.where(archive_kind("archive").isin([r.kind for r in detail])).select(release_year("archive").alias("release_year")).distinct()
    chosen = detail_members(members)

    once = [F.count(F.when(F.col("target") == c, 1)) == 1 for c in NEEDED_COLUMNS]
    headers = header_mapping(members).groupBy("archive", "member").agg(F.array(*once).alias("once"))
    usable = headers.select("archive", "member", F.forall("once", lambda x: x).alias("header_ok"))

    lines = selected_lines(members, detail_lines)
    names = small(year_country_names(country_lines).select("release_year", F.col("code").alias("country"), F.lit(True).alias("named")))
    lines = lines.join(names, ["release_year", "country"], "left")
    count = lambda condition: F.count(F.when(condition, 1))
    rejected = F.col("hs_code").isNull() | (F.length("hs_code") > F.col("width"))
    month = month_index(month_from_ym("ym"))
    # Line numbers repeat within a month's lines or across them, so they are counted by themselves.
    different = lines.select("release_year", "feed", "line_no").distinct().groupBy("release_year", "feed").agg(F.count("*").alias("different"))
    monthly = lines.groupBy("release_year", "feed", month.alias("m")).agg(
        F.count("*").alias("lines"), count(rejected).alias("rejected_lines"), count(F.col("named").isNull()).alias("unnamed_lines"))
    in_year = F.floor(F.col("m") / 12) == F.col("release_year")
    counts = monthly.groupBy("release_year", "feed").agg(*(F.sum(c).alias(c) for c in ("lines", "rejected_lines", "unnamed_lines")),
                                                         F.count(F.when(in_year, 1)).alias("months"))
    latest = monthly.where(in_year).groupBy("release_year").agg((F.max("m") % 12 + 1).alias("expected"))

    out = years.crossJoin(feeds).join(small(chosen.join(usable, ["archive", "member"], "left").select("release_year", "feed", "member", "header_ok")), ["release_year", "feed"], "left")
    out = out.join(small(counts), ["release_year", "feed"], "left").join(small(different), ["release_year", "feed"], "left").join(small(latest), "release_year", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return out.select(
        "release_year", "feed", "member", F.coalesce("header_ok", F.lit(False)).alias("header_ok"), number("lines").alias("lines"),
        (number("lines") - number("different")).alias("repeated_lines"), number("rejected_lines").alias("rejected_lines"), number("unnamed_lines").alias("unnamed_lines"),
        (number("expected") - number("months")).cast("int").alias("missing_months"))
