"""From raw detail lines to monthly facts.

The detail lines of the selected members are typed and cleaned
(:func:`clean_lines`) and summed to the fact grain (:func:`rollup_detail`).
Export lines are split into domestic exports by province plus an
unallocated residual (:func:`allocate_residual`), and :func:`ingest_facts`
assembles the staged fact rows of every release year. Both are a single
aggregation over per-line contributions, so no join between the feeds.

Scale: ``detail_lines`` is the large input and is scanned once per plan; the
member and name tables joined to it are size-checked broadcasts. The only
wide step is the aggregation, which Spark pre-aggregates map-side, so a
partner holding a large share of the lines does not create a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import EXPORT, IMPORT, month_from_ym, release_year, whole_dollars
from tradelens.session import small
from tradelens.sources.release import RELEASE_ROLES, archive_kind, lookup_lines, selected_members, year_country_names

IMPORTS, TOTAL_EXPORTS, DOMESTIC_EXPORTS = "imports", "total_exports", "domestic_exports"

FACT_GRAIN = ["date", "hs2", "country_code", "country_name", "province"]


def detail_members(members: DataFrame) -> DataFrame:
    return selected_members(members).where(F.col("role") == "detail").select(
        "archive", "member", "release_year", "feed", "trade_type", "width"
    )


def missing_detail(members: DataFrame) -> DataFrame:
    """Archives of a detail feed that hold no detail member: ``archive``,
    ``release_year``, ``trade_type`` (the flow that they leave incomplete) and
    ``is_main``: without imports or total exports the flow can't be staged,
    while exports without the domestic part only lack their provinces."""
    archives = members.select("archive").distinct().withColumn("kind", archive_kind("archive")).where(
        F.col("kind").isin([r.kind for r in RELEASE_ROLES if r.role == "detail"]))
    missing = archives.join(small(detail_members(members)), "archive", "left_anti")
    trade_type = F.when(F.col("kind") == "trade_imp", IMPORT).otherwise(EXPORT)
    return missing.select("archive", release_year("archive").alias("release_year"), trade_type.alias("trade_type"),
                          (F.col("kind") != "trade_domexp").alias("is_main"))


def selected_lines(members: DataFrame, detail_lines: DataFrame) -> DataFrame:
    """Lines of the selected detail members only (stale and decoy members
    never contribute), with their release year, feed and code width."""
    return detail_lines.join(small(detail_members(members)), ["archive", "member"])


def with_country_name(rows: DataFrame, country_lines: DataFrame) -> DataFrame:
    """Add the partner's name, which follows from ``release_year`` and
    ``country_code``: rows can be summed by code before they are named."""
    names = small(year_country_names(country_lines)).withColumnRenamed("code", "country_code")
    other = F.concat(F.lit("Other ("), F.coalesce(F.col("country_code"), F.lit("nan")), F.lit(")"))
    return rows.join(names, ["release_year", "country_code"], "left").withColumn(
        "country_name", F.coalesce(F.col("name"), other)).drop("name")


def with_name_of_month(rows: DataFrame, country_lines: DataFrame) -> DataFrame:
    """Add the name that the partner had in the row's month: a code may pass to
    another country, and a country may change its name.

    The names of a code, with their months, are one short list, so rows are
    neither multiplied nor compared with names of other codes.
    """
    names = lookup_lines(country_lines).where(archive_kind("archive") == "trade_imp").groupBy(
        release_year("archive").alias("release_year"), F.col("code").alias("country_code")).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "first", "last", "name")), asc=False).alias("_names"))
    month = F.replace("date", F.lit("-"), F.lit(""))
    valid = F.filter("_names", lambda n: month.between(n["first"], n["last"]))
    other = F.concat(F.lit("Other ("), F.coalesce(F.col("country_code"), F.lit("nan")), F.lit(")"))
    return rows.join(small(names), ["release_year", "country_code"], "left").withColumn(
        "country_name", F.coalesce(F.get(valid, F.lit(0))["name"], other)).drop("_names")


def clean_lines(members: DataFrame, detail_lines: DataFrame, country_lines: DataFrame) -> DataFrame:
    """The lines of :func:`typed_lines` with the partner's name."""
    return with_country_name(typed_lines(members, detail_lines), country_lines).select(
        "archive", "member", "line_no", "release_year", "feed", "date", "hs_code", "hs2", "country_code",
        "country_name", "province", "value_cad")


def typed_lines(members: DataFrame, detail_lines: DataFrame) -> DataFrame:
    """Typed and cleaned lines of the selected detail members."""
    return typed(selected_lines(members, detail_lines))


def typed(lines: DataFrame, *keep: str) -> DataFrame:
    """Raw lines with their ``release_year``, ``feed`` and code ``width``, typed
    and cleaned; columns named in ``keep`` stay as they are.

    date ``YYYY-MM`` from the padded month key; product code zero-padded to the
    feed width (lines with a null or over-long code are dropped, see
    :func:`rejected_lines`); chapter; partner code; province with ``nan``/``<NA>``
    as null (always null for total exports); value in whole dollars.
    """
    code = F.when(F.length("hs_code") <= F.col("width"), F.lpad("hs_code", F.col("width"), "0"))
    lines = lines.withColumn("hs_padded", code).where(F.col("hs_padded").isNotNull())
    province = F.when(F.col("feed") == TOTAL_EXPORTS, F.lit(None).cast("string")).otherwise(
        F.when(F.col("province").isin("nan", "<NA>"), F.lit(None).cast("string")).otherwise(F.col("province"))
    )
    return lines.select(
        *keep,
        "archive",
        "member",
        "line_no",
        "release_year",
        "feed",
        month_from_ym("ym").alias("date"),
        F.col("hs_padded").alias("hs_code"),
        F.substring("hs_padded", 1, 2).alias("hs2"),
        F.col("country").alias("country_code"),
        province.alias("province"),
        whole_dollars("value").alias("value_cad"),
    )


def kept_line_values(members: DataFrame, detail_lines: DataFrame) -> DataFrame:
    """Release year, feed, month, chapter and value of every line that
    :func:`clean_lines` keeps, without the partner labels: the narrow input
    of the detail totals that meet the control totals."""
    lines = selected_lines(members, detail_lines).where(
        F.col("hs_code").isNotNull() & (F.length("hs_code") <= F.col("width")))
    padded = F.lpad("hs_code", F.col("width"), "0")
    return lines.select("release_year", "feed", month_from_ym("ym").alias("date"), padded.alias("hs_code"),
                        F.substring(padded, 1, 2).alias("hs2"), whole_dollars("value").alias("value_cad"))


def rejected_lines(members: DataFrame, detail_lines: DataFrame) -> DataFrame:
    """Lines of selected detail members dropped for a null or over-long code."""
    lines = selected_lines(members, detail_lines)
    reason = F.when(F.col("hs_code").isNull(), "null_code").when(
        F.length("hs_code") > F.col("width"), "too_long"
    )
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "archive", "member", "line_no", "hs_code", "value", "reason"
    )


def label_country(members: DataFrame, detail_lines: DataFrame, country_lines: DataFrame) -> DataFrame:
    """Name of every partner code seen in a release year's selected lines
    (bad product codes included), ``Other (<code>)`` when unlisted."""
    codes = selected_lines(members, detail_lines).select("release_year", F.col("country").alias("country_code")).distinct()
    return with_country_name(codes, country_lines).select("release_year", "country_code", "country_name")


def rollup_detail(clean: DataFrame) -> DataFrame:
    """Sum cleaned lines per release year, feed, month, chapter, partner and
    province; null keys form their own groups."""
    trade_type = F.when(F.col("feed") == IMPORTS, F.lit(IMPORT)).otherwise(F.lit(EXPORT))
    return (
        clean.groupBy("release_year", "feed", *FACT_GRAIN)
        .agg(F.sum("value_cad").cast("bigint").alias("value_cad"))
        .select("release_year", "feed", "date", trade_type.alias("trade_type"), "hs2", "country_code",
                "country_name", "province", "value_cad")
    )


def year_feeds(members: DataFrame) -> DataFrame:
    """Per release year: whether its archives hold a total-export and a
    domestic-export detail member. One row per year, so it is broadcast."""
    d = detail_members(members)
    return small(d.groupBy("release_year").agg(
        F.max(F.col("feed") == TOTAL_EXPORTS).alias("has_total_feed"),
        F.max(F.col("feed") == DOMESTIC_EXPORTS).alias("has_domestic_feed"),
    ))


def _name(rows: DataFrame) -> list[str]:
    """The partner's name as a grouping key, where the rows have it already."""
    return [c for c in rows.columns if c == "country_name"]


_PART = "struct<trade_type:string,province:string,part:string,value_cad:bigint,has_total:boolean>"


def _contributions(rows: DataFrame, members: DataFrame) -> DataFrame:
    """What each rolled-up (or raw) detail row adds to the staged facts.

    Because every step is a sum, the residual split needs no join: a
    domestic row adds its value to its own province row and subtracts it
    from the residual row of its key; a total-export row adds to that
    residual row and marks that the key exists in total exports. Imports, and
    total exports of years without a domestic feed, pass through.
    """
    r = rows.join(year_feeds(members), "release_year", "left")
    both = F.coalesce(F.col("has_total_feed") & F.col("has_domestic_feed"), F.lit(False))
    domestic_year = F.coalesce(F.col("has_domestic_feed"), F.lit(False))
    v = F.col("value_cad")
    none = F.lit(None).cast("string")

    def part(trade_type, province, kind, value, has_total):
        return F.struct(F.lit(trade_type).alias("trade_type"), province.alias("province"), F.lit(kind).alias("part"),
                        value.cast("bigint").alias("value_cad"), F.lit(has_total).alias("has_total"))

    feed = F.col("feed")
    parts = (
        F.when(feed == IMPORTS, F.array(part(IMPORT, F.col("province"), "fact", v, False)))
        .when((feed == TOTAL_EXPORTS) & both, F.array(part(EXPORT, none, "residual", v, True)))
        .when((feed == TOTAL_EXPORTS) & ~domestic_year, F.array(part(EXPORT, none, "fact", v, False)))
        .when((feed == DOMESTIC_EXPORTS) & both, F.array(
            part(EXPORT, F.col("province"), "fact", v, False), part(EXPORT, none, "residual", -v, False)))
        .otherwise(F.array().cast(f"array<{_PART}>"))
    )
    keys = ["release_year", "feed", "date", "hs2", "country_code", *_name(rows)]
    return r.select(*keys, F.explode(parts).alias("c")).select(*keys, "c.*")


def allocate_residual(rollup: DataFrame, members: DataFrame) -> DataFrame:
    """Domestic exports by province plus one unallocated residual per
    total-export key (month, chapter, partner): total minus domestic, kept
    even when zero or negative. Keys only in the domestic feed get no residual.
    Only years with both export feeds are split.

    One aggregation over the rows' contributions: no join between the feeds.
    """
    c = _contributions(rollup.where(F.col("feed").isin(TOTAL_EXPORTS, DOMESTIC_EXPORTS)), members)
    c = c.withColumn("is_residual", F.col("part") == "residual")
    c = c.where(F.col("is_residual") | (F.col("feed") == DOMESTIC_EXPORTS))
    out = c.groupBy("release_year", "date", "hs2", "country_code", "country_name", "province", "is_residual").agg(
        F.sum("value_cad").cast("bigint").alias("value_cad"), F.max("has_total").alias("has_total"))
    return out.where(~F.col("is_residual") | F.col("has_total")).select(
        "release_year", "date", "hs2", "country_code", "country_name", "province", "is_residual", "value_cad")


def ingest_facts(rollup: DataFrame, members: DataFrame) -> DataFrame:
    """Staged fact rows of every release year and flow, from cleaned lines or
    their rollup (every step is a sum, so both give the same rows).

    Imports as summed; exports split as in :func:`allocate_residual` in years
    with a domestic feed, else total-export sums with no province. Rows of one
    year and flow that share a business key are summed, so a domestic row
    without a province and the residual do not shadow each other. The whole
    step is one aggregation over the rows' contributions; a residual counts
    only where its key exists in total exports.
    """
    c = _contributions(rollup, members)
    is_fact = F.col("part") == "fact"
    keys = ["release_year", "date", "trade_type", "hs2", "country_code", *_name(rollup), "province"]
    g = c.groupBy(*keys).agg(
        F.sum(F.when(is_fact, F.col("value_cad"))).alias("fact_value"),
        F.sum(F.when(~is_fact, F.col("value_cad"))).alias("residual_value"),
        F.max(is_fact).alias("has_fact"),
        F.max(F.col("has_total")).alias("has_total"),
    )
    value = F.coalesce(F.col("fact_value"), F.lit(0)) + F.when(
        F.col("has_total"), F.coalesce(F.col("residual_value"), F.lit(0))).otherwise(0)
    return g.where(F.col("has_fact") | F.col("has_total")).select(
        *keys, value.cast("bigint").alias("value_cad"))
