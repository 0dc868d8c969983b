"""Releases as raw text, one row per line, delivery by delivery.

An archive may be delivered again and again: with more months, with revised
values, with its columns in another order, or without a change. Each member's
own header says what its fields mean, so lines become fields once the header is
joined to them; headers are few and the join leaves the lines where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import strip
from tradelens.session import literal_frame, small
from tradelens.sources.release import BOM, RELEASE_ROLES, archive_kind, standard_column

DELIVERY = ["archive", "delivered_at"]
FIELDS = {"ym": "ym", "hs_code": "hs_raw", "country": "country_code", "province": "province", "state": "state", "value": "value_cad"}
DETAIL = [r for r in RELEASE_ROLES if r.role == "detail"]


def split_fields(line: Column) -> Column:
    """The fields of a comma-separated line. A field may stand in double
    quotes: its commas belong to it, and a doubled quote is one quote."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*+)'), F.lit(1))
    quoted = lambda f: f.startswith('"') & f.endswith('"') & (F.length(f) > 1)
    inside = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda f: F.when(quoted(f), inside(f)).otherwise(f))


def delivered_members(text: DataFrame) -> DataFrame:
    """One row for each member of each delivery, with its first line."""
    return text.groupBy(*DELIVERY, "member").agg(F.min_by(F.struct("line_no", "line"), "line_no").alias("top")).select(
        *DELIVERY, "member", F.col("top.line_no").alias("top_no"), F.col("top.line").alias("top_line"))


def role_members(members: DataFrame, role: str) -> DataFrame:
    """Of each delivery the member that has a role (``detail`` or
    ``control``): the first by name that the role's pattern fits."""
    roles = literal_frame(members.sparkSession, [(r.kind, r.pattern) for r in RELEASE_ROLES if r.role == role], "kind string, pattern string")
    named = members.withColumn("kind", archive_kind("archive")).join(F.broadcast(roles), "kind")
    fits = named.where(F.col("member").endswith(".csv") & F.col("member").contains(F.col("pattern")))
    return fits.groupBy(*DELIVERY).agg(F.min_by(F.struct("member", "top_no", "top_line"), "member").alias("m")).select(*DELIVERY, "m.*")


def member_fields(text: DataFrame, members: DataFrame) -> DataFrame:
    """The data lines of some members, as text fields placed by the meaning of
    each member's own header. Blank lines are left out. An empty field, one
    that a line lacks and one without a column are null."""
    columns = F.transform(split_fields(F.regexp_replace("top_line", f"^{BOM}", "")), standard_column)
    place = [(F.array_position(columns, meaning) - 1).cast("int").alias(f"_{field}") for field, meaning in FIELDS.items()]
    headers = members.select(*DELIVERY, "member", "top_no", *place)
    lines = text.join(small(headers), [*DELIVERY, "member"]).where((F.col("line_no") > F.col("top_no")) & (strip("line") != ""))
    lines = lines.withColumn("_fields", split_fields(F.col("line")))
    # A column that the header lacks has no place, and getting nothing gives null.
    found = [F.nullif(F.get("_fields", F.when(F.col(f"_{field}") >= 0, F.col(f"_{field}"))), F.lit("")).alias(field) for field in FIELDS]
    return lines.select(*DELIVERY, "member", "line_no", *found)


def read_release_text(text: DataFrame) -> DataFrame:
    """The lines of every delivery's detail member, split into fields."""
    return member_fields(text, role_members(delivered_members(text), "detail"))


def latest_deliveries(text: DataFrame) -> DataFrame:
    """The text of each archive's last delivery alone."""
    last = text.groupBy("archive").agg(F.max("delivered_at").alias("delivered_at"))  # a few archives a year
    return text.join(small(last), DELIVERY, "left_semi")


def release_tables(text: DataFrame) -> dict[str, DataFrame]:
    """The last deliveries as the tables that release ingestion reads: members,
    detail, control and lookup lines. Members are in the order of their names."""
    text = latest_deliveries(text)
    delivered = delivered_members(text)
    by_name = Window.partitionBy("archive").orderBy("member")
    is_csv = F.col("member").endswith(".csv")
    members = delivered.select("archive", F.row_number().over(by_name).cast("long").alias("position"), "member",
                               F.when(is_csv, F.col("top_line")).alias("header"), F.lit(None).cast("long").alias("n_bytes"))
    control = member_fields(text, role_members(delivered, "control")).drop("delivered_at", "state").withColumnRenamed("hs_code", "hs2")
    lookups = delivered.where(F.col("member").contains("CtyDesc")).groupBy(*DELIVERY).agg(F.min("member").alias("member"))
    return {"members": members, "detail_lines": member_fields(text, role_members(delivered, "detail")).drop("delivered_at"), "control_lines": control,
            "country_lines": text.join(small(lookups), [*DELIVERY, "member"], "left_semi").select("archive", "line_no", "line")}
