"""Release archives: which member to read, how its header maps onto the
standard detail columns, and the country lookup text.

A yearly release comes as three archives (imports, total exports, domestic
exports). Their member lists, headers and lookup lines arrive as tables, so
choosing members and parsing the lookup are ordinary DataFrame work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import EXPORT, IMPORT, release_year, strip
from tradelens.session import literal_frame

BOM = "\ufeff"


@dataclass(frozen=True)
class Role:
    """One member to pick from an archive kind."""

    kind: str  # archive name prefix, e.g. ``trade_imp``
    role: str  # detail, control or lookup
    pattern: str  # text the member name must contain
    csv_only: bool  # member name must end in ``.csv``
    feed: str | None = None
    trade_type: str | None = None
    width: int | None = None  # product-code width of a detail feed


# The release layout: member codes of the statistical agency's archives.
# Detail members hold 10-digit (imports), 8-digit (total exports) or 2-digit
# (domestic exports) product codes; control members hold official totals; the
# country lookup text may sit in any archive.
RELEASE_ROLES: tuple[Role, ...] = (
    Role("trade_imp", "detail", "TRDF014_", True, "imports", IMPORT, 10),
    Role("trade_totexp", "detail", "TRDF017_", True, "total_exports", EXPORT, 8),
    Role("trade_domexp", "detail", "TRDF020_", True, "domestic_exports", EXPORT, 2),
    Role("trade_imp", "control", "TRDF022_", True, "imports", IMPORT),
    Role("trade_totexp", "control", "TRDF021_", True, "total_exports", EXPORT),
    Role("*", "lookup", "CtyDesc", False),
)


def _roles_frame(spark: SparkSession, roles: tuple[Role, ...]) -> DataFrame:
    return literal_frame(
        spark,
        [(r.kind, r.role, r.pattern, r.csv_only, r.feed, r.trade_type, r.width) for r in roles],
        "kind string, role string, pattern string, csv_only boolean, feed string, trade_type string, width int",
    )


def archive_kind(archive) -> F.Column:
    return F.regexp_extract(F.col(archive), r"^(.*)_\d{4}\.zip$", 1)


def selected_members(members: DataFrame, roles: tuple[Role, ...] = RELEASE_ROLES) -> DataFrame:
    """Per archive and role, the member with the smallest position whose name
    contains the role's text (and ends in ``.csv`` where required).

    Besides the member this keeps the role's feed, flow and code width, which
    the cleaning steps need. Roles bound to an archive kind join on that kind;
    roles valid in any archive (``*``) are matched separately, so both are
    plain equi-joins against the fixed roles list, which is broadcast.
    """
    spark = members.sparkSession
    r = _roles_frame(spark, roles)
    m = members.select("archive", "position", "member").withColumn("kind", archive_kind("archive"))
    fits = F.col("member").contains(F.col("pattern")) & (~F.col("csv_only") | F.col("member").endswith(".csv"))
    by_kind = m.join(F.broadcast(r.where(F.col("kind") != "*")), "kind").where(fits)
    anywhere = m.drop("kind").crossJoin(F.broadcast(r.where(F.col("kind") == "*").drop("kind"))).where(fits)
    matches = by_kind.drop("kind").unionByName(anywhere)
    best = matches.groupBy("archive", "role").agg(
        F.min_by(F.struct("member", "position", "feed", "trade_type", "width"), "position").alias("m")
    )
    return best.select(
        "archive",
        "role",
        release_year("archive").alias("release_year"),
        F.col("m.member").alias("member"),
        F.col("m.position").alias("position"),
        F.col("m.feed").alias("feed"),
        F.col("m.trade_type").alias("trade_type"),
        F.col("m.width").alias("width"),
    )


def select_members(members: DataFrame, roles: tuple[Role, ...] = RELEASE_ROLES) -> DataFrame:
    """The one member to read per archive and role: detail, control or lookup."""
    return selected_members(members, roles).select("archive", "role", "release_year", "member", "position")


def standard_column(name) -> F.Column:
    """The standard detail column that a header's column name means, or null.

    Rules, first match wins, on the lower-cased name: ``year``/``mois`` → ym;
    starts with ``hs`` → hs_raw; ``country``/``pays`` → country_code;
    ``province``; ``state``/``tat`` → state; ``value``/``valeur`` → value_cad.
    """
    n = F.lower(name)
    return (
        F.when(n.contains("year") | n.contains("mois"), "ym")
        .when(n.startswith("hs"), "hs_raw")
        .when(n.contains("country") | n.contains("pays"), "country_code")
        .when(n.contains("province"), "province")
        .when(n.contains("state") | n.contains("tat"), "state")
        .when(n.contains("value") | n.contains("valeur"), "value_cad")
    )


def header_mapping(members: DataFrame) -> DataFrame:
    """Map every CSV header column to a standard detail column (see
    :func:`standard_column`)."""
    headers = (
        members.where(F.col("header").isNotNull())
        .groupBy("archive", "member")
        .agg(F.min_by("header", "position").alias("header"))
    )
    cols = headers.select(
        "archive",
        "member",
        F.posexplode(F.split(F.regexp_replace("header", f"^{BOM}", ""), ",", -1)).alias("pos", "name"),
    )
    mapped = cols.select(
        "archive", "member", (F.col("pos") + 1).cast("int").alias("column_no"), "name", standard_column("name").alias("target")
    )
    same = Window.partitionBy("archive", "member", "target")
    return mapped.withColumn(
        "duplicate_target", F.col("target").isNotNull() & (F.count(F.lit(1)).over(same) > 1)
    )


# A lookup line: code, number, the first and last month that it is valid, then
# the English name, which ends at a run of three or more white-space characters.
_LOOKUP_LINE = r"(?U)^([A-Z]{2})\s+\d+\s+(\d{6})\s+(\d{6})\s+(.+?)(?:\s{3,}|$)"


def lookup_lines(country_lines: DataFrame) -> DataFrame:
    """The lines of lookup texts that name a partner: ``archive``, ``line_no``,
    ``code``, ``name``, and the months ``first`` to ``last`` (``YYYYMM``)."""
    line = F.regexp_replace("line", f"^{BOM}", "")
    counting = country_lines.select("archive", "line_no", line.alias("line")).where((F.length("line") >= 10) & F.col("line").rlike(_LOOKUP_LINE))
    part = lambda i: F.regexp_extract("line", _LOOKUP_LINE, i)
    return counting.select("archive", "line_no", part(1).alias("code"), part(2).alias("first"), part(3).alias("last"), strip(part(4)).alias("name"))


def country_lookup(country_lines: DataFrame) -> DataFrame:
    """One English name per (archive, two-letter code); the last counting
    line of a code wins, validity dates are ignored."""
    return lookup_lines(country_lines).groupBy("archive", "code").agg(F.max_by("name", "line_no").alias("name"))


def year_country_names(country_lines: DataFrame) -> DataFrame:
    """Partner names per release year, taken from that year's import archive."""
    lookup = country_lookup(country_lines).where(archive_kind("archive") == "trade_imp")
    return lookup.select(release_year("archive").alias("release_year"), "code", "name")
