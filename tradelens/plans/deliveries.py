"""Jobs over releases as they are delivered: loading the last deliveries, and
finding the months that a delivery revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import release_year
from tradelens.operators.clean import typed
from tradelens.plans.ingest import Release
from tradelens.session import literal_frame, small
from tradelens.sources.release import archive_kind
from tradelens.sources.release_text import DELIVERY, DETAIL, delivered_members, member_fields, release_tables, role_members
from tradelens.sources.tables import _exists


REVISION = ["date", "lines_before", "lines_now", "value_before", "value_now"]


def latest_release(text: DataFrame) -> Release:
    """The last delivery of every archive, ready to be ingested. Partners are
    named as they were called in each month."""
    return Release(**release_tables(text), names_by_month=True)


def month_states(text: DataFrame, members: DataFrame) -> DataFrame:
    """What each month of some deliveries holds: number of lines, their value,
    and a digest that depends on the lines' content but not on their order.

    The digest adds up two hashes of each line, so a changed line shows even if
    numbers and sums stay equal; and sums are combined before they are shuffled.
    """
    feeds = literal_frame(text.sparkSession, [(r.kind, r.feed, r.width) for r in DETAIL], "kind string, feed string, width int")
    lines = member_fields(text, members).withColumns({"kind": archive_kind("archive"), "release_year": release_year("archive")})
    lines = typed(lines.join(F.broadcast(feeds), "kind"), "delivered_at")
    # A field that is null must not hash like one that is missing elsewhere.
    content = F.to_json(F.struct("hs_code", "country_code", "province", "value_cad"), {"ignoreNullFields": "false"})
    hashes = [F.sum(F.xxhash64(F.lit(salt), content).cast("decimal(38,0)")) for salt in (1, 2)]
    return lines.groupBy(*DELIVERY, "date").agg(F.count("*").alias("lines"), F.sum("value_cad").cast("bigint").alias("value"), F.array(*hashes).alias("digest"))


_MONTHS = "date string, lines long, value long, digest array<decimal(38,0)>, archive string, delivered_at string"
_REVISED = "date string, lines_before long, lines_now long, value_before long, value_now long, archive string, delivered_at string"


def revised_months(spark: SparkSession, text: DataFrame, state: str) -> DataFrame:
    """The months whose lines differ between a delivery and the one before.

    ``state`` is a folder that keeps what each month of each delivery held, the
    revisions found, and which deliveries have been compared. Only deliveries
    that it lacks are read, and only their months are returned, so each run
    reports what has come in since the last one. They count as compared once
    all is written: a run that dies earlier is done again by the next.

    Deliveries without a detail member are passed over, and an archive's first
    one has nothing to be compared with. Returns ``archive``, ``delivered_at``,
    ``date``, then lines and value before and now.
    """
    members = role_members(delivered_members(text), "detail")
    months, found, done = f"{state}/months", f"{state}/revised", f"{state}/deliveries"
    earlier = spark.read.parquet(done) if _exists(spark, done) else spark.createDataFrame([], "archive string, delivered_at string")
    new = small(members.join(small(earlier), DELIVERY, "left_anti"))
    names = [tuple(r) for r in new.select(*DELIVERY).collect()]  # a few archives a month
    if not names:
        return spark.createDataFrame([], _REVISED).select(*DELIVERY, *REVISION)
    fresh = literal_frame(spark, names, "archive string, delivered_at string")
    # Partitioned by delivery: a repeated run replaces what it had begun.
    _write_deliveries(month_states(text, new), months)

    in_order = Window.partitionBy("archive").orderBy("delivered_at")
    follows = earlier.union(fresh).select(*DELIVERY, F.lead("delivered_at").over(in_order).alias("next"), F.lag("delivered_at").over(in_order).alias("before"))
    states = spark.read.schema(_MONTHS).parquet(months).join(small(follows), DELIVERY)
    # A month counts for its own delivery, and as what was there before the next one.
    own = states.where("before is not null").select(*DELIVERY, "date", F.lit(True).alias("now"), "lines", "value", "digest")
    old = states.where("next is not null").select("archive", F.col("next").alias("delivered_at"), "date", F.lit(False).alias("now"), "lines", "value", "digest")
    both = own.unionByName(old).join(F.broadcast(fresh), DELIVERY, "left_semi")

    def side(column: str, now: bool) -> F.Column:
        return F.max(F.when(F.col("now") == now, F.col(column)))

    compared = both.groupBy(*DELIVERY, "date").agg(
        *(F.coalesce(side(c, now), F.lit(0)).alias(f"{c}_{'now' if now else 'before'}") for c in ("lines", "value") for now in (False, True)),
        side("digest", False).alias("_old"), side("digest", True).alias("_new"))
    _write_deliveries(compared.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*DELIVERY, *REVISION), found)
    fresh.write.mode("append").parquet(done)
    return spark.read.schema(_REVISED).parquet(found).join(F.broadcast(fresh), DELIVERY, "left_semi").select(*DELIVERY, *REVISION)


def _write_deliveries(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DELIVERY).parquet(path)


def years_to_load_again(revised: DataFrame) -> DataFrame:
    """The release years whose last deliveries differ from what was loaded."""
    return revised.groupBy(release_year("archive").alias("release_year")).agg(F.count_distinct("date").cast("int").alias("revised_months"))
