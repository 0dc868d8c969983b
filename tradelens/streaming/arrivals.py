"""Watching releases as they arrive: which months lack a feed.

A month is complete once imports, total exports and domestic exports have all
arrived. The stream tells which deliveries have new lines. These are read whole
from the landing folder, because a member's header may have come in another
file, and what they hold replaces what was known of them. So the result doesn't
depend on how the stream is split, and what is kept is small: the months of each
delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.functions.columns import month_from_ym
from tradelens.schema import RELEASE_TEXT
from tradelens.session import literal_frame, small
from tradelens.sources.release import archive_kind
from tradelens.sources.release_text import DELIVERY, DETAIL, read_release_text
from tradelens.streaming.incremental import file_stream, start_stream
from tradelens.streaming.versions import read_version, write_version

GRACE_HOURS = 72
SEEN = "archive string, delivered_at string, month string"
OVERDUE = "month string, feed string, first_arrival string, deadline string, arrived_at string"


def months_delivered(text: DataFrame) -> DataFrame:
    """The months of each delivery's detail member, and one row without a
    month for each delivery."""
    found = read_release_text(text).where("ym is not null").select(*DELIVERY, month_from_ym("ym").alias("month"))
    return found.distinct().union(text.select(*DELIVERY, F.lit(None).cast("string")).distinct())


def overdue_feeds(seen: DataFrame, grace_hours: int = GRACE_HOURS) -> DataFrame:
    """Months and feeds that hadn't arrived within ``grace_hours`` of the
    month's first feed, once that time has passed by the clock of the
    deliveries. ``arrived_at`` says when a late feed came."""
    spark = seen.sparkSession
    feeds = F.broadcast(literal_frame(spark, [(r.kind, r.feed) for r in DETAIL], "kind string, feed string"))
    arrived = seen.where("month is not null").withColumn("kind", archive_kind("archive")).join(feeds, "kind")
    arrived = arrived.groupBy("month").agg(F.min("delivered_at").alias("first_arrival"),
                                           *(F.min(F.when(F.col("feed") == r.feed, F.col("delivered_at"))).alias(r.feed) for r in DETAIL))
    deadline = F.to_timestamp_ntz("first_arrival", F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")) + F.expr(f"INTERVAL {int(grace_hours)} HOURS")
    text = F.concat(F.translate(deadline.cast("string"), " ", "T"), F.lit("Z"))
    each = F.explode(F.array(*(F.struct(F.lit(r.feed).alias("feed"), F.col(r.feed).alias("arrived_at")) for r in DETAIL)))
    rows = arrived.select("month", "first_arrival", text.alias("deadline"), each.alias("f")).select("month", "f.feed", "first_arrival", "deadline", "f.arrived_at")
    now = F.broadcast(seen.agg(F.max("delivered_at").alias("now")))
    late = F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("deadline"))
    return rows.crossJoin(now).where(late & (F.col("deadline") < F.col("now"))).drop("now")


def watch_arrivals(spark: SparkSession, landing: str, state: str, checkpoint: str, grace_hours: int = GRACE_HOURS,
                   max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
    """Follow the release text landing in a folder. Each micro-batch writes the
    feeds that it finds newly overdue under ``state``/reports. A restart
    resumes from ``checkpoint``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        touched = [tuple(r) for r in batch.select(*DELIVERY).distinct().collect()]  # a few deliveries
        if not touched:
            return
        deliveries = literal_frame(spark, touched, "archive string, delivered_at string")
        text = spark.read.schema(RELEASE_TEXT).parquet(landing).join(F.broadcast(deliveries), DELIVERY, "left_semi")
        before = read_version(spark, f"{state}/seen", SEEN, batch_id)
        before = spark.createDataFrame([], SEEN) if before is None else before
        write_version(before.join(F.broadcast(deliveries), DELIVERY, "left_anti").union(months_delivered(text)), f"{state}/seen", batch_id)
        known = small(overdue_feeds(before, grace_hours).select("month", "feed"))
        now = overdue_feeds(read_version(spark, f"{state}/seen", SEEN), grace_hours)
        write_version(now.join(known, ["month", "feed"], "left_anti"), f"{state}/reports", batch_id)

    return start_stream(file_stream(spark, landing, RELEASE_TEXT, max_files_per_trigger), each, checkpoint, every)


def incomplete_months(spark: SparkSession, state: str, grace_hours: int = GRACE_HOURS) -> DataFrame:
    """All feeds that are or were overdue, by what has arrived so far."""
    seen = read_version(spark, f"{state}/seen", SEEN)
    return spark.createDataFrame([], OVERDUE) if seen is None else overdue_feeds(seen, grace_hours)
