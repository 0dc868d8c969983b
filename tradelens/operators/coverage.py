"""What the store already holds, and which release years a run must fetch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import EXPORT, province_is_set
from tradelens.session import small


def months_present(facts: DataFrame) -> DataFrame:
    """Distinct months in the store, whichever flow holds them."""
    return facts.select("date").where(F.col("date").isNotNull()).distinct()


def years_without_province(facts: DataFrame) -> DataFrame:
    """Years with export rows but none whose province is set (null, blank or
    exactly ``None`` count as unset). Empty without a province column."""
    if "province" not in facts.columns:
        return facts.sparkSession.createDataFrame([], "year int")
    exports = facts.where(F.col("trade_type") == EXPORT)
    return (
        exports.groupBy(F.substring("date", 1, 4).try_cast("int").alias("year"))
        .agg(F.max(province_is_set("province")).alias("any_set"))
        .where(~F.col("any_set") & F.col("year").isNotNull())
        .select("year")
    )


def years_to_refresh(
    facts: DataFrame,
    start_year: int = 2018,
    as_of: dt.date = dt.date(2026, 12, 15),
    reprocess_all: bool = False,
) -> DataFrame:
    """Release years to (re)process: past years missing any month or lacking
    export provinces, the current year always, every year on request."""
    spark = facts.sparkSession
    current = as_of.year
    calendar = spark.range(start_year, current + 1).select(F.col("id").cast("int").alias("year")).withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    calendar = calendar.withColumn("date", F.format_string("%04d-%02d", "year", "month"))
    present = small(months_present(facts).withColumn("present", F.lit(True)))
    missing = (
        calendar.join(present, "date", "left")
        .groupBy("year")
        .agg(F.sum(F.when(F.col("present").isNull(), 1).otherwise(0)).cast("int").alias("missing_months"))
    )
    no_province = small(years_without_province(facts).withColumn("no_province", F.lit(True)))
    out = missing.join(no_province, "year", "left").select(
        "year",
        "missing_months",
        F.coalesce(F.col("no_province"), F.lit(False)).alias("no_province"),
        (F.col("year") == current).alias("current"),
    )
    chosen = F.lit(reprocess_all) | F.col("current") | (F.col("missing_months") > 0) | F.col("no_province")
    return out.where(chosen)
