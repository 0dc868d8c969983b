"""Questions that analysts ask of the store: what drove a change, where imports
depend on few partners, how a partner's chapters develop, and how good the
published forecasts were.

Everything is summed to the grain of the answer before it is joined or
compared, so only those sums move.
"""

from __future__ import annotations

from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import EXPORT, IMPORT, flow_sums, month_index, month_label
from tradelens.operators.reports import between_months
from tradelens.operators.series import SEASON, bilateral_series, series_table
from tradelens.session import small


def partner_chapter_series(facts: DataFrame) -> DataFrame:
    """Monthly ``imports`` and ``exports`` of every partner code and chapter,
    from the pair's first month to its last.

    A month without rows of the pair is 0. A month without rows of anybody is
    null: there the data is missing, not the trade.
    """
    flows = facts.where(F.col("trade_type").isin(IMPORT, EXPORT)).withColumn("m", month_index("date")).where("m is not null")
    present = F.broadcast(flows.select("m").distinct().withColumn("present", F.lit(True)))  # calendar months
    pair = ["country_code", "hs2"]
    sums = flows.where("country_code is not null and hs2 is not null").groupBy(*pair, "m").agg(*flow_sums())
    # Each month also stands for the empty ones up to the pair's next month.
    following = F.lead("m").over(Window.partitionBy(*pair).orderBy("m"))
    months = sums.withColumn("until", F.coalesce(following - 1, "m")).select("*", F.explode(F.sequence("m", "until")).alias("month"))
    months = months.join(present.withColumnRenamed("m", "month"), "month", "left")

    def value(flow: str) -> F.Column:
        return F.when(F.col("month") == F.col("m"), F.col(flow)).when(F.col("present"), F.lit(0)).cast("bigint")

    both = F.array(*(F.struct(F.lit(flow).alias("series"), value(flow).alias("value")) for flow in ("imports", "exports")))
    return months.select(*pair, month_label("month").alias("month"), F.explode(both).alias("s")).select(*pair, "s.series", "month", "s.value")


def import_dependence(lines: DataFrame, product_names: DataFrame) -> DataFrame:
    """How far each imported product depends on few partners: the share of the
    largest one, and the sum of all squared shares (1 for a single partner).

    ``lines`` are typed detail lines. Partners without a positive sum are left
    out; lines without a partner code count as one partner.
    """
    imports = lines.where(F.col("feed") == "imports")
    partners = imports.groupBy("hs_code", "country_code").agg(F.sum("value_cad").alias("v")).where("v > 0")
    largest = F.min(F.struct((-F.col("v")).alias("v"), F.col("country_code").isNull().alias("unknown"), F.col("country_code").alias("code")))
    size = F.col("v").cast("double")
    products = partners.groupBy("hs_code").agg(F.sum("v").cast("bigint").alias("imports"), F.count("*").cast("int").alias("partners"),
                                               largest.alias("top"), F.sum(size * size).alias("squares"))
    names = small(product_names.select(F.col("code").alias("hs_code"), "name"))
    total = F.col("imports").cast("double")
    return products.join(names, "hs_code", "left").select(
        "hs_code", F.coalesce("name", F.concat(F.lit("HS "), F.substring("hs_code", 1, 6))).alias("name"), "imports", "partners",
        F.col("top.code").alias("top_country_code"), (-F.col("top.v") / total).alias("top_share"),
        (F.col("squares") / (total * total)).alias("concentration"))


def current_year(facts: DataFrame) -> tuple[dict[int, tuple[int, int]], int, int]:
    """Imports and exports of each month (a short list), and the first and last
    month index of the current year.

    It ends with the latest month, or the one before if the latest looks
    partial: below half the median of the three months before it.
    """
    flows = facts.where(F.col("trade_type").isin(IMPORT, EXPORT))
    months = {r.m: (r.imports, r.exports) for r in flows.groupBy(month_index("date").alias("m")).agg(*flow_sums()).collect() if r.m is not None}
    last = max(months, default=0)
    total = [sum(months.get(m, (0, 0))) for m in range(last - 3, last + 1)]
    usual = median(total[:3])
    if months and last - min(months) >= 5 and usual > 0 and total[3] < usual / 2:
        last -= 1
    return months, last - SEASON + 1, last


def trade_change_drivers(facts: DataFrame) -> DataFrame:
    """Change of each flow, partner and chapter from one year to the next, and
    what it contributes to the flow's growth in percent. The current year is
    that of :func:`current_year`."""
    flows = facts.where(F.col("trade_type").isin(IMPORT, EXPORT))
    months, first, last = current_year(facts)
    year_before = range(first - SEASON, first)
    base = {flow: sum(months[m][i] for m in year_before if m in months) for i, flow in enumerate((IMPORT, EXPORT))}

    rows = between_months(flows, year_before[0], last)
    current, v = month_index("date") > year_before[-1], F.col("value_cad")
    sums = rows.groupBy("trade_type", "country_code", "hs2").agg(
        F.sum(F.when(current, v).otherwise(0)).cast("bigint").alias("current_cad"),
        F.sum(F.when(current, 0).otherwise(v)).cast("bigint").alias("previous_cad"))
    flow_base = F.when(F.col("trade_type") == IMPORT, F.lit(base[IMPORT])).otherwise(F.lit(base[EXPORT])).cast("double")
    sums = sums.withColumn("change_cad", F.col("current_cad") - F.col("previous_cad"))
    return sums.withColumn("contribution_pct", F.when(flow_base > 0, F.col("change_cad") / flow_base * 100))


def forecast_realized_error(forecasts: DataFrame, facts: DataFrame) -> DataFrame:
    """Published forecast months beside the values that ``facts`` now hold.

    Months that have not arrived, or whose last month still looks partial, give
    no row. Percentages are null where the value is not positive.
    """
    series = ["country_code", "series"]
    partial = series_table(facts).where("dropped").select(*series, F.col("last_month").alias("month"))
    arrived = bilateral_series(facts).join(partial, [*series, "month"], "left_anti")
    both = forecasts.join(arrived.withColumn("actual", F.col("value").cast("bigint")), [*series, "month"])
    actual = F.col("actual")

    def percent(value: str) -> F.Column:
        return F.when(actual > 0, F.abs(F.col(value) - actual) / actual * 100)

    return both.select(
        "run_id", *series, "month", (month_index("month") - month_index("trained_through")).cast("int").alias("h"), "forecast", "actual",
        (F.col("forecast") - actual).alias("error"), percent("forecast").alias("pct_error"), percent("naive").alias("naive_pct_error"),
        actual.between(F.col("lower80"), F.col("upper80")).alias("within80"), actual.between(F.col("lower95"), F.col("upper95")).alias("within95"))
