"""Forecasts by partner, chapter and flow that add up to their totals.

Every series is forecast by itself, sums included: chapters to a partner's
imports and exports, these to its total, and the partners' totals to all trade.
Such forecasts contradict each other. They are then moved as little as possible,
the uncertain ones most, until they agree (:mod:`tradelens.functions.coherence`).

A partner's series are one group: at most a chapter list long, whatever the
volume of trade. Between partners only the response of each partner's total
moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.coherence import Response, added, leaf_values, leaves_response, price_below
from tradelens.functions.columns import EXPORT, IMPORT, flow_sums, month_index, month_label
from tradelens.operators.insights import current_year
from tradelens.operators.series import HORIZON, SEASON, absent_months
from tradelens.session import cut_lineage, literal_frame

YEARS_USED = 2
FLOWS = ("imports", "exports")
_LEVELS = "level int, country_code string, hs2 string, series string"
_ROWS = f"{_LEVELS}, h int, base double, spread double, forecast double"
_TOTALS = "country_code string, h int, knots array<double>, levels array<double>, slopes array<double>"


def histories(facts: DataFrame, last: int) -> DataFrame:
    """The monthly values of every partner and chapter, two years up to month
    index ``last``: 0 without trade, null for months missing from all facts."""
    first, absent = last - YEARS_USED * SEASON + 1, absent_months(facts)
    rows = facts.where(F.col("trade_type").isin(IMPORT, EXPORT) & F.col("country_code").isNotNull() & F.col("hs2").isNotNull()).withColumn("m", month_index("date"))
    # Pairs without recent trade have series too.
    rows = rows.where("m is not null").withColumn("m", F.when(F.col("m").between(first, last), F.col("m")).otherwise(-1))
    sums = rows.groupBy("country_code", "hs2", "m").agg(*flow_sums())
    pairs = sums.groupBy("country_code", "hs2").agg(F.map_from_entries(F.collect_list(F.struct("m", F.struct(*FLOWS)))).alias("by_month"))
    missing = F.array(*(F.lit(m) for m in absent)).cast("array<int>")

    def values(flow: str) -> F.Column:
        quiet = lambda m: F.when(~F.array_contains(missing, m), F.lit(0))
        return F.transform(F.sequence(F.lit(first), F.lit(last)), lambda m: F.coalesce(F.col("by_month")[m][flow], quiet(m)).cast("double")).alias(flow)

    return pairs.select("country_code", "hs2", *map(values, FLOWS))


def base_forecasts(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of monthly values (nan where missing), the next six months and
    their expected errors: last year's month, scaled by the growth from the year
    before, at most by half or double. The error is that of last year's values
    for this year's."""
    before, year = history[:, :SEASON], history[:, SEASON:]
    with np.errstate(all="ignore"):
        usual = np.nan_to_num(np.nanmean(np.column_stack([year, np.zeros(len(year))]), axis=1) * (SEASON + 1) / SEASON)
        both = ~np.isnan(before) & ~np.isnan(year)
        old, new = (np.where(both, v, 0).sum(axis=1) for v in (before, year))
        growth = np.where((old > 0) & (new > 0), np.clip(new / np.where(old > 0, old, 1), 0.5, 2), 1)
        off = np.where(both, year - before, 0)
    months = year[:, :HORIZON]
    base = np.where(np.isnan(months), usual[:, None], months * np.sqrt(growth)[:, None])
    spread = np.sqrt((off**2).sum(axis=1) / np.maximum(1, both.sum(axis=1))) + 0.01 * np.abs(usual) + 1
    return base, np.repeat(spread[:, None], HORIZON, axis=1)


class _Partner:
    """A partner's series: its chapters' imports and exports, both sums, and the total."""

    def __init__(self, rows: pd.DataFrame):
        self.code, self.chapters = rows["country_code"].iloc[0], rows["hs2"].to_numpy()
        self.history = [np.array(rows[flow].tolist(), float) for flow in FLOWS]
        sums = np.array([h.sum(axis=0) for h in self.history])
        self.parts = [base_forecasts(h) for h in self.history]
        self.flows, self.total = base_forecasts(sums), base_forecasts(sums.sum(axis=0)[None])

    def responses(self, h: int) -> tuple[list[Response], Response]:
        flows = [leaves_response(base[:, h], spread[:, h]).bent(self.flows[0][i, h], self.flows[1][i, h]) for i, (base, spread) in enumerate(self.parts)]
        return flows, added(flows).bent(self.total[0][0, h], self.total[1][0, h])

    def forecasts(self, h: int, price: float) -> tuple[list[np.ndarray], float]:
        """The chapters' forecasts, given the price that all trade passes on."""
        flows, total = self.responses(h)
        below = price_below(price, total.at(price), self.total[0][0, h], self.total[1][0, h])
        out = []
        for i, (base, spread) in enumerate(self.parts):
            inner = price_below(below, flows[i].at(below), self.flows[0][i, h], self.flows[1][i, h])
            out.append(leaf_values(inner, base[:, h], spread[:, h]))
        return out, sum(x.sum() for x in out)


def _partner_totals(rows: pd.DataFrame) -> pd.DataFrame:
    partner = _Partner(rows)
    found = [partner.responses(h)[1] for h in range(HORIZON)]
    return pd.DataFrame({"country_code": partner.code, "h": range(1, HORIZON + 1), "knots": [r.knots for r in found], "levels": [r.level for r in found],
                         "slopes": [r.slope for r in found]})


def _all_trade(base: dict[int, tuple[float, float]]):
    """The price of each month for all partners, from their totals' responses."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        h = int(rows["h"].iloc[0])
        rows = rows.sort_values("country_code")
        every = added([Response(*(np.asarray(x, float) for x in r)) for r in zip(rows["knots"], rows["levels"], rows["slopes"])])
        value = every.bent(*base[h]).at(0.0)
        return pd.DataFrame({"h": [h], "price": [price_below(0.0, value, *base[h])]})

    return run


def _agree(prices: dict[int, float]):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        p, out = _Partner(rows), []
        for h in range(HORIZON):
            parts, total = p.forecasts(h, prices[h + 1])
            for i, flow in enumerate(FLOWS):
                out.append(pd.DataFrame({"level": 0, "hs2": p.chapters, "series": flow, "h": h + 1, "base": p.parts[i][0][:, h], "spread": p.parts[i][1][:, h], "forecast": parts[i]}))
                out.append(pd.DataFrame({"level": 1, "hs2": [None], "series": flow, "h": h + 1, "base": p.flows[0][i, h], "spread": p.flows[1][i, h], "forecast": parts[i].sum()}))
            out.append(pd.DataFrame({"level": 2, "hs2": [None], "series": "total", "h": h + 1, "base": p.total[0][0, h], "spread": p.total[1][0, h], "forecast": total}))
        return pd.concat(out).assign(country_code=p.code)[["level", "country_code", "hs2", "series", "h", "base", "spread", "forecast"]]

    return run


def forecast_from(facts: DataFrame, last: int) -> DataFrame:
    """Forecasts for the six months after month index ``last``, which use no
    later month. ``level`` is 0 for chapters, 1 for a partner's imports or
    exports, 2 for its total, 3 for all trade."""
    spark = facts.sparkSession
    series = cut_lineage(histories(facts, last), "pair-histories")
    if series.isEmpty():
        return spark.createDataFrame([], _ROWS)
    months = range(YEARS_USED * SEASON)
    sums = series.agg(*(F.sum(F.get("imports", F.lit(i)) + F.get("exports", F.lit(i))) for i in months)).first()
    base, spread = base_forecasts(np.array([[np.nan if v is None else v for v in sums]], float))
    whole = {h + 1: (float(base[0, h]), float(spread[0, h])) for h in range(HORIZON)}
    totals = series.groupBy("country_code").applyInPandas(_partner_totals, _TOTALS)
    prices = {r.h: r.price for r in totals.groupBy("h").applyInPandas(_all_trade(whole), "h int, price double").collect()}  # a row a month
    rows = cut_lineage(series.groupBy("country_code").applyInPandas(_agree(prices), _ROWS), "coherent-forecasts")
    top = literal_frame(spark, [(h, *whole[h]) for h in whole], "h int, base double, spread double")
    every = rows.where("level = 2").groupBy("h").agg(F.sum("forecast").alias("forecast")).join(F.broadcast(top), "h")
    none = F.lit(None).cast("string")
    return rows.unionByName(every.select(F.lit(3).alias("level"), none.alias("country_code"), none.alias("hs2"), F.lit("total").alias("series"), "h", "base", "spread", "forecast"))


def coherent_forecast(facts: DataFrame) -> DataFrame:
    """Forecasts of every series and sum for the six months after the last
    whole month, before (``base``) and after (``forecast``) they were made to agree."""
    last = current_year(facts)[2]
    return forecast_from(facts, last).select("country_code", "hs2", "series", month_label(F.lit(last) + F.col("h")).alias("month"), "base", "spread", "forecast")


def coherence_backtest(facts: DataFrame) -> DataFrame:
    """The error of the last six whole months, forecast from before them, in
    percent of their value: for each level of sums, before and after adjustment."""
    last = current_year(facts)[2]
    cut = last - HORIZON
    past = forecast_from(facts.where(month_index("date") <= cut), cut)
    rows = facts.where(month_index("date").between(cut + 1, last) & F.col("country_code").isNotNull() & F.col("hs2").isNotNull())
    leaves = rows.groupBy("country_code", "hs2", (month_index("date") - cut).alias("h")).agg(*flow_sums())
    flow = lambda name: F.struct(F.lit(name).alias("series"), F.col(name).alias("value"))
    long = leaves.select("country_code", "hs2", "h", F.explode(F.array(*map(flow, FLOWS))).alias("s")).select("country_code", "hs2", "h", "s.*")
    none = F.lit(None).cast("string")
    total = lambda df, code: df.select(code.alias("country_code"), none.alias("hs2"), "h", F.lit("total").alias("series"), "value")
    parts = [long, long.withColumn("hs2", none), total(long, F.col("country_code")), total(long, none)]
    actual = [p.groupBy("country_code", "hs2", "h", "series").agg(F.sum("value").alias("actual")).withColumn("level", F.lit(i)) for i, p in enumerate(parts)]
    every = actual[0].unionByName(actual[1]).unionByName(actual[2]).unionByName(actual[3])
    # A union and one aggregation match the two, null keys included.
    both = past.withColumn("actual", F.lit(0.0)).select("level", "country_code", "hs2", "series", "h", "base", "forecast", "actual").unionByName(
        every.select("level", "country_code", "hs2", "series", "h", F.lit(0.0).alias("base"), F.lit(0.0).alias("forecast"), F.col("actual").cast("double")))
    matched = both.groupBy("level", "country_code", "hs2", "series", "h").agg(*(F.sum(c).alias(c) for c in ("base", "forecast", "actual")))
    off = lambda c: (F.sum(F.abs(F.col(c) - F.col("actual"))) / F.sum(F.abs("actual")) * 100).alias(f"{c}_error_pct")
    return matched.groupBy("level").agg(off("base"), off("forecast"))
