"""Forecasts that add up: the closest ones by brute force, and their laws on facts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.functions import coherence as co
from tradelens.operators import coherent
from tradelens.schema import FACTS
from tradelens.sources.tables import Tables


def solve(groups, bases, spreads, top):
    """Values of the leaves by the tree's responses: groups of leaves, their sums, one total."""
    inner = [co.leaves_response(b, s).bent(*g) for (b, s), g in zip(groups, zip(bases, spreads))]
    total = co.added(inner).bent(*top)
    price = co.price_below(0.0, total.at(0.0), *top)
    return np.concatenate([co.leaf_values(co.price_below(price, r.at(price), *g), b, s) for r, g, (b, s) in zip(inner, zip(bases, spreads), groups)])


@pytest.mark.parametrize("seed", range(8))
def test_closest_values_that_add_up(seed):
    r = np.random.default_rng(seed)
    sizes = r.integers(1, 5, 3)
    groups = [(r.normal(2, 4, n), r.uniform(0.5, 3, n)) for n in sizes]
    bases, spreads, top = r.normal(5, 5, 3), r.uniform(0.5, 3, 3), (float(r.normal(10, 8)), 1.5)
    got = solve(groups, bases, spreads, top)
    # Coordinate descent over the leaves: each is set to its best value in turn.
    member = np.repeat(np.eye(3), sizes, axis=1)
    rows = np.vstack([np.eye(len(got)), member, np.ones(len(got))])
    weight = 1 / np.concatenate([*(s for _, s in groups), spreads, [top[1]]])
    a, b = rows * weight[:, None], np.concatenate([*(x for x, _ in groups), bases, [top[0]]]) * weight
    x = np.zeros(len(got))
    for _ in range(20_000):
        for i in range(len(x)):
            x[i] = max(0.0, x[i] + a[:, i] @ (b - a @ x) / (a[:, i] @ a[:, i]))
    assert got == pytest.approx(x, abs=1e-6)


def test_agreeing_forecasts_stay():
    groups = [(np.array([3.0, 4.0]), np.array([1.0, 2.0])), (np.array([5.0]), np.array([1.0]))]
    assert solve(groups, np.array([7.0, 5.0]), np.array([1.0, 1.0]), (12.0, 3.0)) == pytest.approx([3, 4, 5])


def test_parts_add_up_and_no_series_is_left_out(spark, small_dir):
    facts = Tables(spark, small_dir).fact_store
    rows = coherent.coherent_forecast(facts).toPandas()
    pairs = facts.where("country_code is not null and hs2 is not null").select("country_code", "hs2").distinct().count()
    partners = facts.where("country_code is not null and hs2 is not null").select("country_code").distinct().count()
    assert len(rows) == 6 * (2 * pairs + 3 * partners + 1) and (rows.forecast >= 0).all() and (rows.spread > 0).all()
    leaves, sums = rows[rows.hs2.notna()], rows[rows.hs2.isna()]
    parts = leaves.groupby(["country_code", "series", "month"]).forecast.sum()
    flows = sums[sums.series != "total"].set_index(["country_code", "series", "month"]).forecast
    assert parts.to_numpy() == pytest.approx(flows.loc[parts.index].to_numpy())
    assert sums[sums.country_code.isna()].forecast.sum() == pytest.approx(leaves.forecast.sum())
    assert flows.sum() == pytest.approx(leaves.forecast.sum())


def test_later_months_change_nothing(spark, small_dir):
    facts = Tables(spark, small_dir).fact_store
    last = 2025 * 12 + 5
    seen = facts.where("date <= '2025-06'")
    read = lambda df: {(r.country_code, r.hs2, r.series, r.h): r.forecast for r in df.collect()}
    whole, cut = read(coherent.forecast_from(facts, last)), read(coherent.forecast_from(seen, last))
    chapters = {k: v for k, v in cut.items() if k[1]}
    assert all(whole[k] == pytest.approx(v, abs=5) for k, v in chapters.items())


def test_backtest_reports_each_level(spark, small_dir):
    rows = {r.level: r for r in coherent.coherence_backtest(Tables(spark, small_dir).fact_store).collect()}
    assert set(rows) == {0, 1, 2, 3} and all(0 < r.base_error_pct < 200 and 0 < r.forecast_error_pct < 200 for r in rows.values())
    assert coherent.coherent_forecast(spark.createDataFrame([], FACTS)).count() == 0
