"""Partner series, partial months, seasonal lags and the fold layout on
made-up facts."""

from __future__ import annotations

from tradelens.operators import series as sr
from tradelens.schema import FACTS


def _month(i: int) -> str:
    return f"{2019 + i // 12:04d}-{i % 12 + 1:02d}"


def _facts(spark, values, code="BR", start=0, flow="Import"):
    return spark.createDataFrame(
        [(_month(start + i), flow, "01", code, "Brazil", "ON", int(v)) for i, v in enumerate(values) if v is not None],
        FACTS)


def _table(spark, values, **kw):
    return sr.series_table(_facts(spark, values, **kw)).where("series = 'imports'")


def test_partial_month_rule(spark):
    cases = {"A": [100] * 5 + [49], "B": [100] * 5 + [50], "C": [100] * 4 + [1]}
    facts = None
    for code, values in cases.items():
        f = _facts(spark, values, code=code)
        facts = f if facts is None else facts.unionByName(f)
    out = {r.country_code: (r.dropped, r.n_points) for r in
           sr.drop_partial_month(sr.series_table(facts).where("series = 'imports'")).collect()}
    assert out == {"A": (True, 6), "B": (False, 6), "C": (False, 5)}


def test_gaps_are_filled_with_zero_and_lags_count_months(spark):
    values = [10, None, 30] + [40] * 12
    rows = sr.seasonal_naive(_table(spark, values)).orderBy("month").collect()
    assert [r.value for r in rows][:3] == [10.0, 0.0, 30.0]
    assert rows[12].naive == 10.0 and rows[13].naive == 0.0 and rows[11].naive is None
    long = sr.bilateral_series(_facts(spark, values)).where("series = 'imports'")
    assert long.count() == 14  # the empty month is absent before filling


def test_recent_history_and_naive_forecast(spark):
    values = [float(i) for i in range(1, 41)] + [0.4]  # the last month looks partial
    t = _table(spark, values)
    hist = sr.recent_history(t).orderBy("month").collect()
    assert len(hist) == 36 and hist[-1].actual == 40 and hist[-1].month == _month(39)
    naive = sr.naive_forecast(t).orderBy("h").collect()
    assert [r.month for r in naive] == [_month(39 + h) for h in range(1, 7)]
    assert [r.naive for r in naive] == [29, 30, 31, 32, 33, 34]


def test_naive_forecast_clamps_and_keeps_nulls(spark):
    facts = spark.createDataFrame([(_month(i), "Import", "01", "BR", "Brazil", "ON", v)
                                   for i, v in enumerate([-3, 5, 7])], FACTS)
    out = [r.naive for r in sr.naive_forecast(sr.series_table(facts).where("series = 'imports'")).orderBy("h").collect()]
    assert out == [None] * 6  # three points: nothing twelve months back


def test_eligibility_and_folds(spark):
    # 89 monthly points from 2019-01 with start 2019-01 and min_train 48.
    t = _table(spark, [100 + i for i in range(89)])
    e = {r.start: (r.n_cut, r.eligible) for r in sr.model_eligibility(t).collect()}
    assert e == {"2019-01": (89, True), "2021-01": (65, True)}
    folds = sr.rolling_origins(sr.cut_series(t)).where("start = '2019-01'")
    assert folds.select("origin").distinct().count() == 40
    per_h = {r.h: r["count"] for r in folds.groupBy("h").count().collect()}
    assert per_h == {1: 40, 2: 39, 3: 38, 4: 37, 5: 36, 6: 35}
    first = folds.orderBy("origin", "h").first()
    assert (first.train_end, first.target_month, first.actual) == (_month(48), _month(49), 149.0)


def test_eligibility_threshold(spark):
    for n, ok in ((43, False), (44, True)):
        t = _table(spark, [100] * n, start=24)  # starts 2021-01
        e = {r.start: r.eligible for r in sr.model_eligibility(t).collect()}
        assert e["2021-01"] is ok


def test_baseline_backtest(spark):
    values = [100.0 + (i % 12) * 10 for i in range(60)]  # exactly seasonal: naive error 0
    t = _table(spark, values)
    rows = sr.baseline_backtest(sr.rolling_origins(sr.cut_series(t))).collect()
    assert rows and all(r.baseline_mape == 0.0 for r in rows)
