"""Model selection, confidence labels, final forecasts and degraded series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tradelens.functions import likelihood
from tradelens.operators import forecast as fc
from tradelens.operators import series as sr
from tradelens.plans.forecasting import ForecastRun
from tradelens.schema import FACTS

CHOSEN = ("country_code string, series string, score double, baseline_score double, "
          "mape_by_h map<int,double>, model string, refit_ok boolean")


def test_confidence_labels(spark):
    cases = {"A": (10.0, 10.0, 5.0), "B": (10.0, 12.0, 15.0), "C": (10.0, 12.0, 15.1), "D": (16.0, 20.0, 0.0),
             "E": (16.0, 20.0, None)}
    chosen = spark.createDataFrame(
        [(k, "imports", s, b, {3: h3} if h3 is not None else {}, "m", True) for k, (s, b, h3) in cases.items()]
        + [("F", "imports", 5.0, 9.0, {3: 1.0}, "m", False)], CHOSEN)  # refit failed
    series = spark.createDataFrame([(k, "imports") for k in "ABCDEFG"], "country_code string, series string")
    out = {r.country_code: r.confidence for r in fc.forecast_confidence(series, chosen).collect()}
    assert out == {"A": "low", "B": "reliable", "C": "directional", "D": "directional", "E": "directional",
                   "F": "low", "G": "low"}


def test_selection_prefers_lower_score_then_earlier_candidate(spark):
    scores = spark.createDataFrame([
        ("BR", "total", "2019-01", 0, 12.0, 13.0), ("BR", "total", "2019-01", 1, 11.0, 13.0),
        ("BR", "total", "2021-01", 2, 11.0, 9.0), ("BR", "total", "2021-01", 3, float("nan"), 9.0),
        ("AR", "total", "2019-01", 0, None, 1.0),
    ], "country_code string, series string, start string, cand_no int, score double, baseline_score double")
    out = {(r.country_code, r.cand_no) for r in fc.select_model(scores).collect()}
    assert out == {("BR", 1)}


def _month(i):
    return f"{2019 + i // 12:04d}-{i % 12 + 1:02d}"


def test_end_to_end_run_on_made_up_partners(spark):
    rows = []
    for i in range(84):
        season = 1.0 + 0.2 * ((i % 12) / 11.0)
        rows.append((_month(i), "Import", "01", "GOOD", "Good", "ON", int(1000 * season * (1.01 ** i))))
        rows.append((_month(i), "Export", "01", "GOOD", "Good", None, int(500 * season)))
        rows.append((_month(i), "Import", "01", "ZERO", "Zeroes", "ON", 0 if i % 7 == 0 else 100))
    rows.append((_month(0), "Import", "01", "SHORT", "Short", "ON", 5))
    run = ForecastRun(spark.createDataFrame(rows, FACTS))
    report = {(r.country_code, r.series): r for r in run.report.collect()}
    assert len(report) == 9
    good = report[("GOOD", "imports")]
    assert good.meta.model != "n/a" and len(good.forecast) == 6 and len(good.history) == 36
    fitted = run.sarima_forecast().where("country_code = 'GOOD' AND series = 'imports' AND fit_ok").first()
    assert -0.99 <= fitted.theta <= 0.99 and fitted.sigma2 > 0
    assert all(f.lower95 <= f.lower80 <= f.forecast <= f.upper80 <= f.upper95 for f in good.forecast)
    assert [f.month for f in good.forecast] == [_month(84 + h) for h in range(6)]
    for key in (("ZERO", "imports"), ("SHORT", "imports")):
        assert report[key].meta.confidence == "low" and report[key].meta.model == "n/a"
        assert report[key].forecast == [] and len(report[key].history) >= 1
    degraded = {(r.country_code, r.series): r.reason for r in run.degraded.collect()}
    assert degraded[("SHORT", "imports")] == "too_short"
    assert degraded[("ZERO", "imports")] == "no_backtest_score"
    assert ("GOOD", "imports") not in degraded
    naive = {r.h: r.naive for r in run.final.where("country_code = 'GOOD' AND series = 'exports'").collect()}
    assert naive == {h: int(500 * (1.0 + 0.2 * (((71 + h) % 12) / 11.0))) for h in range(1, 7)}


def test_winners_are_refitted_by_likelihood(spark):
    """A month of which the store holds nothing is estimated, not taken as 0."""
    rows = [r for r in _airline_facts(spark, "AA", 1) + _airline_facts(spark, "BB", 2) if r[0] != "2022-04"]
    run = ForecastRun(spark.createDataFrame(rows, FACTS))
    final = run.final.where("series = 'imports'").collect()
    cuts = {(r.country_code, r.start): r for r in run.cuts.where("series = 'imports'").collect()}
    assert run.absent == [2022 * 12 + 3]
    for c in run.chosen.where("series = 'imports' AND refit_ok").collect():
        cut = cuts[c.country_code, c.start]
        y = np.array([np.nan if cut.c0 + i in run.absent else v for i, v in enumerate(cut.cut)], float)
        plain = run.fits.where((F.col("country_code") == c.country_code) & (F.col("series") == "imports") & (F.col("cand_no") == c.cand_no)
                               & (F.col("origin") == len(y) - 1)).first()
        bands = likelihood.fit_and_forecast(y, 6, c.cand_no % 2 == 1, (plain.phi, plain.theta, plain.seasonal_theta))[0]
        got = sorted((r.h, r.forecast, r.lower95) for r in final if r.country_code == c.country_code)
        assert got == [(h + 1, round(b[0]), round(b[3])) for h, b in enumerate(bands)]
    assert len(final) == 12


def test_final_forecast_clamps_and_rounds_half_even(spark):
    fits = spark.createDataFrame(
        [("BR", "total", "2019-01", 0, 59, h, True, v, v, v, v, v, 0.0, -0.4, -0.6, 0.01, None, None)
         for h, v in ((1, -3.0), (2, 2.5), (3, 3.5))],
        fc.FIT_SCHEMA)
    cuts = spark.createDataFrame([("BR", "total", "2019-01", 60)], "country_code string, series string, start string, n_cut int")
    chosen = spark.createDataFrame([("BR", "total", 0, "2019-01", True)],
                                   "country_code string, series string, cand_no int, start string, refit_ok boolean")
    naive = spark.createDataFrame([("BR", "total", h, f"2024-0{h}", None) for h in (1, 2, 3)],
                                  "country_code string, series string, h int, month string, naive bigint")
    out = [r.forecast for r in fc.final_forecast(chosen, fits, cuts, naive).orderBy("h").collect()]
    assert out == [0, 2, 4]


def test_fit_table_spreads_work(spark):
    facts = spark.createDataFrame([(_month(i), "Import", "01", "GOOD", "Good", "ON", 100 + i) for i in range(70)], FACTS)
    cuts = sr.cut_series(sr.series_table(facts))
    fits = fc.fit_table(cuts, tasks=4)
    assert fits.rdd.getNumPartitions() == 4
    assert fits.where(F.col("ok")).count() > 0


def _airline_facts(spark, code, seed, n=84):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, 0.03, n + 13)
    w = e[13:] - 0.4 * e[12:-1] - 0.6 * e[1:-12] + 0.24 * e[:-13] + 0.01
    z = np.zeros(n)
    z[:13] = 12 + 0.4 * np.sin(np.arange(13) * np.pi / 6)
    for t in range(13, n):
        z[t] = w[t] + z[t - 1] + z[t - 12] - z[t - 13]
    return [(_month(i), "Import", "01", code, code, "ON", int(np.exp(z[i]))) for i in range(n)]


def test_backtest_metrics_match_brute_force(spark):
    run = ForecastRun(spark.createDataFrame(_airline_facts(spark, "AA", 1), FACTS))
    folds = {(r.start, r.origin, r.h): (r.actual, r.naive) for r in sr.rolling_origins(run.cuts).where("series = 'imports'").collect()}
    fits = [r for r in run.fits.where("series = 'imports'").collect() if (r.start, r.origin, r.h) in folds]
    expected = {}
    for r in fits:
        actual, naive = folds[(r.start, r.origin, r.h)]
        if r.ok and actual > 0:
            m = expected.setdefault((r.cand_no, r.h), [[], [], []])
            m[0].append(abs(r.forecast - actual) / actual * 100)
            m[1].append(abs(r.forecast - actual))
            m[2].append(abs(naive - actual) / actual * 100)
    got = {(r.cand_no, r.h): (r.mape, r.mae, r.baseline_mape)
           for r in run.metrics.where("series = 'imports'").collect()}
    assert set(got) == set(expected)
    for key, (ape, ae, base) in expected.items():
        mean = [sum(v) / len(v) for v in (ape, ae, base)]
        assert all(abs(a - b) <= 1e-6 * max(1.0, abs(b)) for a, b in zip(got[key], mean))


def test_model_beats_seasonal_naive_on_held_out_months(spark):
    rows = []
    for k, seed in enumerate((11, 12, 13)):
        rows += _airline_facts(spark, f"S{k}", seed)
    run = ForecastRun(spark.createDataFrame(rows, FACTS))
    labels = {r.country_code: r for r in run.confidence.where("series = 'imports'").collect()}
    assert all(r.beats_baseline for r in labels.values())
    assert all(r.confidence in ("reliable", "directional") for r in labels.values())
