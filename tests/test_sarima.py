"""The seasonal ARIMA kernel: closed form, parameter recovery, causality,
band ordering and failures."""

from __future__ import annotations

import numpy as np

from tradelens.functions import sarima


def _airline(n, theta, seasonal, sigma=0.05, seed=0):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, sigma, n + 13)
    w = e[13:] + theta * e[12:-1] + seasonal * e[1:-12] + theta * seasonal * e[:-13]
    z = np.zeros(n)
    z[:13] = 10 + 0.3 * np.sin(np.arange(13))
    for t in range(13, n):
        z[t] = w[t] + z[t - 1] + z[t - 12] - z[t - 13]
    return np.exp(z)


def test_zero_coefficients_match_closed_form():
    y = _airline(60, 0.0, 0.0, seed=3)
    o, h = 40, 6
    expect = np.array([y[o] * y[o + k - 12] / y[o - 12] for k in range(1, h + 1)])
    assert np.allclose(sarima.forecast_zero_params(y, o, h), expect)


def test_recovers_parameters():
    y = _airline(600, -0.4, -0.6, seed=0)
    w = np.nan_to_num(sarima._differenced(np.log(y)))
    phi, theta, seasonal = sarima.fit(w, np.array([len(y) - 1]), ar=False)[0]
    assert phi == 0.0 and abs(theta + 0.4) < 0.1 and abs(seasonal + 0.6) < 0.1


def test_search_reaches_the_grid_minimum():
    y = _airline(120, -0.4, -0.6, seed=1)
    w = np.nan_to_num(sarima._differenced(np.log(y)))
    best = sarima.fit(w, np.array([len(y) - 1]), ar=False)
    found = sarima._sse_at(sarima._residuals(w, best, False), np.array([len(y) - 1]))[0]
    g = np.linspace(-0.99, 0.99, 199)
    b, c = np.meshgrid(g, g, indexing="ij")
    grid = np.column_stack([np.zeros(b.size), b.ravel(), c.ravel()])
    brute = (sarima._residuals(w, grid, False) ** 2).sum(axis=0).min()
    assert found <= brute + 1e-9


def test_forecast_ignores_data_after_origin():
    y = _airline(89, -0.3, -0.5, seed=2)
    origins = np.array([50, 60])
    horizons = np.array([6, 6])
    a = sarima.forecast_origins(y, origins, horizons, ar=True)
    changed = y.copy()
    changed[55:] *= 3.0
    b = sarima.forecast_origins(changed, origins, horizons, ar=True)
    assert np.allclose(a[0], b[0]) and not np.allclose(a[1], b[1])


def test_bands_are_nested_and_widen():
    y = _airline(89, -0.3, -0.5, seed=4)
    res = sarima.forecast_origins(y, np.array([88]), np.array([6]), ar=False)[0]
    mean, lo80, hi80, lo95, hi95 = res.T
    assert np.all(lo95 < lo80) and np.all(lo80 < mean) and np.all(mean < hi80) and np.all(hi80 < hi95)
    assert np.all(np.diff(np.log(hi95) - np.log(lo95)) > 0)
    ratio = (np.log(hi95) - np.log(mean)) / (np.log(hi80) - np.log(mean))
    assert np.allclose(ratio, sarima.Z95 / sarima.Z80)


def test_non_positive_values_fail_only_later_windows():
    y = _airline(89, -0.3, -0.5, seed=5)
    y[70] = 0.0
    res = sarima.forecast_origins(y, np.array([60, 69, 70, 80]), np.array([6, 1, 6, 6]), ar=False)
    assert res[0] is not None and res[1] is not None and res[2] is None and res[3] is None


def test_missing_month_is_skipped():
    y = _airline(89, -0.3, -0.5, seed=5)
    whole = sarima.forecast_origins(y, np.array([80]), np.array([6]), ar=False)[0]
    y[40] = np.nan
    gap = sarima.forecast_origins(y, np.array([39, 40, 80]), np.array([6, 6, 6]), ar=False)
    assert all(r is not None for r in gap)
    assert np.allclose(gap[2][:, 0], whole[:, 0], rtol=0.15)
