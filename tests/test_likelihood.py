"""The exact likelihood of the seasonal model, against its definition."""

from __future__ import annotations

import numpy as np
import pytest

from tradelens.functions import likelihood, sarima


def _series(n, phi, theta, seasonal, seed, sigma=0.05):
    """Logs of a made-up series with known coefficients."""
    e = np.random.default_rng(seed).normal(0, sigma, n + 300)
    w = np.zeros(n + 300)
    for t in range(13, len(w)):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1] + seasonal * e[t - 12] + theta * seasonal * e[t - 13]
    w, z = w[300:], np.zeros(n)
    z[:13] = 10 + 0.3 * np.sin(np.arange(13))
    for t in range(13, n):
        z[t] = w[t] + z[t - 1] + z[t - 12] - z[t - 13]
    return z


def test_autocovariances_follow_the_infinite_moving_average():
    phi, theta, seasonal = 0.6, -0.4, -0.7
    ma = np.convolve([1, theta], [1, *[0] * 11, seasonal])
    psi = np.convolve(ma, phi ** np.arange(400))[:400]
    expected = [psi[: 400 - k] @ psi[k:] for k in range(30)]
    assert np.allclose(likelihood.autocovariances(np.array([[phi, theta, seasonal]]), 30)[0], expected)


@pytest.mark.parametrize("phi", [0.0, 0.5])
def test_recovers_coefficients_of_a_series_with_gaps(phi):
    found = []
    for seed in range(4):
        z = _series(360, phi, -0.4, -0.6, seed)
        z[np.random.default_rng(seed).choice(360, 40, replace=False)] = np.nan
        found.append(likelihood.fit(z, ar=phi > 0))
    assert np.abs(np.mean(found, axis=0) - [phi, -0.4, -0.6]).max() < 0.12


def test_gaps_leave_the_likelihood_of_the_observed_months():
    """Differences of likelihoods equal those of contrasts of the observed
    months that are free of the unknown first thirteen."""
    z = _series(50, 0.0, -0.4, -0.6, 3)
    z[[5, 20, 21, 33]] = np.nan
    params = np.array([[0.0, -0.4, -0.6], [0.0, 0.3, -0.2], [0.5, -0.1, -0.8]])
    own = likelihood._Gaps(z).log_likelihood(params)
    # Every month as a sum of the first thirteen and of the differences.
    months = np.eye(50)
    for t in range(13, 50):
        months[t] += months[t - 1] + months[t - 12] - months[t - 13]
    seen = ~np.isnan(z)
    first, later = months[seen, :13], months[seen, 13:]
    left, values, _ = np.linalg.svd(first)
    free = left[:, (values > 1e-9).sum():].T
    expected = []
    for cov in likelihood.autocovariances(params, 37):
        covariance = free @ later @ cov[np.abs(np.subtract.outer(np.arange(37), np.arange(37)))] @ later.T @ free.T
        data = free @ z[seen]
        expected.append(-0.5 * (len(data) * np.log(data @ np.linalg.solve(covariance, data) / len(data)) + np.linalg.slogdet(covariance)[1]))
    assert np.allclose(own - own[0], np.array(expected) - expected[0])


def test_forecasts_of_a_long_series_follow_the_recursion():
    y = np.exp(_series(240, 0.0, -0.4, -0.6, 5))
    bands, params, variance = likelihood.fit_and_forecast(y, 6, ar=False)
    plain, found, spread = sarima.fit_and_forecast(y, np.array([239]), np.array([6]), ar=False)[0]
    assert np.allclose(np.log(bands), np.log(plain), atol=0.03) and variance == pytest.approx(spread, rel=0.1)
    assert params[0] == 0 and np.all(bands[:, 3] < bands[:, 1]) and np.all(bands[:, 2] < bands[:, 4])


def test_series_that_cannot_be_fitted():
    y = np.exp(_series(60, 0.0, -0.4, -0.6, 6))
    zero, season = y.copy(), y.copy()
    zero[30], season[4::12] = 0, np.nan  # a month without trade; a month of the year that is never seen
    assert likelihood.fit_and_forecast(zero, 6, False) is None
    assert likelihood.fit_and_forecast(y[:15], 6, False) is None
    assert likelihood.fit_and_forecast(np.full(60, np.nan), 6, False) is None
    with_unknown_season = likelihood.fit_and_forecast(season, 3, False)
    assert with_unknown_season is None or np.isfinite(with_unknown_season[0]).all()
