"""Exact likelihood of a seasonal ARIMA model with missing months.

The model is that of :mod:`tradelens.functions.sarima`. Its differences
``w_t`` are a stationary Gaussian series whose covariances follow from the
coefficients, so their likelihood needs no assumption about the months before
the first one.

A missing month gets a stand-in value and an unknown error, which reaches the
differences that the month takes part in. Generalised least squares estimates
these errors with everything else; the likelihood leaves them out (Gómez,
Maravall and Peña, *Missing observations in ARIMA models*, 1999). Months to
forecast are missing months at the end: the same formula gives their values and
the variance of each.
"""

from __future__ import annotations

import numpy as np

from tradelens.functions.sarima import BOUND, SEASON, Z80, Z95

FIRST_STEP, LAST_STEP = 0.08, 0.01  # far below what a series of usual length tells


def autocovariances(params: np.ndarray, n: int) -> np.ndarray:
    """Covariances at lags ``0..n-1`` of the differenced series with unit
    innovations, for rows of (phi, theta, seasonal theta)."""
    phi, th, sth = params.T
    ma = np.zeros((len(params), SEASON + 2))
    ma[:, 0], ma[:, 1], ma[:, SEASON], ma[:, SEASON + 1] = 1.0, th, sth, th * sth
    lags = np.arange(-SEASON - 1, SEASON + 2)
    own = np.stack([(ma[:, : SEASON + 2 - abs(k)] * ma[:, abs(k):]).sum(axis=1) for k in lags], axis=1)
    spread = phi[:, None, None] ** np.abs(np.arange(n)[:, None] - lags) / (1 - phi**2)[:, None, None]
    return np.einsum("pk,pnk->pn", own, spread)


def _differences(z: np.ndarray) -> np.ndarray:
    return z[SEASON + 1:] - z[SEASON:-1] - z[1:-SEASON] + z[:-SEASON - 1]


class _Gaps:
    """A series of logs whose missing months (nan) have stand-ins."""

    def __init__(self, z: np.ndarray):
        self.missing = np.flatnonzero(np.isnan(z))
        known = np.flatnonzero(~np.isnan(z))
        self.filled = np.interp(np.arange(len(z)), known, z[known])
        errors = np.zeros((len(z), len(self.missing)))
        errors[self.missing, np.arange(len(self.missing))] = 1.0
        self.columns = np.column_stack([_differences(errors), _differences(self.filled)])
        self.n = len(self.columns) - len(self.missing)  # differences that tell something

    def solve(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row of coefficients: the cross products of all columns
        weighted by the inverse covariance, the sum of squares that the errors
        leave, and the logarithm of both determinants."""
        size, k = len(self.columns), len(self.missing)
        lag = np.abs(np.subtract.outer(np.arange(size), np.arange(size)))
        covariance = autocovariances(params, size)[:, lag]
        cross = self.columns.T @ np.linalg.solve(covariance, np.broadcast_to(self.columns, (len(params), *self.columns.shape)))
        log = np.linalg.slogdet(covariance)[1]
        left = cross[:, k, k]
        if k:
            left = left - np.einsum("pi,pi->p", cross[:, :k, k], np.linalg.solve(cross[:, :k, :k], cross[:, :k, k:])[..., 0])
            log = log + np.linalg.slogdet(cross[:, :k, :k])[1]
        return cross, left, log

    def log_likelihood(self, params: np.ndarray) -> np.ndarray:
        """With the innovation variance at its best, up to a constant."""
        _, left, log = self.solve(params)
        value = -0.5 * (self.n * np.log(np.maximum(left, 1e-300) / self.n) + log)
        return np.where(np.isfinite(value), value, -np.inf)


def fit(z: np.ndarray, ar: bool, start=(0.0, -0.3, -0.3)) -> np.ndarray:
    """The coefficients (phi, theta, seasonal theta) of largest likelihood for
    logs ``z`` (nan where missing), by a search from ``start`` with falling
    steps: along each coefficient, and where phi and theta nearly cancel out."""
    gaps = _Gaps(np.asarray(z, float))
    axes = np.array([[0, 1, 0], [0, 0, 1], [1, 0, 0], [1, -1, 0]])[: 4 if ar else 2]
    moves = np.concatenate([np.zeros((1, 3)), axes, -axes])
    best, step, jump = np.clip(np.asarray(start, float), -BOUND, BOUND), FIRST_STEP, np.zeros(3)
    while step >= LAST_STEP:
        tried = np.clip(best + np.concatenate([step * moves, [jump]]), -BOUND, BOUND)
        chosen = int(np.argmax(gaps.log_likelihood(tried)))
        jump = tried[chosen] - best + (jump if chosen else 0)  # once more the same way, and further
        best = tried[chosen]
        if not chosen:
            step, jump = step / 2, np.zeros(3)
    return best


def estimate_missing(z: np.ndarray, params: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The expected value of each missing month of the logs ``z``, its standard
    error, and the innovation variance."""
    gaps = _Gaps(np.asarray(z, float))
    cross, left, _ = gaps.solve(np.asarray(params, float)[None])
    k = len(gaps.missing)
    inverse = np.linalg.inv(cross[0, :k, :k])
    variance = float(left[0]) / gaps.n
    return gaps.filled[gaps.missing] - inverse @ cross[0, :k, k], np.sqrt(variance * np.diag(inverse)), variance


def fit_and_forecast(y: np.ndarray, horizon: int, ar: bool, start=(0.0, -0.3, -0.3)) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Fit ``y`` (nan where a month is missing) and forecast ``horizon`` months.

    Returns an (horizon, 5) array of point forecast and 80% and 95% bounds, the
    coefficients, and the innovation variance; none if a value isn't positive,
    the series is too short, or its gaps can't be told from its seasons."""
    y = np.asarray(y, float)
    if (y <= 0).any() or np.isnan(y).all() or len(y) - SEASON - 1 - np.isnan(y).sum() < 4:
        return None
    with np.errstate(all="ignore"):
        z = np.log(y)
        try:
            params = fit(z, ar, start)
            values, errors, variance = estimate_missing(np.append(z, np.full(horizon, np.nan)), params)
        except np.linalg.LinAlgError:
            return None
        mean, se = values[-horizon:], errors[-horizon:]
        bands = np.exp(np.column_stack([mean, mean - Z80 * se, mean + Z80 * se, mean - Z95 * se, mean + Z95 * se]))
    # Bands beyond whole numbers of 64 bits are no forecast either.
    return (bands, params, variance) if np.isfinite(bands).all() and bands.max() < 2.0**62 else None
