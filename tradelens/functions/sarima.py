"""Seasonal ARIMA on the log scale, fitted by conditional sum of squares.

Model (Box and Jenkins, *Time Series Analysis*, 1970), with ``z = log y``::

    (1 - phi B)(1 - B)(1 - B^12) z_t = (1 + theta B)(1 + Theta B^12) e_t

without a constant; ``phi = 0`` gives the airline model (0,1,1)(0,1,1)12.

A rolling backtest fits the same series at many origins. Because residuals
are computed causally, the residuals of a training window ``0..o`` are the
first residuals of the whole series, so one pass over the series scores a
parameter grid for every origin at once. Each origin then refines its own
optimum by a pattern search that is vectorized across origins.

Parameters are kept in ``[-0.99, 0.99]`` (stationary and invertible). A
window with a non-positive value, or any non-finite result, is a failed fit.

A missing month (nan) is no observation: it takes the value that the months
before it lead to, so it adds no residual, and later windows can be fitted.
"""

from __future__ import annotations

import numpy as np

SEASON = 12
Z80 = 1.2815515655446004
Z95 = 1.959963984540054
BOUND = 0.99
_COARSE = np.linspace(-0.9, 0.9, 13)


def _differenced(z: np.ndarray) -> np.ndarray:
    """``(1 - B)(1 - B^12) z``; undefined (nan) for the first 13 points."""
    w = np.full(z.shape, np.nan)
    w[SEASON + 1:] = z[SEASON + 1:] - z[SEASON:-1] - z[1:-SEASON] + z[:-SEASON - 1]
    return w


def _bridged(z: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """``z`` with each missing point continued from the year before; those
    among the first 13 points, which have none, stay undefined."""
    z = z.copy()
    for t in np.flatnonzero(missing):
        if t > SEASON:
            z[t] = z[t - 1] + z[t - SEASON] - z[t - SEASON - 1]
    return z


def _first_residual(ar: bool) -> int:
    return SEASON + 1 + (1 if ar else 0)


def _residuals(w: np.ndarray, params: np.ndarray, ar: bool) -> np.ndarray:
    """Residuals for each parameter lane: ``params`` is (lanes, 3) holding
    phi, theta, Theta; the result is (n, lanes), zero before the first."""
    n, lanes = len(w), params.shape[0]
    phi, th, sth = params[:, 0], params[:, 1], params[:, 2]
    both = th * sth
    e = np.zeros((n, lanes))
    for t in range(_first_residual(ar), n):
        v = w[t] - th * e[t - 1] - sth * e[t - SEASON] - both * e[t - SEASON - 1]
        if ar:
            v = v - phi * w[t - 1]
        e[t] = v
    return e


def _sse_at(e: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Sum of squared residuals of each lane up to its own origin."""
    c = np.cumsum(e * e, axis=0)
    return c[origins, np.arange(e.shape[1])]


def _grid(ar: bool) -> np.ndarray:
    g = _COARSE
    if ar:
        a, b, c = np.meshgrid(g, g, g, indexing="ij")
        return np.column_stack([a.ravel(), b.ravel(), c.ravel()])
    b, c = np.meshgrid(g, g, indexing="ij")
    return np.column_stack([np.zeros(b.size), b.ravel(), c.ravel()])


def _moves(ar: bool) -> np.ndarray:
    steps = (-1.0, 0.0, 1.0)
    if ar:
        return np.array([(a, b, c) for a in steps for b in steps for c in steps])
    return np.array([(0.0, b, c) for b in steps for c in steps])


def fit(w: np.ndarray, origins: np.ndarray, ar: bool, levels: int = 8) -> np.ndarray:
    """Best parameters (len(origins), 3) for each training window ``0..o``."""
    grid = _grid(ar)
    e = _residuals(w, grid, ar)
    cum = np.cumsum(e * e, axis=0)[origins]  # (origins, grid)
    cum = np.where(np.isfinite(cum), cum, np.inf)
    best = grid[np.argmin(cum, axis=1)].copy()
    moves = _moves(ar)
    k = len(moves)
    step = (_COARSE[1] - _COARSE[0]) / 2
    lane_origin = np.repeat(origins, k)
    for _ in range(levels):
        cand = np.clip((best[:, None, :] + step * moves[None, :, :]).reshape(-1, 3), -BOUND, BOUND)
        sse = _sse_at(_residuals(w, cand, ar), lane_origin).reshape(len(origins), k)
        sse = np.where(np.isfinite(sse), sse, np.inf)
        best = cand.reshape(len(origins), k, 3)[np.arange(len(origins)), np.argmin(sse, axis=1)]
        step /= 2
    return best


def _psi(phi: float, th: float, sth: float, h: int) -> np.ndarray:
    """First ``h`` weights of the model's infinite moving-average form."""
    ar = np.convolve(np.convolve([1.0, -phi], [1.0, -1.0]), np.r_[1.0, np.zeros(SEASON - 1), -1.0])
    ma = np.convolve([1.0, th], np.r_[1.0, np.zeros(SEASON - 1), sth])
    psi = np.zeros(h)
    for j in range(h):
        acc = ma[j] if j < len(ma) else 0.0
        for i in range(1, min(j, len(ar) - 1) + 1):
            acc -= ar[i] * psi[j - i]
        psi[j] = acc
    return psi


def forecast_origins(y: np.ndarray, origins: np.ndarray, horizons: np.ndarray, ar: bool) -> list[np.ndarray | None]:
    """Fit the window ``0..o`` for every origin and forecast ``horizons[i]``
    steps ahead. Returns per origin an (h, 5) array of point forecast and
    80% and 95% bounds (exponentiated), or None for a failed fit."""
    return [None if r is None else r[0] for r in fit_and_forecast(y, origins, horizons, ar)]


def fit_and_forecast(y: np.ndarray, origins: np.ndarray, horizons: np.ndarray,
                     ar: bool) -> list[tuple[np.ndarray, np.ndarray, float] | None]:
    """As :func:`forecast_origins`, with each window's fitted coefficients
    (phi, theta, seasonal theta) and residual variance."""
    with np.errstate(all="ignore"):
        y = np.asarray(y, dtype=float)
        z = _bridged(np.where(y > 0, np.log(np.where(y > 0, y, 1.0)), np.nan), np.isnan(y))
        w = _differenced(z)
        bad = np.cumsum(~np.isfinite(z)) > 0  # window up to o holds a bad point
        out: list[tuple[np.ndarray, np.ndarray, float] | None] = [None] * len(origins)
        ok = ~bad[origins] & (origins >= _first_residual(ar) + 1)
        if not ok.any():
            return out
        idx = np.flatnonzero(ok)
        params = fit(np.where(np.isfinite(w), w, 0.0), origins[idx], ar)
        e = _residuals(np.where(np.isfinite(w), w, 0.0), params, ar)
        for lane, i in enumerate(idx):
            o, h = int(origins[i]), int(horizons[i])
            phi, th, sth = params[lane]
            m = o - _first_residual(ar) + 1
            sigma2 = float(np.sum(e[: o + 1, lane] ** 2)) / m
            zz = np.r_[z[: o + 1], np.zeros(h)]
            ww = np.r_[w[: o + 1], np.zeros(h)]
            ee = np.r_[e[: o + 1, lane], np.zeros(h)]
            for t in range(o + 1, o + h + 1):
                ww[t] = phi * ww[t - 1] + th * ee[t - 1] + sth * ee[t - SEASON] + th * sth * ee[t - SEASON - 1]
                zz[t] = ww[t] + zz[t - 1] + zz[t - SEASON] - zz[t - SEASON - 1]
            mean = zz[o + 1:]
            se = np.sqrt(sigma2 * np.cumsum(_psi(phi, th, sth, h) ** 2))
            res = np.column_stack([
                np.exp(mean),
                np.exp(mean - Z80 * se), np.exp(mean + Z80 * se),
                np.exp(mean - Z95 * se), np.exp(mean + Z95 * se),
            ])
            # Bands beyond whole numbers of 64 bits are no forecast either.
            if np.all(np.isfinite(res)) and res.max() < 2.0**62 and np.isfinite(sigma2):
                out[i] = (res, params[lane].copy(), sigma2)
        return out


def forecast_zero_params(y: np.ndarray, o: int, h: int) -> np.ndarray:
    """Point forecast with all coefficients zero: ``y[o] * y[t-12] / y[o-12]``
    repeated seasonally; the closed form used to check the recursion."""
    z = list(np.log(np.asarray(y[: o + 1], dtype=float)))
    for t in range(o + 1, o + h + 1):
        z.append(z[t - 1] + z[t - SEASON] - z[t - SEASON - 1])
    return np.exp(np.array(z[o + 1:]))
