"""Exact random counts: how many items of each group go to each place."""

from __future__ import annotations

import math

import numpy as np

_NUMPY_LIMIT = 10**9  # numpy draws hypergeometric numbers up to this population


def draw_by_weight(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """A hypergeometric number from its probabilities, which follow from each
    other outwards from the most likely one. Those more than twelve standard
    deviations away, together below 10^-30, are left out."""
    total = good + bad
    least, most = max(0, draws - bad), min(good, draws)
    middle = min(max((draws + 1) * (good + 1) // (total + 2), least), most)
    width = 12 * math.isqrt(draws * good * bad * (total - draws) // (total**2 * max(1, total - 1)) + 1) + 12
    counts = np.arange(max(least, middle - width), min(most, middle + width) + 1)
    k = counts[:-1].astype(np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    log = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(log - log.max()))
    return int(counts[min(np.searchsorted(weights, rng.random() * weights[-1], side="right"), len(counts) - 1)])


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good + bad`` are good."""
    if not draws or not good:
        return 0
    return int(rng.hypergeometric(good, bad, draws)) if good + bad < _NUMPY_LIMIT else draw_by_weight(rng, good, bad, draws)


def split_counts(groups: list[int], places: list[int], rng: np.random.Generator) -> list[list[int]]:
    """For each place, the number of items it gets from each group, if all
    items are dealt at random and place ``j`` takes exactly ``places[j]``.

    A splitting tree: the places are halved, the items of the left half are
    drawn from the groups without replacement (a multivariate hypergeometric
    draw), and both halves are split further. Row and column sums are exact.
    """
    if len(places) <= 1:
        return [list(groups)] * len(places)
    half = len(places) // 2
    wanted, rest, left = sum(places[:half]), sum(groups), []
    for n in groups:
        rest -= n
        left.append(_hypergeometric(rng, n, rest, wanted))
        wanted -= left[-1]
    right = [n - taken for n, taken in zip(groups, left)]
    return split_counts(left, places[:half], rng) + split_counts(right, places[half:], rng)


def running_totals(counts: list[int]) -> str:
    """Running totals of the counts as text, for a literal table."""
    return ",".join(str(n) for n in np.cumsum(counts, dtype=np.int64).tolist())
