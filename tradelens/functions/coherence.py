"""The closest values that add up, in a tree of sums.

Each node of the tree has a base value b and a spread s. Wanted are values of at
least 0 for which every sum equals its parts and the total of ((value - b) / s)²
is smallest. How a subtree answers its parent is a function of one number, the
parent's price for a unit of value: the dearer it is, the more the subtree
gives, piece by piece in straight lines. A sum's function is that of its parts
added up, bent by its own base and spread. So one pass up the tree and one down
find the exact answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Response:
    """Value by price: from each of the rising ``knots`` on, the value is
    ``level + price * slope``; before the first one it is 0."""

    knots: np.ndarray
    level: np.ndarray
    slope: np.ndarray

    def at(self, price: float) -> float:
        i = np.searchsorted(self.knots, price, side="right") - 1
        return max(0.0, float(self.level[i] + price * self.slope[i])) if i >= 0 else 0.0

    def bent(self, base: float, spread: float) -> Response:
        """The response of a sum with a base and spread of its own."""
        pull = 2 / spread**2
        value = self.level + self.knots * self.slope
        softer = 1 + pull * self.slope
        return Response(self.knots + pull * (value - base), (self.level + pull * base * self.slope) / softer, self.slope / softer)


def leaves_response(base: np.ndarray, spread: np.ndarray) -> Response:
    """The response of parts that have no parts of their own."""
    slope = spread**2 / 2
    return added([Response(-base / slope, base, slope)], apart=True)


def added(responses: list[Response], apart: bool = False) -> Response:
    """The sum of responses. ``apart``: each piece of them is one by itself."""
    step = (lambda x: x) if apart else (lambda x: np.diff(x, prepend=0.0))
    knots, level, slope = (np.concatenate(x) for x in zip(*((r.knots, step(r.level), step(r.slope)) for r in responses)))
    order = np.argsort(knots, kind="stable")
    return Response(knots[order], np.cumsum(level[order]), np.cumsum(slope[order]))


def price_below(price: float, value: float, base: float, spread: float) -> float:
    """The price that a sum passes on to its parts."""
    return price - 2 * (value - base) / spread**2


def leaf_values(price: float, base: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, base + price * spread**2 / 2)
