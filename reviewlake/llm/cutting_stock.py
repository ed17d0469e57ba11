"""The cutting-stock problem by column generation (Gilmore and Gomory, 1961).

Pieces of given lengths are put into bins of one capacity. A linear program over patterns (how many
pieces of each length fill a bin) is solved by the revised simplex method; its dual prices value
the lengths, and a knapsack dynamic program finds the best new pattern at these prices. Prices are
first drawn towards the share of a bin that a length takes up, which saves most of the rounds.
"""

from __future__ import annotations

import numpy as np


class Knapsack:
    """Finds the most valuable filling of a bin with pieces of given lengths.

    Each length is offered as 1, 2, 4, ... pieces at once, which gives any number that fits.
    """

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.capacity, self.steps = capacity, []
        for k, length in enumerate(lengths.tolist()):
            pieces, left = 1, capacity // length
            while left:
                pieces = min(pieces, left)
                self.steps.append((k, pieces, pieces * length))
                left, pieces = left - pieces, 2 * pieces
        self.taken = np.zeros((len(self.steps), capacity + 1), bool)

    def best(self, values: np.ndarray) -> tuple[float, np.ndarray]:
        """The value of the best filling and how many pieces of each length it has."""
        best, worth = np.zeros(self.capacity + 1), values.tolist()
        for (k, pieces, size), taken in zip(self.steps, self.taken):
            total, rest = best[:-size] + pieces * worth[k], best[size:]
            np.greater(total, rest, out=taken[size:])
            np.maximum(total, rest, out=rest)
        pattern, room = np.zeros(len(values), np.int64), self.capacity
        for (k, pieces, size), taken in zip(reversed(self.steps), self.taken[::-1]):
            if size <= room and taken[room]:
                pattern[k] += pieces
                room -= size
        return float(best[-1]), pattern


def _inverted(basis: np.ndarray) -> np.ndarray:
    """The inverse by Gauss-Jordan steps, which need no threads of a linear algebra library."""
    n = len(basis)
    both = np.hstack([basis, np.eye(n)])
    for k in range(n):
        pivot = k + int(np.abs(both[k:, k]).argmax())
        both[[k, pivot]] = both[[pivot, k]]
        both[k] /= both[k, k]
        factor = both[:, k].copy()
        factor[k] = 0
        both -= np.outer(factor, both[k])
    return both[:, n:]


def patterns_for(demand: np.ndarray, capacity: int, gap: float = 2e-3, rounds: int = 8000
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, so that all demands are met with few bins.

    `demand[k]` is the number of pieces of length k + 1, up to `capacity`. The program is solved to
    within `gap` of a lower bound, or for `rounds` rounds, and rounded down; what is left, less than one bin's worth per
    pattern, is put into bins by first fit, the longest first. Returns (patterns, uses), patterns
    with a row each.
    """
    lengths = np.flatnonzero(demand) + 1
    if not len(lengths):
        return np.zeros((0, len(demand)), np.int64), np.zeros(0, np.int64)
    fits = capacity // lengths
    basis = np.diag(fits).astype(float)
    inverse = np.diag(1.0 / fits)
    need = demand[lengths - 1] * (1 + 1e-7 * np.arange(len(lengths)))
    use, cost = inverse @ need, np.ones(len(lengths))
    volume, bound, knapsack = lengths / capacity, 0.0, Knapsack(lengths, capacity)
    for step in range(1, rounds + 1):
        price = cost @ inverse
        for steady in (0.9, 0.5, 0.0):
            values = steady * volume + (1 - steady) * np.maximum(price, 0)
            value, pattern = knapsack.best(values)
            bound = max(bound, need @ values / value)
            column = pattern.astype(float)
            if price @ column > 1 + 1e-9:
                break
        surplus = price.min() < -1e-9
        if cost @ use - bound <= gap * bound:
            break
        if surplus:
            column = np.zeros(len(lengths))
            column[price.argmin()] = -1.0
        elif price @ column <= 1 + 1e-9:
            break
        move = inverse @ column
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(move > 1e-9, use / move, np.inf)
        out = int(ratio.argmin())
        basis[:, out], cost[out] = column, not surplus
        if step % 200:
            row = inverse[out] / move[out]
            inverse -= np.outer(move, row)
            inverse[out] = row
        else:
            inverse = _inverted(basis)
        use = np.maximum(inverse @ need, 0)
    patterns = np.zeros((len(lengths), len(demand)), np.int64)
    patterns[:, lengths - 1] = np.maximum(np.round(basis.T), 0)
    uses = np.where(patterns.any(axis=1), np.floor(use + 1e-9), 0).astype(np.int64)
    left = demand.astype(np.int64) - uses @ patterns
    while (left < 0).any():
        patterns, uses, left = _trimmed(patterns, uses, left)
    more = _first_fit(left, capacity)
    return np.vstack([patterns, more]), np.append(uses, np.ones(len(more), np.int64))


def _trimmed(patterns: np.ndarray, uses: np.ndarray, left: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take a length that is supplied too often out of one use of one pattern, or of many."""
    k = int(np.flatnonzero(left < 0)[0])
    p = int(np.flatnonzero((patterns[:, k] > 0) & (uses > 0))[0])
    times = min(int(uses[p]), max(1, int(-left[k] // patterns[p, k])))
    less = patterns[p].copy()
    less[k] -= min(less[k], -left[k])
    left = left + times * (patterns[p] - less)
    uses = np.append(uses, times)
    uses[p] -= times
    return np.vstack([patterns, less]), uses, left


def _first_fit(left: np.ndarray, capacity: int) -> np.ndarray:
    bins, room = [], np.zeros(0, np.int64)
    for k in np.flatnonzero(left)[::-1]:
        for _ in range(int(left[k])):
            fit = np.flatnonzero(room > k)
            if not len(fit):
                bins.append(np.zeros(len(left), np.int64))
                room, fit = np.append(room, capacity), [len(room)]
            bins[fit[0]][k] += 1
            room[fit[0]] -= k + 1
    return np.array(bins, np.int64).reshape(-1, len(left))
