"""Longest common prefixes between any two places of an integer sequence, from a difference-cover sample.

Every pair of places reaches two sampled places after the same few steps. So only the
sampled suffixes are sorted: a query compares those few items and takes the rest from the
range minimum over the sorted samples' common prefixes.
"""

from __future__ import annotations

import numpy as np

# A perfect difference cover: every distance modulo 31 is a difference of two of these.
MODULUS = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

# STEPS[a, b]: the fewest steps after which places with remainders a and b are both sampled.
_sampled = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
STEPS = np.array([
    [np.argmax(_sampled[a : a + MODULUS] & _sampled[b : b + MODULUS]) for b in range(MODULUS)] for a in range(MODULUS)
])


class CommonPrefixes:
    """Answers common-prefix queries on ``items`` (non-negative integers), many at a time."""

    def __init__(self, items: np.ndarray):
        self.size = len(items)
        # Each place after the end differs from every other place.
        top = int(items.max(initial=0)) + 1
        self.items = np.concatenate([items, np.arange(top, top + 2 * MODULUS)]).astype(np.int64)
        padded = self.size + MODULUS
        self.places = np.flatnonzero(_sampled[np.arange(padded) % MODULUS])
        self.index = np.zeros(padded + 1, np.int64)
        self.index[self.places] = np.arange(len(self.places))
        self._sort()

    def _first_names(self) -> np.ndarray:
        """Ranks of the sampled places by the MODULUS items that follow."""
        bits = int(self.items.max()).bit_length()
        packed = []
        for start in range(0, MODULUS, 63 // bits):
            key = np.zeros(len(self.places), np.int64)
            for k in range(start, min(start + 63 // bits, MODULUS)):
                key = (key << bits) | self.items[self.places + k]
            packed.append(key)
        order = np.lexsort(packed[::-1])
        new = np.zeros(len(order), bool)
        for key in packed:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        names = np.empty(len(order), np.int64)
        names[order] = np.cumsum(new)
        return names

    def _after(self, samples: np.ndarray, step: int) -> np.ndarray:
        """The samples ``step`` places further on; the last sample stands for all beyond the end."""
        places = self.places[samples] + step
        return np.where(places < self.size + MODULUS, self.index[np.minimum(places, self.size + MODULUS)], len(self.places))

    def _sort(self) -> None:
        names, step, levels = self._first_names(), MODULUS, []
        everything = np.arange(len(names))
        while True:
            levels.append(np.append(names, -1))
            if len(names) == 0 or names.max() == len(names) - 1:
                break
            key = names * (len(names) + 1) + levels[-1][self._after(everything, step)] + 1
            names = np.unique(key, return_inverse=True)[1]
            step *= 2
        self.rank = names
        order = np.argsort(names)
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            equal = (levels[level][a] == levels[level][b]) & (a < len(names)) & (b < len(names))
            step = MODULUS << level
            common[equal] += step
            a = np.where(equal, self._after(np.minimum(a, len(names) - 1), step), a)
            b = np.where(equal, self._after(np.minimum(b, len(names) - 1), step), b)
        open_ = np.flatnonzero((a < len(names)) & (b < len(names)))
        common[open_] += self._compare(self.places[a[open_]], self.places[b[open_]], np.full(len(open_), MODULUS))
        self.minima = [common.astype(np.int32)]
        while len(self.minima[-1]) > (half := 1 << (len(self.minima) - 1)):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """How many items agree from a and b on, within the given steps."""
        same = np.zeros(len(a), np.int64)
        live = np.arange(len(a))
        for k in range(MODULUS):
            live = live[steps[live] > k]
            live = live[self.items[a[live] + k] == self.items[b[live] + k]]
            if not len(live):
                break
            same[live] += 1
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common prefixes of the suffixes at a[i] and b[i], where a[i] < b[i] <= size."""
        steps = STEPS[a % MODULUS, b % MODULUS]
        same = self._compare(a, b, steps)
        on = np.flatnonzero(same == steps)
        on = on[b[on] + steps[on] < self.size]
        ranks = self.rank[self.index[a[on] + steps[on]]], self.rank[self.index[b[on] + steps[on]]]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self.minima[k]
            same[on[here]] += np.minimum(table[low[here]], table[high[here] - (1 << int(k))])
        return same
