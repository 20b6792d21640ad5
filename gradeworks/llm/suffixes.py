"""Indexes over the suffixes of a sequence of codes: ranks of factors, and successor queries on ranges."""

from __future__ import annotations

import numpy as np

from gradeworks.llm.arrays import spans


def factor_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """For each k the ranks of the factors of length 2**k from each position, until all differ.

    The last ones rank the suffixes.  Factors wrap around at the end, so the
    sequence should end with a code of its own.
    """
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    while len(codes) and ranks[-1].max() + 1 < len(codes):
        pairs = ranks[-1].astype(np.int64) * len(codes) + np.roll(ranks[-1], -(1 << (len(ranks) - 1)))
        order = np.argsort(pairs)
        rank = np.empty(len(codes), np.int32)
        rank[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[:1]]) != 0)
        ranks.append(rank)
    return ranks


def common_length(ranks: list[np.ndarray], one: np.ndarray, two: np.ndarray, forward: bool) -> np.ndarray:
    """How far the factors from (or, backward, before) each pair of different positions agree."""
    length = np.zeros(len(one), np.int64)
    size = len(ranks[0])
    for k in range(len(ranks) - 1, -1, -1):
        shift = length if forward else -length - (1 << k)
        a, b = one + shift, two + shift
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < size)
        same = inside & (ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)])
        length[same] += 1 << k
    return length


class WaveletTree:
    """Finds values within a range of an array by size, one bit at a time."""

    def __init__(self, values: np.ndarray) -> None:
        self.zeros = []  # for each bit, from the highest, the number of zeros before each place
        self.bits = range(max(1, int(values.max(initial=0)).bit_length()) - 1, -1, -1)
        for bit in self.bits:
            clear = (values >> bit & 1) == 0
            self.zeros.append(np.append(0, np.cumsum(clear)).astype(np.int32))
            values = np.concatenate([values[clear], values[~clear]])

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in places ``low`` to ``high`` are smaller than ``value``."""
        value = np.minimum(value, 2 << self.bits[0])
        beyond = value >= 2 << self.bits[0]
        found = np.where(beyond, high - low, 0)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b = zeros[low], zeros[high]
            one = (value >> bit & 1) == 1
            found += np.where(one & ~beyond, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def ranked(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value in places ``low`` to ``high`` that has ``k`` smaller ones there."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            k = np.where(one, k - (b - a), k)
            found += np.where(one, 1 << bit, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest value in places ``low`` to ``high`` that is not below ``value``, or -1."""
        before = self.smaller(low, high, value)
        found = np.full(len(low), -1)
        some = before < high - low
        found[some] = self.ranked(low[some], high[some], before[some])
        return found

    def between(self, low: np.ndarray, high: np.ndarray, least: np.ndarray,
                most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All values from ``least`` to ``most`` in places ``low`` to ``high``, and the query of each."""
        before = self.smaller(low, high, least)
        count = np.maximum(self.smaller(low, high, most + 1) - before, 0)
        query = np.repeat(np.arange(len(low)), count)
        return query, self.ranked(low[query], high[query], spans(before, count))
