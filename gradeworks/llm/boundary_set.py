"""A sorted set of positions in containers, made for finding its k-th member.

Positions are cut into ranges of 65,536.  Each range is stored in the smallest of
three forms: an array of its members, a bitmap, or runs of consecutive members.
Cumulative counts say which container holds a member, and the container finds it.
"""

from __future__ import annotations

import numpy as np

SPAN_BITS = 16
BITMAP_BYTES = 1 << (SPAN_BITS - 3)


class ArrayContainer:
    """The low bits of each member."""

    def __init__(self, low: np.ndarray) -> None:
        self.members = low.astype(np.uint16)

    def select(self, k: np.ndarray) -> np.ndarray:
        return self.members[k].astype(np.int64)


class BitmapContainer:
    """One bit a position, in words of 64 with the number of members before each."""

    def __init__(self, low: np.ndarray) -> None:
        bits = np.zeros(1 << SPAN_BITS, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").reshape(-1, 8)
        counts = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        self.before = np.cumsum(counts) - counts

    def select(self, k: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, k, "right") - 1
        bits = np.unpackbits(self.words[word], axis=1, bitorder="little")
        place = np.argmax(np.cumsum(bits, axis=1) > (k - self.before[word])[:, None], axis=1)
        return 64 * word + place


class RunContainer:
    """The starts of runs of consecutive members, with the number of members before each."""

    def __init__(self, starts: np.ndarray, before: np.ndarray) -> None:
        self.starts = starts.astype(np.uint16)
        self.before = before.astype(np.int32)

    def select(self, k: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, k, "right") - 1
        return self.starts[run] + k - self.before[run]


def smallest_container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The form that takes the fewest bytes for the sorted positions of one range."""
    heads = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 6 * len(heads) <= min(2 * len(low), BITMAP_BYTES):
        return RunContainer(low[heads], heads)
    return ArrayContainer(low) if 2 * len(low) <= BITMAP_BYTES else BitmapContainer(low)


class BoundarySet:
    """The set of the given positions, which are sorted and distinct."""

    def __init__(self, positions: np.ndarray) -> None:
        high = positions >> SPAN_BITS
        first = np.flatnonzero(np.diff(high, prepend=-1))
        self.keys = high[first]
        self.before = first
        self.containers = [smallest_container(part & ((1 << SPAN_BITS) - 1))
                           for part in np.split(positions, first[1:])] if len(first) else []

    def select(self, k: np.ndarray) -> np.ndarray:
        """The members with exactly ``k`` smaller ones each."""
        own = np.searchsorted(self.before, k, "right") - 1
        found = np.empty(len(k), np.int64)
        order = np.argsort(own, kind="stable")
        for asked in np.split(order, np.flatnonzero(np.diff(own[order])) + 1) if len(k) else []:
            i = own[asked[0]]
            found[asked] = (self.keys[i] << SPAN_BITS) + self.containers[i].select(k[asked] - self.before[i])
        return found
