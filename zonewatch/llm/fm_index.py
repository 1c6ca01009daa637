"""A word-level FM-index: counts and locates word sequences in a shard of text."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffix starts in ascending order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - step)] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Index of ``symbols`` (from 1; 0 separates texts): wavelet levels over the Burrows-Wheeler transform.

    Each level keeps running counts of its one bits, so a rank is one lookup.
    Every ``spacing``-th suffix position is stored; others are reached by
    walking back to the nearest one.
    """

    def __init__(self, symbols: np.ndarray, spacing: int = 8):
        text = np.append(symbols.astype(np.int64) + 1, 0)  # the end sorts first
        order = suffix_array(text)
        column = text[order - 1]
        self.bits = max(1, int(text.max()).bit_length())
        self.starts = np.searchsorted(np.sort(text), np.arange((1 << self.bits) + 1))
        self.levels: list[tuple[np.ndarray, int]] = []
        row = column
        for bit in range(self.bits - 1, -1, -1):
            one = (row >> bit) & 1
            self.levels.append((np.concatenate([[0], np.cumsum(one)]), int(len(row) - one.sum())))
            row = np.concatenate([row[one == 0], row[one == 1]])
        self.stored = order % spacing == 0
        self.stored_before = np.concatenate([[0], np.cumsum(self.stored)])
        self.positions = order[self.stored]
        self.base = self._down(np.arange(1 << self.bits), np.zeros(1 << self.bits, np.int64))

    def _down(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where ``row`` ends up when its symbol's bits lead it through the levels."""
        for bit, (ones, zeros) in zip(range(self.bits - 1, -1, -1), self.levels):
            row = np.where((symbol >> bit) & 1, zeros + ones[row], row - ones[row])
        return row

    def _extend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.starts[symbol] + self._down(symbol, row) - self.base[symbol]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffix array that start with each pattern, as half-open ranges."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.stored), np.int64)
        used = np.arange(patterns.shape[1]) < lengths[:, None]
        high[(used & (patterns + 1 >= 1 << self.bits)).any(axis=1)] = 0  # symbols that the shard doesn't have
        for back in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = patterns[live, lengths[live] - back].astype(np.int64) + 1
            low[live], high[live] = self._extend(symbol, low[live]), self._extend(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the suffix array."""
        found, steps = np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            hit = self.stored[rows]
            found[left[hit]] = self.positions[self.stored_before[rows[hit]]] + steps
            left, rows = left[~hit], rows[~hit]
            symbol, row = np.zeros(len(rows), np.int64), rows
            for ones, zeros in self.levels:
                one = ones[row + 1] - ones[row]
                row = np.where(one, zeros + ones[row], row - ones[row])
                symbol = symbol * 2 + one
            rows = self.starts[symbol] + row - self.base[symbol]
            steps += 1
        return found
