"""A word-level FM-index over a numpy array of word numbers."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Finds all places of many short phrases in one long sequence.

    Suffixes are sorted by their first ``MAX_PHRASE`` words, which is enough
    for phrases up to that length. The index is built for one pass over one
    shard and then dropped, so it keeps the position of every suffix instead
    of a sample that would have to be walked to.
    """

    MAX_PHRASE = 16

    def __init__(self, tokens: np.ndarray) -> None:
        """``tokens`` are small non-negative numbers; the last one must occur in no phrase."""
        self.positions = self._sorted_suffixes(tokens)
        self.smaller = np.append(0, np.cumsum(np.bincount(tokens)))
        self._build_wavelet_tree(tokens[self.positions - 1])

    def _sorted_suffixes(self, tokens: np.ndarray) -> np.ndarray:
        rank, reach = tokens.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while reach < self.MAX_PHRASE:
            key = rank * (int(rank.max()) + 1) + np.roll(rank, -reach)
            order = np.argsort(key)
            in_order = key[order]
            rank[order] = np.append(0, np.cumsum(in_order[1:] != in_order[:-1]))
            reach *= 2
        return order

    def _build_wavelet_tree(self, column: np.ndarray) -> None:
        """One level per bit: zeros before each place; ones are sorted behind the zeros."""
        self.levels = []
        for shift in reversed(range(max(1, int(column.max()).bit_length()))):
            ones = (column >> shift) & 1 == 1
            self.levels.append((shift, np.append(0, np.cumsum(~ones))))
            column = np.concatenate([column[~ones], column[ones]])

    def _ranks(self, symbols: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
        """How often each symbol occurs before each place of the transformed text."""
        spots = [np.zeros_like(symbols), *places]
        for shift, zeros in self.levels:
            right = (symbols >> shift) & 1 == 1
            spots = [np.where(right, zeros[-1] + spot - zeros[spot], zeros[spot]) for spot in spots]
        return [spot - spots[0] for spot in spots[1:]]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; one row of ``phrases`` per phrase, all of one length."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.positions), np.int64)
        known = phrases.max(axis=1) < len(self.smaller) - 1
        phrase, phrases, low, high = np.flatnonzero(known), phrases[known], low[known], high[known]
        for column in phrases.T[::-1]:
            low, high = (self.smaller[column[:len(low)]] + rank for rank in self._ranks(column, low, high))
        counts = high - low
        hit = np.repeat(np.arange(len(phrase)), counts)
        within = np.arange(len(hit)) - np.repeat(np.cumsum(counts) - counts, counts)
        return phrase[hit], self.positions[low[hit] + within]
