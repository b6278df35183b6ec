"""An FM-index over a sequence of small integers: find every occurrence of many phrases at once.

The index holds the Burrows-Wheeler transform of the sequence in a wavelet tree, one bit vector per
bit of the alphabet, and the text positions of a sample of the suffixes. All methods take arrays, so
a whole set of phrases or rows moves one step at a time through the tree.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits packed in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))[:-1]

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bits are set."""
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[end >> 6] + np.bitwise_count(self.words[end >> 6] & below)


class WaveletTree:
    """Ranks of symbols in a sequence, level by level from the highest bit (zeros go first)."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in reversed(range(max(1, int(symbols.max()).bit_length()))):
            bits = (symbols >> shift) & 1
            self.levels.append((shift, BitVector(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the first ``end`` places."""
        start = np.zeros_like(end)
        for shift, bits, zeros in self.levels:
            is_one = ((symbol >> shift) & 1).astype(bool)
            start_ones, end_ones = bits.ones(start), bits.ones(end)
            start = np.where(is_one, zeros + start_ones, start - start_ones)
            end = np.where(is_one, zeros + end_ones, end - end_ones)
        return end - start

    def symbol_at(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros_like(at)
        for shift, bits, zeros in self.levels:
            is_one = bits.get(at).astype(bool)
            ones = bits.ones(at)
            out |= is_one.astype(out.dtype) << shift
            at = np.where(is_one, zeros + ones, at - ones)
        return out


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the sorted prefix length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: n - length] = rank[length:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        length *= 2


class FMIndex:
    """``symbols`` are positive integers; 0 is kept for the end of the sequence."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.concatenate((symbols, [0])).astype(np.int64)
        order = suffix_order(text)
        self.tree = WaveletTree(text[order - 1])
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
        sampled = order % sample_every == 0
        self.sampled, self.positions = BitVector(sampled), order[sampled]
        self.size = len(text)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffix rows that begin with each phrase (a row of ``phrases``, padded at its end)."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size, dtype=np.int64)
        high[phrases.max(axis=1, initial=0) >= len(self.smaller) - 1] = 0
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((column < lengths) & (low < high))
            symbol = phrases[live, column].astype(np.int64)
            low[live] = self.smaller[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.tree.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step to the preceding suffix until one is sampled."""
        rows, out, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            at = rows[waiting]
            known = self.sampled.get(at).astype(bool)
            out[waiting[known]] = self.positions[self.sampled.ones(at[known])] + steps
            waiting, at = waiting[~known], at[~known]
            symbol = self.tree.symbol_at(at)
            rows[waiting] = self.smaller[symbol] + self.tree.rank(symbol, at)
            steps += 1
        return out
