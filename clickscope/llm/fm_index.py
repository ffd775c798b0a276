"""A compressed full-text index of a few hundred thousand symbols, searched for many patterns at once.

The Burrows-Wheeler transform of the text lies in a wavelet matrix of packed bits
(Claude and Navarro, "The wavelet matrix", 2012), so counting a symbol up to a position
takes one bit count per level. Backward search (Ferragina and Manzini, 2000) extends a
match to the left by two such counts.
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, by doubling the length that they are compared over."""
    rank, step, n = np.unique(symbols, return_inverse=True)[1], 1, len(symbols)
    while True:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        changed = np.concatenate(([0], key[order][1:] != key[order][:-1])).cumsum()
        rank = np.empty(n, np.int64)
        rank[order] = changed
        if changed[-1] == n - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Counts of any symbol before any position of a sequence of non-negative integers."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels, symbols = [], symbols.astype(np.int64)
        for shift in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            padded = np.zeros((len(bits) // WORD_BITS + 1) * WORD_BITS, bool)
            padded[:len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate(([0], np.bitwise_count(words).cumsum(dtype=np.int64)))[:-1].astype(np.int32)
            self.levels.append((shift, words, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))
        self.begin = self._down(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def _down(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, words, before, zeros in self.levels:
            place = positions >> 6
            mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[place] + np.bitwise_count(words[place] & mask)
            positions = np.where(symbols >> shift & 1, zeros + ones, positions - ones)
        return positions

    def count(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._down(symbols, positions) - self.begin[symbols]


class FMIndex:
    """Index of several texts, each with an owner; answers which owner is the smallest to have a stretch of symbols."""

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray):
        lengths = np.array([len(text) + 1 for text in texts])
        ends = lengths.cumsum() - 1
        alphabet = max(int(text.max(initial=-1)) for text in texts) + 2
        # Symbol 0 ends a text and is never searched for; ends differ while sorting, so no comparison runs past one.
        self.symbols = np.zeros(lengths.sum(), np.int64)
        inside = np.ones(len(self.symbols), bool)
        inside[ends] = False
        self.symbols[inside] = np.concatenate(texts) + 1
        distinct = self.symbols + len(texts)
        distinct[ends] = np.arange(len(texts))
        order = suffix_order(distinct)
        self.bwt = WaveletMatrix(self.symbols[order - 1], alphabet)
        self.smaller = np.concatenate(([0], np.bincount(self.symbols, minlength=alphabet).cumsum()))
        self.starts = ends - lengths + 1
        # Smallest owners over stretches of the sorted suffixes whose lengths are powers of two.
        self.least = [np.repeat(owners, lengths)[order]]
        while 2 ** len(self.least) <= len(order):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), self.least[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - 2**k])
        return found

    def has_smaller_owner(self, first: np.ndarray, stop: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Whether a smaller owner has the stretch ``[first, stop)`` of the indexed symbols too; an empty one always is.

        Backward search goes on to the left while some smaller owner is left among the matches.
        """
        found, at = stop <= first, np.flatnonzero(stop > first)
        place, low, high = stop[at] - 1, np.zeros(len(at), np.int64), np.full(len(at), len(self.symbols))
        while len(at):
            symbols = self.symbols[place]
            both = self.bwt.count(np.tile(symbols, 2), np.concatenate((low, high)))
            low, high = self.smaller[symbols] + both[:len(at)], self.smaller[symbols] + both[len(at):]
            alive = self.least_owner(low, high) < owners[at]
            done = place == first[at]
            found[at[alive & done]] = True
            alive &= ~done
            at, place, low, high = at[alive], place[alive] - 1, low[alive], high[alive]
        return found

    def matched_windows(self, first: np.ndarray, last: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which windows of ``width`` symbols a smaller owner has, for ranges of windows that start at ``first`` to ``last``.

        Returns the range's number and the first and last start of each matched run. A range
        is settled if what all its windows share has no match, or if they match as one
        stretch; else its halves are looked at, as they are where windows share nothing.
        """
        number, results = np.arange(len(first)), []
        while len(first):
            open_ = self.has_smaller_owner(last, first + width, owners)
            number, first, last, owners = number[open_], first[open_], last[open_], owners[open_]
            whole = first == last
            near = np.flatnonzero(~whole & (last - first < width))
            whole[near] = self.has_smaller_owner(first[near], last[near] + width, owners[near])
            results.append((number[whole], first[whole], last[whole]))
            number, first, last, owners = number[~whole], first[~whole], last[~whole], owners[~whole]
            half = (first + last) // 2
            number, owners = np.tile(number, 2), np.tile(owners, 2)
            first, last = np.concatenate((first, half + 1)), np.concatenate((half, last))
        return tuple(np.concatenate(column) for column in zip(*results, strict=True)) if results else (number, first, last)
