"""A searchable index of a word sequence: the FM-index, on numpy arrays.

The words before each suffix, in the order of the sorted suffixes, form the
Burrows-Wheeler transform. A wavelet matrix over it answers how often a word
stands before any place, which is all that backward search needs. Of the suffix
positions only some are kept; the others are found by walking back to a kept one.
"""

from __future__ import annotations

import numpy as np

#: Every so many positions the suffix position is kept.
SAMPLED = 4
#: Occurrences located at once.
_AT_ONCE = 500_000


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of the suffixes in sorted order, by prefix doubling.

    A 0 ends a stretch: it sorts first, and two of them by position, so that no
    comparison runs past it. The last symbol must be a 0.
    """
    stops = np.flatnonzero(text == 0)
    symbols = text.astype(np.uint64) + np.uint64(len(stops) - 1)
    symbols[stops] = np.arange(len(stops), dtype=np.uint64)
    bits = max(1, int(symbols.max()).bit_length())
    length = min(64 // bits, 4)
    key = np.zeros(len(text), dtype=np.uint64)
    for ahead in range(length):
        key <<= np.uint64(bits)
        key[: len(text) - ahead] |= symbols[ahead:]
    order = np.argsort(key)
    key = key[order]
    slots = np.arange(len(text))
    rank = np.empty(len(text), dtype=np.int64)
    positions = order
    while True:
        new = np.ones(len(slots), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        rank[positions] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        alone = new & np.append(new[1:], True)
        slots, positions = slots[~alone], positions[~alone]
        if not len(slots):
            return order
        # Suffixes that tie on so many symbols hold no 0 among them, so the next place exists.
        key = (rank[positions] << 32) | rank[positions + length]
        by_key = np.argsort(key)
        key, positions = key[by_key], positions[by_key]
        order[slots] = positions
        length *= 2


class _Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), dtype=np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, place: np.ndarray) -> np.ndarray:
        at, inside = place >> 6, (place & 63).astype(np.uint64)
        return self.before[at] + np.bitwise_count(self.words[at] & ((np.uint64(1) << inside) - np.uint64(1)))

    def get(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) != 0


class FmIndex:
    """Index of ``text``: symbols from 1 to ``highest``, and a 0 after each stretch, the last one included."""

    def __init__(self, text: np.ndarray, highest: int) -> None:
        order = suffix_order(text)
        before = text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=highest + 1))))
        self.levels: list[tuple[int, _Bits, int]] = []
        for level in range(highest.bit_length() - 1, -1, -1):
            ones = (before >> level) & 1 != 0
            zeros = len(before) - int(ones.sum())
            self.levels.append((level, _Bits(ones), zeros))
            before = np.concatenate((before[~ones], before[ones]))
        # Where each symbol's run begins in the order that the last level leaves.
        begins = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        self.shift = np.zeros(highest + 1, dtype=np.int64)
        self.shift[before[begins]] = self.first[before[begins]] - begins
        # The walk back never meets the 0 before a stretch, as the stretch's start is kept.
        kept = (order % SAMPLED == 0) | (text[order - 1] == 0)
        self.kept, self.positions = _Bits(kept), order[kept]

    def _back(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """First suffix of ``symbol`` followed by the suffixes from ``place`` on."""
        for level, bits, zeros in self.levels:
            ones = bits.ones(place)
            place = np.where((symbol >> level) & 1, zeros + ones, place - ones)
        return place + self.shift[symbol]

    def _step(self, place: np.ndarray) -> np.ndarray:
        """The suffix that begins one position earlier."""
        symbol = np.zeros(len(place), dtype=np.int64)
        for level, bits, zeros in self.levels:
            one, ones = bits.get(place), bits.ones(place)
            symbol |= one.astype(np.int64) << level
            place = np.where(one, zeros + ones, place - ones)
        return place + self.shift[symbol]

    def search(self, words: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search of the phrases ``words[start:start + length]``: (phrase, first and end suffix) of those found."""
        phrase = np.arange(len(start))
        last = words[start + length - 1]
        low, high = self.first[last], self.first[last + 1]
        found = []
        for done in range(1, int(length.max(initial=0)) + 1):
            here = low < high
            phrase, low, high = phrase[here], low[here], high[here]
            whole = length[phrase] == done
            found.append((phrase[whole], low[whole], high[whole]))
            phrase, low, high = phrase[~whole], low[~whole], high[~whole]
            if not len(phrase):
                break
            symbol = words[start[phrase] + length[phrase] - 1 - done]
            low, high = self._back(symbol, low), self._back(symbol, high)
        if not found:
            return phrase, low, high
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of the given suffixes."""
        result = np.empty(len(suffixes), dtype=np.int64)
        for at in range(0, len(suffixes), _AT_ONCE):
            place = suffixes[at : at + _AT_ONCE]
            which, steps = np.arange(at, at + len(place)), 0
            while len(place):
                kept = self.kept.get(place)
                result[which[kept]] = self.positions[self.kept.ones(place[kept])] + steps
                which, place, steps = which[~kept], self._step(place[~kept]), steps + 1
        return result
