"""Words of whole texts as numpy arrays, hashed without a Python object per word.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A word's 64-bit hash reads its UTF-8 bytes eight at a
time. Stretches of words are hashed as polynomials over the word hashes, taken
from running sums, so any stretch costs two look-ups whatever its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
#: Texts are taken in runs of about so many bytes; a longer text is a run of its own.
SLICE_BYTES = 400_000
#: Words of more bytes are hashed one by one.
LONG_WORD = 256

_WORD_BASE = 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, rounded up so few tables are built."""
    size = 1 << max(16, int(size).bit_length())
    return _powers(base, size), _powers(pow(base, -1, 1 << 64), size)


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@lru_cache(maxsize=1)
def _space_table() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(SPACES)] = True
    return table


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]``."""
    eights = np.zeros(len(data) // 8 + 2, dtype=np.uint64)
    eights.view(np.uint8)[: len(data)] = data
    length = end - start
    result = length.astype(np.uint64)
    at, rest, which = start, length, slice(None)
    while len(at):
        low = ((at & 7) << 3).astype(np.uint64)
        place = at >> 3
        # Two shifts, as one by 64 bits is undefined.
        eight = (eights[place] >> low) | ((eights[place + 1] << np.uint64(1)) << (np.uint64(63) - low))
        unused = ((8 - np.minimum(rest, 8)) << 3).astype(np.uint64)
        eight = (eight << unused) >> unused
        result[which] = mix(result[which] * np.uint64(_WORD_BASE) + eight)
        more = np.flatnonzero((rest > 8) & (length <= LONG_WORD))
        which = more if isinstance(which, slice) else which[more]
        at, rest, length = at[more] + 8, rest[more] - 8, length[more]
    for w in np.flatnonzero(end - start > LONG_WORD):
        digest = hashlib.blake2b(data[start[w] : end[w]].tobytes(), digest_size=8).digest()
        result[w] = int.from_bytes(digest, "little")
    return result


@dataclass
class Words:
    """The words of a run of documents.

    ``first[i]:first[i + 1]`` are the words of document ``i``;
    ``data[start[w]:end[w]]`` are the bytes of word ``w``.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def __post_init__(self) -> None:
        self._total: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def stems(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word."""
        return _hash_words(self.data, self.start, np.minimum(self.end, self.start + size))

    def stretch_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the word sequences ``start:end``."""
        if self._total is None:
            hashes = _hash_words(self.data, self.start, self.end)
            powers, _ = _power_tables(_WORD_BASE, len(hashes) + 1)
            self._total = np.zeros(len(hashes) + 1, dtype=np.uint64)
            np.cumsum(hashes * powers[: len(hashes)], out=self._total[1:])
        _, inverse = _power_tables(_WORD_BASE, len(self._total))
        return mix((self._total[end] - self._total[start]) * inverse[start])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and document of every ``size``-word window that lies in one document."""
        each = np.maximum(self.counts - size + 1, 0)
        doc = np.repeat(np.arange(len(each)), each)
        before = np.concatenate(([0], np.cumsum(each)))[:-1]
        return np.arange(each.sum()) - np.repeat(before - self.first[:-1], each), doc


def split_words(texts: pa.Array, lower: bool) -> Words:
    """Words of ``texts`` (a large binary array without nulls), with A-Z lower-cased if asked."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    if lower:
        data = np.frombuffer(data.tobytes().translate(_LOWER), dtype=np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_space_table()[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(data, offsets, np.searchsorted(start, offsets), start, end)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of about SLICE_BYTES; nulls become empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        upto = int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1
        upto = min(max(upto, at + 1), len(texts))
        yield at, texts.slice(at, upto - at)
        at = upto


def sliced_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """``split_words`` over ``text_slices``: (index of the first document, its words)."""
    for at, part in text_slices(texts):
        yield at, split_words(part, lower)
