"""Benchmark passages in training documents, found with an FM-index of every shard.

A shard is a run of documents that one task reads together. Its words are
indexed once; then all phrases of the benchmark are searched backwards in it at
the same time, and where they occur is read from the kept suffix positions.
Overlapping occurrences merge into spans, ready to be cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.llm.fm_index import FmIndex
from planlens.llm.storage import stored
from planlens.llm.words import Words, split_words, text_slices

PHRASE_WORDS = 10
#: Benchmark words that a task holds at once, about 40 bytes each.
BLOCK_WORDS = 2_000_000
#: Words indexed together; a longer text is indexed in overlapping parts.
SHARD_WORDS = 200_000

_SPANS = "array<struct<word int, words int, start int, end int>>"
_SPAN_TYPE = pa.struct([(name, pa.int32()) for name in ("word", "words", "start", "end")])
# Digits, a-z and all bytes from 0x80 on stay, A-Z become a-z, and the rest parts words.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def _words(texts: pa.Array) -> Words:
    """Lower-cased runs of letters and digits."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2].to_pybytes()[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else b""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds - bounds[0]))
    parted = [None, offsets, pa.py_buffer(data.translate(_LETTERS))]
    return split_words(pa.Array.from_buffers(pa.large_binary(), len(texts), parted), lower=False)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of each benchmark item, in pieces of bounded size that share no phrase."""
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for at, part in text_slices(batch.column(1)):
            words = _words(part)
            hashes = words.stems(len(words.data) + 1)
            rows = []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                for start in range(a, max(b - PHRASE_WORDS + 1, a + (b > a)), SHARD_WORDS):
                    rows.append((ids[at + i], hashes[start : min(start + SHARD_WORDS + PHRASE_WORDS - 1, b)].tobytes()))
            if rows:
                item, piece = zip(*rows, strict=True)
                yield pa.record_batch([pa.array(item, pa.string()), pa.array(piece, pa.binary())], names=["item", "words"])


@dataclass
class _Phrases:
    """All phrases of a block of items: ``words[start:start + length]``, as places in ``vocabulary`` from 1 on."""

    vocabulary: np.ndarray
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str | None]


def _phrases(pieces: list[tuple[str | None, np.ndarray]]) -> _Phrases:
    vocabulary, words = np.unique(np.concatenate([w for _, w in pieces]), return_inverse=True)
    size = np.array([len(w) for _, w in pieces])
    each = np.maximum(size - PHRASE_WORDS + 1, 1)
    item = np.repeat(np.arange(len(pieces)), each)
    inside = np.arange(len(item)) - np.repeat(np.cumsum(each) - each, each)
    start = np.repeat(np.cumsum(size) - size, each) + inside
    return _Phrases(
        vocabulary, words + 1, start, np.minimum(size, PHRASE_WORDS)[item], item, [name for name, _ in pieces]
    )


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[_Phrases]:
    """The benchmark's phrases, ``block_words`` words of items at a time."""
    waiting: list[tuple[str | None, np.ndarray]] = []
    for row in benchmark.mapInArrow(_pieces, "item string, words binary").toLocalIterator():
        waiting.append((row["item"], np.frombuffer(row["words"], np.uint64)))
        if sum(len(words) for _, words in waiting) >= block_words:
            yield _phrases(waiting)
            waiting = []
    if waiting:
        yield _phrases(waiting)


def _occurrences(words: Words, phrases: _Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(first word, phrase) of every place where a phrase stands within one document."""
    hashes = words.stems(len(words.data) + 1)
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = np.where(phrases.vocabulary[place] == hashes, place + 1, 0)
    starts, found = [], []
    for at in range(0, len(known), SHARD_WORDS):
        end = min(at + SHARD_WORDS + PHRASE_WORDS - 1, len(known))
        # Documents part here; words that no phrase holds do so too, and one 0 does for a run of them.
        edges = words.first[(words.first > at) & (words.first <= end)]
        symbols = np.insert(known[at:end], edges - at, 0)
        source = np.insert(np.arange(at, end), edges - at, -1)
        needed = symbols != 0
        needed[1:] |= symbols[:-1] != 0
        symbols, source = np.append(symbols[needed], 0), source[needed]
        if len(symbols) < 2:
            continue
        index = FmIndex(symbols, len(phrases.vocabulary))
        phrase, low, high = index.search(phrases.words, phrases.start, phrases.length)
        times = high - low
        suffixes = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        starts.append(source[index.locate(suffixes)])
        found.append(np.repeat(phrase, times))
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(starts), np.concatenate(found)


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    """``values`` as one list for each row; ``owner`` is their row, in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def _add_spans(words: Words, phrases: _Phrases, spans: pa.Array, items: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The spans and items found so far, with those of ``phrases`` added."""
    start, phrase = _occurrences(words, phrases)
    rows = len(words.first) - 1
    known = spans.flatten()
    row = np.repeat(np.arange(rows), np.diff(spans.offsets.to_numpy()))
    first = np.concatenate((start, words.first[row] + known.field("word").to_numpy()))
    size = np.concatenate((phrases.length[phrase], known.field("words").to_numpy()))
    changes = np.bincount(first, minlength=len(words.start) + 1) - np.bincount(first + size, minlength=len(words.start) + 1)
    hit = np.cumsum(changes)[:-1] > 0
    opens, closes = hit.copy(), hit.copy()
    inner = words.first[(words.first > 0) & (words.first < len(hit))]
    opens[1:] &= ~hit[:-1]
    closes[:-1] &= ~hit[1:]
    opens[inner], closes[inner - 1] = hit[inner], hit[inner - 1]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
    row = np.searchsorted(words.first, opens, side="right") - 1
    if len(opens):
        # Offsets count characters: bytes that do not continue one.
        characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        base = characters[words.offsets[row]]
        text = characters[words.start[opens]] - base, characters[words.end[closes]] - base
    else:
        text = opens, opens
    fields = (opens - words.first[row], closes - opens + 1, *text)
    merged = pa.StructArray.from_arrays([pa.array(f, pa.int32()) for f in fields], fields=list(_SPAN_TYPE))
    # Items of each row, in order and once each.
    pairs = {
        (int(r), name)
        for r, i in np.unique(np.column_stack((np.searchsorted(words.first, start, side="right") - 1, phrases.item[phrase])), axis=0)
        if (name := phrases.names[i]) is not None
    }
    earlier = zip(np.repeat(np.arange(rows), np.diff(items.offsets.to_numpy())).tolist(), items.flatten().to_pylist(), strict=True)
    ordered = sorted(pairs.union(earlier))
    owner = np.array([r for r, _ in ordered], dtype=np.int64)
    return _lists(merged, row, rows), _lists(pa.array([name for _, name in ordered], pa.string()), owner, rows)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """What each document holds of the benchmark: (id, n_words, spans, items), one row per input row.

    Words are runs of digits, letters a-z in either case, and all characters
    beyond ASCII. A phrase is ten consecutive words of an item, or all words of
    a shorter one. ``spans`` are the stretches that phrases cover, as first word
    and number of words, and as offsets of characters; ``without_spans`` cuts
    them out. ``items`` are the ids, as sorted strings, of the items whose
    phrases occur. Null and empty texts and items have no words. A null item id
    is left out of ``items``; repeated ids count once. Other columns are ignored.

    A benchmark of more than ``block_words`` words is searched in parts; the
    documents then pass through the shared folder between them.
    """
    spark = docs.sparkSession
    id_type = docs.select(id_column).schema[0].dataType.simpleString()
    items = benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column).cast("string"))
    found = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).cast("string").alias("text"),
        F.lit(0).alias("n_words"),
        F.array().cast(_SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = f"id {id_type}, text string, n_words int, spans {_SPANS}, items array<string>"
    blocks = _blocks(items, block_words)
    # An empty benchmark still leaves the words to count.
    phrases = next(blocks, None) or _phrases([(None, np.zeros(1, np.uint64))])
    while True:
        following = next(blocks, None)
        block = spark.sparkContext.broadcast(phrases)

        def search(batches: Iterator[pa.RecordBatch], block=block, last=following is None) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, part in text_slices(batch.column(1)):
                    words = _words(part)
                    rows = batch.take(pa.array(np.arange(at, at + len(part))))
                    spans, items = _add_spans(words, block.value, rows.column(3), rows.column(4))
                    text = pa.nulls(len(part), pa.string()) if last else rows.column(1)
                    yield pa.record_batch(
                        [rows.column(0), text, pa.array(words.counts, pa.int32()), spans, items],
                        names=["id", "text", "n_words", "spans", "items"],
                    )

        found = found.mapInArrow(search, schema)
        if following is None:
            return found.select("id", "n_words", "spans", "items")
        found, phrases = stored(found, "searched-documents"), following


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the stretches that ``find_passages`` reports."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    kept = F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a)), "")
    return F.when(text.isNotNull(), kept)
