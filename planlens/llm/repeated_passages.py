"""Remove passages that stand word for word in more than one place.

Seed and extend. Every window of the threshold's length picks an anchor, the
word group with the smallest hash inside it, so equal windows pick equal
anchors, and about one word in fourteen starts one. Anchors are joined across
the corpus; most occur once and go. Around an anchor that occurs again, the
match is extended both ways: surroundings that are equal as far as the anchor
reaches are settled by one hash, and where they differ, one text of each kind
is compared window by window from the furthest left to the furthest right.
Neighbouring matches add up to the maximal repeats. No step lists the pairs of
a group, so a passage that a third of all documents hold costs as many rows as
it has occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.llm.storage import replace_columns, sized, stored
from planlens.llm.words import Words, sliced_words

ANCHOR_WORDS = 8
_PLACE_BITS = np.uint64(28)
_PLACE_MASK = np.uint64((1 << 28) - 1)


def _window_minima(keys: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` neighbouring keys."""
    width = 1
    while 2 * width <= size:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    rest = size - width
    return np.minimum(keys[: len(keys) - rest], keys[rest:])


def _anchored_runs(words: Words, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that pick the same anchor: (document, first window, windows, anchor, surroundings)."""
    window, doc = words.windows(length)
    if not len(window):
        return doc, window, window, window, window
    group = np.arange(len(words.start) - ANCHOR_WORDS + 1)
    hashes = words.stretch_hash(group, group + ANCHOR_WORDS)
    # Among equal hashes the last place wins: a choice that depends on the window's words alone.
    keys = (hashes >> _PLACE_BITS << _PLACE_BITS) | (_PLACE_MASK - (group.astype(np.uint64) & _PLACE_MASK))
    picked = _window_minima(keys, length - ANCHOR_WORDS + 1)[window]
    place = (_PLACE_MASK - (picked & _PLACE_MASK)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
    count = np.diff(np.concatenate((first, [len(place)])))
    start = window[first]
    around = words.stretch_hash(start, start + count - 1 + length)
    return doc[first], start - words.first[doc[first]], count, hashes[place[first]], around


def _covered(words: Words, doc: np.ndarray, start: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Whether each word lies in one of the windows."""
    first = words.first[doc] + start
    edges = np.zeros(len(words.start) + 1, dtype=np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + count - 1 + length, -1)
    return np.cumsum(edges[:-1]) > 0


def _lists(column: pa.Array, at: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, count) of the windows listed for documents ``at:at + size``."""
    part = column.slice(at, size)
    each = np.array([0 if n is None else n for n in pc.list_value_length(part).to_pylist()], dtype=np.int64)
    values = part.flatten()
    start, count = (values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    return np.repeat(np.arange(size), each), start, count


def remove_repeats(
    docs: DataFrame, length: int = 35, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop every word inside a window of ``length`` words whose words also start elsewhere.

    Returns the input rows with ``text_column`` replaced by the kept words,
    joined by single spaces, and the counts n_words and n_removed (an input
    column of such a name is replaced). Repeats within one document count, and
    so do rows that repeat a document whole. All occurrences go. Windows are
    judged on the input. Null, empty and short texts have no window and lose
    nothing; a null text becomes an empty one. Word sequences are compared by
    64-bit hashes within equal anchors.
    """
    if length < 2 * ANCHOR_WORDS:
        raise ValueError(f"length must be at least {2 * ANCHOR_WORDS} words")
    text = F.col(text_column).cast("string")
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != text_column]).alias("row"),
        F.xxhash64(F.col(id_column), text).alias("doc"),
        text.alias("text"),
    )
    texts = rows.select("doc", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, words in sliced_words(batch.column(1)):
                doc, start, count, anchor, around = _anchored_runs(words, length)
                yield pa.record_batch(
                    [ids[at + doc], start.astype(np.int32), count.astype(np.int32), anchor.view(np.int64), around.view(np.int64)],
                    names=["doc", "start", "windows", "anchor", "around"],
                )

    runs = stored(
        texts.mapInArrow(anchors, "doc long, start int, windows int, anchor long, around long"), "anchors"
    )
    again = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    seeds = stored(runs.join(again, "anchor"), "repeated-anchors")
    place = F.struct("doc", "start", "windows")
    kinds = stored(
        seeds.groupBy("anchor", "around").agg(F.count("*").alias("places"), F.min(place).alias("place")), "surroundings"
    )
    whole = seeds.join(kinds.where("places > 1").select("anchor", "around"), ["anchor", "around"]).select(
        "doc", "start", "windows"
    )
    several = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    extend = stored(kinds.join(several, "anchor").select("place.*"), "to-extend")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, words in sliced_words(batch.column(1)):
                doc, start, count = _lists(batch.column(2), at, len(words.counts))
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                doc, start = np.repeat(doc, count), np.repeat(start, count) + step
                first = words.first[doc] + start
                yield pa.record_batch(
                    [ids[at + doc], start.astype(np.int32), words.stretch_hash(first, first + length).view(np.int64)],
                    names=["doc", "start", "window"],
                )

    listed = F.collect_list(F.struct("start", "windows")).alias("places")
    wanted = stored(extend.select("doc").distinct(), "texts-to-extend")
    compared = stored(
        texts.join(sized(wanted), "doc", "left_semi")
        .join(extend.groupBy("doc").agg(listed), "doc")
        .select("doc", "text", "places")
        .mapInArrow(windows, "doc long, start int, window long"),
        "extended",
    )
    twice = compared.groupBy("window").count().where("count > 1").select("window")
    partly = compared.join(twice, "window").select("doc", "start", F.lit(1).alias("windows"))
    repeats = stored(whole.unionByName(partly), "repeats").groupBy("doc").agg(listed)

    @F.arrow_udf("text string, n_words long, n_removed long")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            kept, counts, removed = [], [], []
            for at, words in sliced_words(texts):
                size = len(words.counts)
                gone = _covered(words, *_lists(places, at, size), length)
                data = words.data.tobytes()
                for i in range(size):
                    own = gone[words.first[i] : words.first[i + 1]]
                    text = data[words.offsets[i] : words.offsets[i + 1]].split()
                    count = int(own.sum())
                    kept.append(b" ".join(compress(text, (~own).tolist()) if count else text))
                    removed.append(count)
                    counts.append(len(own))
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["text", "n_words", "n_removed"],
            )

    result = rows.join(repeats, "doc", "left").select("row", keep("text", "places").alias("kept"))
    results = {text_column: "text", "n_words": "n_words", "n_removed": "n_removed"}
    return replace_columns(result, "row", {name: F.col("kept")[field] for name, field in results.items()})
