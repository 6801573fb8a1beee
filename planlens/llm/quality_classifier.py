"""Text quality, told by compressed sizes under dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from planlens.llm.compression import (
    SAMPLE_ROWS,
    compressed_sizes,
    cut,
    fit_logistic,
    labelled_sample,
    logistic,
    sums,
    taught_and_held,
    text_score,
)
from planlens.llm.words import text_slices

#: Bytes compressed together.
BLOCK_BYTES = 1024
DICTIONARY_BYTES = 65_536
LEVEL = 3


def _blocks(texts: list[str]) -> list[bytes]:
    encoded = [text.encode() for text in texts]
    return [t[i : i + BLOCK_BYTES] for t in encoded for i in range(0, len(t), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary trained on the texts; too few to train on serve as one themselves."""
    blocks = _blocks(texts)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return (b"\n".join(blocks) + b" " * 16)[-DICTIONARY_BYTES:]


def _features(texts: pa.Array, good: bytes, bad: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per document: its bytes, and functions of the normalised size difference and of the compression ratio."""
    for _, part in text_slices(texts):
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = part.buffers()[2].to_pybytes()[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else b""
        bounds = bounds - bounds[0]
        start, end, blocks = cut(bounds, BLOCK_BYTES)
        as_good, as_bad = (sums(compressed_sizes(data, start, end, d, LEVEL), blocks) for d in (good, bad))
        size = np.diff(bounds)
        difference = 20 * (as_bad - as_good) / np.maximum(as_bad + as_good, 1)
        # Repetition compresses to little with either dictionary, which the ratio shows.
        ratio = 2.5 * (as_bad + as_good) / np.maximum(size, 1)
        yield size, np.column_stack([difference, ratio, difference**2, ratio**2, difference * ratio])


def quality_score(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Column:
    """A column for ``docs``: how likely each whole text is good, from 0 to 1.

    Learns from up to ``sample_rows`` documents of each class in ``labels``
    (id, label 0 or 1): half give the dictionaries, the rest calibrate the
    score. Null labels, ids without a text and labels of absent documents are
    passed over. Null and empty texts score 0, as does everything if a class
    has no example.
    """
    texts, truth = labelled_sample(docs, labels, label_column, sample_rows, id_column, text_column)
    parts = taught_and_held(truth, 2)
    if parts is None:
        return text_score(docs[text_column], lambda batch: iter([np.zeros(len(batch))]))
    taught, held = parts
    good, bad = (_dictionary([texts[i] for i in np.flatnonzero(taught & (truth == k))]) for k in (1, 0))
    trial = pa.array([texts[i] for i in np.flatnonzero(held)], pa.string())
    weights = fit_logistic(np.concatenate([f for _, f in _features(trial, good, bad)]), truth[held])

    def score(batch: pa.Array) -> Iterator[np.ndarray]:
        for size, features in _features(batch, good, bad):
            yield np.where(size > 0, logistic(features, weights), 0.0)

    return text_score(docs[text_column], score)
