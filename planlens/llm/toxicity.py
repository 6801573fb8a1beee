"""Toxic text, told by how well its windows compress with dictionaries of toxic and of ordinary text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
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
from planlens.llm.words import sliced_words

#: Bytes of a word that its two codes stand for. Insults keep their stem under any ending.
STEM_BYTES = (4, 6)
WINDOW_WORDS = 16
#: Codes that are typical of one class in its dictionary, and those that both dictionaries hold.
TYPICAL = 1000
COMMON = 1000
#: How many times more frequent a typical code is in its class, and the log-likelihood gain that backs it.
TIMES = 6
EVIDENCE = 8.0
LEVEL = 5
#: Bytes that the toxic dictionary must save in a window for it to count as a toxic one.
SAVED = 3


def _coded(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Eight-byte codes of all words, one for each stem, and where each document's begin."""
    for _, words in sliced_words(texts, lower=True):
        codes = np.column_stack([words.stems(size) + np.uint64(size) for size in STEM_BYTES])
        yield codes.ravel(), words.first * len(STEM_BYTES)


def _dictionaries(texts: list[str], labels: np.ndarray) -> tuple[bytes, bytes]:
    """A dictionary of toxic and one of ordinary text, as word codes with the most useful ones last.

    Each holds what is typical of its class, then what ordinary text uses most.
    With the common part in both, a window of ordinary words compresses to the same
    size with either, and the difference is left to the typical part.
    """
    holders: tuple[Counter, Counter] = Counter(), Counter()
    at = 0
    for codes, first in _coded(pa.array(texts, pa.string())):
        for a, b in zip(first[:-1], first[1:], strict=True):
            holders[labels[at]].update(np.unique(codes[a:b]).tolist())
            at += 1
    documents = np.bincount(labels, minlength=2)

    def typical(own: int) -> list[int]:
        share = documents[own] / (documents[1 - own] + 1)
        gain = {}
        for code, n in holders[own].items():
            expected = share * (holders[1 - own][code] + 1)
            if n > TIMES * expected:
                gain[code] = n * np.log(n / expected) - (n - expected)
        return sorted((c for c, g in gain.items() if g >= EVIDENCE), key=lambda c: (gain[c], c))[-TYPICAL:]

    common = sorted(holders[0], key=lambda c: (holders[0][c], c))[-COMMON:]
    # A few fixed bytes keep a dictionary valid when a class has no words at all.
    toxic, ordinary = (np.array([*typical(k), *common, 0, 0], np.uint64).tobytes() for k in (1, 0))
    return toxic, ordinary


def _features(texts: pa.Array, toxic: bytes, ordinary: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per document: its words, mean bytes saved in its windows by the toxic dictionary, and the toxic windows (log)."""
    for codes, first in _coded(texts):
        start, end, windows = cut(first * 8, WINDOW_WORDS * len(STEM_BYTES) * 8)
        data = codes.tobytes()
        saved = compressed_sizes(data, start, end, ordinary, LEVEL) - compressed_sizes(data, start, end, toxic, LEVEL)
        saved = np.where(saved >= SAVED, saved, 0)
        mean = sums(saved, windows) / np.maximum(np.diff(windows), 1)
        yield np.diff(first), np.column_stack([np.sqrt(mean), np.log1p(sums(saved > 0, windows))])


def toxicity_score(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Column:
    """A column for ``docs``: how likely each whole text is toxic, from 0 to 1.

    Learns from up to ``sample_rows`` documents of each class in ``labels``
    (id, label 0 or 1): two thirds give the dictionaries, the rest calibrate
    the score, so that about 0.5 parts the classes. Null labels, ids without a
    text and labels of absent documents are passed over. Texts without words,
    null ones included, score 0, as does everything if a class has no example.
    """
    texts, truth = labelled_sample(docs, labels, label_column, sample_rows, id_column, text_column)
    parts = taught_and_held(truth, 3)
    if parts is None:
        return text_score(docs[text_column], lambda batch: iter([np.zeros(len(batch))]))
    taught, held = parts
    toxic, ordinary = _dictionaries([texts[i] for i in np.flatnonzero(taught)], truth[taught])
    trial = pa.array([texts[i] for i in np.flatnonzero(held)], pa.string())
    weights = fit_logistic(np.concatenate([f for _, f in _features(trial, toxic, ordinary)]), truth[held])

    def score(batch: pa.Array) -> Iterator[np.ndarray]:
        for size, features in _features(batch, toxic, ordinary):
            yield np.where(size > 0, logistic(features, weights), 0.0)

    return text_score(docs[text_column], score)
