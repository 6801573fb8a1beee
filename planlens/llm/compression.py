"""Compressed sizes of many short pieces under a zstandard dictionary, and scores learnt from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows of each class that a classifier learns from, at most.
SAMPLE_ROWS = 3000


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    # Plain content serves as a dictionary too; zstandard tells the kinds apart.
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        level=level, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def compressed_sizes(data: bytes, start: np.ndarray, end: np.ndarray, dictionary: bytes, level: int) -> np.ndarray:
    """Compressed size of each ``data[start:end]``."""
    if not len(start):
        return np.zeros(0, np.int64)
    pieces = np.stack([start, end - start], axis=1).astype("<u8").tobytes()
    packed = _compressor(dictionary, level).multi_compress_to_buffer(zstandard.BufferWithSegments(data, pieces))
    return np.fromiter(map(len, packed), np.int64, len(start))


def cut(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each stretch between two bounds into pieces of ``size``: (start, end, pieces before each stretch)."""
    length = np.diff(bounds)
    pieces = -(-length // size)
    first = np.concatenate(([0], np.cumsum(pieces)))
    step = np.arange(first[-1]) - np.repeat(first[:-1], pieces)
    start = np.repeat(bounds[:-1], pieces) + step * size
    return start, np.minimum(start + size, np.repeat(bounds[1:], pieces)), first


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each stretch."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, rows: int, id_column: str, text_column: str
) -> tuple[list[str], np.ndarray]:
    """Texts and labels (0 or 1) of up to ``rows`` labelled documents of each class, in hash order.

    Only their ids and texts reach the driver, which bounds what it holds.
    """
    picked = [
        labels.where(F.col(label_column) == value)
        .select(F.col(id_column).alias("picked"), F.lit(value).alias("label"))
        .orderBy(F.xxhash64("picked"), "picked")
        .limit(rows)
        for value in (0, 1)
    ]
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(
        F.broadcast(picked[0].unionByName(picked[1])), F.col("id") == F.col("picked")
    )
    table = found.where("text IS NOT NULL").select(F.xxhash64("id").alias("place"), "text", "label").toPandas()
    table = table.sort_values(["place", "text"])
    return table["text"].tolist(), table["label"].to_numpy(np.int64)


def taught_and_held(truth: np.ndarray, every: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Masks of the rows to build dictionaries from and of each ``every``-th row, to calibrate on.

    Both hold both classes; with too few rows for that they are the same rows.
    None if a class has no row at all.
    """
    held = np.arange(len(truth)) % every == every - 1
    if len(np.unique(truth)) < 2:
        return None
    if len(np.unique(truth[held])) < 2 or len(np.unique(truth[~held])) < 2:
        held = np.ones(len(truth), bool)
        return held, held
    return ~held, held


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression (the constant first), by Newton's method."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float((np.logaddexp(0, z) - labels * z).sum() + ridge / 2 * (w @ w))

    now = loss(weights)
    for _ in range(200):
        chance = logistic(features, weights)
        slope = design.T @ (labels - chance) - ridge * weights
        curve = (design.T * (chance * (1 - chance))) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        # A whole step may overshoot where the classes lie far apart.
        while loss(weights + step) > now and np.abs(step).max() > 1e-10:
            step = step / 2
        weights = weights + step
        before, now = now, loss(weights)
        if before - now < 1e-9:
            break
    return weights


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -500, 500)))


def text_score(text: Column, score: Callable[[pa.Array], Iterator[np.ndarray]]) -> Column:
    """A column of scores; ``score`` yields those of a batch of texts run by run."""

    @F.arrow_udf("double")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0), *score(batch)]))

    return apply(text.cast("string"))
