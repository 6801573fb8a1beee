"""Find credentials in text, with a random forest that removes false findings."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unbroken runs of characters that keys and tokens are written in; those with a digit are candidates anywhere.
RUN = re.compile(rb"[A-Za-z0-9+/_\-]{12,}={0,2}")
_ASSIGNED = rb"(?<![=:])[=:]++>?+"
#: Up to a blank or the next assignment in a list; with a quote only if that stays open.
_VALUE = rb"""(?!"[^"\n]*"|'[^'\n]*'|`[^`\n]*`)["'`]?+((?:(?![&;,?{(\[][\w.\-]++[=:])\S)++)"""
#: Values, which are candidates whatever their length and characters, as passwords take any.
VALUES = (
    # Between two quotes on one line. A closing quote may also open the next value, so a stray one hides nothing.
    re.compile(rb'(?<!\\)"(?=((?:[^"\\\n]|\\.)++)")'),
    re.compile(rb"(?<!\\)`(?=((?:[^`\\\n]|\\.)++)`)"),
    # An apostrophe within a word is no quote, but one after a string prefix is.
    re.compile(rb"(?<![A-Za-z0-9\\])[bBfFrRuU]{0,2}'(?=((?:[^'\\\n]|\\.)++)')"),
    # After an assignment. Behind a blank, the value may itself end in the next assignment's sign.
    re.compile(_ASSIGNED + rb"(?!//)" + _VALUE),
    re.compile(_ASSIGNED + rb"[ \t]++(?=" + _VALUE + rb")"),
    # The password in an address.
    re.compile(rb"://[^\s/:@]*+:([^\s/@]++)@"),
)
#: Bytes of text kept on either side of a candidate.
AROUND = 48
#: Buckets that neighbouring words and parts of the path are hashed to.
WORD_BUCKETS = 32
PATH_BUCKETS = 8
#: Words that the dictionary of ordinary words holds, at most.
DICTIONARY_WORDS = 20_000
#: Labelled findings that the forest learns from, at most.
LABELLED_ROWS = 20_000
TREES = 40
DEPTH = 8

_WORD = re.compile(rb"[A-Za-z]{3,}")
_FOUND = "array<struct<start: long, secret: string, before: string, after: string>>"


def _bucket(word: bytes, buckets: int) -> int:
    """FNV-1a, as Python's own hash differs between processes."""
    value = 2166136261
    for byte in word.lower():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return value % buckets


def _kinds(text: bytes) -> np.ndarray:
    """0 for a digit, 1 for a capital, 2 for a small letter, 3 for the rest."""
    codes = np.frombuffer(text, np.uint8)
    return np.select(
        [(codes >= 48) & (codes <= 57), (codes >= 65) & (codes <= 90), (codes >= 97) & (codes <= 122)], [0, 1, 2], 3
    )


def features(secret: bytes, before: bytes, after: bytes, path: bytes, dictionary: set[bytes]) -> list[float]:
    """Length, character transitions, dictionary coverage, path and neighbouring words of a candidate."""
    kinds, size = _kinds(secret), max(len(secret), 1)
    steps = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16) / size
    share = np.array(list(Counter(secret).values())) / size
    known = sum(len(w) for w in _WORD.findall(secret) if w.lower() in dictionary)
    near = np.zeros(2 * WORD_BUCKETS)
    for side, words in enumerate((_WORD.findall(before)[-2:], _WORD.findall(after)[:1])):
        for word in words:
            near[side * WORD_BUCKETS + _bucket(word, WORD_BUCKETS)] = 1
    place = np.zeros(PATH_BUCKETS)
    for part in re.split(rb"[/\\.]", path):
        place[_bucket(part, PATH_BUCKETS)] = 1
    joint = [float(before.endswith(end)) for end in (b"=", b'"', b":", b"@", b" ")]
    return [float(size), -float(np.sum(share * np.log2(share))), known / size, *steps, *joint, *near, *place]


def _spans(text: bytes) -> list[tuple[int, int]]:
    """Where the candidates of a text begin and end; one may lie within another."""
    found = {m.span() for m in RUN.finditer(text) if any(48 <= c <= 57 for c in m[0])}
    return sorted(found.union(*((m.span(1) for m in value.finditer(text)) for value in VALUES)))


def candidates(text: Column) -> Column:
    """All candidates of each whole text, runs and values: start (in bytes), secret, before, after."""

    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for value in batch.cast(pa.binary()).to_pylist():
                found.append([])
                for start, end in _spans(value or b""):
                    parts = (value[start:end], value[max(0, start - AROUND) : start], value[end : end + AROUND])
                    secret, before, after = (part.decode("utf-8", "ignore") for part in parts)
                    found[-1].append({"start": start, "secret": secret, "before": before, "after": after})
            yield pa.array(
                found,
                pa.list_(
                    pa.struct([("start", pa.int64()), ("secret", pa.string()), ("before", pa.string()), ("after", pa.string())])
                ),
            )

    return find(text.cast("string"))


def find_secrets(
    docs: DataFrame,
    labelled: DataFrame,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Every candidate in every whole text, judged: (doc_id, start, secret, score, is_secret).

    ``labelled`` holds findings that people have judged: secret, before, after
    and path (text) and label (1 for a real secret). A random forest learns from
    up to LABELLED_ROWS of them, in hash order; ``score`` is its confidence and
    ``is_secret`` whether that reaches ``threshold``. Null texts and texts
    without candidates have no rows; nulls elsewhere count as empty. Rows that
    repeat a document repeat its findings. With findings of one class only,
    every candidate gets that class. Other columns are ignored.
    """
    # Learning goes through every example many times, so a bounded number is held on the driver.
    judged = labelled.where("label IS NOT NULL").select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("secret", "before", "after", "path")],
        F.col("label").cast("double").alias("label"),
    )
    judged = judged.orderBy(F.xxhash64("secret", "before", "path"), "secret", "before", "after", "path", "label")
    rows = judged.limit(LABELLED_ROWS).toPandas()
    words = Counter(w.lower() for side in ("before", "after") for text in rows[side] for w in _WORD.findall(text.encode()))
    dictionary = {word for word, _ in sorted(words.items(), key=lambda x: (-x[1], x[0]))[:DICTIONARY_WORDS]}

    @F.arrow_udf("array<double>")
    def describe(secret: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array) -> pa.Array:
        columns = (c.cast(pa.binary()).to_pylist() for c in (secret, before, after, path))
        return pa.array([features(*(v or b"" for v in row), dictionary) for row in zip(*columns, strict=True)], pa.list_(pa.float64()))

    found = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(path_column).cast("string").alias("path"),
        F.explode(candidates(F.col(text_column))).alias("found"),
    ).select("doc_id", "path", "found.*")
    if rows["label"].nunique() < 2:
        score = F.lit(float(rows["label"].max()) if len(rows) else 0.0)
        return found.select("doc_id", "start", "secret", score.alias("score"), (score >= threshold).alias("is_secret"))
    vector = array_to_vector(describe("secret", "before", "after", "path")).alias("features")
    examples = docs.sparkSession.createDataFrame(rows).select("label", vector)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(examples)
    scored = forest.transform(found.select("doc_id", "start", "secret", vector))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "start", "secret", score.alias("score"), (score >= threshold).alias("is_secret"))
