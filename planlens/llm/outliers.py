"""Quality rules for documents: fixed limits, and robust outliers among the rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlens.llm.storage import replace_columns, sized, stored
from planlens.llm.words import SPACES, Words, mix, sliced_words

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Average documents of its language that each source counts beside its own, and each language of everything.
#: They steady the estimate of a small source and fade as it grows.
PRIOR = 50
#: Share of a group's documents that its estimate rests on. With half of them, copies of an outlier
#: may be up to nearly half of a group and still not enter its estimate.
CORE = 0.5
#: An estimate has settled when a step lowers the mean logarithm of the determinants by less than this.
SETTLED = 0.01
STEPS = 12
#: Smallest spread a statistic is credited with; most documents hold no symbol or double line at all.
LEAST_SPREAD = (0.25, 0.03, 0.05, 0.25, 0.15)
#: Medians of the chi-square distribution with as many degrees of freedom as there are statistics.
MEDIAN_DISTANCE = 4.3515
#: Estimates of a few dozen numbers that a join may send to every executor.
BROADCAST_ESTIMATES = 100_000


def _per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each document in three-word windows that it holds more than once."""
    start, doc = words.windows(3)
    window = mix(words.stretch_hash(start, start + 3) + doc.astype(np.uint64))
    _, which, times = np.unique(window, return_inverse=True, return_counts=True)
    again = np.zeros(len(words.start) + 2, dtype=bool)
    first = start[times[which] > 1]
    for step in range(3):
        again[first + step] = True
    return _per_document(again[: len(words.start)], words.first)


def _counts(words: Words) -> list[np.ndarray]:
    data, edges = words.data, words.offsets
    blank = np.isin(data, np.frombuffer(SPACES, np.uint8))
    begins = (data & 0xC0) != 0x80
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    text, doubled = data.tobytes(), []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        lines = [line for line in text[a:b].split(b"\n") if line.strip(SPACES)]
        doubled.append(len(lines) - len(set(lines)))
    return [
        words.counts,
        _per_document(begins & ~blank, edges),
        _per_document(symbol, edges),
        np.array(doubled, np.int64),
        _repeated_words(words),
    ]


def document_counts(text: Column) -> Column:
    """A struct column of the COUNTS of each whole text."""

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs = [_counts(words) for _, words in sliced_words(batch)]
            columns = [pa.array(np.concatenate([np.zeros(0), *c]), pa.int64()) for c in zip(*runs, strict=True)]
            yield pa.StructArray.from_arrays(columns or [pa.array([], pa.int64())] * len(COUNTS), names=COUNTS)

    return count(text.cast("string"))


def _statistics() -> list[Column]:
    """The statistic vector, transformed so that ordinary documents spread evenly."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log(words),
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.log1p("n_dup_lines"),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center``, by the rows of ``whiten``."""
    away = [F.col("x")[j] - F.col("center")[j] for j in range(size)]
    rows = [sum((F.col("whiten")[i * size + j] * away[j] for j in range(i + 1)), F.lit(0.0)) for i in range(size)]
    return sum((r * r for r in rows), F.lit(0.0))


def _estimate(core: DataFrame, size: int) -> DataFrame:
    """Mean, whitening matrix and log-determinant by (group, start), from sums that combine before the shuffle."""
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    moments = [F.col("x")[i] for i in range(size)] + [F.col("x")[i] * F.col("x")[j] for i, j in pairs]
    names = [f"m{i}" for i in range(len(moments))]
    own = core.groupBy("lang_group", "group", "start").agg(
        F.count("*").alias("n"), *[F.sum(m).alias(name) for m, name in zip(moments, names, strict=True)]
    )
    # One row for each source, whatever its size.
    language, everything = Window.partitionBy("lang_group", "start"), Window.partitionBy("start")

    def steadied(name: str) -> Column:
        overall = F.sum(name).over(everything) / F.sum("n").over(everything)
        of_language = (F.sum(name).over(language) + PRIOR * overall) / (F.sum("n").over(language) + PRIOR)
        return (F.col(name) + PRIOR * of_language) / (F.col("n") + PRIOR)

    means = own.select("group", "start", F.array(*[steadied(name) for name in names]).alias("moments"))

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for group, start, values in frame.itertuples(index=False):
                mean, spread = np.array(values[:size]), np.zeros((size, size))
                for (i, j), value in zip(pairs, values[size:], strict=True):
                    spread[i, j] = spread[j, i] = value - mean[i] * mean[j]
                root = np.linalg.cholesky(spread + np.diag(np.square(LEAST_SPREAD)))
                volume = 2 * np.log(np.diag(root)).sum()
                rows.append((group, start, mean.tolist(), np.linalg.inv(root).ravel().tolist(), volume))
            yield pd.DataFrame(rows, columns=["group", "start", "center", "whiten", "volume"])

    schema = "group long, start int, center array<double>, whiten array<double>, volume double"
    return sized(stored(means.mapInPandas(invert, schema), "estimates"), BROADCAST_ESTIMATES)


def _starts(sound: DataFrame, size: int) -> DataFrame:
    """First estimates, from vectors whose distance from their group's medians is kept, damped or made equal."""
    # A normal distribution's quartiles lie 1.35 standard deviations apart.
    scales = []
    for i in range(size):
        q = F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000)
        spread = F.greatest((q[2] - q[0]) / 1.35, F.lit(LEAST_SPREAD[i]))
        scales.append(F.struct(q[1].alias("middle"), spread.alias("spread")))
    scales = stored(sound.groupBy("group").agg(F.array(*scales).alias("scales")), "scales")
    away = F.zip_with("x", "scales", lambda x, scale: (x - scale["middle"]) / scale["spread"])
    length = F.sqrt(F.aggregate("away", F.lit(0.0), lambda total, a: total + a * a) / size)
    ways = [F.col("away"), F.transform("away", F.tanh), F.transform("away", lambda a: a / F.greatest("length", F.lit(1e-9)))]
    vectors = [F.zip_with(way, "scales", lambda a, scale: scale["middle"] + scale["spread"] * a) for way in ways]
    found = sound.join(sized(scales, BROADCAST_ESTIMATES), "group").withColumn("away", away).withColumn("length", length)
    return _estimate(found.select("lang_group", "group", F.posexplode(F.array(*vectors)).alias("start", "x")), size)


def _least_determinant(sound: DataFrame, size: int) -> DataFrame:
    """(group, center, whiten): for each group the estimate of least determinant that any start leads to."""
    estimate, before = _starts(sound, size), None
    for _ in range(STEPS):
        measured = sound.join(estimate, "group").select("lang_group", "group", "start", "x", _distance(size).alias("distance"))
        edge = measured.groupBy("group", "start").agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        edge = sized(stored(edge, "edges"), BROADCAST_ESTIMATES)
        estimate = _estimate(measured.join(edge, ["group", "start"]).where("distance <= edge"), size)
        now = estimate.agg(F.avg("volume")).first()[0]
        if now is None or (before is not None and before - now < SETTLED):
            break
        before = now
    best = estimate.groupBy("group").agg(F.min(F.struct("volume", "start", "center", "whiten")).alias("best"))
    return best.select("group", "best.center", "best.whiten")


def quality_rules(
    docs: DataFrame,
    least_words: int = 50,
    most_repeated: int = 50,
    cutoff: float = 30.0,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Judge every document: the columns of ``docs`` but its text, COUNTS, base_failed, distance and kept.

    A document fails the base rules with fewer than ``least_words`` words or if
    more than ``most_repeated`` percent of them lie in repeated three-word
    windows. The rest are compared with their language and source by a
    minimum-covariance-determinant estimate: each step takes the CORE share of
    documents nearest to the centre and estimates mean and covariance anew from
    them, so outliers do not shape what they are measured against. Steps go on
    until the determinants settle; of three starts the smallest counts. A
    squared Mahalanobis distance over ``cutoff`` rejects.

    All estimates rest on all documents, by sums and mergeable quantiles; no
    group is gathered in one task. A source of few documents leans on its
    language, and a language of few on everything, the less the more they hold.
    Null texts have no words; null languages and sources are groups like
    others. Input columns named as a result are replaced.
    """
    lang, source = F.col("row")[lang_column], F.col("row")[source_column]
    counted = stored(
        docs.select(
            F.struct(*[c for c in docs.columns if c != text_column]).alias("row"),
            document_counts(F.col(text_column)).alias("counts"),
        ).select("row", "counts.*"),
        "document-counts",
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    size = len(LEAST_SPREAD)
    # Hashes pass over nulls, so these are told apart by flags.
    grouped = counted.withColumns({
        "lang_group": F.xxhash64(lang.isNull(), lang),
        "group": F.xxhash64(lang.isNull(), source.isNull(), lang, source),
        "x": F.array(*_statistics()),
    })
    sound = stored(grouped.where("NOT base_failed").select("lang_group", "group", "x"), "statistics")
    estimate = _least_determinant(sound, size)
    estimate = sized(stored(estimate, "estimates"), BROADCAST_ESTIMATES)

    measured = sound.join(estimate, "group").select("group", _distance(size).alias("distance"))
    median = F.percentile_approx("distance", 0.5, 1000)
    overall = measured.agg(median).first()[0] or 0.0
    typical = (F.count("*") * median + PRIOR * overall) / (F.count("*") + PRIOR)
    scale = measured.groupBy("group").agg(F.greatest(typical / MEDIAN_DISTANCE, F.lit(1.0)).alias("scale"))
    judged = grouped.join(sized(stored(estimate.join(scale, "group"), "scaled-estimates"), BROADCAST_ESTIMATES), "group", "left")
    distance = F.when(~F.col("base_failed"), _distance(size) / F.col("scale"))
    kept = ~F.col("base_failed") & F.coalesce(distance <= cutoff, F.lit(True))
    results = {c: F.col(c) for c in (*COUNTS, "base_failed")} | {"distance": distance, "kept": kept}
    return replace_columns(judged, "row", results)
