"""Benchmark passages in documents, against a plain search of every phrase."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from planlens.llm.contamination import find_passages, without_spans
from planlens.llm.fm_index import FmIndex

SCHEMA = "doc_id long, text string, items string, spans int, id string"


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits(text, phrases):
    """Covered words and the items whose phrases occur."""
    own, covered, found = words(text), set(), set()
    for at in range(len(own)):
        for size in {len(p) for p in phrases}:
            for item in phrases.get(tuple(own[at : at + size]), ()) if at + size <= len(own) else ():
                covered.update(range(at, at + size))
                found.add(item)
    return own, covered, found


@pytest.fixture(scope="module")
def tables():
    """Invented texts over few words, so that phrases repeat, and odd rows."""
    rng = random.Random(3)

    def prose(size):
        return "".join(rng.choice(["to", "Be", "or", "not", "über", "7", "zz"]) + rng.choice(" ,-\n") for _ in range(size))

    items = [(i, prose(rng.randint(10, 30))) for i in range(12)]
    items += [(20, "Two words"), (21, None), (22, "..."), (20, "über über zz"), (None, "or or or or"), (1, items[3][1])]
    docs = [None, "", " - ", "two", "Two-words!", "two words " * 3, prose(4000), "x" * 5000]
    for _ in range(25):
        passage = words(rng.choice(items[:12])[1])
        docs.append(f"{prose(rng.randint(0, 30))} {'; '.join(passage[: rng.randint(8, 30)])}. {prose(rng.randint(0, 30))}")
    docs += docs[-3:]
    return [(i // 2, t, "x", 1, "y") for i, t in enumerate(docs)], items


@pytest.mark.parametrize(("block", "shard"), [(2_000_000, 200_000), (60, 64)])
def test_passages_match_a_plain_search(spark, monkeypatch, tables, block, shard):
    from planlens.llm import contamination

    monkeypatch.setattr(contamination, "SHARD_WORDS", shard)
    docs, items = tables
    phrases: dict[tuple, set] = {}
    for item, text in items:
        own = words(text)
        for at in range(max(len(own) - 9, bool(own))):
            phrases.setdefault(tuple(own[at : at + 10]), set()).add(item)
    found = find_passages(
        spark.createDataFrame(docs, SCHEMA).coalesce(2),
        spark.createDataFrame(items, "item_id long, text string").coalesce(1),
        block_words=block,
    )
    got = sorted((r.id, r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in found.collect())
    expected = []
    for i, text, *_ in docs:
        own, covered, names = hits(text, phrases)
        places = [m.span() for m in re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")]
        spans = []
        for at in sorted(covered):
            if spans and at - 1 in covered:
                first, size, start, _ = spans.pop()
                spans.append((first, size + 1, start, places[at][1]))
            else:
                spans.append((at, 1, *places[at]))
        expected.append((i, len(own), spans, sorted(str(n) for n in names if n is not None)))
    assert got == sorted(expected)


def test_spans_are_cut_out_of_the_text(spark):
    docs = spark.createDataFrame([(1, "Öh, one two three. End"), (2, "none"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "ONE TWO"), ("b", "end")], "item_id string, text string")
    found = find_passages(docs, items).withColumnRenamed("id", "doc_id")
    cut = docs.join(found, "doc_id").select("doc_id", without_spans(F.col("text"), F.col("spans")).alias("text"))
    assert dict(map(tuple, cut.collect())) == {1: "Öh,  three. ", 2: "none", 3: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, items).collect()] == [(1, 2, [], [])]
    assert find_passages(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text")).collect() == []


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.concatenate((rng.integers(1, 4, 900), np.tile([1, 2, 3, 3, 0], 60), [2, 0]))
    text[::97] = 0
    index = FmIndex(text, 5)
    phrases = [rng.integers(1, 6, rng.integers(1, 7)) for _ in range(200)]
    size = np.array([len(p) for p in phrases])
    phrase, low, high = index.search(np.concatenate(phrases), np.cumsum(size) - size, size)
    got = {int(p): sorted(index.locate(np.arange(a, b)).tolist()) for p, a, b in zip(phrase, low, high, strict=True)}
    for i, p in enumerate(phrases):
        assert got.get(i, []) == [k for k in range(len(text) - len(p) + 1) if (text[k : k + len(p)] == p).all()]
