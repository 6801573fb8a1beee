"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from planlens.llm.spelling import document_words, spelling_variants


def near(a, b):
    """Whether one edit of one character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_match_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("aabñ") for _ in range(rng.randint(3, 6))) for _ in range(150)}
    words = {w: 3 ** rng.randint(0, 7) for w in sorted(words)}
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)] * 9
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string, n int"), shortest=4, fewest=3).collect()}

    words = {w: n for w, n in words.items() if len(w) >= 4 and n >= 3}
    around = {w: sorted((-words[v], v) for v in words if near(w, v)) for w in words}
    form = {w: vs[0][1] if vs and -vs[0][0] >= 5 * words[w] else None for w, vs in around.items()}
    assert set(got) == set(words) and any(form[form[w]] for w in words if form[w])
    for w, r in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.root) == (words[w], len(around[w]), form[w], root)
        assert r.form_n == (words[form[w]] if form[w] else None)


def test_words_are_runs_of_letters(spark):
    docs = [(1, "Don't STOP, Ñandú2x ÷ÉTÉ"), (2, None), (3, ""), (4, "文字 a")]
    found = document_words(spark.createDataFrame(docs, "doc_id long, text string"), shortest=2)
    assert Counter(map(tuple, found.collect())) == Counter(
        [(1, "don"), (1, "stop"), (1, "Ñandú"), (1, "÷ÉtÉ")]
    )


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
