"""The corpus pipeline on rows whose ids do not tell them apart."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, one_of_each, run

#: Names that the operators use for columns of their own.
CLASHING = ("quality", "n_lines", "n_dropped", "cluster", "row_key", "n", "keys", "size", "epochs", "copy", "row", "target")


def test_one_row_of_each_class_stays(spark):
    def text(name, last="end"):
        return " ".join(f"{name}{i}" for i in range(60)) + f" {last}"

    rows = [
        (1, text("a"), "x"), (2, text("a", "other"), "x"),  # near copies
        (3, text("b"), "y"), (3, text("b"), "x"), (3, text("b"), "x"),  # repeated rows
        (None, text("c"), "x"), (None, text("c", "other"), "x"), (None, text("d"), "x"),  # null ids
        (4, text("a", "third"), "x"), (4, text("e"), "x"),  # one id with two texts
        (None, text("f"), "x"), (9, text("f"), "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [(r.doc_id, r.text.split()[0], r.source) for r in one_of_each(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted(
        [(1, "a0", "x"), (3, "b0", "x"), (None, "c0", "x"), (None, "d0", "x"), (4, "e0", "x"), (9, "f0", "x")], key=str
    )


def test_whole_run_keeps_columns_whose_names_operators_use(spark, tmp_path):
    rng = random.Random(3)

    def text(letters, size=80):
        words = ["".join(rng.choice(letters) for _ in range(5)) for _ in range(size)]
        return "\n".join(" ".join(words[i : i + 20]) for i in range(0, size, 20))

    good = [text("abcdefg") for _ in range(60)]
    shared = "a line that many of the documents hold"
    good[:5] = [f"{shared}\n{t}" for t in good[:5]]
    texts = [*good, good[10] + " end", *[text("uvwxyz") for _ in range(60)], None, ""]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), *[i] * len(CLASHING)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} long" for c in CLASHING)
    spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(121) if i != 60]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    columns = docs.columns
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        found = docs.collect()
        assert docs.columns == columns
        assert all(r[c] == r.doc_id for r in found for c in CLASHING)
        left.append(found)
        docs = spark.createDataFrame(found, schema)
    classified, lines, single, mix = left
    assert {r.doc_id for r in classified} == set(range(61))
    assert [r.doc_id for r in lines if shared in r.text] == [4]
    assert {r.doc_id for r in single} == set(range(60))
    assert {r.doc_id for r in mix} <= set(range(60)) and len(mix) > 60

    sequences = run(spark, str(tmp_path)).collect()
    assert sorted(d for s in sequences for d in [p.doc_id for p in s.pieces]) == sorted(r.doc_id for r in mix)
