"""Text operators on small tables against plain statements of what they do."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from planlens.llm.line_dedup import drop_shared_lines
from planlens.llm.mixing import cycled_weights, mix_sources
from planlens.llm.nearest_vectors import top_matches
from planlens.llm.ngram_join import near_duplicates
from planlens.llm.outliers import COUNTS, quality_rules
from planlens.llm.packing import pack_documents
from planlens.llm.quality_classifier import quality_score
from planlens.llm.queries import packed_sequences
from planlens.llm.repeated_passages import remove_repeats
from planlens.llm.secret_scan import candidates, find_secrets
from planlens.llm.toxicity import toxicity_score

SCHEMA = "doc_id long, text string, lang string, source string, size long, n long, row string, kept string"
ODD = [None, "", " ", "\n\n", "one", "Ünï cödé 文字   x", "a b c d", "word " * 5000, "x" * 3000]


def documents(spark, texts):
    """Rows with ids from 0, sources in turn (one null), and columns named like those the operators use."""
    rows = [(i, t, "en", (None, "a", "b")[i % 3], len((t or "").split()), 7, "r", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, size):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(size))


@pytest.fixture(scope="module")
def copies():
    """Invented texts: near and exact copies, shared passages, odd ones."""
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(12):
        base = prose(rng, rng.randint(60, 200)).split()
        for _ in range(5):
            changed = list(base)
            for _ in range(rng.randint(0, 6)):
                changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    passage = prose(rng, 50)
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 40)}" for _ in range(6)] + [passage.upper(), passage]
    return texts


def test_near_duplicate_classes_match_all_pairs(spark, copies):
    sets = []
    for text in copies:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, copies)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_large_groups_are_settled_in_blocks(spark, monkeypatch):
    from planlens.llm import ngram_join

    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    monkeypatch.setattr(ngram_join, "HUBS", 2)
    rng = random.Random(2)
    base = prose(rng, 200).split()
    texts = [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in range(0, 200, 4)]
    # The last text links with the first alone.
    texts += [" ".join(["new"] * 12 + texts[0].split()[12:]), prose(rng, 100)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: 0 for i in range(51)} | {51: 51}


def test_repeated_windows_go_everywhere(spark, copies):
    texts = [*copies, "again " * 60]
    starts = Counter(tuple(w[i : i + 35]) for w in ((t or "").encode().split() for t in texts) for i in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = {k for s in range(len(words) - 34) if starts[tuple(words[s : s + 35])] > 1 for k in range(s, s + 35)}
        assert got[i].text == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), "k")


def test_shared_lines_stay_in_the_last_document(spark):
    line = "  This line is SHARED by many\t"
    texts = [f"first\n{line}\nlast", line, f"{line}\n{line}\nÜnder here", "short\nshort", "short", "short", *ODD]
    got = {r.doc_id: r for r in drop_shared_lines(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(4)] == ["first\nlast", "", f"{line}\n{line}\nÜnder here", "short\nshort"]
    assert [(got[i].n_lines, got[i].n_dropped) for i in range(3)] == [(3, 1), (1, 1), (3, 0)]
    assert all(got[i].text == (t or "") for i, t in enumerate(texts) if i > 2)


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    docs = documents(spark, [prose(rng, rng.randint(1, 40)) for _ in range(300)] + ODD)
    weights = cycled_weights(docs, (3, 1, 2))
    rows = mix_sources(docs, weights, share=1.5).collect()
    again = mix_sources(docs, weights, share=1.5).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        taken[r.source] += r.epochs * r.size
        size[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.epochs <= 2
    largest = max(r.size for r in rows)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= largest and target[s] <= 2 * size[s] for s in size)


def test_packing_keeps_every_word_and_parts_copies(spark):
    rng = random.Random(4)
    sizes = [rng.randint(0, 250) for _ in range(400)] + [None]
    clusters = [i % 40 if i % 3 else None for i in range(len(sizes))]
    rows = [(i, s, f"s{i % 2}", c, "x") for i, (s, c) in enumerate(zip(sizes, clusters))]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long, pieces string")
    held = defaultdict(list)
    for sequence in pack_documents(docs, capacity=100).collect():
        assert sequence["size"] == sum(p["size"] for p in sequence.pieces) <= 100
        known = [clusters[p.doc_id] for p in sequence.pieces if clusters[p.doc_id] is not None]
        assert len(known) == len(set(known))
        for p in sequence.pieces:
            held[p.doc_id] += range(p["first"], p["first"] + p["size"])
    assert {i: sorted(v) for i, v in held.items()} == {i: list(range(s)) for i, s in enumerate(sizes) if s}


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(11)
    base = prose(rng, 100).split()
    texts = [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in range(20)] + [prose(rng, 100) for _ in range(200)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    held = [[p.doc_id for p in s.pieces] for s in packed_sequences(spark, str(tmp_path)).collect()]
    assert sorted(i for ids in held for i in ids) == list(range(220))
    assert all(sum(i < 20 for i in ids) <= 1 for ids in held)


def test_top_matches_are_exact_with_ties_and_odd_vectors(spark):
    rng = random.Random(6)
    vectors = [[rng.choice((-0.5, 0.1, 0.25)) for _ in range(3)] for _ in range(120)]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    rows += [(500, None, "x"), (501, [None, 1.0, 1.0], "x"), (502, [float("nan")] * 3, "x"), (503, [float("inf")] * 3, "x"), (504, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_matches(table.where("vec_id % 50 = 0"), table).collect()}
    whole = [[{-0.5: -128, 0.1: 25, 0.25: 64}[x] for x in v] for v in vectors]
    for q in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], w)), i) for i, w in enumerate(whole) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in scores]
    assert len(got) == 15


def test_classifiers_tell_held_out_texts_apart(spark):
    # Invented insults and junk.
    rng = random.Random(7)
    rude = [prose(rng, 40) + " zzrude " + prose(rng, 40) + " zzvile" for _ in range(90)]
    plain = [prose(rng, 80) for _ in range(150)]
    junk = [" ".join(f"{w}$$$" for w in prose(rng, 80).split()) for _ in range(90)]
    for score, marked, label in ((toxicity_score, rude, 1), (quality_score, junk, 0)):
        texts = [t for pair in zip(marked, plain) for t in pair] + [None, ""]
        docs = documents(spark, texts)
        labels = [(i, label if i % 2 == 0 else 1 - label) for i in range(180)]
        known = spark.createDataFrame(labels[:120], "doc_id long, toxic int").withColumn("quality", F.col("toxic"))
        got = {r.doc_id: r.score for r in docs.select("doc_id", score(docs, known).alias("score")).collect()}
        assert sum((got[i] >= 0.5) == bool(y) for i, y in labels[120:]) >= 57
        assert got[180] == got[181] == 0
        nothing = docs.select(score(docs, known.where("false")).alias("score")).distinct().collect()
        assert [r.score for r in nothing] == [0]


def test_rules_keep_ordinary_texts_and_reject_outliers(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(60, 300)) for _ in range(250)]
    texts += [" ".join(f"{w}###" for w in prose(rng, 100).split()), "word " * 100, "too short", None]
    got = {r.doc_id: r for r in quality_rules(documents(spark, texts).drop("kept")).collect()}
    assert sum(got[i].kept for i in range(250)) >= 245
    assert [(got[i].base_failed, got[i].kept) for i in range(250, 254)] == [(False, False)] + [(True, False)] * 3
    assert [got[251][c] for c in COUNTS] == [100, 400, 0, 0, 100]


def test_many_copies_of_an_outlier_are_still_rejected(spark):
    rng = random.Random(10)
    outlier = " ".join(f"{w}###" if i % 4 == 0 else w for i, w in enumerate(prose(rng, 100).split()))
    texts = [prose(rng, rng.randint(60, 300)) for _ in range(300)] + [outlier] * 150
    got = {r.doc_id: r.kept for r in quality_rules(documents(spark, texts).drop("kept")).collect()}
    assert sum(got[i] for i in range(300)) >= 294
    assert not any(got[i] for i in range(300, 450))


def test_a_source_of_few_documents_leans_on_its_language(spark):
    rng = random.Random(12)
    rows = [(i, prose(rng, rng.randint(60, 300)), "en", "large") for i in range(240)]
    rows += [(i, prose(rng, 150), "en", None) for i in range(240, 243)]
    rows += [(243, " ".join(f"{w}###" for w in prose(rng, 150).split()), "en", None), (244, prose(rng, 150), None, "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.kept for r in quality_rules(docs).collect()}
    assert [got[i] for i in range(240, 245)] == [True, True, True, False, True]


def test_forest_removes_false_findings(spark):
    # Made-up values; none is a credential.
    rng = random.Random(9)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    rows = [(key(), *(("set token=", 1) if i % 2 else ("the md5 checksum ", 0))) for i in range(200)]
    labelled = spark.createDataFrame([(s, b, " next", "p", y) for s, b, y in rows], "secret string, before string, after string, path string, label int")
    docs = documents(spark, [f"we set token={key()} next", f"see the md5 checksum {key()} next", *ODD])
    got = {r.doc_id: r.is_secret for r in find_secrets(docs, labelled).collect()}
    assert got == {0: True, 1: False}


def test_passwords_of_any_form_are_candidates(spark):
    # Made-up values; none is a credential.
    cases = {
        'password = "correct horse"': "correct horse",
        "a 5\" pipe, pwd = \"x,y\"": "x,y",
        "don't use key = b'sesame' here": "sesame",
        "password: p@ss,w!rd": "p@ss,w!rd",
        "host=db;password=geheim;port=1": "geheim",
        "url=http://me:öffne@host/path": "öffne",
        'password="open': "open",
        "PASSWORD := abc": "abc",
        "msg=password: sesame": "sesame",
        "login={password:sesame": "sesame",
    }
    docs = documents(spark, list(cases))
    got = {r.doc_id: r.found for r in docs.select("doc_id", candidates(F.col("text")).alias("found")).collect()}
    for i, (text, secret) in enumerate(cases.items()):
        starts = [f.start for f in got[i] if f.secret == secret]
        assert starts == [text.encode().index(secret.encode())], text


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("false")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    for result in (
        near_duplicates(docs), remove_repeats(docs), drop_shared_lines(docs), pack_documents(docs),
        mix_sources(docs, weights), quality_rules(docs),
    ):
        assert result.collect() == []
