"""Token alignment against a plain comparison of all token pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from planlens.llm.token_alignment import align, align_tokens, link_counts, link_scores, load_tokenizer

ODD = [None, "", " ", "a", "▁", "a▁b", "\0", "<s> <|endoftext|> <0x41>", "naïve  文字\tÖ\r\n\n", "ab" * 4000, " " * 300_000 + "x"]


def ranges(tokens, token_bytes):
    at, result = 0, []
    for token in tokens:
        result.append((at, at + len(token_bytes[token])))
        at = result[-1][1]
    return result


def test_moves_follow_any_two_lists_of_ends():
    rng = random.Random(4)
    for _ in range(300):
        size = rng.randint(1, 60)
        first, second = (sorted({*rng.choices(range(1, size + 1), k=rng.randint(0, size)), size}) for _ in range(2))
        links, i, j = [], 0, 0
        for move in align(first, second):
            links.append((i, j))
            i, j = i + (move != 2), j + (move != 1)
            assert (move == 0) == (first[links[-1][0]] == second[links[-1][1]])
        assert (i, j) == (len(first), len(second))
        a, b = ([*zip([0, *ends], ends)] for ends in (first, second))
        assert links == [(x, y) for x in range(len(a)) for y in range(len(b)) if a[x][0] < b[y][1] and b[y][0] < a[x][1]]


@pytest.mark.parametrize("most_pairs", [8_000_000, 40])
def test_links_and_counts_match_all_pairs(spark, most_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    rng = random.Random(6)
    texts = ODD + [" ".join(rng.choice(["Thenwh", "the", "ciónñas", "x,y", "2027"]) for _ in range(30)) for _ in range(12)]
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, first string, row int")
    aligned = align_tokens(docs.coalesce(2), *paths)
    scores = {r.row: (r.n_best, r.count_sum) for r in link_scores(aligned, link_counts(aligned), most_pairs).collect()}
    got = sorted(
        (r.id, r.groups_sha256, r.n_groups, list(r.first), list(r.second), len(r.moves), *scores[r.row])
        for r in aligned.collect()
    )

    a, b = map(load_tokenizer, paths)
    rows, counts = [], Counter()
    for i, text in enumerate(texts):
        first, second = (t.encode([text or ""])[0] if text else [] for t in (a, b))
        spans = ranges(first, a.token_bytes), ranges(second, b.token_bytes)
        if text and any(
            b"".join(t.token_bytes[x] for x in ids) != b" " + text.encode() for t, ids in ((a, first), (b, second))
        ):
            first, second, spans = [], [], ([], [])
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, links, ai, bi = [], [], 0, 0
        for cut in cuts:
            sides = []
            for span, at in ((spans[0], ai), (spans[1], bi)):
                end = at
                while end < len(span) and span[end][1] <= cut:
                    end += 1
                sides.append(range(at, end))
            links += [
                (first[x], second[y])
                for x in sides[0]
                for y in sides[1]
                if spans[0][x][0] < spans[1][y][1] and spans[1][y][0] < spans[0][x][1]
            ]
            groups.append("|".join(",".join(str(ids[k]) for k in side) for ids, side in ((first, sides[0]), (second, sides[1]))))
            ai, bi = sides[0].stop, sides[1].stop
        counts.update(links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((i // 2, digest, len(groups), first, second, links))
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    assert got == sorted(
        (i, text, n, x, y, len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links))
        for i, text, n, x, y, links in rows
    )


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id string, text string")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert aligned.count() == 0 and link_scores(aligned, link_counts(aligned)).collect() == []
