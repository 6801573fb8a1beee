"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cover the same bytes, so their tokens line up where they end at
the same offset. Such offsets cut a text into groups, the smallest stretches
that both tokenizers cover with whole tokens. Within a group, tokens whose
bytes overlap are linked.

An alignment is kept as the two token lists and one move for each link: after
it, both sides go on (the group ends there), or only the one whose token ended.
Corpus-wide counts of linked ids then tell which token of the one vocabulary
stands for a token of the other.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planlens.llm.storage import stored
from planlens.llm.words import text_slices

#: What a move after a link advances.
BOTH, FIRST, SECOND = 0, 1, 2
#: Distinct id pairs that a task holds at once, about 17 bytes each.
MOST_PAIRS = 8_000_000

#: Rows whose links are looked up together.
_ROWS = 200
#: How byte-level vocabularies split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The splitter of the faster library fails on longer runs of white space.
_LONG_SPACE = 200_000


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary from a ``tokenizer.json`` file."""

    #: Tokens only cut the text's bytes.
    lossless = True

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        splitter = definition["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True) or definition["normalizer"]:
            raise ValueError(f"{path} is no byte-level vocabulary over unchanged text")
        # Printable bytes stand for themselves; the others follow from code point 256 on, in order.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"] for token in definition["added_tokens"]}
        ids = {t: i for t, i in definition["model"]["vocab"].items() if t not in special}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items()}
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token
        self.sizes = np.array([len(token) for token in self.token_bytes])
        self._fast = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._path = path

    @cached_property
    def _exact(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_file(self._path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text behind one added space."""
        result = []
        for text in texts:
            if len(text) > _LONG_SPACE and re.search(r"\s{%d}" % _LONG_SPACE, text):
                result.append(self._exact.encode(" " + text, add_special_tokens=False).ids)
            else:
                result.append(self._fast.encode_ordinary(" " + text))
        return result


class PieceTokenizer:
    """A sentencepiece model, which puts a space before each text itself."""

    lossless = False

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token_bytes = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._model.id_to_piece, range(self._model.get_piece_size())))
        ]
        self.sizes = np.array([len(token) for token in self.token_bytes])

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text behind one added space."""
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> ByteLevelTokenizer | PieceTokenizer:
    """The tokenizer of a ``.json`` (byte-level BPE) or ``.model`` (sentencepiece) file."""
    return PieceTokenizer(path) if path.endswith(".model") else ByteLevelTokenizer(path)


def align(first: list[int], second: list[int]) -> bytearray:
    """The moves that align two lists of token ends over the same bytes.

    Tokens mostly pair off one to one. From the present pair on, stretches of
    doubling length are compared as a whole at the same index shift and jumped
    while they agree; in the one that differs, the agreeing pairs are walked.
    There the side whose token ends first goes on until both end together,
    which may change the shift.
    """
    moves = bytearray()
    i = j = 0
    size = len(first)
    while i < size:
        start, length = i, 4
        while first[i : i + length] == second[j : j + length] and i + length <= size:
            i, j, length = i + length, j + length, length * 2
        while i < size and first[i] == second[j]:
            i, j = i + 1, j + 1
        moves += bytes(i - start)
        if i == size:
            break
        a, b = first[i], second[j]
        while a != b:
            if a < b:
                moves.append(FIRST)
                i += 1
                a = first[i]
            else:
                moves.append(SECOND)
                j += 1
                b = second[j]
        moves.append(BOTH)
        i, j = i + 1, j + 1
    return moves


class _Tokens:
    """The tokens of a run of texts, one after the other, and where each text's begin."""

    def __init__(self, tokenizer: ByteLevelTokenizer | PieceTokenizer, tokens: list[list[int]]) -> None:
        self.first = np.concatenate(([0], np.cumsum([len(t) for t in tokens]))).astype(np.int64)
        self.ids = np.fromiter(chain.from_iterable(tokens), np.int32, self.first[-1])
        self.spelling, self.lossless = tokenizer.token_bytes, tokenizer.lossless
        self.ends = np.concatenate(([0], np.cumsum(tokenizer.sizes[self.ids])))

    def kept(self, texts: list[bytes]) -> np.ndarray:
        """Which texts the tokens give back byte for byte."""
        size = np.array([len(t) for t in texts])
        same = np.diff(self.ends[self.first]) == size
        if same.all() and self.lossless:
            return same
        if not same.all() or b"".join(map(self.spelling.__getitem__, self.ids.tolist())) != b"".join(texts):
            for i in np.flatnonzero(same):
                tokens = self.ids[self.first[i] : self.first[i + 1]].tolist()
                same[i] = b"".join(map(self.spelling.__getitem__, tokens)) == texts[i]
        return same

    def lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.first, pa.int32()), pa.array(self.ids))


def _pairs(first: np.ndarray, second: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The ids that each move links, as one number: the first in its upper, the second in its lower 32 bits."""
    # Every text uses up its tokens, so positions run on over the texts.
    a, b = ((np.cumsum(step != other) - (step != other)) for other in (SECOND, FIRST))
    return (first[a].astype(np.int64) << 32) | second[b]


@lru_cache(maxsize=1)
def _numerals(size: int) -> list[str]:
    """Each id below ``size`` followed by a comma, a bar and a semicolon."""
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def _group_texts(tokens: list[_Tokens], step: np.ndarray) -> Iterator[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``: the ids of both sides in order."""
    group, last = [], []
    for side, other in enumerate((SECOND, FIRST)):
        # A token's last link is the one after which its side goes on.
        ends = step[step != other] == BOTH
        group.append(2 * (np.cumsum(ends) - ends) + side)
        last.append(np.where(ends, 1 + side, 0))
    order = np.argsort(np.concatenate(group), kind="stable")
    ids = np.concatenate([side.ids for side in tokens]).astype(np.int64)
    codes = (3 * ids + np.concatenate(last))[order].tolist()
    marks = _numerals(max(len(side.spelling) for side in tokens))
    bounds = (tokens[0].first + tokens[1].first).tolist()
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield "".join(map(marks.__getitem__, codes[a:b]))[:-1]


def _aligned(texts: list[str | None], pair: list[ByteLevelTokenizer | PieceTokenizer]) -> list[pa.Array]:
    """The columns of ``align_tokens`` for a run of texts."""
    here = np.array([bool(text) for text in texts], dtype=bool)
    encoded = [b" " + text.encode() for text in texts if text]
    sides = [tokenizer.encode([text for text in texts if text]) for tokenizer in pair]
    tokens = [_Tokens(tokenizer, side) for tokenizer, side in zip(pair, sides, strict=True)]
    kept = tokens[0].kept(encoded) & tokens[1].kept(encoded)
    here[here] = kept
    if not here.all():
        rows = [iter([ids for ids, k in zip(side, kept, strict=True) if k]) for side in sides]
        tokens = [_Tokens(t, [next(row) if h else [] for h in here]) for t, row in zip(pair, rows, strict=True)]
    # Texts end on both sides at once, so one list of moves runs through all of them.
    moves = align(tokens[0].ends[1:].tolist(), tokens[1].ends[1:].tolist())
    used = np.cumsum(np.frombuffer(moves, np.uint8) != SECOND)
    bounds = np.where(tokens[0].first > 0, np.searchsorted(used, tokens[0].first) + 1, 0).tolist()
    steps = [bytes(moves[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    pairs = _pairs(tokens[0].ids, tokens[1].ids, np.frombuffer(moves, np.uint8))
    counts = np.unique(pairs, return_counts=True)
    packer = zstandard.ZstdCompressor(level=1)
    links = [packer.compress(pairs[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    groups = _group_texts(tokens, np.frombuffer(moves, np.uint8))
    on_first = np.full(len(texts) + 1, len(counts[0]), np.int32)
    on_first[0] = 0
    return [
        tokens[0].lists(),
        tokens[1].lists(),
        pa.array(steps, pa.binary()),
        pa.array(links, pa.binary()),
        pa.array([step.count(BOTH) for step in steps], pa.int32()),
        pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string()),
        *(pa.ListArray.from_arrays(pa.array(on_first), pa.array(c, pa.int64())) for c in counts),
    ]


def align_tokens(
    docs: DataFrame, first_path: str, second_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Aligned tokens of each text, one row per input row: (row, id, first, second, moves,
    links, n_groups, groups_sha256, pairs, times).

    ``first`` and ``second`` are the token ids by the two tokenizer files, with
    one space put before the text; strings of special tokens are plain text.
    ``moves`` has one byte per link. All three are empty for null and empty
    texts and for those that a tokenizer does not give back byte for byte.
    ``groups_sha256`` tells alignments apart: the hash of all groups, written as
    ``a1,a2|b1;a3|b2,b3``, or empty without tokens.
    ``links`` packs the linked ids for ``link_scores``.
    ``pairs`` and ``times`` count the linked ids of a whole run of rows, on one
    row of it; ``link_counts`` adds them up.
    ``row`` numbers the rows. Repeated and null ids keep their rows; other
    columns are ignored. The result is written to the shared folder, as
    tokenizing costs more than reading it again.
    """
    spark_type = docs.select(id_column).schema[0].dataType.simpleString()

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = [load_tokenizer(path) for path in (first_path, second_path)]
        for batch in batches:
            for at, part in text_slices(batch.column(1)):
                columns = _aligned(part.cast(pa.large_string()).to_pylist(), pair)
                names = ["id", "first", "second", "moves", "links", "n_groups", "groups_sha256", "pairs", "times"]
                yield pa.record_batch([batch.column(0).slice(at, len(part)), *columns], names=names)

    found = docs.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(
        tokens,
        f"id {spark_type}, first array<int>, second array<int>, moves binary, links binary, n_groups int,"
        " groups_sha256 string, pairs array<long>, times array<long>",
    )
    return stored(found.select(F.monotonically_increasing_id().alias("row"), "*"), "token-alignments")


def _links(packed: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, linked ids, links before each row) of a few rows at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for at in range(0, len(packed), _ROWS):
        rows = [np.frombuffer(unpack(links), np.int64) for links in packed.slice(at, _ROWS).to_pylist()]
        yield at, np.concatenate(rows), np.concatenate(([0], np.cumsum([len(row) for row in rows])))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the ids of each pair are linked: (pair, n, best).

    ``pair`` holds the first id in its upper and the second in its lower 32
    bits. ``best`` marks the highest counts of each second id, ties included.
    """

    counted = aligned.where(F.size("pairs") > 0).select(F.explode(F.arrays_zip("pairs", "times")).alias("c"))
    pairs = counted.groupBy(F.col("c.pairs").alias("pair")).agg(F.sum("c.times").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))
    return pairs.withColumn("best", F.col("n") == highest)


def link_scores(aligned: DataFrame, counts: DataFrame, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """(row, n_best, count_sum) of each row: its links that are best for their second id, and the sum of all counts.

    Tasks hold ``most_pairs`` counts at once. If there are more, the alignments
    are read once for each part of them and the sums of all parts are added.
    """
    spark = aligned.sparkSession
    counts = stored(counts, "link-counts")
    parts = max(1, -(-counts.count() // most_pairs))
    found = None
    for part in range(parts):
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow().sort_by("pair")
        known = spark.sparkContext.broadcast(
            (table["pair"].to_numpy(), table["n"].to_numpy(), table["best"].to_numpy().astype(bool))
        )

        def scored(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            pair, n, best = known.value
            for batch in batches:
                for at, links, first in _links(batch.column(1)):
                    place = np.minimum(np.searchsorted(pair, links), len(pair) - 1) if len(pair) else links[:0]
                    here = pair[place] == links if len(pair) else np.zeros(len(links), bool)
                    totals = []
                    for values in (best, n):
                        value = np.zeros(len(links), np.int64)
                        value[here] = values[place[here]]
                        total = np.concatenate(([0], np.cumsum(value)))
                        totals.append(total[first[1:]] - total[first[:-1]])
                    yield pa.record_batch(
                        [batch.column(0).slice(at, len(first) - 1), *totals], names=["row", "n_best", "count_sum"]
                    )

        sums = aligned.select("row", "links").mapInArrow(
            scored, "row long, n_best long, count_sum long"
        )
        found = sums if found is None else found.unionByName(sums)
    return found.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
