"""Pack documents into training sequences of a fixed length, by conflict-constrained best fit."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents packed together in one task.
SHARD_DOCUMENTS = 20_000


def _labels(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> list[int]:
    """A bitmap for each piece: pieces that share a bit may not share a sequence.

    Each cluster of copies has one bit. A source has as many bits as the pieces
    that an even mix of the shard would put in a sequence, doubled, and its
    pieces take them in turn, so no source crowds a sequence.
    """
    in_sequence = capacity / max(sizes.mean(), 1.0)
    _, source, pieces = np.unique(sources, return_inverse=True, return_counts=True)
    bits = np.ceil(2 * in_sequence * pieces / len(sizes)).astype(np.int64)
    first = np.cumsum(bits) - bits
    order = np.argsort(source, kind="stable")
    turn = np.empty(len(sizes), np.int64)
    turn[order] = np.arange(len(sizes)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    source_bit = first[source] + turn % bits[source]
    _, cluster, copies = np.unique(clusters, return_inverse=True, return_counts=True)
    cluster_bit = (bits.sum() + np.cumsum(copies > 1) - 1).tolist()
    return [
        1 << s | (1 << cluster_bit[c] if copies[c] > 1 else 0)
        for s, c in zip(source_bit.tolist(), cluster.tolist(), strict=True)
    ]


def best_fit(sizes: list[int], labels: list[int], capacity: int) -> list[list[int]]:
    """Put each piece, in order, into the fullest sequence that has room and shares none of its bits.

    Sequences are found by what room they have left: the set of rooms in use is
    one bitmap, whose next set bit is the next larger room. Within a room,
    sequences with equal bitmaps are one entry, so many copies cost one look.
    """
    bins: list[list[int]] = []
    by_room: dict[int, dict[int, list[int]]] = defaultdict(dict)
    rooms = 0
    for piece, (size, label) in enumerate(zip(sizes, labels, strict=True)):
        room, left, found = size, rooms >> size, None
        while left:
            step = (left & -left).bit_length() - 1
            room, left = room + step, left >> step
            found = next((mask for mask in by_room[room] if not mask & label), None)
            if found is not None:
                break
            room, left = room + 1, left >> 1
        if found is None:
            held, room, which = 0, capacity, len(bins)
            bins.append([])
        else:
            held, same = found, by_room[room][found]
            which = same.pop()
            if not same:
                del by_room[room][found]
                if not by_room[room]:
                    rooms &= ~(1 << room)
        bins[which].append(piece)
        if room > size:
            by_room[room - size].setdefault(held | label, []).append(which)
            rooms |= 1 << (room - size)
    return bins


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    id_column: str = "doc_id",
    size_column: str = "size",
    source_column: str = "source",
    cluster_column: str = "cluster",
) -> DataFrame:
    """Sequences of at most ``capacity`` tokens: (sequence_id, size, pieces).

    ``pieces`` lists (doc_id, first, size): the tokens of the document from
    position ``first`` on. A document longer than a sequence fills whole ones
    and its rest is packed with others, largest first. A sequence never holds
    two documents of one duplicate cluster (a null cluster is a document of its
    own), nor much more of one source than the corpus does.

    Each token of every row is in exactly one sequence; rows of null or zero
    size have none. Rows that repeat an id are packed each, never together.
    Null ids and sources are allowed; other columns are ignored. Documents are
    dealt into shards of about SHARD_DOCUMENTS by the hash of their id, each
    packed in one task; only the last sequences of a shard stay part-filled.
    """
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(size_column).cast("long").alias("size"),
        F.xxhash64(source_column).alias("source"),
        F.coalesce(F.xxhash64(cluster_column), F.xxhash64(id_column)).alias("cluster")
        if cluster_column in docs.columns
        else F.xxhash64(id_column).alias("cluster"),
    ).where("size > 0")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards)))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("size", "ascending"), ("cluster", "ascending")])
        size = table.column("size").to_numpy()
        rest = size % capacity
        order = np.argsort(-rest, kind="stable")
        order = order[rest[order] > 0]
        sequences = []
        if len(order):
            labels = _labels(
                rest[order], table.column("source").to_numpy()[order], table.column("cluster").to_numpy()[order], capacity
            )
            sequences = best_fit(rest[order].tolist(), labels, capacity)
        full = size // capacity
        which = np.concatenate([np.repeat(np.arange(len(size)), full), *[order[s] for s in sequences]]).astype(np.int64)
        within = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)
        first = np.concatenate([within, full[which[len(within) :]]]) * capacity
        length = np.minimum(size[which] - first, capacity)
        ends = np.cumsum(np.concatenate([[0], np.ones(len(within), np.int64), [len(s) for s in sequences]]).astype(np.int64))
        pieces = pa.StructArray.from_arrays(
            [table.column("doc_id").combine_chunks().take(pa.array(which)), pa.array(first), pa.array(length)],
            names=["doc_id", "first", "size"],
        )
        total = np.add.reduceat(length, ends[:-1]) if len(length) else length
        return pa.table(
            {
                "sequence_id": (key[0].as_py() << 32) + np.arange(len(total)),
                "size": total,
                "pieces": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pieces),
            }
        )

    return rows.groupBy("shard").applyInArrow(
        pack, "sequence_id long, size long, pieces array<struct<doc_id: long, first: long, size: long>>"
    )
