"""Exact top-k search by inner product, in tiles of queries and vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors and queries of one tile, and queries multiplied at once.
TILE_VECTORS = 8192
TILE_QUERIES = 4096
AT_ONCE = 256
#: Lists merged into one at each level of the tree.
FAN_IN = 16
_LARGEST = 2**63 - 1


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    # x - x is 0 for finite numbers alone; NaN equals itself in Spark, so 0 is asked for.
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(x - x == 0, F.lit(False)))


def _matrices(table: pa.Table, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each vector length, the ids in order and floor(scale * x) of their vectors."""
    vectors = table.column("vector").combine_chunks()
    ids, length = table.column("id").to_numpy(), pc.list_value_length(vectors).to_numpy()
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    end = np.cumsum(length)
    result = {}
    for size in np.unique(length).tolist():
        rows = np.flatnonzero(length == size)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        places = (end - length)[rows][:, None] + np.arange(size)
        result[size] = ids[rows], values[places]
    return result


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; what exceeds 64 bits stands at the limit."""
    most = max(1, queries.shape[1]) * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
    if most < 2**53:
        return queries @ vectors.T
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(queries) @ exact(vectors).T, -_LARGEST - 1, _LARGEST)


def _tile_top(queries: pa.Table, vectors: pa.Table, k: int, scale: float) -> pa.Table:
    found = _matrices(vectors, scale)
    query_ids, ids, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size, (asked, matrix) in _matrices(queries, scale).items():
        if size not in found:
            continue
        own_ids, own = found[size]
        copies = int(np.unique(own_ids, return_counts=True)[1].max())
        for at in range(0, len(asked), AT_ONCE):
            block = _scores(matrix[at : at + AT_ONCE], own)
            for query, row in zip(asked[at : at + AT_ONCE].tolist(), block, strict=True):
                # One id more than k, as the query itself may be among them; ids ascend, so the first of equals win.
                enough = min(len(row), (k + 1) * copies)
                least = np.partition(row, len(row) - enough)[len(row) - enough]
                above, equal = np.flatnonzero(row > least), np.flatnonzero(row == least)
                best = np.concatenate((above, equal[: enough - len(above)]))
                best = best[own_ids[best] != query]
                query_ids.append(np.full(len(best), query))
                ids.append(own_ids[best])
                scores.append(row[best].astype(np.int64))
    return pa.table(
        {"query_id": np.concatenate(query_ids), "vec_id": np.concatenate(ids), "score": np.concatenate(scores)}
    )


def top_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` best vectors of each query: (query_id, rank from 1, vec_id, score).

    Components count as floor(scale * x); the score is their exact inner
    product, ties go to the smaller id. A vector is no match of its own id.
    Vectors that are null or hold a null, NaN or infinite component take no
    part, nor do null ids; vectors of another length than the query's are not
    compared with it. Rows that repeat an id and vector count once; an id with
    several vectors is matched by each. Other columns are ignored.

    Queries and vectors are each dealt into groups of bounded size by the hash of
    their ids, and every pair of groups is one task: a matrix product, of which
    each query keeps its best. The short lists are then merged in a tree.
    """

    def prepared(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
            F.col("id").isNotNull() & usable(F.col("vector"))
        )

    query_groups = max(1, -(-queries.count() // TILE_QUERIES))
    groups = max(1, -(-vectors.count() // TILE_VECTORS))

    def tiles(df: DataFrame, own: str, own_groups: int, other: str, other_groups: int) -> DataFrame:
        return prepared(df).select(
            F.pmod(F.xxhash64("id"), F.lit(own_groups)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_groups - 1))).alias(other),
            "id",
            "vector",
        )

    asked = tiles(queries, "row", query_groups, "column", groups).groupBy("row", "column")
    held = tiles(vectors, "column", groups, "row", query_groups).groupBy("row", "column")

    def best(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        top = _tile_top(left, right, k, scale)
        return top.append_column("part", pa.array(np.full(len(top), key[1].as_py(), np.int32)))

    found = asked.cogroup(held).applyInArrow(best, "query_id long, vec_id long, score long, part int")
    # Negated so that one descending sort puts high scores first and small ids first among equals.
    found = found.select("query_id", "part", F.struct("score", (-F.col("vec_id")).alias("minus_id")).alias("match"))
    while True:
        groups = -(-groups // FAN_IN)
        lists = found.groupBy("query_id", F.floor(F.col("part") / FAN_IN).cast("int").alias("part")).agg(
            F.slice(F.sort_array(F.collect_set("match"), asc=False), 1, k).alias("matches")
        )
        if groups == 1:
            break
        found = lists.select("query_id", "part", F.explode("matches").alias("match"))
    return lists.select("query_id", F.posexplode("matches").alias("place", "match")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        (-F.col("match.minus_id")).alias("vec_id"),
        F.col("match.score").alias("score"),
    )
