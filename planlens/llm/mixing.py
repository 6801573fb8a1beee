"""Mix sources to target weights by repeating and leaving out whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planlens.llm.storage import replace_columns

#: Documents of one source that are put in order together.
CELL_DOCUMENTS = 20_000


def cycled_weights(docs: DataFrame, weights: Sequence[float], source_column: str = "source") -> DataFrame:
    """(source, weight): the sources in order, null last, take ``weights`` in turn. One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return docs.select(F.col(source_column).alias("source")).distinct().select(
        "source", F.element_at(choices, (place % len(weights) + 1).cast("int")).alias("weight")
    )


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Split ``share`` of all sizes among sources by weight, none above ``most_epochs`` times its size.

    ``sizes`` has (source, source_size). What sources at their limit leave over
    goes to the others by weight. With r the factor from weight to target, the
    sources at their limit are those with the smallest limit per weight; taking
    them to be the first k in that order gives a factor r_k, and the right one
    is the largest of these. One row per source, so one task orders them.
    """
    table = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]), "left")
    table = table.select(
        sizes["source"],
        "source_size",
        (F.col("source_size") * most_epochs).cast("double").alias("limit"),
        F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double").alias("weight"),
    )
    order = Window.orderBy(
        F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last()
    )
    total = F.sum("source_size").over(Window.partitionBy())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("factor", F.when(rest > 0, (total * share - before) / rest))
    factor = F.coalesce(F.max("factor").over(Window.partitionBy()), F.lit(0.0))
    return table.select("source", "source_size", F.least("limit", factor * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_epochs: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """How often the mix takes each document, so that sources meet their target sizes.

    ``weights`` has (source, weight); a source without a weight gets nothing.
    Together the sources get ``share`` of all sizes (see ``source_targets``).
    Returns the input rows with source_size, target (both of the row's source)
    and epochs, the number of copies to take (input columns of these names are
    replaced). Null sizes count as 0; null sources form one source.

    Documents get hash-random keys and stand in key order within their source.
    Every source gives its whole epochs, then whole documents in order up to the
    point nearest to its target, so it misses the target by half a document at
    most. Keys depend on ids and ``seed`` alone, so reruns agree. Key ranges
    of about CELL_DOCUMENTS documents are ordered apart and continue from the
    sums of the ranges before them: a source of any size spreads over tasks.
    """
    cells = max(1, -(-docs.count() // CELL_DOCUMENTS))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source_column).alias("source"),
        F.greatest(F.coalesce(size_column, F.lit(0)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("key"),
    ).withColumn("cell", F.floor(F.shiftrightunsigned("key", 33) * cells / 2**31).cast("long"))
    sums = rows.groupBy("source", "cell").agg(F.sum("size").alias("size"))
    within = Window.partitionBy("source").orderBy("cell")
    before = sums.select(
        "source",
        "cell",
        (F.sum("size").over(within) - F.col("size")).alias("before"),
    )
    sizes = sums.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_epochs)
    ranges = before.join(targets, before["source"].eqNullSafe(targets["source"])).select(
        before["source"].alias("of"), F.col("cell").alias("range"), "before", "source_size", "target"
    )
    placed = rows.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("range")))
    order = Window.partitionBy("source", "cell").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("before") + F.sum("size").over(order)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    placed = placed.withColumn("upto", upto).withColumn("whole", whole)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    extra = (F.col("upto") - F.col("size") / 2 <= rest) & (rest > 0)
    return replace_columns(
        placed,
        "row",
        {
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "epochs": (F.col("whole") + extra.cast("int")).cast("int"),
        },
    )
