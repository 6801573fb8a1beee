"""Connected components of a link table, by star contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.llm.storage import stored


def _to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Hang each node's neighbours (all, or only the smaller ones and itself) on its smallest neighbour."""
    near = links.select("node", "other")
    if only_smaller:
        root = near.groupBy("node").agg(F.min("other").alias("root"))
        moved = near.join(root, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        own = root.select("node", F.col("root").alias("other"))
        moved = moved.unionByName(own)
    else:
        both = near.unionByName(near.select(F.col("other").alias("node"), F.col("node").alias("other")))
        root = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        moved = (
            both.where(F.col("other") > F.col("node"))
            .join(root, "node")
            .select(F.col("other").alias("node"), F.col("root").alias("other"))
        )
    return moved.where(F.col("node") > F.col("other")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node that ``links`` (node, other) names, its smallest node excepted.

    Every pass hangs neighbours on their smallest common neighbour; when a
    pass changes nothing, each component is a star around its smallest node.
    The number of passes grows with the logarithm of the longest chain. A node
    with very many links is aggregated map-side and its joins may be split.
    """
    spark = links.sparkSession
    current = stored(
        links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .where(F.col("node") != F.col("other"))
        .distinct(),
        "links",
    )
    mark = None
    while True:
        seen = current.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))
        ).first()
        if seen == mark or not seen[0]:
            return current.select("node", F.col("other").alias("root"))
        mark = seen
        current = stored(_to_smallest(_to_smallest(current, False), True), "links")
