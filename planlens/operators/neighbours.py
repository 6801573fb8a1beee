"""Next and previous values within ordered groups, without a task that holds a whole group.

A plain ``lead``/``lag`` window sends every row of a group to one task. Here all
rows are range-partitioned in order, so a large group lies in several
neighbouring partitions. Neighbours inside a partition come from a window over
that part of the group. At its edges the first (or last) value of the group's
next part is handed over, from a summary with one row for each part. The answer
equals the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlens.session import checkpoint_root

_TIE, _PART = "_nb_tie", "_nb_part"


def neighbour_value(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str, out: str,
                    direction: str = "next") -> DataFrame:
    """Add ``out``: ``value`` of the next (or previous) row in ``order`` within ``by``.

    ``order`` columns sort ascending with NULLs last. Rows that tie follow each
    other in any order. The sorted rows are written once with a reliable
    checkpoint, so that partition boundaries cannot shift between two reads.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    checkpoint_root(df.sparkSession)
    ordered = [*[o.asc_nulls_last() for o in order], F.col(_TIE).asc()]
    # The row number also parts a large group of ties.
    placed = df.withColumn(_TIE, F.monotonically_increasing_id())
    placed = placed.repartitionByRange(*by, *ordered).withColumn(_PART, F.spark_partition_id()).checkpoint()
    shift = F.lead if direction == "next" else F.lag
    within = Window.partitionBy(*by, _PART).orderBy(*ordered)
    inside = placed.withColumns({
        "_nb_in": shift(F.col(value)).over(within),
        "_nb_edge": shift(F.lit(True)).over(within).isNull(),
    })
    place = F.struct(*[part for o in order for part in (o.isNull(), o)], _TIE)
    edge = F.min_by(F.col(value), place) if direction == "next" else F.max_by(F.col(value), place)
    across = Window.partitionBy(*by).orderBy(_PART)
    parts = placed.groupBy(*by, _PART).agg(edge.alias("_nb_value")).withColumn("_nb_other", shift("_nb_value").over(across))
    keys = [*by, _PART]
    parts = parts.select(*[F.col(k).alias(f"_nb_k{i}") for i, k in enumerate(keys)], "_nb_other")
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_nb_k{i}")) for i, k in enumerate(keys)])
    found = F.when(F.col("_nb_edge"), F.col("_nb_other")).otherwise(F.col("_nb_in")).alias(out)
    return inside.join(parts, same, "left").select(*[F.col(c) for c in df.columns], found)
