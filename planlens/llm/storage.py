"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return it read back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks and nothing upstream is computed twice. The files live as
    long as the application's checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of a few numbers each that a join may send to every executor.
BROADCAST_ROWS = 1_000_000


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of a few numeric columns for broadcast if it has at most ``rows``; Spark picks the join otherwise."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def replace_columns(df: DataFrame, row: str, results: dict[str, Column]) -> DataFrame:
    """Unpack the struct column ``row`` and add ``results``; a result replaces a column of its name."""
    taken = {name.lower() for name in results}
    kept = [f for f in df.schema[row].dataType.names if f.lower() not in taken]
    return df.select(
        *[F.col(row).getField(f).alias(f) for f in kept],
        *[value.alias(name) for name, value in results.items()],
    )
