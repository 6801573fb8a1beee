"""Drop lines that many documents share, keeping the rest of each text in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.llm.storage import replace_columns, stored

BLANKS = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends, A-Z as a-z."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    # lower() also folds other alphabets, so it serves pure ASCII lines only, where it is fast.
    ascii_only = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, _CAPITALS, _CAPITALS.lower()))


def drop_shared_lines(
    docs: DataFrame,
    least_length: int = 20,
    least_documents: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines found in ``least_documents`` documents or more, except in the largest id holding them.

    Lines whose key (see ``line_key``) is shorter than ``least_length``
    characters always stay. Returns the input rows with ``text_column``
    replaced, and n_lines (before dropping) and n_dropped (input columns of
    these names are replaced). A null text is one empty line. Rows that share
    an id count as one document. A null id is no document: it adds nothing to
    a line's count and keeps its lines.

    Each line leaves its scan as two hashes and its position. Counts combine
    before the shuffle, so a line that a third of all documents hold is a few
    rows per task.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != text_column]).alias("row"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(id_column), text).alias("doc"),
        F.split(text, "\n", -1).alias("lines"),
    )
    key = line_key(F.col("line"))
    lines = stored(
        rows.where("id IS NOT NULL")
        .select("id", "doc", F.posexplode("lines").alias("place", "line"))
        .select("id", "doc", "place", key.alias("key"))
        .where(F.char_length("key") >= least_length)
        .select("id", "doc", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2")),
        "lines",
    )
    # Written, as Spark splits a line that many documents hold only where both sides of the join are plain inputs.
    shared = stored(
        lines.groupBy("hash", "hash2")
        .agg(F.countDistinct("id").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= least_documents)
        .select("hash", "hash2", "keeper"),
        "keepers",
    )
    dropped = stored(
        lines.join(shared, ["hash", "hash2"]).where("id < keeper").select("doc", "place").distinct(), "shared-lines"
    )
    # The stretches of lines between the dropped ones, as (first, length) from 1.
    cuts = dropped.groupBy("doc").agg(F.sort_array(F.collect_list("place")).alias("cuts"))
    stretches = cuts.select(
        "doc",
        F.size("cuts").alias("dropped"),
        F.zip_with(
            F.concat(F.array(F.lit(1)), F.transform("cuts", lambda c: c + 2)),
            F.concat("cuts", F.array(F.lit(2**31 - 2))),
            lambda first, cut: F.struct(first.alias("first"), (cut + 1 - first).alias("length")),
        ).alias("stretches"),
    )
    result = rows.join(stretches, "doc", "left")
    kept = F.flatten(F.transform("stretches", lambda s: F.slice("lines", s["first"], s["length"])))
    return replace_columns(
        result,
        "row",
        {
            text_column: F.array_join(F.when(F.col("stretches").isNull(), F.col("lines")).otherwise(kept), "\n"),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.coalesce("dropped", F.lit(0)).cast("long"),
        },
    )
