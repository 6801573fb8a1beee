"""Data-quality audits.

Each audit takes DataFrames and returns a DataFrame of violations: empty
means the check passes. Only the violation rows (or their count) need to
leave the cluster. ``by`` names optional grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.operators.dimensions import channel_distributors, warehouse_channel
from planlens.operators.neighbours import neighbour_value
from planlens.session import checkpoint_root


def audit_channel_exclusivity(warehouse_links: DataFrame, distributors: DataFrame) -> DataFrame:
    """Warehouses, then distributors, that belong to both GT and MT.

    Either would count twice in the ALL channel. Distributor ids are
    reported in the ``wh_id`` column; ``channels`` is the number of channels.
    """
    wh = warehouse_channel(warehouse_links, distributors).groupBy("wh_id").agg(
        F.countDistinct("channel").alias("channels")
    )
    dist = channel_distributors(distributors).groupBy(F.col("distributor_id").alias("wh_id")).agg(
        F.countDistinct("channel").alias("channels")
    )
    return wh.where("channels > 1").unionByName(dist.where("channels > 1"))


def audit_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL, unchanged."""
    return df.where(F.col(col).isNull())


def audit_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with their row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def audit_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key combinations seen more than once (NULLs group together), with ``n``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def audit_accepted_range(df: DataFrame, col: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the optional bounds; NULL passes."""
    c = F.col(col)
    fail = F.lit(False)
    if min_value is not None:
        fail = fail | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        fail = fail | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return df.where(F.coalesce(fail, F.lit(False)))


def audit_at_least_one(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose ``col`` has no non-NULL value, with the group's row count ``n``.

    Ungrouped, an empty table or an all-NULL column gives one row.
    """
    grouped = df.groupBy(*by).agg(F.count(F.col(col)).alias("_nonnull"), F.count(F.lit(1)).alias("n"))
    return grouped.where("_nonnull = 0").drop("_nonnull")


def audit_cardinality_equality(a: DataFrame, col: str, b: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs found on one side only, tagged ``side`` a or b."""
    ca = a.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    cb = b.groupBy(F.col(field).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    only_a = ca.subtract(cb).select(F.lit("a").alias("side"), "value", "num_rows")
    only_b = cb.subtract(ca).select(F.lit("b").alias("side"), "value", "num_rows")
    return only_a.unionByName(only_b)


def _counts(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    ca = a.groupBy(*by).agg(F.count(F.lit(1)).alias("count_a"))
    cb = b.groupBy(*by).agg(F.count(F.lit(1)).alias("count_b"))
    if not by:
        # One global group; both sides always have it, even when empty.
        return ca.unionByName(cb, allowMissingColumns=True).agg(
            F.max("count_a").alias("count_a"), F.max("count_b").alias("count_b")
        )
    cond = None
    for k in by:
        c = ca[k].eqNullSafe(cb[k])
        cond = c if cond is None else cond & c
    return ca.join(cb, cond, "inner").select(*[ca[k] for k in by], "count_a", "count_b")


def audit_equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups on both sides whose row counts differ, with ``diff``.

    A group present on one side only passes.
    """
    return _counts(a, b, by).where("count_a <> count_b").withColumn(
        "diff", F.abs(F.col("count_a") - F.col("count_b"))
    )


def audit_fewer_rows_than(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups on both sides where ``a`` is not smaller than ``b``.

    ``delta`` is the excess, or 1 when the counts tie.
    """
    return _counts(a, b, by).where("count_a >= count_b").withColumn(
        "delta", F.when(F.col("count_a") == F.col("count_b"), F.lit(1)).otherwise(
            F.col("count_a") - F.col("count_b")
        ).cast("bigint")
    )


def audit_equality(a: DataFrame, b: DataFrame, compare: Sequence[str] | None = None,
                   exclude: Sequence[str] | None = None, precision: int = 0) -> DataFrame:
    """Rows of ``a`` not in ``b`` and of ``b`` not in ``a``, as distinct sets.

    ``which_diff`` is ``a_minus_b`` or ``b_minus_a``. Float columns are
    rounded to ``precision`` places first (0: no rounding).
    """
    if compare and exclude:
        raise ValueError("give compare or exclude, not both")
    cols = list(compare) if compare else [c for c in a.columns if c.lower() not in {e.lower() for e in exclude or ()}]
    float_types = {"float", "double"}
    types = dict(a.dtypes)

    def shape(df: DataFrame) -> DataFrame:
        exprs = []
        for c in cols:
            col = F.col(c)
            if precision and types.get(c) in float_types:
                col = F.round(col.cast("decimal(38,18)"), precision)
            exprs.append(col.alias(c))
        return df.select(*exprs)

    # One aggregation over both sides, each row tagged with its side: the
    # same set semantics as EXCEPT (NULLs equal), but a row repeated millions
    # of times is combined map-side instead of landing in one join task.
    tagged = shape(a).withColumn("_in_a", F.lit(True)).unionByName(shape(b).withColumn("_in_a", F.lit(False)))
    sides = tagged.groupBy(*cols).agg(F.max("_in_a").alias("_any_a"), F.min("_in_a").alias("_all_a"))
    which = F.when(F.col("_all_a"), F.lit("a_minus_b")).when(~F.col("_any_a"), F.lit("b_minus_a"))
    return sides.select(which.alias("which_diff"), *cols).where(F.col("which_diff").isNotNull())


def audit_expression(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows for which the predicate is false; NULL passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~pred)


def audit_exclusive_ranges(df: DataFrame, lower: str, upper: str, by: Sequence[str] = (),
                           gaps: str = "allowed", zero_length: bool = False) -> DataFrame:
    """Ranges that are empty, lack a bound, or break the gap rule with the next range.

    Within each group ranges are ordered by lower then upper, NULLs last.
    ``gaps``: ``allowed`` needs upper <= next lower, ``not_allowed`` equality,
    ``required`` upper < next lower.
    """
    rules = {"allowed": "<=", "not_allowed": "=", "required": "<"}
    if gaps not in rules:
        raise ValueError(f"gaps must be one of {sorted(rules)}")
    lo, hi = F.col(lower), F.col(upper)
    with_next = neighbour_value(df, list(by), [lo, hi], lower, "_next_lower")
    empty = (lo > hi) if zero_length else (lo >= hi)
    gap_ok = F.expr(f"`{upper}` {rules[gaps]} _next_lower")
    fail = lo.isNull() | hi.isNull() | empty | (F.col("_next_lower").isNotNull() & ~gap_ok)
    return with_next.where(fail).select(*by, lo.alias("lower_bound"), hi.alias("upper_bound"))


def audit_not_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct forbidden values that occur."""
    return df.where(F.col(col).isin(*values)).select(F.col(col).alias("value_field")).distinct()


def audit_not_constant(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values are all one value; all-NULL groups pass."""
    return (
        df.groupBy(*by)
        .agg(F.countDistinct(col).alias("_nd"), F.min(col).alias(col))
        .where("_nd = 1")
        .drop("_nd")
    )


def audit_not_empty_string(df: DataFrame, col: str, trim: bool = True) -> DataFrame:
    """Rows whose text equals '' (after trimming spaces when ``trim``)."""
    c = F.trim(F.col(col)) if trim else F.col(col)
    return df.where(c == F.lit(""))


def audit_not_null_proportion(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                              by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    share = (F.count(F.col(col)) / F.count(F.lit(1))).cast("double")
    return (
        df.groupBy(*by)
        .agg(share.alias("not_null_share"))
        .where((F.col("not_null_share") < at_least) | (F.col("not_null_share") > at_most))
    )


def audit_recency(df: DataFrame, col: str, unit: str, n: int, by: Sequence[str] = (),
                  as_of: Column | None = None, ignore_time: bool = False) -> DataFrame:
    """Groups whose newest ``col`` is NULL or older than ``as_of`` minus ``n`` units.

    ``as_of`` defaults to the newest value in the whole table, so results
    repeat; pass ``F.current_timestamp()`` for a live check. With
    ``ignore_time`` days are compared, and ``most_recent`` is a date.
    """
    newest = df.groupBy(*by).agg(F.max(col).alias("most_recent"))
    if as_of is None:
        kind = dict(df.dtypes)[col]
        if kind == "timestamp":
            # As a number, which no time zone changes on its way through Python.
            as_of = F.timestamp_micros(F.lit(df.agg(F.unix_micros(F.max(col))).first()[0]).cast("bigint"))
        else:
            as_of = F.lit(df.agg(F.max(col).cast("string")).first()[0]).cast(kind)
    limit = F.timestamp_add(unit.upper(), F.lit(-n), as_of)
    if ignore_time:
        newest, limit = newest.withColumn("most_recent", F.to_date("most_recent")), F.to_date(limit)
    return newest.where(F.col("most_recent").isNull() | (F.col("most_recent") < limit))


# Missing child keys up to this many are broadcast back to the child rows.
BROADCAST_MISSING_KEYS = 1_000_000


def audit_relationships(child: DataFrame, col: str, parent: DataFrame, field: str,
                        from_condition: str | None = None, to_condition: str | None = None,
                        broadcast_limit: int = BROADCAST_MISSING_KEYS) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has (duplicates kept).

    The anti-join runs on distinct child keys (combined map-side), so a key
    held by a large share of the child rows is one row per task there. The
    child rows of the missing keys are then fetched with a semi-join,
    broadcasting the missing keys when a bounded count says they are few.
    The missing keys are checkpointed, so they are found once.
    """
    checkpoint_root(child.sparkSession)
    c = child.where(from_condition) if from_condition else child
    p = parent.where(to_condition) if to_condition else parent
    rows = c.where(F.col(col).isNotNull())
    parent_keys = p.select(F.col(field).alias("_parent_key"))
    missing = rows.select(F.col(col).alias("_missing_key")).distinct().join(
        parent_keys, F.col("_missing_key") == F.col("_parent_key"), "left_anti").checkpoint()
    if missing.limit(broadcast_limit + 1).count() <= broadcast_limit:
        missing = F.broadcast(missing)
    return rows.join(missing, F.col(col) == F.col("_missing_key"), "left_semi").select(col)


def audit_sequential_values(df: DataFrame, col: str, step: int = 1, by: Sequence[str] = (),
                            unit: str | None = None) -> DataFrame:
    """Rows whose value is not the previous value (in order, per group) plus ``step``.

    With ``unit`` (e.g. ``day``, ``month``) values are dates or times, and a
    step is that unit. The first row of each group passes.
    """
    c = F.col(col)
    prev = f"previous_{col}"
    with_prev = neighbour_value(df, list(by), [c], col, prev, direction="previous")
    if unit is None:
        follows = c == F.col(prev) + step
    else:
        follows = c.cast("timestamp_ntz") == F.timestamp_add(unit.upper(), F.lit(step), F.col(prev).cast("timestamp_ntz"))
    return with_prev.where(F.col(prev).isNotNull() & ~follows).select(*by, col, prev)
