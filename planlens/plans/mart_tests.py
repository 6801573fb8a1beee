"""The marts' declared structural tests, run as one report.

Per mart, the not-null and accepted-value checks are conditional counts
inside the grouped count of the uniqueness key: one pass over the mart.
Output: one row per failing test with its failure count (violating rows
for not-null and accepted values, repeated keys for uniqueness).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.config import REPORT_CHANNELS
from planlens.plans.trend import TREND_METRICS


@dataclass(frozen=True)
class MartTests:
    not_null: Sequence[str]
    accepted: Mapping[str, Sequence[str]]
    unique: Sequence[Sequence[str]]


DECLARED = {
    "monthly_mart": MartTests(
        ["year", "period", "channel", "pcode"], {"channel": REPORT_CHANNELS},
        [["year", "period", "channel", "pcode", "country_id"]],
    ),
    "weekly_mart": MartTests(
        ["channel", "pcode"], {"channel": REPORT_CHANNELS},
        [["year", "period", "channel", "pcode", "country_id"]],
    ),
    "trend_mart": MartTests(
        ["metric", "channel", "target_period", "pcode"],
        {"channel": REPORT_CHANNELS, "metric": TREND_METRICS},
        [["metric", "channel", "target_year", "target_period", "submit_year", "submit_period", "pcode", "ct_id"]],
    ),
}


def run_tests(spark: SparkSession, marts: Mapping[str, DataFrame],
              declared: Mapping[str, MartTests] = DECLARED) -> DataFrame:
    """One row per failing test with its failure count.

    Per mart, the row checks (not-null, accepted values) are summed inside
    the grouping of the first uniqueness key, so one grouped pass answers
    them all; further uniqueness keys each take their own grouped count.
    """
    parts = []
    for mart, df in marts.items():
        tests = declared[mart]
        checks = [("not_null", c, F.col(c).isNull()) for c in tests.not_null]
        checks += [("accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(*vals))
                   for c, vals in tests.accepted.items()]
        first, *other_keys = tests.unique
        per_key = df.groupBy(*first).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(cond, 1)).alias(f"_t{i}") for i, (_, _, cond) in enumerate(checks)],
        )
        counted = per_key.agg(
            *[F.sum(f"_t{i}").alias(f"_t{i}") for i in range(len(checks))],
            F.count(F.when(F.col("_rows") > 1, 1)).alias("_dup"),
        )
        results = [(t, c, F.col(f"_t{i}")) for i, (t, c, _) in enumerate(checks)]
        results.append(("unique_combination_of_columns", ",".join(first), F.col("_dup")))
        parts.append(counted.select(F.explode(F.array(*[
            F.struct(F.lit(mart).alias("mart"), F.lit(t).alias("test"), F.lit(c).alias("columns"),
                     F.coalesce(v, F.lit(0)).cast("bigint").alias("failures"))
            for t, c, v in results
        ])).alias("r")).select("r.*"))
        for key in other_keys:
            repeated = df.groupBy(*key).count().where("count > 1").agg(F.count(F.lit(1)).alias("failures"))
            parts.append(repeated.select(
                F.lit(mart).alias("mart"), F.lit("unique_combination_of_columns").alias("test"),
                F.lit(",".join(key)).alias("columns"), F.col("failures").cast("bigint"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where("failures > 0")
