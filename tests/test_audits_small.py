"""Audits, neighbour lookups, table utilities and sell-out staging on small, hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from planlens.operators import audits
from planlens.operators.neighbours import neighbour_value


def _ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def _rows(df, *cols):
    return sorted(tuple(-10**9 if v is None else v for v in r) for r in df.select(*cols).collect())


def test_neighbour_matches_plain_window_with_a_hot_group(spark):
    rows = [(1, i, float(i % 7)) for i in range(300)] + [(2, 5, 1.0), (2, 5, 2.0), (None, 3, 0.0), (3, None, 1.0)]
    df = spark.createDataFrame(rows, "g int, x int, v double")
    got = neighbour_value(df, ["g"], [F.col("x")], "x", "nx")
    plain = df.withColumn("nx", F.lead("x").over(Window.partitionBy("g").orderBy(F.col("x").asc_nulls_last())))
    assert _rows(got, "g", "x", "nx") == _rows(plain, "g", "x", "nx")
    prev = neighbour_value(df, ["g"], [F.col("x")], "x", "px", direction="previous")
    plain_prev = df.withColumn("px", F.lag("x").over(Window.partitionBy("g").orderBy(F.col("x").asc_nulls_last())))
    assert _rows(prev, "g", "x", "px") == _rows(plain_prev, "g", "x", "px")


def test_neighbour_ungrouped(spark):
    df = spark.createDataFrame([(i,) for i in [5, 1, 30, 12, 12, 99]], "x int")
    got = neighbour_value(df, [], [F.col("x")], "x", "nx")
    assert sorted((r.x, r.nx) for r in got.collect()) == [(1, 5), (5, 12), (12, 12), (12, 30), (30, 99), (99, None)]


def test_exclusive_ranges(spark):
    ok = spark.createDataFrame([(1, 1, 3), (1, 3, 5), (2, 1, 2)], "k int, lo int, hi int")
    assert audits.audit_exclusive_ranges(ok, "lo", "hi", ["k"]).count() == 0
    bad = spark.createDataFrame([(1, 1, 4), (1, 3, 5), (1, 6, 6), (1, None, 9)], "k int, lo int, hi int")
    got = {(r.lower_bound, r.upper_bound) for r in audits.audit_exclusive_ranges(bad, "lo", "hi", ["k"]).collect()}
    assert got == {(1, 4), (6, 6), (None, 9)}
    gaps = spark.createDataFrame([(1, 1, 2), (1, 3, 4)], "k int, lo int, hi int")
    assert audits.audit_exclusive_ranges(gaps, "lo", "hi", ["k"], gaps="not_allowed").count() == 1
    assert audits.audit_exclusive_ranges(gaps, "lo", "hi", ["k"], gaps="required").count() == 0
    zero = spark.createDataFrame([(1, 1, 1), (1, 1, 2)], "k int, lo int, hi int")
    assert audits.audit_exclusive_ranges(zero, "lo", "hi", ["k"], zero_length=True).count() == 0


def test_sequential_values(spark):
    df = spark.createDataFrame([(1, 2), (1, 4), (1, 6), (2, 1), (2, 2), (2, 4)], "g int, v int")
    assert audits.audit_sequential_values(df.where("g = 1"), "v", 2, ["g"]).count() == 0
    got = [(r.g, r.v, r.previous_v) for r in audits.audit_sequential_values(df, "v", 1, ["g"]).collect()]
    assert sorted(got) == [(1, 4, 2), (1, 6, 4), (2, 4, 2)]


def test_at_least_one_and_not_constant(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None)], "f string, v int")
    assert [(r.f, r.n) for r in audits.audit_at_least_one(df, "v", ["f"]).collect()] == [("b", 1)]
    empty = spark.createDataFrame([], "f string, v int")
    assert audits.audit_at_least_one(empty, "v").count() == 1
    const = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", None)], "f string, v int")
    assert [r.f for r in audits.audit_not_constant(const, "v", ["f"]).collect()] == ["a"]


def test_range_values_and_proportion(spark):
    df = spark.createDataFrame([(-1,), (11,), (12,), (None,)], "id int")
    assert audits.audit_accepted_range(df, "id", -1, 11).count() == 1
    assert audits.audit_accepted_range(df, "id", -1, 11, inclusive=False).count() == 3
    vals = spark.createDataFrame([("GT",), ("gt",), (None,), ("gt",)], "c string")
    assert [(r.value_field, r.n_records) for r in audits.audit_accepted_values(vals, "c", ["GT"]).collect()] == [("gt", 2)]
    prop = spark.createDataFrame([(1, 1), (1, None), (2, 3)], "g int, v int")
    got = {r.g: r.not_null_share for r in audits.audit_not_null_proportion(prop, "v", 0.9, by=["g"]).collect()}
    assert got == {1: 0.5}


def test_rowcounts_and_relationships(spark):
    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "g int, v string")
    b = spark.createDataFrame([(1, "x"), (3, "q")], "g int, v string")
    eq = audits.audit_equal_rowcount(a, b, ["g"]).collect()
    assert [(r.g, r.count_a, r.count_b, r.diff) for r in eq] == [(1, 2, 1, 1)]
    fewer = audits.audit_fewer_rows_than(a, b).collect()
    assert [(r.count_a, r.count_b, r.delta) for r in fewer] == [(3, 2, 1)]
    orphans = audits.audit_relationships(a, "g", b, "g").collect()
    assert [r.g for r in orphans] == [2]
    assert audits.audit_relationships(a, "g", b, "g", from_condition="g = 1").count() == 0


def test_equality_with_precision(spark):
    a = spark.createDataFrame([("1", 0.123456789), ("2", 1.0)], "id string, x double")
    b = spark.createDataFrame([("1", 0.1234567), ("2", 1.0)], "id string, x double")
    assert audits.audit_equality(a, b, precision=4).count() == 0
    diff = audits.audit_equality(a, b, precision=8).collect()
    assert sorted(r.which_diff for r in diff) == ["a_minus_b", "b_minus_a"]
    assert audits.audit_equality(a, b, compare=["id"]).count() == 0
    with pytest.raises(ValueError):
        audits.audit_equality(a, b, compare=["id"], exclude=["x"])


def test_equality_and_relationships_match_brute_force_with_hot_keys(spark):
    # A hot key repeated many times on both sides, NULLs and a row on one side only.
    a_rows = [(1, "x")] * 400 + [(2, None), (None, None), (3, "y")]
    b_rows = [(1, "x")] * 300 + [(2, None), (4, "z"), (4, "z")]
    a = spark.createDataFrame(a_rows, "k int, v string").repartition(5)
    b = spark.createDataFrame(b_rows, "k int, v string").repartition(3)
    got = [(r.which_diff, r.k, r.v) for r in audits.audit_equality(a, b).collect()]
    want = sorted([("a_minus_b", k, v) for k, v in set(a_rows) - set(b_rows)]
                  + [("b_minus_a", k, v) for k, v in set(b_rows) - set(a_rows)], key=str)
    assert sorted(got, key=str) == want
    child = spark.createDataFrame([(5,)] * 500 + [(1,), (None,), (6,), (6,)], "k int").repartition(4)
    parent = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    want_orphans = sorted([5] * 500 + [6, 6])
    for limit in (0, 10):
        got = sorted(r.k for r in audits.audit_relationships(child, "k", parent, "k", broadcast_limit=limit).collect())
        assert got == want_orphans


def test_recency(spark):
    df = spark.createDataFrame([("GT", _ts(1)), ("GT", _ts(20)), ("MT", _ts(2)), ("OT", None)], "feed string, t timestamp_ntz")
    got = {r.feed for r in audits.audit_recency(df, "t", "day", 7, ["feed"]).collect()}
    assert got == {"MT", "OT"}


def test_stage_sellout_parses_padded_text_and_fails_on_junk(spark):
    from pyspark.errors import PySparkException

    from planlens.sources.staging import stage_sellout

    cols = "line_id bigint, feed string, year string, week string, distributor_id string, pcode string, " \
           "qty decimal(18,4), loaded_at timestamp_ntz"
    # Made-up feed rows: year and week as text with spaces and leading zeros, and a NULL year.
    good = spark.createDataFrame([
        (1, "GT", " 2024", " 07", "D1", "P1", None, _ts(1)),
        (2, "MT", "2024 ", "7", "D1", "P1", None, _ts(1)),
        (3, "GT", None, "07 ", "D1", "P1", None, _ts(1)),
    ], cols)
    rows = sorted((r.year or 0, r.week, r.channel) for r in stage_sellout(good).collect())
    assert rows == [(0, 7, "GT"), (2024, 7, "GT"), (2024, 7, "MT")]
    # A made-up malformed week must stop the run, not turn into NULL.
    bad = spark.createDataFrame([(4, "GT", "2024", "W7", "D1", "P1", None, _ts(1))], cols)
    with pytest.raises(PySparkException):
        stage_sellout(bad).collect()


def test_mart_tests_count_failures_in_one_pass(spark):
    from planlens.plans.mart_tests import MartTests, run_tests

    # Made-up mart rows: one NULL channel, one unknown channel, one key listed twice and a NULL-key pair.
    rows = [(2024, 1, "GT", "P1"), (2024, 1, "GT", "P1"), (2024, 1, "XX", "P2"),
            (2024, 1, None, "P3"), (2024, 2, "MT", None), (2024, 2, "MT", None), (2024, 3, "ALL", "P4")]
    df = spark.createDataFrame(rows, "year int, period int, channel string, pcode string")
    declared = {"m": MartTests(["channel", "pcode"], {"channel": ("GT", "MT", "ALL")},
                               [["year", "period", "channel", "pcode"], ["pcode"]])}
    got = {(r.test, r.columns): r.failures for r in run_tests(spark, {"m": df}, declared).collect()}
    assert got == {
        ("not_null", "channel"): 1,
        ("not_null", "pcode"): 2,
        ("accepted_values", "channel"): 1,
        ("unique_combination_of_columns", "year,period,channel,pcode"): 2,
        ("unique_combination_of_columns", "pcode"): 2,
    }


def test_recency_by_day_and_date_sequences(spark):
    # A quiet group whose last row came late on the limiting day is stale by the hour, not by the day.
    feed = spark.createDataFrame([("A", _ts(10, 20)), ("B", _ts(8, 3)), ("C", _ts(7, 23))], "feed string, at timestamp")
    assert _rows(audits.audit_recency(feed, "at", "day", 2, ["feed"]), "feed") == [("B",), ("C",)]
    assert _rows(audits.audit_recency(feed, "at", "day", 2, ["feed"], ignore_time=True), "feed") == [("C",)]
    months = spark.createDataFrame([(dt.date(2024, m, 1),) for m in (1, 2, 3, 5)], "month date")
    assert _rows(audits.audit_sequential_values(months, "month", unit="month"), "month") == [(dt.date(2024, 5, 1),)]


def test_metric_without_sites_reads_no_channel_master(spark, sf001):
    from planlens.plans import jobs

    def files(df):
        return {f.rsplit("/", 1)[-1] for f in df.inputFiles()}

    masters = {"distributors.parquet", "warehouse_links.parquet"}
    assert not masters & files(jobs.metric_mps(spark, sf001))
    assert masters <= files(jobs.metric_sta(spark, sf001))
