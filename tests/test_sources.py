"""Reading raw tables, and times that pass through Python."""

import datetime as dt

import pytest

from planlens.functions.times import wall_clock
from planlens.sources.raw import read_table
from planlens.sources.staging import text_to_int


def test_drifted_columns_fail_at_load(spark, sf001, tmp_path):
    table = read_table(spark, sf001, "warehouse_links")
    table.withColumnRenamed("wh_id", "warehouse").write.parquet(str(tmp_path / "warehouse_links.parquet"))
    with pytest.raises(ValueError, match="wh_id is missing"):
        read_table(spark, str(tmp_path), "warehouse_links")


def test_wall_clock_ignores_the_session_zone(spark):
    noon = dt.datetime(2025, 1, 2, 12, 0, 0, 5)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(wall_clock(noon)).first()[0] == noon
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_to_int_matches_each_text_once(spark):
    # Feed text made up for this test.
    rows = spark.createDataFrame([(" 2025",), ("007 ",), ("+5",), ("-0012",), ("0" * 20 + "3",), (None,)], "a string")
    parsed = rows.select(text_to_int("a").alias("n"))
    assert [row.n for row in parsed.collect()] == [2025, 7, 5, -12, 3, None]
    plan = parsed._jdf.queryExecution().analyzed().toString().upper()
    assert plan.count("RLIKE") + plan.count("REGEXP_REPLACE") == 1


@pytest.mark.parametrize("text", ["x", "", "1.5", "2147483648", "\t5"])
def test_text_to_int_stops_at_other_text(spark, text):
    # Malformed text made up for this test.
    with pytest.raises(Exception, match="is not an integer"):
        spark.createDataFrame([(text,)], "a string").select(text_to_int("a").alias("n")).collect()
