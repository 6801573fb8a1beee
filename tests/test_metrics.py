"""The metric engine against join-by-join reference statements."""

import pytest
from compare import assert_same, duck

from planlens.operators.metric_sql import METRIC_SQL
from planlens.operators.metrics import ALL_METRICS, metric_long, metric_table
from planlens.sources.raw import RawTables


@pytest.fixture(scope="module")
def long_sf01(spark, sf01):
    long = metric_long(RawTables(spark, sf01)).cache()
    yield long
    long.unpersist()


@pytest.mark.parametrize("name", ALL_METRICS)
def test_metric_matches_reference(spark, sf01, long_sf01, name):
    n = assert_same(metric_table(long_sf01, name), duck(sf01), METRIC_SQL[name])
    assert n > 0


@pytest.mark.parametrize("name", ALL_METRICS)
def test_metric_on_odd_rows(spark, odd_dir, name):
    long = metric_long(RawTables(spark, odd_dir), [name])
    assert_same(metric_table(long, name), duck(odd_dir), METRIC_SQL[name])
