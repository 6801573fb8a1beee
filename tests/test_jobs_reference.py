"""Staging, calendar, dimension, audit and table-utility jobs against reference statements."""

import pytest
from compare import assert_same, duck

from planlens.operators.audit_sql import AUDIT_SQL
from planlens.operators.dimensions import PRODUCT_DIMENSION_SQL, WAREHOUSE_CHANNEL_SQL
from planlens.operators.fiscal import PERIOD_WINDOW_SQL, PREVIOUS_PERIOD_SQL, WEEKS_PER_PERIOD_SQL
from planlens.operators.table_sql import TABLE_SQL
from planlens.plans import jobs
from planlens.plans.report_sql import REPORT_SQL
from planlens.sources.staging_sql import STAGING_SQL

CASES = {
    "period_window": PERIOD_WINDOW_SQL,
    "previous_period": PREVIOUS_PERIOD_SQL,
    "weeks_per_period": WEEKS_PER_PERIOD_SQL,
    "product_dimension": PRODUCT_DIMENSION_SQL,
    "warehouse_channel": WAREHOUSE_CHANNEL_SQL,
    **{k: v for k, v in STAGING_SQL.items() if k != "sellout_stream_ingest"},
    **AUDIT_SQL,
    **TABLE_SQL,
    **REPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, sf01, name):
    assert_same(getattr(jobs, name)(spark, sf01), duck(sf01), CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), CASES[name])
