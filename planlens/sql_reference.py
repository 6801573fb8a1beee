"""DuckDB statements of what the jobs return, keyed by job name.

Each is written independently of the Spark plan, over views named after the
raw tables, and the tests compare the jobs with them.
"""

from __future__ import annotations

from planlens.operators.audit_sql import AUDIT_SQL
from planlens.operators.dimensions import PRODUCT_DIMENSION_SQL, WAREHOUSE_CHANNEL_SQL
from planlens.operators.fiscal import PERIOD_WINDOW_SQL, PREVIOUS_PERIOD_SQL, WEEKS_PER_PERIOD_SQL
from planlens.operators.metric_sql import METRIC_SQL
from planlens.operators.table_sql import TABLE_SQL
from planlens.plans.report_sql import REPORT_SQL
from planlens.sources.staging_sql import STAGING_SQL

REFERENCE_SQL: dict[str, str] = {
    "period_window": PERIOD_WINDOW_SQL,
    "previous_period": PREVIOUS_PERIOD_SQL,
    "weeks_per_period": WEEKS_PER_PERIOD_SQL,
    "product_dimension": PRODUCT_DIMENSION_SQL,
    "warehouse_channel": WAREHOUSE_CHANNEL_SQL,
    **{f"metric_{name}": sql for name, sql in METRIC_SQL.items()},
    **STAGING_SQL,
    **AUDIT_SQL,
    **TABLE_SQL,
    **REPORT_SQL,
}
