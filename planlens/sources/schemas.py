"""Declared schemas of the raw planning tables.

Every read goes through these, so a file whose columns or types drift fails
at load instead of producing silently different numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QTY = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L = StringType(), IntegerType(), LongType()

RAW_SCHEMAS: dict[str, StructType] = {
    "fiscal_weeks": _schema(("year", I), ("period", I), ("week", I)),
    "hierarchy_names": _schema(("level", S), ("brand_id", S), ("code", S), ("name", S)),
    "products": _schema(
        ("pcode", S), ("div_id", S), ("brand_id", S), ("subbrand_id", S),
        ("parent_id", S), ("ct_id", S), ("pcodename", S),
    ),
    "distributors": _schema(("distributor_id", S), ("sls_div", S)),
    "warehouse_links": _schema(("distributor_id", S), ("wh_id", S)),
    "assortment": _schema(("distributor_id", S), ("pcode", S)),
    "sellout_feed": _schema(
        ("line_id", L), ("feed", S), ("year", S), ("week", S), ("distributor_id", S),
        ("pcode", S), ("qty", QTY), ("loaded_at", TimestampNTZType()),
    ),
    "warehouse_flows": _schema(
        ("line_id", L), ("flow", S), ("year", I), ("week", I), ("wh_id", S),
        ("pcode", S), ("qty", QTY), ("loaded_at", TimestampNTZType()),
    ),
    "stock_snapshots": _schema(
        ("site_type", S), ("year", I), ("period", I), ("week", I), ("pcode", S),
        ("site_id", S), ("qty", QTY),
    ),
    "plan_lines": _schema(
        ("plan", S), ("year_upload", I), ("period_upload", I), ("flag_proc", I),
        ("year", I), ("week", I), ("pcode", S), ("site_id", S), ("qty", QTY),
    ),
    "order_plans": _schema(
        ("kind", S), ("year_upload", I), ("period_upload", I), ("year", I),
        ("period", I), ("week", I), ("pcode", S), ("distributor_id", S), ("qty", QTY),
    ),
    "confirm_days": _schema(
        ("year_upload", I), ("period_upload", I), ("flag_proc", I), ("year", I),
        ("week", I), ("pcode", S),
        *[(f"day{n}", QTY) for n in range(1, 7)],
    ),
    # General-purpose tables used by the audit and table-utility jobs.
    "events": _schema(
        ("event_id", L), ("ts", TimestampNTZType()), ("user_id", L),
        ("event_type", S), ("value", DoubleType()), ("props", S),
    ),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
}

PLANNING_TABLES = (
    "plan_lines", "order_plans", "confirm_days", "warehouse_flows", "sellout_feed",
    "stock_snapshots", "products", "hierarchy_names", "distributors",
    "warehouse_links", "assortment", "fiscal_weeks",
)
