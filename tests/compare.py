"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "fiscal_weeks", "hierarchy_names", "products", "distributors", "warehouse_links", "assortment",
    "sellout_feed", "warehouse_flows", "stock_snapshots", "plan_lines", "order_plans", "confirm_days",
    "events", "pages", "orders", "lineitem",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _exact(v):
    """Value used to pair rows: text, integers, dates; numbers are compared apart."""
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _split(record, columns, numeric):
    """(exact part, numeric part) of one row; ``numeric`` names the float and decimal columns."""
    exact, numbers = [], []
    for c in columns:
        v = record[c]
        if c in numeric and v is not None:
            numbers.append(float(v))
            exact.append("<number>")
        else:
            exact.append(_exact(v))
    return tuple(exact), tuple(numbers)


def _close(a: float, b: float, rel: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel)


def _group(records, columns, numeric):
    groups: dict = {}
    for r in records:
        exact, numbers = _split(r, columns, numeric)
        groups.setdefault(exact, []).append(numbers)
    for v in groups.values():
        v.sort()
    return groups


def assert_same(spark_df, con, sql: str, places: int = 9, columns=None):
    """Both sides hold the same multiset of rows.

    Rows are paired on their exact columns (text, integers, dates, NULLs);
    within a pairing, numeric columns must agree to a relative tolerance of
    10**-places. Returns the row count.
    """
    columns = columns or spark_df.columns
    rel = 10.0 ** -places
    got_rows = [r.asDict() for r in spark_df.select(*columns).collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want_rows = [dict(zip(names, row)) for row in cur.fetchall()]
    numeric = {f.name for f in spark_df.schema.fields
               if f.dataType.typeName() in ("float", "double", "decimal")}
    got, want = _group(got_rows, columns, numeric), _group(want_rows, columns, numeric)
    missing = [k for k in want if len(want[k]) != len(got.get(k, []))]
    extra = [k for k in got if k not in want]
    assert not missing and not extra, (
        f"{len(missing)} row groups differ in count, {len(extra)} extra;"
        f" e.g. missing {missing[:2]} extra {extra[:2]}"
    )
    for k, want_numbers in want.items():
        for a, b in zip(want_numbers, got[k]):
            assert all(_close(x, y, rel) for x, y in zip(a, b)), f"values differ for {k}: want {a}, got {b}"
    return len(got_rows)
