"""Reports on brands and forecasts against plain loops over a few rows."""

from __future__ import annotations

import random
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from planlens.plans import jobs, planning_reports, reports, trend
from planlens.sources.raw import RawTables
from planlens.sources.schemas import RAW_SCHEMAS


def test_sales_growth_compares_with_calendar_periods(spark):
    rng = random.Random(1)
    # Period 2 of 2024 is missing from the calendar.
    periods = [(y, p) for y in (2023, 2024, 2025) for p in (1, 2, 3) if (y, p) != (2024, 2)]
    rows = [
        (y, p, c, rng.choice(["a", "b", None]), *(rng.randint(-8, 8) / 4 for _ in range(3)))
        for y, p in periods for c in ("GT", "ALL") for _ in range(rng.randint(0, 3))
    ]
    mart = spark.createDataFrame(rows, "year int, period int, channel string, brand_id string, sta double, std double, stm double")
    weeks = spark.createDataFrame([(y, p, w) for y, p in periods for w in (1, 1, 2)], "year int, period int, week int")
    got = {tuple(r[:5]): tuple(r[5:]) for r in reports.sales_growth(mart, weeks).collect()}

    def total(which, channel, brand, at):
        return sum(r[4 + at] for r in rows if r[2:4] == (channel, brand) and which(r[0], r[1]))

    want = {}
    for y, p, c, b, *_ in rows:
        before = periods[periods.index((y, p)) - 1] if (y, p) != periods[0] else None
        last = (y - 1, p) if (y - 1, p) in periods else None
        for at, m in enumerate(reports.SALES):
            value = total(lambda i, j: (i, j) == (y, p), c, b, at)
            previous = total(lambda i, j: (i, j) == before, c, b, at) if before else None
            year_ago = total(lambda i, j: (i, j) == last, c, b, at) if last else None
            ytd = total(lambda i, j: i == y and j <= p, c, b, at)
            ytd_ago = total(lambda i, j: i == y - 1 and j <= p, c, b, at) if last else None
            change = [
                None if base is None else 0 if base == 0 else (v - base) / base * 100
                for v, base in ((value, previous), (value, year_ago), (ytd, ytd_ago))
            ]
            want[y, p, c, b, m] = (value, previous, year_ago, ytd, ytd_ago, *change)
    assert got == want


def _table(spark, name, rows):
    names = RAW_SCHEMAS[name].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS[name])


def test_forecast_trend_adds_equal_listings_and_keeps_null_sides_apart(spark):
    def line(pcode, site, qty):
        return {"plan": "salfo", "year_upload": 2025, "period_upload": 1, "year": 2025, "week": 6, "pcode": pcode,
                "site_id": site, "qty": None if qty is None else Decimal(qty)}

    product = {"div_id": "v", "brand_id": "b", "ct_id": "120001"}
    raw = SimpleNamespace(
        plan_lines=_table(spark, "plan_lines", [
            line("A", "d1", 5), line("A", "d2", 7), line("B", "d1", None), line("C", "d1", None), line("C", "d2", 4),
            line("D", "d1", None), line("D", "d2", None)]),
        products=_table(spark, "products", [
            product | {"pcode": "A", "pcodename": "x"}, product | {"pcode": "A", "pcodename": "y"},
            product | {"pcode": "A", "brand_id": None}, *(product | {"pcode": p} for p in "BCD")]),
        distributors=_table(spark, "distributors", [{"distributor_id": "d1", "sls_div": "GT"},
                                                    {"distributor_id": "d2", "sls_div": "MT"}]),
        fiscal_weeks=_table(spark, "fiscal_weeks", [{"year": 2025, "period": 2, "week": 6}]),
    )
    got: dict = {}
    for r in trend.trend_mart(raw, ("SALFO",)).collect():
        got.setdefault((r.pcode, r.brand_id), {})[r.channel] = r.value
    assert {k: (v["GT"], v["MT"], v["ALL"]) for k, v in got.items()} == {
        ("A", "b"): (10, 14, 24), ("A", None): (5, 7, 12), ("B", "b"): (None, 0, None), ("C", "b"): (0, 4, 4),
        ("D", "b"): (0, 0, 0),
    }


def test_demand_forecast_smooths_every_series(spark):
    rng = random.Random(2)
    weeks = [(2024, 51), (2024, 52), *((2025, w) for w in range(1, 9))]
    feed = []
    for channel, pcode in (("GT", "A"), ("MT", "A"), ("GT", "B"), ("GT", "gone")):
        for year, week in rng.sample(weeks[2:] if pcode == "B" else weeks, 5):
            feed += [(channel, pcode, year, week, rng.choice([None, -3, 5, 8])) for _ in range(rng.randint(1, 2))]
    feed.append(("MT", "B", 2025, 8, 4))
    raw = SimpleNamespace(
        sellout_feed=_table(spark, "sellout_feed", [
            {"feed": c, "pcode": p, "year": str(y), "week": f" {w:02}", "qty": None if q is None else Decimal(q)}
            for c, p, y, w, q in feed]),
        products=_table(spark, "products", [{"pcode": p, "div_id": "v"} for p in "AAB"] + [{"pcode": "gone"}]),
        fiscal_weeks=_table(spark, "fiscal_weeks", [{"year": y, "week": w, "period": 1} for y, w in weeks * 2]),
    )
    got = {(r.channel, r.pcode): tuple(r[2:]) for r in planning_reports.demand_forecast(raw).collect()}
    feed = [row for row in feed if row[1] != "gone"]
    newest = max(weeks.index(row[2:4]) for row in feed)
    assert set(got) == {row[:2] for row in feed}
    for key, result in got.items():
        own = [(weeks.index(row[2:4]), row[4] or 0) for row in feed if row[:2] == key]
        demand = [sum(q for at, q in own if at == w) for w in range(min(own)[0], newest + 1)]
        tried = []
        for alpha in (tenth / 10 for tenth in range(1, 10)):
            level, errors = demand[0], 0
            for value in demand[1:]:
                errors += (value - level) ** 2
                level += alpha * (value - level)
            tried.append((errors, alpha, level))
        errors, alpha, level = min(tried)
        assert result == pytest.approx((len(demand), alpha, level, (errors / max(len(demand) - 1, 1)) ** 0.5))


def test_double_counts_add_up(spark, sf01):
    raw = RawTables(spark, sf01)
    once = raw.products.groupBy("pcode").agg(*[F.min(c).alias(c) for c in raw.products.columns[1:]])
    for products in (raw.products, once):
        tables = RawTables(spark, sf01, {"products": products})
        rows = planning_reports.double_count_report(tables, jobs.build_monthly_mart(tables)).collect()
        assert len(rows) == 4 * 48
        assert all(r.reported == r.true_qty + r.resent_qty + r.both_channels_qty + r.listings_qty for r in rows)
        assert any(r.resent_qty for r in rows) and any(r.both_channels_qty for r in rows)
    assert not any(r.listings_qty for r in rows)


def test_tenants_are_found_in_the_catalog(spark):
    columns = "year string, week string, qty decimal(18,4)"
    for schema, table, rows in (
        ("tenants_a", "T_feed", [("2025", "1", 2), ("2025", " 01", 3), (None, "1", None)]),
        ("tenants_a", "t_feed_mt", [("2025", "2", 5)]), ("tenants_b", "t_feed", [("2025", "9", 7)]),
        ("tenants_b", "other", [("2025", "1", 99)]), ("elsewhere", "t_feed", [("2025", "1", 99)]),
    ):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        spark.createDataFrame([(y, w, q and Decimal(q)) for y, w, q in rows], columns).write.saveAsTable(f"{schema}.{table}")
    weeks = spark.createDataFrame([(2025, 1, 1), (2025, 1, 1), (2025, 1, 2)], "year int, period int, week int")
    got = {tuple(r) for r in planning_reports.tenant_sellout(spark, weeks, "TENANTS%", "t_feed%").collect()}
    assert got == {
        ("tenants_a", "GT", 2025, 1, 2, 5), ("tenants_a", "GT", None, None, 1, 0), ("tenants_a", "MT", 2025, 1, 1, 5),
        ("tenants_b", "GT", None, None, 1, 7),
    }
