"""The marts on a small planning year whose results were worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from planlens.operators.metrics import FACT_TABLES
from planlens.plans import jobs
from planlens.sources.schemas import RAW_SCHEMAS

UPLOAD = {"year_upload": 2024, "period_upload": 12}


def _plan(plan, year, week, pcode, site, qty, flag=None, **upload):
    return {"plan": plan, "year": year, "week": week, "pcode": pcode, "site_id": site, "qty": qty,
            "flag_proc": flag} | UPLOAD | upload


def _flow(flow, year, week, site, pcode, qty):
    return {"flow": flow, "year": year, "week": week, "wh_id": site, "pcode": pcode, "qty": qty}


def _stock(kind, week, site, qty):
    return {"site_type": kind, "year": 2025, "period": 1, "week": week, "pcode": "A", "site_id": site, "qty": qty}


def _product(pcode, division, country):
    return {"pcode": pcode, "div_id": division, "brand_id": "b1", "subbrand_id": "s1", "parent_id": "p1",
            "ct_id": country, "pcodename": pcode.lower()}


TABLES = {
    "fiscal_weeks": [
        {"year": year, "period": period, "week": week}
        for year, period, first, last in ((2024, 11, 45, 48), (2024, 12, 49, 52), (2025, 1, 1, 5), (2025, 2, 6, 9))
        for week in range(first, last + 1)
    ],
    "products": [_product("A", "v1", "120001"), _product("B", "v1", "120002"), _product("C", "v1", None),
                 _product("D", None, "120001")],
    "hierarchy_names": [
        {"level": "country", "code": "120001", "name": "Home"},
        {"level": "country", "code": "120002", "name": "Old"},
        {"level": "export_country", "code": "120002", "name": "Abroad"},
    ],
    "distributors": [{"distributor_id": d, "sls_div": c} for d, c in (("d1", "GT"), ("d2", "MT"), ("d3", "OT"))],
    "warehouse_links": [{"distributor_id": d, "wh_id": w} for d, w in
                        (("d1", "w1"), ("d1", "w1"), ("d2", "w2"), ("d1", ""))],
    "assortment": [{"distributor_id": "d1", "pcode": "A"}] * 2,
    "sellout_feed": [
        {"feed": "GT", "year": "0000002025", "week": " 01", "distributor_id": "d1", "pcode": "A", "qty": 65},
        {"feed": "MT", "year": "2025", "week": "03", "distributor_id": "d2", "pcode": "A", "qty": 130},
    ],
    "warehouse_flows": [
        _flow("omset", 2024, 52, "w1", "A", 50), _flow("omset", 2025, 1, "w1", "A", 30),
        _flow("omset", 2025, 5, "w1", "A", 50), _flow("omset", 2025, 2, "w2", "A", 65),
        _flow("omset", 2025, 1, "w1", "C", 10), _flow("omset", 2025, 1, "w1", "D", 10),
        _flow("fdis_actual", 2025, 1, "w1", "A", 130), _flow("fdis_update", 2025, 3, "w1", "A", 260),
    ],
    "stock_snapshots": [_stock("distributor", 5, "d1", 26), _stock("distributor", 4, "d1", 888),
                        _stock("distributor", 5, "d2", 666), _stock("warehouse", 5, "w1", 32),
                        _stock("warehouse", 5, "w2", 26)],
    "plan_lines": [
        _plan("salfo", 2025, 1, "A", "d1", 60), _plan("salfo", 2025, 2, "A", "d1", 40),
        _plan("salfo", 2025, 1, "A", "d2", 50), _plan("salfo", 2025, 1, "A", "d1", 999, period_upload=11),
        _plan("salfo", 2025, 1, "A", "d3", 777), _plan("fdos_d2", 2025, 1, "A", "d1", 40),
        _plan("fdis_marketing", 2025, 1, "A", "GT", 200), _plan("fdis_marketing", 2025, 2, "A", "MT", 50),
        _plan("fdis_marketing", 2025, 1, "B", "GT", 444), _plan("fdis_confirm", 2025, 1, "A", None, 100),
        _plan("mps", 2025, 1, "A", None, 10, 1), _plan("mps", 2025, 4, "A", None, 20, 1),
        _plan("mps", 2025, 1, "A", None, 333, 0), _plan("fdis_export", 2025, 1, "B", None, 70),
    ],
    "order_plans": [
        {"kind": "header", "period": 1, "pcode": "A", "distributor_id": "d1", "qty": 160} | UPLOAD,
        {"kind": "update", "year": 2025, "period": 1, "week": 2, "pcode": "A", "distributor_id": "d1", "qty": 100},
        {"kind": "update", "year": 2025, "period": 2, "week": 2, "pcode": "A", "distributor_id": "d1", "qty": 555},
    ],
    "confirm_days": [
        {"flag_proc": flag, "year": 2025, "week": 1, "pcode": "A"} | UPLOAD
        | {f"day{i}": v for i, v in enumerate(days, 1)}
        for flag, days in ((1, (1, 2, None, 4, 5, 6)), (0, (9,) * 6))
    ],
}


@pytest.fixture(scope="module")
def planning_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("planning")
    for name, rows in TABLES.items():
        schema = RAW_SCHEMAS[name]
        values = [
            tuple(
                Decimal(row[f.name]) if row.get(f.name) is not None and "decimal" in f.dataType.simpleString()
                else row.get(f.name)
                for f in schema
            )
            for row in rows
        ]
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _by_channel(mart, pcode, year=2025, period=1):
    rows = mart.where(f"pcode = '{pcode}' AND year = {year} AND period = {period}").collect()
    return {r["channel"]: r.asDict() for r in rows}


# Measures and KPIs of product A in 2025 period 1, as GT, MT, ALL.
MONTHLY = {
    "salfo": (100, 50, 150), "sta": (80, 65, 145), "avg13sta": (10, 5, 15), "avg5sta": (16, 13, 29),
    "std": (130, 0, 130), "avg13std": (10, 0, 10), "avg5std": (26, 0, 26),
    "stm": (65, 130, 195), "avg13stm": (5, 10, 15), "avg5stm": (13, 26, 39),
    "fdos_plan": (160, 0, 160), "fdos_upd": (100, 0, 100), "fdis_plan": (200, 50, 250), "fdis_upd": (260, 0, 260),
    "fdis_conf": (100, 100, 100), "fdis_conf_upd": (18, 18, 18), "mps": (30, 30, 30),
    "stock_subdist": (26, 0, 26), "stock_ibn": (32, 26, 58),
    "persen_salfo_vs_stm_gap": (-17.5, 160, 18), "persen_sl_salfo": (65, 260, 130),
    "persen_fdos_vs_sta_gap": (-40, 130, -6), "persen_sl_fdos": (50, 0, 90.625),
    "persen_fdos_upd_vs_sta": (80, 0, 145), "persen_fdis_vs_std_gap": (-35, -100, -48),
    "persen_sl_fdis": (65, 0, 52), "persen_fdis_upd_vs_std": (50, 0, 50),
    "persen_fdis_conf_vs_std": (130, 0, 130), "persen_fdis_plan_vs_fdis_conf": (50, 200, 40),
    "scd_ibn": (12, 12, 12), "scd_subdist": (12, 0, 4),
}


def test_monthly_mart(spark, planning_dir):
    mart = jobs.monthly_mart(spark, planning_dir).cache()
    assert mart.count() == 18
    rows = _by_channel(mart, "A")
    for column, expected in MONTHLY.items():
        got = tuple(rows[c][column] for c in ("GT", "MT", "ALL"))
        assert got == pytest.approx(expected), column
    earlier, later = _by_channel(mart, "A", 2024, 12)["GT"], _by_channel(mart, "A", 2025, 2)["GT"]
    assert (earlier["sta"], earlier["avg13sta"], earlier["avg5sta"]) == (50, 6.25, 10)
    assert (later["sta"], later["avg13sta"], later["avg5sta"]) == (0, 10, 10)
    for row in _by_channel(mart, "B").values():
        assert (row["fdis_plan"], row["persen_fdis_vs_std_gap"], row["country_name"]) == (70, -100, "Abroad")
    for row in _by_channel(mart, "C").values():
        assert not any(row[c] for c in MONTHLY)
    assert not _by_channel(mart, "D")


def test_weekly_mart(spark, planning_dir):
    mart = jobs.weekly_mart(spark, planning_dir).cache()
    assert mart.count() == 18
    row = _by_channel(mart, "A")["GT"]
    expected = {"salfo": 60, "sta": 30, "std": 130, "stm": 65, "fdos_plan": 40, "fdos_upd": 0, "fdis_plan": 200,
                "fdis_upd": 0, "mps": 30, "fdos_upd_w2": 100, "fdis_upd_w3": 260, "mps_w1": 10, "mps_w4": 20}
    assert {c: row[c] for c in expected} == expected


def test_period_in_progress_counts_full_weeks_only(spark, planning_dir):
    # Week 4 is running: eleven full weeks lie before it, and warehouses have reported no stock yet.
    mart = jobs.current_period_mart(spark, planning_dir, year=2025, week=4).cache()
    assert {(r.year, r.period, r.jml_week) for r in mart.collect()} == {(2025, 1, 5)}
    rows = _by_channel(mart, "A")
    expected = {"sta": (30, 65, 95), "avg13sta": (80 / 11, 65 / 11, 145 / 11), "avg5sta": (16, 13, 29),
                "stm": (65, 130, 195), "std": (130, 0, 130), "stock_subdist": (888, 0, 888), "stock_ibn": (0, 0, 0),
                "salfo": (100, 50, 150), "fdis_upd": (260, 0, 260), "fdos_plan": (160, 0, 160), "mps": (30, 30, 30)}
    for column, values in expected.items():
        assert tuple(rows[c][column] for c in ("GT", "MT", "ALL")) == pytest.approx(values), column


def test_rollup_recomputes_kpis_on_sums(spark, planning_dir):
    row = jobs.hierarchy_rollup(spark, planning_dir, level="brand", year=2025, period=1, channel="ALL").first()
    assert (row["fdis_plan"], row["std"], row["persen_sl_fdis"]) == (320, 130, 40.625)
    with pytest.raises(ValueError):
        jobs.hierarchy_rollup(spark, planning_dir, mart="daily_mart")


def test_trend_mart(spark, planning_dir):
    mart = jobs.trend_mart(spark, planning_dir)
    got = {}
    for r in mart.collect():
        got.setdefault((r["metric"], r["pcode"], r["submit_period"]), {})[r["channel"]] = r["value"]
    assert {k: tuple(v[c] for c in ("GT", "MT", "ALL")) for k, v in got.items()} == {
        ("SALFO", "A", 12): (100, 50, 150),
        ("SALFO", "A", 11): (999, 0, 999),
        ("FDOS", "A", 12): (160, 0, 160),
        ("FDIS", "A", 12): (200, 50, 250),
        ("FDIS", "B", 12): (70, 70, 70),
        ("MPS", "A", 12): (30, 30, 30),
        ("FDISCONF", "A", 12): (100, 100, 100),
    }


def test_period_marts_read_the_facts_once(spark, planning_dir):
    from planlens.operators.fiscal import period_window
    from planlens.plans import refresh
    from planlens.sources.raw import RawTables

    raw = RawTables(spark, str(planning_dir))
    made = refresh.period_marts(raw, period_window(raw.fiscal_weeks))
    monthly, weekly = (set(made[name][0].inputFiles()) for name in ("monthly_mart", "weekly_mart"))
    assert monthly == weekly
    assert not any(f"/{table}.parquet" in file for table in FACT_TABLES for file in monthly)


def test_superseded_plan_uploads_go_before_they_are_summed(spark):
    from planlens.operators.metrics import counted_plans

    window = spark.createDataFrame(
        [(2024, 12, 2025, 1, True), (2024, 12, 2024, 52, False), (None, None, 2024, 1, True)],
        "prev_year int, prev_period int, member_year int, member_week int, in_period boolean")
    plans = spark.createDataFrame(
        [(2025, 1, 2024, 12, 1.0), (2025, 1, 2024, 12, 1.0), (2025, 1, 2024, 11, 2.0), (2024, 52, 2024, 12, 3.0),
         (2024, 1, 2023, 12, 4.0), (None, 1, 2024, 12, 5.0)],
        "year int, week int, year_upload int, period_upload int, qty double")
    assert [row.qty for row in counted_plans(plans, window).collect()] == [1.0, 1.0]
