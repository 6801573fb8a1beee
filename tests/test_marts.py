"""Report requests against the full marts."""

import re

import pytest

from planlens.plans import jobs


@pytest.mark.parametrize("mart", ["monthly_mart", "weekly_mart"])
@pytest.mark.parametrize("year,period", [(2023, 1), (2024, 1), (2025, 6), (2026, 12)])
def test_rollup_of_one_period_equals_rollup_of_full_mart(spark, odd_dir, mart, year, period):
    # The report request reads only the requested period's facts; summing the
    # full mart must give the same rows, also at the calendar's first period
    # and across a year end.
    from planlens.plans import marts, reports
    from planlens.operators import metrics
    from planlens.sources.raw import RawTables

    raw = RawTables(spark, odd_dir)
    build = marts.monthly_mart if mart == "monthly_mart" else marts.weekly_mart
    full = build(metrics.anchored_facts(raw), raw.products, raw.hierarchy_names, raw.fiscal_weeks)
    for level in ("division", "subbrand"):
        want = reports.hierarchy_rollup(full, level, year, period, "ALL")
        got = jobs.hierarchy_rollup(spark, odd_dir, mart=mart, level=level, year=year, period=period, channel="ALL")
        assert got.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    if mart != "monthly_mart":
        return
    want = reports.hierarchy_rollup(full, "brand", year, period, "GT").withColumnRenamed("ket", "brand_id")
    got = jobs.sales_cover_slice(spark, odd_dir, year=year, period=period, channel="GT")
    want = want.select(*got.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


# Mart measure -> (metric job, its column, whether the metric has a channel).
MART_FROM_METRICS = {
    "salfo": ("metric_salfo", "salfo", True), "sta": ("metric_sta", "sta", True),
    "avg13sta": ("metric_sta", "avg13sta", True), "avg5sta": ("metric_sta", "avg5sta", True),
    "std": ("metric_std", "std", True), "avg13std": ("metric_std", "avg13std", True),
    "avg5std": ("metric_std", "avg5std", True), "stm": ("metric_stm", "stm", True),
    "avg13stm": ("metric_stm", "avg13stm", True), "avg5stm": ("metric_stm", "avg5stm", True),
    "fdos_plan": ("metric_fdos_plan", "fdos_plan", True), "fdos_upd": ("metric_fdos_upd", "fdos_upd", True),
    "fdis_plan": ("metric_fdis_plan", "fdis_plan", True), "fdis_upd": ("metric_fdis_upd", "fdis_upd", True),
    "fdis_conf": ("metric_fdis_conf", "fdis_conf", False),
    "fdis_conf_upd": ("metric_fdis_conf_upd", "fdis_conf_upd", False),
    "mps": ("metric_mps", "mps", False), "stock_subdist": ("metric_stock_dist", "stock_dist", True),
    "stock_ibn": ("metric_stock_ibn", "stock_ibn", True),
}


def test_monthly_mart_equals_composition_of_metric_queries(spark, odd_dir):
    # The mart computed in one pass must equal assembling it by hand from the
    # separate metric queries: spine of all keys, GT/MT/ALL, export added to
    # every channel, channel-less measures repeated, NULL country gives 0,
    # one row per product listing.
    import math

    import pandas as pd

    key4 = ["year", "period", "pcode", "ct_id"]
    tables = {j: getattr(jobs, j)(spark, odd_dir).toPandas() for j in {v[0] for v in MART_FROM_METRICS.values()}}
    spine = pd.concat([t[key4] for t in tables.values()]).drop_duplicates()
    parts = []
    for ch in ("GT", "MT", "ALL"):
        part = spine.copy()
        part["channel"] = ch
        for out, (job, col, has_channel) in MART_FROM_METRICS.items():
            t = tables[job]
            if has_channel:
                t = t[t["channel"].isin(["GT", "MT", "EXP"] if ch == "ALL" else [ch, "EXP"])]
            v = t.assign(v=t[col].astype(float).fillna(0.0)).groupby(key4, dropna=False)["v"].sum().rename(out)
            part = part.merge(v, left_on=key4, right_index=True, how="left")
            part[out] = part[out].fillna(0.0)
            part.loc[part["ct_id"].isna(), out] = 0.0
        parts.append(part)
    want = pd.concat(parts).merge(jobs.product_dimension(spark, odd_dir).toPandas()[["pcode"]], on="pcode")
    got = jobs.monthly_mart(spark, odd_dir).toPandas().rename(columns={"country_id": "ct_id"})
    key = ["year", "period", "channel", "pcode", "ct_id"]
    cols = list(MART_FROM_METRICS)
    a = want[key + cols].sort_values(key + cols, na_position="first").reset_index(drop=True)
    b = got[key + cols].sort_values(key + cols, na_position="first").reset_index(drop=True)
    assert len(a) == len(b) > 0
    assert (a[key].fillna("-").values == b[key].fillna("-").values).all()
    assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for c in cols for x, y in zip(a[c], b[c]))


def test_wide_rows_sum_each_field_once_for_all_metrics_and_channels(spark):
    from planlens.operators.assembly import WEEKLY_MEASURES, wide_rows

    schema = ("anchor_year int, anchor_period int, pcode string, ct_id string, metric string, channel string,"
              " family string, id long, in_period boolean, wk_rank long, n13 long, n5 long, qty long")
    key = (2025, 6, "P1", None)
    rows = [
        (*key, "sta", "GT", "trailing", 1, True, 1, 13, 5, 30_000),
        (*key, "sta", "GT", "trailing", 9, False, None, 13, 5, 100_000),
        (*key, "sta", "MT", "trailing", 2, True, 2, 13, 5, 20_000),
        (*key, "mps", None, "period", 1, True, 2, 13, 5, 7),
        (*key, "fdis_plan", "EXP", "period", 1, True, 1, 13, 5, 5),
        (*key, "fdis_plan", "gt", "period", 1, True, 1, 13, 5, 99),
        (2025, 7, "P1", None, "fdis_plan", None, "period", 1, True, 1, 13, 5, 99),
    ]
    wide = wide_rows(spark.createDataFrame(rows, schema), WEEKLY_MEASURES)
    first, second = wide.orderBy("period").collect()
    found = {name: value for name, value in first.asDict().items() if value is not None}
    assert found == {
        "year": 2025, "period": 6, "pcode": "P1", "sta__w1__gt": 30_000, "sta__avg13__gt": 1.0, "sta__avg5__gt": 0.6,
        "sta__avg13__mt": 2 / 13, "sta__avg5__mt": 0.4, "mps__total__any": 7, "mps__w2__any": 7,
        "fdis_plan__w1__exp": 5,
    }
    assert {name for name, value in second.asDict().items() if value is not None} == {"year", "period", "pcode"}
    # The sums made for each incoming row: one for each field, not one for each of the many columns.
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"THEN qty#\d+L? END", plan)) == len({field for _, _, field in WEEKLY_MEASURES})


def test_written_metrics_give_the_same_wide_rows_as_facts(spark):
    from planlens.operators.assembly import WEEKLY_MEASURES, expand_wide, wide_from_metrics, wide_rows
    from planlens.operators.metrics import aggregate_metrics

    schema = ("anchor_year int, anchor_period int, pcode string, ct_id string, metric string, channel string,"
              " family string, id long, in_period boolean, wk_rank long, n13 long, n5 long, qty long, n long")
    facts = spark.createDataFrame([
        (2025, 6, "P1", "C1", "sta", "GT", "trailing", 1, True, 1, 13, 5, 30_001, 1),
        (2025, 6, "P1", "C1", "sta", "MT", "trailing", 2, True, 2, 13, 5, -30_001, 1),
        (2025, 6, "P1", "C1", "fdis_plan", "EXP", "period", 1, True, 1, 13, 5, 5, 1),
        (2025, 6, "P1", None, "mps", None, "period", 1, True, 2, 13, 5, 7, 1),
        (2025, 7, "P2", "C1", "mps", None, "period", 1, True, 2, 13, 5, None, 1),
    ], schema)
    wide = wide_from_metrics(aggregate_metrics(facts), WEEKLY_MEASURES)
    assert wide.count() == 3  # one row for a product, period and country, not one for each channel
    want = expand_wide(wide_rows(facts, WEEKLY_MEASURES), WEEKLY_MEASURES)
    got = expand_wide(wide, WEEKLY_MEASURES)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    total = got.where("pcode = 'P1' AND ct_id = 'C1' AND channel = 'ALL'").first()
    assert total.sta == 3.0001 and total.fdis_plan == 0.0005
