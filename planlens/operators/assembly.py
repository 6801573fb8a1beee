"""Assembling metrics into report rows.

Instead of building thirteen metric tables and joining them back together,
the anchored fact rows are aggregated once per (period, product, country)
into per-channel measure columns (the *wide* rows): one shuffle, however
many measures a mart asks for. The wide rows are then expanded in place
into the GT, MT and ALL report rows, which needs no further shuffle.

``wide_from_metrics`` makes the wide rows from the metric long table, for
callers that already hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


from planlens.config import DEFAULT_TENANT, Tenant
from planlens.operators.metrics import METRICS

KEY = ["year", "period", "pcode", "ct_id"]

# Which anchored rows feed each field of a metric (see planlens.operators.metrics): tested
# once a row, so that the sums compare no text.
_ROW_FLAGS = [
    "family IN ('period', 'header', 'snapshot') OR (family = 'trailing' AND in_period) AS counts",
    "CASE WHEN family IN ('period', 'first_week', 'trailing') THEN wk_rank END AS own_week",
    "family = 'trailing' AS in_13",
    "family = 'trailing' AND id <= 5 AS in_5",
]
_FIELD_ROWS = {"total": "counts", **{f"w{k}": f"own_week = {k}" for k in range(1, 6)}, "avg13": "in_13", "avg5": "in_5"}
_DIVISOR = {"avg13": "max(n13)", "avg5": "max(n5)"}


def _channels_of(metric: str) -> list[str | None]:
    if not METRICS[metric].channel:
        return [None]
    return ["GT", "MT", "EXP"] if metric == "fdis_plan" else ["GT", "MT"]


def _wide_name(metric: str, field: str, channel: str | None) -> str:
    return f"{metric}__{field}__{(channel or 'any').lower()}"


def wide_rows(anchored: DataFrame, measures: Sequence[tuple[str, str, str]],
              tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """One row per (year, period, pcode, ct_id) with a column per measure and channel.

    Quantities arrive as integer units (``Tenant.units_sql``). Period and
    week totals stay integer units (so channels add up exactly in
    ``expand_wide``); moving averages become doubles after the sum. Rows are
    summed per metric and channel before these become columns, so the work on
    a row does not grow with the number of columns.
    """
    fields = list(dict.fromkeys(field for _, _, field in measures))
    aggs = []
    for field in fields:
        expr = f"sum(CASE WHEN {_FIELD_ROWS[field]} THEN qty END)"
        if field in _DIVISOR:
            expr = f"{tenant.units_to_double_sql(expr)} / {_DIVISOR[field]}"
        aggs.append(F.expr(f"{expr} AS {field}"))
    # All rows of a product meet in one task first, so neither grouping nor a join by product moves
    # them again. The calendar bounds their number, as they are sums by week.
    rows = anchored.selectExpr(
        "anchor_year AS year", "anchor_period AS period", "pcode", "ct_id",
        "concat(metric, '__', coalesce(channel, 'any')) AS cell", *_ROW_FLAGS, "n13", "n5", "qty",
    ).repartition("pcode")
    return _pivot_cells(rows, measures, aggs)


def wide_from_metrics(long: DataFrame, measures: Sequence[tuple[str, str, str]],
                      tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """The rows of ``wide_rows`` from the metric long table, which has one row per key, metric and channel.

    Its totals are exact quantities held in doubles; they become integer units again.
    """
    aggs = []
    for field in dict.fromkeys(field for _, _, field in measures):
        value = field if field in _DIVISOR else f"CAST(round({field} * {10 ** tenant.quantity_scale}) AS BIGINT)"
        aggs.append(F.expr(f"max({value}) AS {field}"))
    rows = long.withColumn("cell", F.expr("concat(metric, '__', coalesce(channel, 'any'))")).repartition("pcode")
    return _pivot_cells(rows, measures, aggs)


def _pivot_cells(rows: DataFrame, measures: Sequence[tuple[str, str, str]], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate ``rows`` per key and cell (metric and channel), and make a column of each wanted field and cell."""
    fields = list(dict.fromkeys(field for _, _, field in measures))
    wanted = dict.fromkeys((metric, field, ch) for _, metric, field in measures for ch in _channels_of(metric))
    cells = list(dict.fromkeys(f"{metric}__{ch or 'any'}" for metric, _, ch in wanted))
    pivoted = rows.groupBy(*KEY).pivot("cell", cells).agg(*aggs)
    suffix = {field: f"_{field}" if len(fields) > 1 else "" for field in fields}
    return pivoted.select(*KEY, *[
        F.col(f"{metric}__{ch or 'any'}{suffix[field]}").alias(_wide_name(metric, field, ch))
        for metric, field, ch in wanted
    ])


def expand_wide(wide: DataFrame, measures: Sequence[tuple[str, str, str]],
                carry: Sequence[str] = (), tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """GT, MT and ALL rows from wide rows (no shuffle); missing measures are 0.

    GT and MT take their channel, ALL takes GT + MT, the export plan is added
    to all three, channel-less measures repeat, and a product without a
    country gets 0 everywhere. ``carry`` names extra columns to keep.
    Totals are added in integer units and converted once, so channel values
    that cancel give exactly 0.
    """
    cols = []
    for out, metric, field in measures:
        chans = _channels_of(metric)
        units = field not in _DIVISOR
        zero = "0L" if units else "0.0D"
        if chans == [None]:
            value = f"coalesce({_wide_name(metric, field, None)}, {zero})"
        else:
            gt = f"coalesce({_wide_name(metric, field, 'GT')}, {zero})"
            mt = f"coalesce({_wide_name(metric, field, 'MT')}, {zero})"
            value = f"if(takes_gt, {gt}, {zero}) + if(takes_mt, {mt}, {zero})"
            if "EXP" in chans:
                value = f"({value}) + coalesce({_wide_name(metric, field, 'EXP')}, {zero})"
        if units:
            value = tenant.units_to_double_sql(value)
        cols.append(f"CASE WHEN ct_id IS NULL THEN 0.0D ELSE {value} END AS {out}")
    # Flags spare every measure two comparisons of the channel's name.
    exploded = wide.selectExpr("*", "stack(3, 'GT', true, false, 'MT', false, true, 'ALL', true, true)"
                                    " AS (channel, takes_gt, takes_mt)")
    return exploded.selectExpr("year", "period", "channel", "pcode", "ct_id", *carry, *cols)


def report_rows(anchored: DataFrame, measures: Sequence[tuple[str, str, str]],
                tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Channel-expanded measure rows straight from anchored facts."""
    return expand_wide(wide_rows(anchored, measures, tenant), measures, tenant=tenant)


def activity_spine(long: DataFrame) -> DataFrame:
    """Distinct (year, period, pcode, ct_id) with activity in any metric."""
    return long.select(*KEY).distinct()


# The measures of the monthly mart, in column order.
MONTHLY_MEASURES = [
    ("salfo", "salfo", "total"),
    ("sta", "sta", "total"),
    ("avg13sta", "sta", "avg13"),
    ("avg5sta", "sta", "avg5"),
    ("std", "std", "total"),
    ("avg13std", "std", "avg13"),
    ("avg5std", "std", "avg5"),
    ("stm", "stm", "total"),
    ("avg13stm", "stm", "avg13"),
    ("avg5stm", "stm", "avg5"),
    ("fdos_plan", "fdos_plan", "total"),
    ("fdos_upd", "fdos_upd", "total"),
    ("fdis_plan", "fdis_plan", "total"),
    ("fdis_upd", "fdis_upd", "total"),
    ("fdis_conf", "fdis_conf", "total"),
    ("fdis_conf_upd", "fdis_conf_upd", "total"),
    ("mps", "mps", "total"),
    ("stock_subdist", "stock_dist", "total"),
    ("stock_ibn", "stock_ibn", "total"),
]

# The weekly view: base measures take their first-week value; the
# production schedule, averages and stock keep their period values.
WEEKLY_BASE = [
    ("salfo", "salfo", "w1"),
    ("sta", "sta", "w1"),
    ("std", "std", "w1"),
    ("stm", "stm", "w1"),
    ("fdos_plan", "fdos_plan", "w1"),
    ("fdos_upd", "fdos_upd", "w1"),
    ("fdis_plan", "fdis_plan", "w1"),
    ("fdis_upd", "fdis_upd", "w1"),
    ("fdis_conf", "fdis_conf", "w1"),
    ("fdis_conf_upd", "fdis_conf_upd", "w1"),
    ("mps", "mps", "total"),
    ("avg13sta", "sta", "avg13"),
    ("avg5sta", "sta", "avg5"),
    ("avg13std", "std", "avg13"),
    ("avg5std", "std", "avg5"),
    ("avg13stm", "stm", "avg13"),
    ("avg5stm", "stm", "avg5"),
    ("stock_subdist", "stock_dist", "total"),
    ("stock_ibn", "stock_ibn", "total"),
]
WEEKLY_WEEK_METRICS = ["fdos_upd", "fdis_plan", "mps", "fdis_conf", "fdis_conf_upd", "fdis_upd"]
WEEKLY_MEASURES = WEEKLY_BASE + [
    (f"{m}_w{k}", m, f"w{k}") for m in WEEKLY_WEEK_METRICS for k in range(1, 6)
]
