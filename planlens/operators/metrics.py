"""The thirteen plan, actual and stock metrics, computed in one pass.

Every metric is a sum of a quantity per reporting period (anchor), channel
and product, over fact rows picked by the period window. They differ only
in how a fact row reaches its anchors:

* ``period``     – the row's week is one of the anchor's own weeks; plans
  also need the vintage: uploaded in the anchor's previous period.
* ``first_week`` – as ``period``, but only the anchor's first week.
* ``trailing``   – the row's week is anywhere in the anchor's 13-week
  window (sales and deliveries, which also feed moving averages).
* ``snapshot``   – the row's week is the anchor's last calendar week (stock).
* ``header``     – period-grain plan headers: the vintage and the target
  period decide, there is no week.

and in how a row gets its channel: through its distributor, through its
warehouse, from a label on the row itself, or none at all.

So the engine stacks all fact tables into one long relation (one scan per
table), routes channels with one join, pre-aggregates to week grain, joins
products, picks anchors with one join against the (broadcast) window and
aggregates once. The result is the *metric long table*: one row per
anchor, metric, channel, product code and country, with the period total,
week 1-5 totals and 13/5-week averages.

Scale notes: pre-aggregation happens before the product join and before
the window fan-out, so a hot product (a large share of all fact rows)
reaches them as a few rows per week and channel, not as its raw lines, and
the 13-fold copy to trailing anchors works on week totals; the window has
a proven bound (at most 13 rows per fiscal period) and is broadcast; every
other join is left to Spark's size-based choice and AQE.
"""

from __future__ import annotations

from functools import reduce

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.config import DEFAULT_TENANT, Tenant
from planlens.operators.dimensions import broadcast_channels, channel_distributors, warehouse_channel
from planlens.operators.fiscal import period_window
from planlens.sources.staging import stage_assortment, stage_products, text_to_int


@dataclass(frozen=True)
class MetricSpec:
    name: str
    weeks: int          # how many week columns (w1..wN) the metric reports
    channel: bool       # whether the metric is split by channel
    averages: bool = False
    zero: bool = False  # whether a measure fed only NULLs is 0


METRICS: dict[str, MetricSpec] = {
    m.name: m
    for m in [
        MetricSpec("salfo", 1, True),
        MetricSpec("sta", 1, True, averages=True),
        MetricSpec("std", 1, True, averages=True),
        MetricSpec("stm", 1, True, averages=True),
        MetricSpec("fdos_plan", 1, True, zero=True),
        MetricSpec("fdos_upd", 5, True),
        MetricSpec("fdis_plan", 5, True),
        MetricSpec("fdis_upd", 5, True),
        MetricSpec("fdis_conf", 5, False),
        MetricSpec("fdis_conf_upd", 5, False),
        MetricSpec("mps", 5, False),
        MetricSpec("stock_dist", 0, True),
        MetricSpec("stock_ibn", 0, True),
    ]
}

ALL_METRICS = tuple(METRICS)

# plan label in plan_lines -> (metric, family, channel route)
_PLAN_ROUTES = {
    "salfo": ("salfo", "period", "distributor"),
    "fdos_d2": ("fdos_plan", "first_week", "distributor"),
    "fdis_marketing": ("fdis_plan", "period", "direct"),
    "fdis_export": ("fdis_plan", "period", "direct"),
    "fdis_confirm": ("fdis_conf", "period", "none"),
    "mps": ("mps", "period", "none"),
}
# flow label in warehouse_flows -> (metric, family)
_FLOW_ROUTES = {
    "omset": ("sta", "trailing"),
    "fdis_actual": ("std", "trailing"),
    "fdis_update": ("fdis_upd", "period"),
}

# Metrics whose rows take their channel from the distributor or the warehouse they name.
DISTRIBUTOR_METRICS = {"salfo", "fdos_plan", "fdos_upd", "stock_dist"}
WAREHOUSE_METRICS = {"sta", "std", "fdis_upd", "stock_ibn"}

_FACT_COLUMNS = [
    "metric", "family", "vintage", "check_period", "route", "site", "gate",
    "year", "week", "year_upload", "period_upload", "fact_period", "pcode", "qty", "n",
]

# Product listings up to this many rows are broadcast to the week-grain
# facts: code and country only, about 60 bytes a row in the hashed relation,
# so at most about 30 MB per executor. Beyond it Spark joins them on its own
# terms (the facts are already one row per product and week by then).
BROADCAST_PRODUCT_ROWS = 500_000


def _case(key: str, mapping: dict[str, str]) -> str:
    """SQL ``CASE`` mapping string labels of column ``key`` to string values."""
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {key} {arms} END"


def _std(df: DataFrame, **cols: str) -> DataFrame:
    """Project a fact table onto the common long-fact columns (SQL expressions)."""
    defaults = {
        "vintage": "false", "check_period": "false", "gate": "CAST(NULL AS STRING)",
        "year_upload": "CAST(NULL AS INT)", "period_upload": "CAST(NULL AS INT)",
        "fact_period": "CAST(NULL AS INT)", "site": "CAST(NULL AS STRING)",
        "n": "CAST(1 AS BIGINT)",
    }
    defaults.update(cols)
    return df.selectExpr(*[f"{defaults[c]} AS {c}" if c in defaults else c for c in _FACT_COLUMNS])


def _qty(col: str, tenant: Tenant) -> str:
    """A quantity column as exact integer units (see ``Tenant.units_sql``)."""
    return tenant.units_sql(col)


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def plan_facts(plan_lines: DataFrame, metrics: set[str], tenant: Tenant) -> DataFrame | None:
    plans = [p for p, (m, _, _) in _PLAN_ROUTES.items() if m in metrics]
    if not plans:
        return None
    rows = plan_lines.where(
        f"plan IN {_in(plans)} AND (plan <> 'mps' OR flag_proc = 1)"
        " AND (plan <> 'fdis_marketing' OR site_id IN ('GT', 'MT'))"
    )
    return _std(
        rows,
        metric=_case("plan", {p: _PLAN_ROUTES[p][0] for p in plans}),
        family=_case("plan", {p: _PLAN_ROUTES[p][1] for p in plans}),
        route=_case("plan", {p: _PLAN_ROUTES[p][2] for p in plans}),
        vintage="true",
        site="CASE WHEN plan = 'fdis_export' THEN 'EXP' ELSE site_id END",
        gate=f"CASE plan WHEN 'fdis_marketing' THEN '{tenant.local_country}'"
        f" WHEN 'fdis_export' THEN '{tenant.export_country}' END",
        year_upload="year_upload",
        period_upload="period_upload",
        qty=_qty("qty", tenant),
    )


def order_facts(order_plans: DataFrame, metrics: set[str], tenant: Tenant) -> DataFrame | None:
    kinds = {}
    if "fdos_plan" in metrics:
        kinds["header"] = ("fdos_plan", "header")
    if "fdos_upd" in metrics:
        kinds["update"] = ("fdos_upd", "period")
    if not kinds:
        return None
    return _std(
        order_plans.where(f"kind IN {_in(kinds)}"),
        metric=_case("kind", {k: v[0] for k, v in kinds.items()}),
        family=_case("kind", {k: v[1] for k, v in kinds.items()}),
        route="'distributor'",
        site="distributor_id",
        vintage="kind = 'header'",
        check_period="kind = 'update'",
        year_upload="year_upload",
        period_upload="period_upload",
        fact_period="period",
        qty=_qty("qty", tenant),
    )


def confirmation_facts(confirm_days: DataFrame, metrics: set[str], tenant: Tenant) -> DataFrame | None:
    if "fdis_conf_upd" not in metrics:
        return None
    day_sum = " + ".join(f"coalesce({_qty(f'day{n}', tenant)}, 0L)" for n in range(1, 7))
    return _std(
        confirm_days.where("flag_proc = 1"),
        metric="'fdis_conf_upd'",
        family="'period'",
        route="'none'",
        vintage="true",
        year_upload="year_upload",
        period_upload="period_upload",
        qty=day_sum,
    )


def flow_facts(warehouse_flows: DataFrame, metrics: set[str], tenant: Tenant) -> DataFrame | None:
    flows = [f for f, (m, _) in _FLOW_ROUTES.items() if m in metrics]
    if not flows:
        return None
    return _std(
        warehouse_flows.where(f"flow IN {_in(flows)}"),
        metric=_case("flow", {f: _FLOW_ROUTES[f][0] for f in flows}),
        family=_case("flow", {f: _FLOW_ROUTES[f][1] for f in flows}),
        route="'warehouse'",
        site="wh_id",
        qty=_qty("qty", tenant),
    )


def sellout_facts(sellout_feed: DataFrame, metrics: set[str], tenant: Tenant) -> DataFrame | None:
    if "stm" not in metrics:
        return None
    parsed = sellout_feed.select(
        text_to_int("year").alias("year"), text_to_int("week").alias("week"), "feed", "pcode", "qty"
    )
    return _std(
        parsed,
        metric="'stm'",
        family="'trailing'",
        route="'direct'",
        site="feed",
        qty=_qty("qty", tenant),
    )


def stock_facts(stock_snapshots: DataFrame, assortment: DataFrame, metrics: set[str],
                tenant: Tenant) -> DataFrame | None:
    types = {}
    if "stock_dist" in metrics:
        types["distributor"] = ("stock_dist", "distributor")
    if "stock_ibn" in metrics:
        types["warehouse"] = ("stock_ibn", "warehouse")
    if not types:
        return None
    rows = stock_snapshots.where(f"site_type IN {_in(types)}")
    if "distributor" in types:
        # Distributor stock counts only for allow-listed (distributor, product)
        # pairs. One left join against the distinct allow-list keeps a single
        # scan of the snapshots for both stock metrics.
        allow = stage_assortment(assortment).selectExpr(
            "'distributor' AS allow_type", "distributor_id AS allow_site", "pcode AS allow_pcode",
            "true AS allowed",
        )
        rows = rows.join(
            allow,
            (F.col("site_type") == F.col("allow_type"))
            & (F.col("site_id") == F.col("allow_site"))
            & (F.col("pcode") == F.col("allow_pcode")),
            "left",
        ).where("site_type <> 'distributor' OR allowed IS NOT NULL")
    return _std(
        rows,
        metric=_case("site_type", {k: v[0] for k, v in types.items()}),
        family="'snapshot'",
        route=_case("site_type", {k: v[1] for k, v in types.items()}),
        site="site_id",
        qty=_qty("qty", tenant),
    )


# Raw fact table -> the metrics it feeds.
FACT_TABLES = {
    "plan_lines": ("salfo", "fdos_plan", "fdis_plan", "fdis_conf", "mps"),
    "order_plans": ("fdos_plan", "fdos_upd"),
    "confirm_days": ("fdis_conf_upd",),
    "warehouse_flows": ("sta", "std", "fdis_upd"),
    "sellout_feed": ("stm",),
    "stock_snapshots": ("stock_dist", "stock_ibn"),
}


def fact_tables(metrics) -> list[str]:
    """The raw fact tables that feed ``metrics``."""
    return [t for t, feeds in FACT_TABLES.items() if set(metrics) & set(feeds)]


def long_facts(raw, metrics: set[str], tenant: Tenant = DEFAULT_TENANT,
               window: DataFrame | None = None) -> DataFrame:
    """Stack the fact tables needed for ``metrics`` into the common long shape.

    Each raw table is scanned once, whatever number of metrics it feeds. With
    ``window`` plan uploads that none of its anchors counts are left out.
    """
    def plans(table: DataFrame) -> DataFrame:
        return table if window is None else counted_plans(table, window)

    builders = {
        "plan_lines": lambda: plan_facts(plans(raw.plan_lines), metrics, tenant),
        "order_plans": lambda: order_facts(raw.order_plans, metrics, tenant),
        "confirm_days": lambda: confirmation_facts(plans(raw.confirm_days), metrics, tenant),
        "warehouse_flows": lambda: flow_facts(raw.warehouse_flows, metrics, tenant),
        "sellout_feed": lambda: sellout_facts(raw.sellout_feed, metrics, tenant),
        "stock_snapshots": lambda: stock_facts(raw.stock_snapshots, raw.assortment, metrics, tenant),
    }
    parts = [builders[t]() for t in fact_tables(metrics)]
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_channels(facts: DataFrame, distributors: DataFrame, warehouse_links: DataFrame,
                   metrics=ALL_METRICS) -> DataFrame:
    """Give each fact row its channel; rows that cannot get one are dropped.

    ``distributor`` rows take every GT/MT listing of their distributor,
    ``warehouse`` rows every channel their warehouse serves (so a row can
    count in both channels); ``direct`` rows carry their channel in
    ``site``; ``none`` rows have no channel. ``metrics`` are those in
    ``facts``: masters that none of them needs are not read.
    """
    listings = []
    if DISTRIBUTOR_METRICS & set(metrics):
        listings.append(channel_distributors(distributors).selectExpr(
            "'distributor' AS r_route", "distributor_id AS r_site", "channel AS r_channel"))
    if WAREHOUSE_METRICS & set(metrics):
        listings.append(warehouse_channel(warehouse_links, distributors).selectExpr(
            "'warehouse' AS r_route", "wh_id AS r_site", "channel AS r_channel"))
    if not listings:
        return facts.selectExpr(*_FACT_COLUMNS, "CASE route WHEN 'direct' THEN site END AS channel")
    routes = broadcast_channels(reduce(DataFrame.unionByName, listings))
    joined = facts.join(
        routes,
        (F.col("route") == F.col("r_route")) & (F.col("site") == F.col("r_site")),
        "left",
    )
    return joined.where("route IN ('direct', 'none') OR r_channel IS NOT NULL").selectExpr(
        *_FACT_COLUMNS,
        "CASE route WHEN 'direct' THEN site WHEN 'none' THEN CAST(NULL AS STRING) ELSE r_channel END AS channel",
    )


_WEEK_KEYS = [
    "metric", "family", "vintage", "check_period", "gate", "channel", "pcode",
    "year", "week", "year_upload", "period_upload", "fact_period",
]


def pre_aggregate(routed: DataFrame) -> DataFrame:
    """Sum to week grain before joining products; keeps the row count."""
    return routed.groupBy(*_WEEK_KEYS).agg(F.expr("sum(qty) AS qty"), F.expr("sum(n) AS n"))


def products_fit_broadcast(products: DataFrame, limit: int = BROADCAST_PRODUCT_ROWS) -> bool:
    """Whether the staged product listings are few enough to broadcast.

    Counts at most ``limit + 1`` listings, reading only the code and
    division columns.
    """
    listed = stage_products(products).select("pcode")
    return listed.limit(limit + 1).count() <= limit


def attach_products(facts: DataFrame, products: DataFrame, broadcast: bool = False) -> DataFrame:
    """Join products by exact code: a code listed n times counts n times.

    Rows gated to a country (the local and export distribution plans) keep
    only listings of that country.
    """
    prods = stage_products(products).selectExpr("pcode AS p_pcode", "ct_id")
    if broadcast:
        prods = F.broadcast(prods)
    joined = facts.join(prods, F.col("pcode") == F.col("p_pcode"), "inner")
    return joined.where("gate IS NULL OR ct_id = gate").drop("p_pcode")


def window_join_side(window: DataFrame) -> DataFrame:
    """The window keyed for the single anchor join.

    Week rows are keyed by the member's (year, week); each anchor's newest
    member also yields a row keyed by the anchor's previous period, for
    period-grain plan headers. One pass over the window; at most
    (long_window + 1) rows per fiscal period.
    """
    week_key = (
        "struct(member_year AS jy, member_week AS jw, 'week' AS jkind,"
        " id, in_period, wk_rank, n13, n5)"
    )
    upload_key = (
        "struct(prev_year AS jy, prev_period AS jw, 'upload' AS jkind,"
        " CAST(NULL AS BIGINT) AS id, CAST(NULL AS BOOLEAN) AS in_period,"
        " CAST(NULL AS BIGINT) AS wk_rank, CAST(NULL AS BIGINT) AS n13, CAST(NULL AS BIGINT) AS n5)"
    )
    keyed = window.selectExpr(
        "anchor_year", "anchor_period", "prev_year", "prev_period",
        f"explode(CASE WHEN id = 1 AND prev_year IS NOT NULL THEN array({week_key}, {upload_key})"
        f" ELSE array({week_key}) END) AS k",
    )
    return keyed.selectExpr(
        "k.jy AS jy", "k.jw AS jw", "k.jkind AS jkind", "anchor_year", "anchor_period",
        "prev_year", "prev_period", "k.id AS id", "k.in_period AS in_period", "k.wk_rank AS wk_rank",
        "k.n13 AS n13", "k.n5 AS n5",
    )


# When a fact row counts for an anchor, by family (see module doc).
_COUNTS = """(
  family = 'trailing'
  OR (family = 'snapshot' AND id = 1)
  OR (family = 'period' AND in_period
      AND (NOT vintage OR (prev_year = year_upload AND prev_period = period_upload))
      AND (NOT check_period OR anchor_period = fact_period))
  OR (family = 'first_week' AND wk_rank = 1
      AND (NOT vintage OR (prev_year = year_upload AND prev_period = period_upload)))
  OR (family = 'header' AND anchor_period = fact_period)
)"""


# How a fact row meets the window: plan headers by upload period, the rest by week.
_FACT_KEY = (
    "CASE WHEN family = 'header' THEN year_upload ELSE year END AS fy",
    "CASE WHEN family = 'header' THEN period_upload ELSE week END AS fw",
    "CASE WHEN family = 'header' THEN 'upload' ELSE 'week' END AS fkind",
)


def anchor_rows(facts: DataFrame, window: DataFrame) -> DataFrame:
    """Copy each fact row to every anchor that counts it (see module doc)."""
    keyed = facts.selectExpr("*", *_FACT_KEY)
    side = F.broadcast(window_join_side(window))
    cond = (
        (F.col("fy") == F.col("jy")) & (F.col("fw") == F.col("jw"))
        & (F.col("fkind") == F.col("jkind")) & F.expr(_COUNTS)
    )
    return keyed.join(side, cond, "inner")


def _measure(cond: str, name: str, tenant: Tenant) -> Column:
    """Sum of qty over matching rows; 0 with no such row, NULL if all are NULL."""
    total = tenant.units_to_double_sql(f"sum(CASE WHEN {cond} THEN qty END)")
    return F.expr(f"CASE WHEN sum(CASE WHEN {cond} THEN n END) > 0 THEN {total} ELSE 0.0D END AS {name}")


_IN_TOTAL = "(family IN ('period', 'header', 'snapshot') OR (family = 'trailing' AND in_period))"
_WEEK_FAMILY = "family IN ('period', 'first_week', 'trailing')"


def aggregate_metrics(anchored: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """One row per anchor, metric, channel, product code and country."""
    aggs = [_measure(_IN_TOTAL, "total", tenant)]
    aggs += [_measure(f"{_WEEK_FAMILY} AND wk_rank = {k}", f"w{k}", tenant) for k in range(1, 6)]
    aggs += [
        _measure("family = 'trailing'", "s13", tenant),
        _measure("family = 'trailing' AND id <= 5", "s5", tenant),
        F.expr("max(n13) AS n13"),
        F.expr("max(n5) AS n5"),
    ]
    grouped = anchored.groupBy(
        F.col("anchor_year").alias("year"), F.col("anchor_period").alias("period"),
        "metric", "channel", "pcode", "ct_id",
    ).agg(*aggs)
    return grouped.selectExpr(
        "year", "period", "metric", "channel", "pcode", "ct_id", "total",
        *[f"w{k}" for k in range(1, 6)],
        "s13 / n13 AS avg13", "s5 / n5 AS avg5",
    )


def metric_long(raw, metrics=ALL_METRICS, tenant: Tenant = DEFAULT_TENANT,
                window: DataFrame | None = None) -> DataFrame:
    """The metric long table for the chosen metrics over the raw tables ``raw``.

    Columns: year, period, metric, channel, pcode, ct_id, total, w1..w5,
    avg13, avg5 (doubles). Channel is NULL for channel-less metrics and
    ``EXP`` for the export distribution plan.
    """
    wanted = set(metrics)
    unknown = wanted - set(METRICS)
    if unknown:
        raise ValueError(f"unknown metrics: {sorted(unknown)}")
    return aggregate_metrics(anchored_facts(raw, wanted, tenant, window), tenant)


def anchored_facts(raw, metrics=ALL_METRICS, tenant: Tenant = DEFAULT_TENANT,
                   window: DataFrame | None = None, small_products: bool | None = None,
                   prune: bool = False) -> DataFrame:
    """Fact rows with channel, product country and every anchor that counts them.

    Facts are first summed to week grain (combined map-side, so a hot
    product or site leaves each scan task as a few rows per week), then
    joined to products and copied to their anchors. The product listing is
    broadcast when a bounded count says it is small enough (checked, unless
    ``small_products`` is given); otherwise Spark picks the join.

    With ``prune`` (for a ``window`` cut to a few anchors, as a report
    request does) facts outside those anchors' weeks and upload periods are
    dropped right after the scan, before any shuffle.
    """
    if window is None:
        window = period_window(raw.fiscal_weeks, tenant)
    return anchor_rows(week_facts(raw, metrics, tenant, window, small_products, prune), window)


def week_facts(raw, metrics=ALL_METRICS, tenant: Tenant = DEFAULT_TENANT,
               window: DataFrame | None = None, small_products: bool | None = None,
               prune: bool = False) -> DataFrame:
    """Facts summed to week grain with channel and product country, before the window fan-out.

    Jobs that build several marts materialise this once and pass it to
    ``anchor_rows`` for each. ``window`` must hold every anchor they are meant for.
    """
    if small_products is None:
        small_products = products_fit_broadcast(raw.products)
    facts = long_facts(raw, set(metrics), tenant, window)
    if prune:
        if window is None:
            raise ValueError("prune needs the window to keep")
        facts = keep_window_facts(facts, window)
    routed = route_channels(facts, raw.distributors, raw.warehouse_links, metrics)
    return attach_products(pre_aggregate(routed), raw.products, broadcast=small_products)


def counted_plans(plans: DataFrame, window: DataFrame) -> DataFrame:
    """Weekly plan rows that some anchor counts: their week is its own, their upload period the one before it.

    Planners upload every week's plan many times, so most rows go here, before they are summed.
    """
    keys = window.where("in_period").selectExpr(
        "member_year AS year", "member_week AS week", "prev_year AS year_upload", "prev_period AS period_upload")
    return plans.join(F.broadcast(keys.distinct()), ["year", "week", "year_upload", "period_upload"], "left_semi")


def keep_window_facts(facts: DataFrame, window: DataFrame) -> DataFrame:
    """Facts whose week (or, for plan headers, upload period) some anchor of ``window`` reads.

    A semi-join against the window's distinct join keys, which the calendar
    bounds (at most ``long_window + 1`` per anchor), so they are broadcast.
    """
    keys = F.broadcast(window_join_side(window).select("jy", "jw", "jkind").distinct())
    keyed = facts.selectExpr("*", *_FACT_KEY)
    cond = (F.col("fy") == F.col("jy")) & (F.col("fw") == F.col("jw")) & (F.col("fkind") == F.col("jkind"))
    return keyed.join(keys, cond, "left_semi").drop("fy", "fw", "fkind")


def metric_table(long: DataFrame, name: str) -> DataFrame:
    """One metric in its report shape, e.g. ``sta, sta_w1, avg13sta, avg5sta``."""
    spec = METRICS[name]
    cols = ["year", "period"] + (["channel"] if spec.channel else []) + ["pcode", "ct_id"]
    value = "coalesce({}, 0.0D)" if spec.zero else "{}"
    cols.append(f"{value.format('total')} AS {name}")
    cols += [f"{value.format(f'w{k}')} AS {name}_w{k}" for k in range(1, spec.weeks + 1)]
    if spec.averages:
        cols += [f"avg13 AS avg13{name}", f"avg5 AS avg5{name}"]
    return long.where(f"metric = '{name}'").selectExpr(*cols)


def compute_metric(raw, name: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """A single metric in its report shape, reading only the tables it needs."""
    return metric_table(metric_long(raw, [name], tenant), name)
