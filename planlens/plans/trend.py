"""Forecast-history (trend) mart: every plan submission, not just the latest.

For five plan types it keeps one value per target period, submit period
(the plan's upload period), report channel and product listing, so a
planner can see how the plan for a period moved from one submission to
the next. Targets come from the raw calendar row of each target week, so a
calendar row listed twice doubles that week, as it does in the source
system; the period-grain order-plan headers have no target year.

The facts are summed per (metric, target, submission, product code) first
and products are joined afterwards, so a hot product reaches the join already
aggregated. A product listed twice yields two rows with the same value; in
the sales forecast, listings that agree in all ids share one row with their
values added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.config import DEFAULT_TENANT, Tenant
from planlens.functions.channels import report_channels
from planlens.operators.dimensions import broadcast_channels, channel_distributors
from planlens.sources.staging import stage_products

TREND_METRICS = ("SALFO", "FDOS", "FDIS", "MPS", "FDISCONF")
TREND_COLUMNS = [
    "target_year", "target_period", "submit_year", "submit_period", "metric", "channel",
    "pcode", "div_id", "brand_id", "subbrand_id", "parent_id", "ct_id", "value",
]

# plan label in plan_lines -> trend metric
_PLAN_METRIC = {
    "salfo": "SALFO",
    "fdis_marketing": "FDIS",
    "fdis_export": "FDIS",
    "mps": "MPS",
    "fdis_confirm": "FDISCONF",
}


def _plan_rows(plan_lines: DataFrame, metrics: set[str], distributors: DataFrame,
               fiscal_weeks: DataFrame, tenant: Tenant) -> DataFrame | None:
    plans = [p for p, m in _PLAN_METRIC.items() if m in metrics]
    if not plans:
        return None
    plan = F.col("plan")
    rows = plan_lines.where(
        plan.isin(*plans)
        & ((plan != "mps") | (F.col("flag_proc") == 1))
        & ((plan != "fdis_marketing") | F.col("site_id").isin("GT", "MT"))
    )
    metric = None
    for p in plans:
        metric = F.when(plan == p, F.lit(_PLAN_METRIC[p])) if metric is None else metric.when(plan == p, F.lit(_PLAN_METRIC[p]))
    rows = rows.select(
        metric.alias("metric"),
        F.when(plan == "fdis_marketing", F.lit(tenant.local_country))
        .when(plan == "fdis_export", F.lit(tenant.export_country)).alias("gate"),
        F.when(plan == "fdis_marketing", F.col("site_id")).alias("channel"),
        F.when(plan == "salfo", F.col("site_id")).alias("distributor_id"),
        "year", "week", "year_upload", "period_upload", "pcode",
        F.expr(tenant.units_sql("qty")).alias("qty"),
    )
    if "SALFO" in metrics:
        # Forecast lines take every GT/MT listing of their distributor; lines
        # of other plans pass through with their own (or no) channel.
        dist = broadcast_channels(channel_distributors(distributors)).select(
            F.col("distributor_id").alias("d_id"), F.col("channel").alias("d_channel")
        )
        rows = rows.join(dist, F.col("distributor_id") == F.col("d_id"), "left").where(
            (F.col("metric") != "SALFO") | F.col("d_channel").isNotNull()
        ).withColumn("channel", F.coalesce(F.col("channel"), F.col("d_channel"))).drop("d_id", "d_channel")
    # Raw calendar rows (repeats kept); bounded by the calendar's size.
    cal = F.broadcast(fiscal_weeks.select(
        F.col("year").alias("c_year"), F.col("week").alias("c_week"),
        F.col("year").alias("target_year"), F.col("period").alias("target_period"),
    ))
    rows = rows.join(cal, (F.col("year") == F.col("c_year")) & (F.col("week") == F.col("c_week")), "inner")
    return rows.select(
        "metric", "gate", "channel", "target_year", "target_period",
        F.col("year_upload").alias("submit_year"), F.col("period_upload").alias("submit_period"),
        "pcode", "qty",
    )


def _header_rows(order_plans: DataFrame, distributors: DataFrame, tenant: Tenant) -> DataFrame:
    dist = broadcast_channels(channel_distributors(distributors))
    headers = order_plans.where(F.col("kind") == "header")
    return headers.join(dist, "distributor_id", "inner").select(
        F.lit("FDOS").alias("metric"),
        F.lit(None).cast("string").alias("gate"),
        "channel",
        F.lit(None).cast("int").alias("target_year"),
        F.col("period").alias("target_period"),
        F.col("year_upload").alias("submit_year"),
        F.col("period_upload").alias("submit_period"),
        "pcode",
        F.expr(tenant.units_sql("qty")).alias("qty"),
    )


def _side(cond: Column) -> tuple[Column, Column]:
    return F.sum(F.when(cond, F.col("qty"))), F.count(F.when(cond, F.lit(1)))


def _null_counts(side: Column, others: Column) -> Column:
    return side.isNotNull() | (F.col("metric") != "SALFO") | (others == 0)


def trend_mart(raw, metrics: Sequence[str] = TREND_METRICS, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """The trend mart for the chosen plan types (SALFO, FDOS, FDIS, MPS, FDISCONF)."""
    wanted = set(metrics)
    parts = []
    plan_part = _plan_rows(raw.plan_lines, wanted, raw.distributors, raw.fiscal_weeks, tenant)
    if plan_part is not None:
        parts.append(plan_part)
    if "FDOS" in wanted:
        parts.append(_header_rows(raw.order_plans, raw.distributors, tenant))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)

    ch = F.col("channel")
    gt_sum, gt_n = _side(ch == "GT")
    mt_sum, mt_n = _side(ch == "MT")
    x_sum, x_n = _side(ch.isNull())
    keys = ["metric", "gate", "target_year", "target_period", "submit_year", "submit_period", "pcode"]
    # Quantities are exact integer units (Tenant.units_sql) until summed.
    unit = F.lit(float(10 ** tenant.quantity_scale))
    # A side whose quantities are all NULL is NULL; in the sales forecast only if the other side has no rows.
    summed = rows.groupBy(*keys).agg(
        F.when((gt_n > 0) & _null_counts(gt_sum, mt_n), gt_sum.cast("double") / unit).otherwise(F.lit(0.0)).alias("gt"),
        F.when((mt_n > 0) & _null_counts(mt_sum, gt_n), mt_sum.cast("double") / unit).otherwise(F.lit(0.0)).alias("mt"),
        F.when(x_n > 0, x_sum.cast("double") / unit).otherwise(F.lit(0.0)).alias("x"),
    )
    ids = ["div_id", "brand_id", "subbrand_id", "parent_id", "ct_id"]
    prods = stage_products(raw.products).groupBy(F.col("pcode").alias("p_pcode"), *ids).agg(F.count("*").alias("listings"))
    listed = summed.join(prods, F.col("pcode") == F.col("p_pcode"), "inner").where(
        F.col("gate").isNull() | (F.col("ct_id") == F.col("gate"))
    )
    rc = F.col("rc")
    value = (
        F.when(rc == "GT", F.col("gt") + F.col("x"))
        .when(rc == "MT", F.col("mt") + F.col("x"))
        .otherwise(F.col("gt") + F.col("mt") + F.col("x"))
    )
    times = F.when(F.col("metric") == "SALFO", F.array("listings")).otherwise(
        F.array_repeat(F.lit(1).cast("long"), F.col("listings").cast("int")))
    out = listed.select("*", F.explode(times).alias("times")).select("*", F.explode(report_channels()).alias("rc"))
    return out.select(
        F.col("target_year").cast("int").alias("target_year"),
        F.col("target_period").cast("int").alias("target_period"),
        F.col("submit_year").cast("int").alias("submit_year"),
        F.col("submit_period").cast("int").alias("submit_period"),
        "metric",
        rc.alias("channel"),
        "pcode", "div_id", "brand_id", "subbrand_id", "parent_id", "ct_id",
        (value * F.col("times")).alias("value"),
    )


def submission_history(
    trend: DataFrame,
    metric: str,
    channel: str,
    target_year: int | None,
    target_period: int,
    ct_id: Sequence[str] | None = None,
    div_id: Sequence[str] | None = None,
    brand_id: Sequence[str] | None = None,
    subbrand_id: Sequence[str] | None = None,
    parent_id: Sequence[str] | None = None,
) -> DataFrame:
    """The submitted value of every submission period for one target period.

    Order-plan headers (FDOS) carry no target year, so no year filter applies
    to them. A NULL id never matches a list.
    """
    cond = (F.col("metric") == metric) & (F.col("channel") == channel) & (
        F.col("target_period") == target_period
    )
    if metric != "FDOS":
        cond = cond & (F.col("target_year") == target_year)
    for col, values in (("ct_id", ct_id), ("div_id", div_id), ("brand_id", brand_id),
                        ("subbrand_id", subbrand_id), ("parent_id", parent_id)):
        if values is not None:
            cond = cond & F.col(col).isin(*values)
    return trend.where(cond).groupBy("submit_year", "submit_period").agg(
        F.sum("value").alias("value")
    )
