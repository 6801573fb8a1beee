"""Runnable jobs: each takes a Spark session and a folder of raw tables.

Every job reads the raw planning tables of ``data_dir`` with their declared
schemas and returns a lazy DataFrame (jobs that publish also write, then
return what they published, read back). Report jobs take their request
parameters as keyword arguments with the defaults shown.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.config import DEFAULT_TENANT
from planlens.operators import audits, fiscal, metrics, neighbours, tables
from planlens.operators.assembly import activity_spine as _spine
from planlens.operators.dimensions import product_dimension as _product_dimension
from planlens.operators.dimensions import warehouse_channel as _warehouse_channel
from planlens.plans import marts, planning_reports, refresh, reports, trend
from planlens.plans.current_period import current_period_mart as _current_period_mart
from planlens.plans.mart_tests import run_tests
from planlens.plans.reconciliation import source_reconciliation as _source_reconciliation
from planlens.session import new_run_id, publication_root, work_root
from planlens.sources import staging
from planlens.sources.publish import list_parquet_tables, newest_publication, publish, read_parts, read_published
from planlens.sources.raw import RawTables
from planlens.sources.schemas import PLANNING_TABLES

# Default report request: one recent fiscal period, both channels together.
DEFAULT_YEAR, DEFAULT_PERIOD, DEFAULT_CHANNEL = 2025, 6, "ALL"


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


# --- staging -------------------------------------------------------------

def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product master without products lacking a division."""
    return staging.stage_products(_raw(spark, data_dir).products)


def stage_warehouse_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributor-warehouse links that name a warehouse."""
    return staging.stage_warehouse_links(_raw(spark, data_dir).warehouse_links)


def stage_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct distributor-product allow-list."""
    return staging.stage_assortment(_raw(spark, data_dir).assortment)


def stage_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-out feed with integer year and week and the feed as channel."""
    return staging.stage_sellout(_raw(spark, data_dir).sellout_feed)


# --- calendar and dimensions ---------------------------------------------

def previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fiscal period with the previous one in the calendar."""
    return fiscal.previous_period(_raw(spark, data_dir).fiscal_weeks)


def weeks_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weeks per fiscal period."""
    return fiscal.weeks_per_period(_raw(spark, data_dir).fiscal_weeks)


def period_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fiscal period with its trailing 13 calendar weeks and membership flags."""
    return fiscal.period_window(_raw(spark, data_dir).fiscal_weeks, DEFAULT_TENANT)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with their hierarchy and country names."""
    raw = _raw(spark, data_dir)
    return _product_dimension(raw.products, raw.hierarchy_names)


def warehouse_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channels each warehouse serves."""
    raw = _raw(spark, data_dir)
    return _warehouse_channel(raw.warehouse_links, raw.distributors)


# --- metrics -------------------------------------------------------------

def _metric(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return metrics.compute_metric(_raw(spark, data_dir), name, DEFAULT_TENANT)

    job.__name__ = f"metric_{name}"
    job.__doc__ = f"The {name} metric per period{', channel' if metrics.METRICS[name].channel else ''} and product."
    return job


metric_salfo = _metric("salfo")
metric_sta = _metric("sta")
metric_std = _metric("std")
metric_stm = _metric("stm")
metric_fdos_plan = _metric("fdos_plan")
metric_fdos_upd = _metric("fdos_upd")
metric_fdis_plan = _metric("fdis_plan")
metric_fdis_upd = _metric("fdis_upd")
metric_fdis_conf = _metric("fdis_conf")
metric_fdis_conf_upd = _metric("fdis_conf_upd")
metric_mps = _metric("mps")
metric_stock_dist = _metric("stock_dist")
metric_stock_ibn = _metric("stock_ibn")


def activity_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-period keys with activity in any metric."""
    return _spine(metrics.metric_long(_raw(spark, data_dir)))


# --- marts and reports ---------------------------------------------------

def build_monthly_mart(raw: RawTables) -> DataFrame:
    anchored = metrics.anchored_facts(raw)
    return marts.monthly_mart(anchored, raw.products, raw.hierarchy_names, raw.fiscal_weeks)


def build_weekly_mart(raw: RawTables) -> DataFrame:
    anchored = metrics.anchored_facts(raw)
    return marts.weekly_mart(anchored, raw.products, raw.hierarchy_names, raw.fiscal_weeks)


def monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly plan-versus-actual mart, published and read back.

    The mart is written to a new location, partitioned by (year, period);
    readers switch to it only once the write has succeeded.
    """
    root = publication_root(spark, data_dir)
    done = publish(spark, root, {"monthly_mart": (build_monthly_mart(_raw(spark, data_dir)), refresh.MART_LAYOUT)})
    return read_parts(spark, done["monthly_mart"].parts).select(*marts.MONTHLY_COLUMNS)


def weekly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly (first-week) plan-versus-actual mart."""
    return build_weekly_mart(_raw(spark, data_dir))


def kpi_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve KPIs of every monthly mart row."""
    return marts.kpi_columns(build_monthly_mart(_raw(spark, data_dir)))


def _trend(metric: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return trend.trend_mart(_raw(spark, data_dir), (metric,), DEFAULT_TENANT)

    job.__name__ = f"trend_{metric.lower()}"
    job.__doc__ = f"Every {metric} plan submission per target period, submit period, channel and product."
    return job


def trend_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plan submission of the five plan types, published and read back.

    The mart is written to a new location, partitioned by (metric, channel);
    readers switch to it only once the write has succeeded.
    """
    rows = trend.trend_mart(_raw(spark, data_dir), trend.TREND_METRICS, DEFAULT_TENANT)
    done = publish(spark, publication_root(spark, data_dir), {"trend_mart": (rows, refresh.TREND_LAYOUT)})
    return read_parts(spark, done["trend_mart"].parts).select(*trend.TREND_COLUMNS)


trend_salfo = _trend("SALFO")
trend_fdos = _trend("FDOS")
trend_fdis = _trend("FDIS")
trend_mps = _trend("MPS")
trend_fdisconf = _trend("FDISCONF")


def hierarchy_rollup(spark: SparkSession, data_dir: str, mart: str = "monthly_mart", level: str = "brand",
                     year: int = DEFAULT_YEAR, period: int = DEFAULT_PERIOD,
                     channel: str = DEFAULT_CHANNEL, **lists) -> DataFrame:
    """A mart summed to one hierarchy level for one period and channel, KPIs recomputed.

    Reads one period of the published mart if there is one, of whichever
    application; otherwise it works out that period from the raw tables.
    """
    builds = {"monthly_mart": marts.monthly_mart, "weekly_mart": marts.weekly_mart}
    if mart not in builds:
        raise ValueError(f"mart must be one of {sorted(builds)}, not {mart!r}")
    if (served := _published(spark, data_dir, mart)) is not None:
        return reports.hierarchy_rollup(served, level, year, period, channel, **lists)
    build = builds[mart]
    raw = _raw(spark, data_dir)
    anchored = metrics.anchored_facts(raw, window=_one_period(raw, year, period), prune=True)
    rows = build(anchored, raw.products, raw.hierarchy_names, raw.fiscal_weeks)
    return reports.hierarchy_rollup(rows, level, year, period, channel, **lists)


def _one_period(raw: RawTables, year: int, period: int) -> DataFrame:
    """The period window cut to one anchor: a report request reads only its facts."""
    window = fiscal.period_window(raw.fiscal_weeks, DEFAULT_TENANT)
    return window.where((F.col("anchor_year") == year) & (F.col("anchor_period") == period))


def sales_cover_slice(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                      period: int = DEFAULT_PERIOD, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Sales, 5-week average sales and days of warehouse stock cover by brand."""
    rows = hierarchy_rollup(spark, data_dir, level="brand", year=year, period=period, channel=channel)
    return rows.select(F.col("ket").alias("brand_id"), "sta", "avg5sta", "stock_ibn", "scd_ibn")


def _published(spark: SparkSession, data_dir: str, mart: str) -> DataFrame | None:
    """The newest published version of a mart of ``data_dir``, if there is any."""
    found = newest_publication(spark, publication_root(spark, data_dir), mart)
    return None if found is None else read_parts(spark, found.parts)


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sales of every period against the one before, last year's, and the year to date.

    Served from the published monthly mart, which is built first only if there is none.
    """
    mart = _published(spark, data_dir, "monthly_mart")
    if mart is None:
        mart = monthly_mart(spark, data_dir)
    return reports.sales_growth(mart, _raw(spark, data_dir).fiscal_weeks)


def submission_history(spark: SparkSession, data_dir: str, metric: str = "SALFO",
                       channel: str = DEFAULT_CHANNEL, target_year: int = DEFAULT_YEAR,
                       target_period: int = DEFAULT_PERIOD, **lists) -> DataFrame:
    """Submitted plan value of every submission period for one target period."""
    rows = trend.trend_mart(_raw(spark, data_dir), (metric,), DEFAULT_TENANT)
    return trend.submission_history(rows, metric, channel, target_year, target_period, **lists)


def current_period_mart(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, week: int = 25) -> DataFrame:
    """The monthly mart of the period in progress in the given week, with actuals up to the last full week."""
    return _current_period_mart(_raw(spark, data_dir), year, week)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each submitted sales forecast was from sell-out, by brand and channel."""
    return planning_reports.forecast_accuracy(_raw(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks that distributors and warehouses failed to report."""
    return planning_reports.feed_gaps(_raw(spark, data_dir))


def supply_projection(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Warehouse stock projected week by week from the plans submitted in one period."""
    return planning_reports.supply_projection(_raw(spark, data_dir), year, period)


def product_segments(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, week: int = 26) -> DataFrame:
    """Products by sales volume (A, B, C) and steadiness (X, Y, Z) over the year up to one week."""
    return planning_reports.product_segments(_raw(spark, data_dir), year, week)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's next weekly sell-out per channel, smoothed from its own history."""
    return planning_reports.demand_forecast(_raw(spark, data_dir))


def replenishment_proposal(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, week: int = 26) -> DataFrame:
    """What each warehouse should ship to its distributors after one week."""
    return planning_reports.replenishment_proposal(_raw(spark, data_dir), year, week)


def double_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each reported sales and delivery total is a feed line counted again, and why."""
    mart = build_monthly_mart(_raw(spark, data_dir))
    return planning_reports.double_count_report(_raw(spark, data_dir), mart)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each source the reports count, and why not the rest."""
    return _source_reconciliation(_raw(spark, data_dir))


# --- publishing, refresh, streaming --------------------------------------

def stage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all 27 sources, publish them as ``stg_*`` views and list them with row counts."""
    raw = _raw(spark, data_dir)
    staged = staging.stage_sources({n: raw.table(n) for n in PLANNING_TABLES}, DEFAULT_TENANT)
    staging.publish_staged_views(staged)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(f"stg_{name}").alias("view"), "rows")
             for name, df in sorted(staged.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three marts to a new location, switch readers to it, read the monthly mart back."""
    raw = _raw(spark, data_dir)
    newest = refresh.newest_arrival(raw)
    period_marts = refresh.period_marts(raw, fiscal.period_window(raw.fiscal_weeks, DEFAULT_TENANT))
    done = publish(
        spark, publication_root(spark, data_dir),
        period_marts | {"trend_mart": (trend.trend_mart(raw), refresh.TREND_LAYOUT)},
        loaded_until=newest,
    )
    return read_parts(spark, done["monthly_mart"].parts).select(*marts.MONTHLY_COLUMNS)


def rebuild_all_layers(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Rebuild every layer into a new run location; list each published mart with its row count."""
    raw = _raw(spark, data_dir)
    root = work_root(spark, "layers")
    done = refresh.rebuild_all_layers(spark, raw, root, run_id or new_run_id())
    parts = [read_published(spark, done["published"], name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("layer"), "rows")
             for name in ("monthly_mart", "weekly_mart", "trend_mart")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LATE_REFRESH_COLUMNS = ["year", "period", "channel", "pcode", "country_id", "sta", "std", "stm",
                        "avg13sta", "avg5sta", "avg5stm", "fdis_upd"]


def _refreshed(spark: SparkSession, data_dir: str, since: datetime) -> tuple[dict, dict]:
    """The period marts as known at ``since``, and brought up to date from there.

    Versions that an earlier application published are used; what is missing is
    built. They lie apart from the marts that reports are served from.
    """
    raw = _raw(spark, data_dir)
    root = publication_root(spark, data_dir, f"known-at-{since:%Y%m%dT%H%M%S}")
    names = ("monthly_mart", "weekly_mart")
    known = {name: newest_publication(spark, root, name, loaded_until=since) for name in names}
    if None in known.values():
        known = refresh.publish_as_of(spark, raw, root, since)
    return known, refresh.refresh_marts(spark, raw, root)


def late_row_refresh(spark: SparkSession, data_dir: str, late_weeks: int = 8) -> DataFrame:
    """The monthly mart, refreshed from how it stood ``late_weeks`` before the newest feed row.

    Only the periods touched by rows loaded after that point are computed
    again; the result equals the mart built from scratch on all rows.
    """
    newest = refresh.newest_arrival(_raw(spark, data_dir))
    _, new = _refreshed(spark, data_dir, (newest or datetime(1970, 1, 1)) - timedelta(weeks=late_weeks))
    return read_parts(spark, new["monthly_mart"].parts).select(*LATE_REFRESH_COLUMNS)


def restatement_report(spark: SparkSession, data_dir: str, since: datetime = datetime(2026, 12, 1)) -> DataFrame:
    """Every figure of the monthly and weekly marts that feed rows loaded after ``since`` changed.

    The marts as known at ``since`` are brought up to date by refreshing the
    touched periods, and the two versions of these are compared.
    """
    old, new = _refreshed(spark, data_dir, since)
    monthly, weekly = (refresh.restated_figures(spark, old[name], new[name]) for name in ("monthly_mart", "weekly_mart"))
    return monthly.unionByName(weekly)


def sellout_stream_ingest(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stream the sell-out feed into the staged sell-out table (exactly once) and read it back.

    The ``run_id`` of an earlier ingest continues it where it stopped, in any application.
    """
    from planlens.streaming.sellout_ingest import ingest_available

    base = f"{work_root(spark, 'sellout_stream')}/run={run_id or new_run_id()}"
    # The file source watches a pattern; braces select the feed among the folder's tables.
    source = f"{data_dir.rstrip('/')}/{{sellout_feed.parquet}}"
    return ingest_available(spark, source, f"{base}/staged", f"{base}/checkpoint")


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing structural tests of the three marts, with failure counts."""
    raw = _raw(spark, data_dir)
    window = fiscal.period_window(raw.fiscal_weeks, DEFAULT_TENANT)
    period_marts = {name: mart for name, (mart, _) in refresh.period_marts(raw, window).items()}
    return run_tests(spark, period_marts | {"trend_mart": trend.trend_mart(raw)})


# --- audits --------------------------------------------------------------

def channel_exclusivity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouses and distributors in both GT and MT (they double count ALL)."""
    raw = _raw(spark, data_dir)
    return audits.audit_channel_exclusivity(raw.warehouse_links, raw.distributors)


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products without a country id."""
    return audits.audit_not_null(_raw(spark, data_dir).products, "ct_id")


def audit_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributor channel labels other than GT, MT and OT."""
    return audits.audit_accepted_values(_raw(spark, data_dir).distributors, "sls_div", ["GT", "MT", "OT"])


def audit_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes listed more than once."""
    return audits.audit_unique_combination(_raw(spark, data_dir).products, ["pcode"])


def audit_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock snapshots with negative stock."""
    return audits.audit_accepted_range(_raw(spark, data_dir).stock_snapshots, "qty", min_value=0)


def audit_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan types whose processing flag is never set."""
    return audits.audit_at_least_one(_raw(spark, data_dir).plan_lines, "flag_proc", ["plan"])


def audit_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes whose assortment and master row counts differ."""
    raw = _raw(spark, data_dir)
    return audits.audit_cardinality_equality(raw.assortment, "pcode", raw.products, "pcode")


def audit_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the sell-out feed against the warehouse flows."""
    raw = _raw(spark, data_dir)
    return audits.audit_equal_rowcount(raw.sellout_feed, raw.warehouse_flows)


def audit_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the assortment has fewer rows than the product master."""
    raw = _raw(spark, data_dir)
    return audits.audit_fewer_rows_than(raw.assortment, raw.products)


def audit_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product master against staged products (rows dropped by staging)."""
    raw = _raw(spark, data_dir)
    return audits.audit_equality(raw.products, staging.stage_products(raw.products))


def audit_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan lines with a negative quantity."""
    return audits.audit_expression(_raw(spark, data_dir).plan_lines, "qty >= 0")


def audit_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, event-to-next-event ranges that are empty or open."""
    events = _raw(spark, data_dir).events
    ranges = neighbours.neighbour_value(events, ["user_id"], [F.col("ts")], "ts", "next_ts")
    return audits.audit_exclusive_ranges(ranges, "ts", "next_ts", ["user_id"])


def audit_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forbidden plan site labels (OT, gt) in use."""
    return audits.audit_not_accepted_values(_raw(spark, data_dir).plan_lines, "site_id", ["OT", "gt"])


def audit_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands whose products all share one country."""
    return audits.audit_not_constant(_raw(spark, data_dir).products, "ct_id", ["brand_id"])


def audit_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse links with a blank warehouse id."""
    return audits.audit_not_empty_string(_raw(spark, data_dir).warehouse_links, "wh_id")


def audit_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands where fewer than 99% of products carry a country."""
    return audits.audit_not_null_proportion(_raw(spark, data_dir).products, "ct_id", 0.99, by=["brand_id"])


def audit_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-out feeds silent for more than 7 days before the newest arrival."""
    return audits.audit_recency(_raw(spark, data_dir).sellout_feed, "loaded_at", "day", 7, ["feed"])


def audit_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan lines whose product code is not in the product master."""
    raw = _raw(spark, data_dir)
    return audits.audit_relationships(raw.plan_lines, "pcode", raw.products, "pcode")


def audit_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar weeks that do not follow the previous week of their year."""
    cal = _raw(spark, data_dir).fiscal_weeks.select("year", "period", "week").distinct()
    return audits.audit_sequential_values(cal.select("year", "week"), "week", 1, ["year"])


# --- table utilities -----------------------------------------------------

def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sell-out feed with re-sent lines collapsed to their newest arrival."""
    return tables.deduplicate(_raw(spark, data_dir).sellout_feed, ["line_id"], "loaded_at")


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sell-out feed and warehouse flows stacked by column name."""
    raw = _raw(spark, data_dir)
    return tables.union_tables([raw.sellout_feed, raw.warehouse_flows], ["sellout_feed", "warehouse_flows"])


def union_by_pattern(spark: SparkSession, data_dir: str, pattern: str = "%plan%") -> DataFrame:
    """Every table of the folder whose name matches ``pattern``, stacked."""
    raw = _raw(spark, data_dir)
    names = tables.matching_names(list_parquet_tables(spark, data_dir), pattern)
    return tables.union_by_pattern({n: raw.table(n) for n in names}, pattern=pattern)


def pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan line counts per upload period and plan type."""
    return tables.pivot_table(
        _raw(spark, data_dir).plan_lines, ["year_upload", "period_upload"], "plan",
        ["salfo", "fdos_d2", "fdis_marketing", "fdis_confirm", "mps", "fdis_export"],
    ).select("year_upload", "period_upload", *[
        F.col(c).cast("bigint").alias(c)
        for c in ["salfo", "fdos_d2", "fdis_marketing", "fdis_confirm", "mps", "fdis_export"]
    ])


def unpivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily confirmations as one row per day column."""
    return tables.unpivot_table(
        _raw(spark, data_dir).confirm_days, ["year_upload", "period_upload", "year", "week", "pcode"],
        remove=["flag_proc"], cast_to="decimal(18,4)",
    )


def top_values(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The most planned product codes."""
    return tables.top_values(_raw(spark, data_dir).plan_lines, "pcode", limit=limit)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day across the sell-out feed's arrival span."""
    feed = _raw(spark, data_dir).sellout_feed
    bounds = feed.agg(
        F.date_trunc("day", F.min("loaded_at")).cast("timestamp_ntz").alias("s"),
        F.expr("date_trunc('day', max(loaded_at)) + INTERVAL 1 DAY").cast("timestamp_ntz").alias("e"),
    ).first()
    return tables.date_spine(spark, "day", bounds["s"], bounds["e"], column="date_day")


def number_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers 1 to the row count of the plan lines."""
    return tables.number_spine(spark, _raw(spark, data_dir).plan_lines.count())


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse links with prefixed columns and blank ids as NULL."""
    return tables.conform_table(_raw(spark, data_dir).warehouse_links, prefix="src_", blank_to_null=True)


def build_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys for (pcode, ct_id) with collision counts."""
    return tables.build_key_table(_raw(spark, data_dir).products, ["pcode", "ct_id"])


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan line quantities in 20 buckets from 0 to 10,000."""
    return tables.histogram(_raw(spark, data_dir).plan_lines, "qty", 0, 10000, 20)


def url_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page counts by URL host, path and id parameter."""
    return tables.url_breakdown(_raw(spark, data_dir).pages, "url", ["id"])
