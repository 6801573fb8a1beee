"""Full and incremental builds of the published layers.

``rebuild_all_layers`` writes every layer of one run to its own location,
reading each finished layer back for the next one, so lineage stays short
and a rerun with the same run id skips layers that already finished.

``refresh_marts`` keeps the published monthly and weekly marts current when
feed rows arrive late or are re-sent: it finds the fiscal periods whose 13-week
window holds a row loaded after the marts' newest one, computes only those
periods again from all rows, and publishes both marts together, with all other
periods taken over from the version before. A stopped refresh has published
nothing; the next one starts over. ``restated_figures`` lists what changed
between two versions.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.config import DEFAULT_TENANT, Tenant
from planlens.functions.kpis import with_kpis
from planlens.functions.times import wall_clock
from planlens.operators import metrics
from planlens.operators.assembly import MONTHLY_MEASURES, WEEKLY_MEASURES, wide_from_metrics
from planlens.operators.dimensions import product_dimension, warehouse_channel
from planlens.operators.fiscal import period_window
from planlens.plans import marts, trend
from planlens.session import checkpoint_root, new_run_id
from planlens.sources.publish import (
    Layout,
    Publication,
    newest_publication,
    only_periods,
    publish,
    read_parts,
    write_once,
    write_table,
)
from planlens.sources.raw import RawTables
from planlens.sources.staging import publish_staged_views, stage_sources, text_to_int

MART_LAYOUT = Layout(partition_by=("year", "period"), sort_by=("channel", "country_id", "div_id", "brand_id"),
                     spread_by=("pcode",))
TREND_LAYOUT = Layout(partition_by=("metric", "channel"), sort_by=("target_year", "target_period", "submit_year",
                                                                   "submit_period"), spread_by=("pcode",), slices=32)
FEEDS = ("sellout_feed", "warehouse_flows")


#: Every (metric, field) that either period mart needs, once.
WIDE_MEASURES = list({(metric, field): (f"{metric}__{field}", metric, field)
                      for _, metric, field in MONTHLY_MEASURES + WEEKLY_MEASURES}.values())


def marts_from_wide(wide: DataFrame, fiscal_weeks: DataFrame,
                    tenant: Tenant = DEFAULT_TENANT) -> dict[str, tuple[DataFrame, Layout]]:
    """The measure rows of the monthly and the weekly mart, with the layout that adds their KPIs when they are written.

    KPIs are worked out after rows were moved and sorted, so they need not travel.
    """
    kinds = {"monthly_mart": (MONTHLY_MEASURES, marts.MONTHLY_COLUMNS), "weekly_mart": (WEEKLY_MEASURES, marts.WEEKLY_COLUMNS)}
    return {
        name: (marts.measures_from_wide(wide, measures, fiscal_weeks, tenant),
               replace(MART_LAYOUT, complete=lambda rows, columns=columns: with_kpis(rows).select(*columns)))
        for name, (measures, columns) in kinds.items()
    }


def _layer(spark: SparkSession, path: str, build, layout: Layout = Layout()) -> DataFrame:
    """Write a layer unless a previous attempt of this run finished it; read it back."""
    return spark.read.parquet(write_once(spark, path, build, layout))


def rebuild_all_layers(spark: SparkSession, raw: RawTables, root: str, run_id: str,
                       tenant: Tenant = DEFAULT_TENANT) -> dict[str, str]:
    """Rebuild staging views, window, dimensions, metrics, wide rows and the three marts."""
    base = f"{root.rstrip('/')}/build/run={run_id}"
    publish_staged_views(stage_sources({n: raw.table(n) for n in (
        "plan_lines", "order_plans", "confirm_days", "warehouse_flows", "sellout_feed", "stock_snapshots",
        "products", "hierarchy_names", "distributors", "warehouse_links", "assortment", "fiscal_weeks")}, tenant))
    window = _layer(spark, f"{base}/period_window", lambda: period_window(raw.fiscal_weeks, tenant))
    _layer(spark, f"{base}/product_dimension", lambda: product_dimension(raw.products, raw.hierarchy_names))
    _layer(spark, f"{base}/warehouse_channel", lambda: warehouse_channel(raw.warehouse_links, raw.distributors))
    anchored = metrics.anchored_facts(raw, tenant=tenant, window=window)
    long = _layer(spark, f"{base}/metric_long", lambda: metrics.aggregate_metrics(anchored, tenant),
                  Layout(partition_by=("metric",), spread_by=("pcode",), slices=32))
    # Built from the written metric layer, so the facts are read and aggregated once per rebuild.
    wide = _layer(spark, f"{base}/wide", lambda: marts.name_rows(
        wide_from_metrics(long, WIDE_MEASURES, tenant), raw.products, raw.hierarchy_names))
    publish(spark, f"{root.rstrip('/')}/published", {
        **marts_from_wide(wide, raw.fiscal_weeks, tenant),
        "trend_mart": (trend.trend_mart(raw, tenant=tenant), TREND_LAYOUT),
    }, run_id=run_id)
    return {"build": base, "published": f"{root.rstrip('/')}/published", "run_id": run_id}


# --- incremental refresh of late feed rows ------------------------------------

def feeds_loaded_until(raw: RawTables, cutoff) -> dict[str, DataFrame]:
    """The feed tables as they stood at ``cutoff`` (rows loaded up to it)."""
    limit = wall_clock(cutoff)
    return {name: raw.table(name).where(F.col("loaded_at") <= limit) for name in FEEDS}


def touched_periods(raw: RawTables, since, window: DataFrame) -> DataFrame:
    """Anchors whose window holds the week of a feed row loaded after ``since``."""
    limit = wall_clock(since)
    weeks = raw.warehouse_flows.where(F.col("loaded_at") > limit).select("year", "week").unionByName(
        raw.sellout_feed.where(F.col("loaded_at") > limit).select(
            text_to_int("year").alias("year"), text_to_int("week").alias("week"))
    ).distinct()
    members = window.join(weeks, (window.member_year == weeks.year) & (window.member_week == weeks.week), "left_semi")
    return members.select("anchor_year", "anchor_period").distinct()


def period_marts(raw: RawTables, window: DataFrame, prune: bool = False) -> dict[str, tuple[DataFrame, Layout]]:
    """The monthly and the weekly mart of the periods in ``window``, with their layout.

    Facts are read, copied to their periods and summed once for both marts: the wide
    rows with every measure of either are written to the shared checkpoint folder.
    With ``prune`` facts that no period of ``window`` reads are dropped before any shuffle.
    """
    anchored = metrics.anchored_facts(raw, window=window, prune=prune)
    path = f"{checkpoint_root(raw.spark)}/wide-{new_run_id()}"
    write_table(marts.named_wide_rows(anchored, WIDE_MEASURES, raw.products, raw.hierarchy_names), path, Layout())
    return marts_from_wide(raw.spark.read.parquet(path), raw.fiscal_weeks)


def newest_arrival(raw: RawTables) -> datetime | None:
    """When the newest feed row was loaded."""
    arrivals = reduce(DataFrame.unionByName, [raw.table(name).select("loaded_at") for name in FEEDS])
    return arrivals.agg(F.max("loaded_at")).first()[0]


def publish_as_of(spark: SparkSession, raw: RawTables, root: str, until: datetime) -> dict[str, Publication]:
    """Publish both marts from the feed rows loaded up to ``until``."""
    known = RawTables(spark, raw.data_dir, feeds_loaded_until(raw, until))
    return publish(spark, root, period_marts(known, period_window(raw.fiscal_weeks)), loaded_until=until)


def refresh_marts(spark: SparkSession, raw: RawTables, root: str) -> dict[str, Publication]:
    """Bring the marts published under ``root`` up to date and return their newest publications."""
    known = {name: newest_publication(spark, root, name, dated=True) for name in ("monthly_mart", "weekly_mart")}
    if None in known.values():
        raise FileNotFoundError(f"no monthly and weekly marts are published under {root}")
    since = min(p.loaded_until for p in known.values())
    newest = newest_arrival(raw)
    if newest is None or newest <= since:
        return known
    window = period_window(raw.fiscal_weeks)
    # One row per fiscal period at most.
    touched = {tuple(row) for row in touched_periods(raw, since, window).collect()}
    keys = spark.createDataFrame(sorted(touched), "anchor_year int, anchor_period int")
    affected = window.join(F.broadcast(keys), ["anchor_year", "anchor_period"], "left_semi")
    kept = {name: only_periods(spark, p.parts, lambda period: period not in touched) for name, p in known.items()}
    return publish(spark, root, period_marts(raw, affected, prune=True), kept=kept, loaded_until=newest)


_AVERAGES = [f"avg{weeks}{measure}" for measure in ("sta", "std", "stm") for weeks in (13, 5)]
#: The measures that feed rows can change, by mart.
FEED_MEASURES = {
    "monthly_mart": ["sta", "std", "stm", "fdis_upd", *_AVERAGES],
    "weekly_mart": ["sta", "std", "stm", "fdis_upd", *_AVERAGES, *(f"fdis_upd_w{k}" for k in range(1, 6))],
}


def restated_figures(spark: SparkSession, old: Publication, new: Publication) -> DataFrame:
    """Every product figure that differs between two publications of a mart.

    Only periods that one of them wrote itself are read. Repeated listings of a
    product have equal figures and count once; a key that one side lacks has 0 there.
    """
    key = ["year", "period", "channel", "pcode", "country_id"]
    measures = FEED_MEASURES[new.name]
    shared = {(p.location, period) for p in only_periods(spark, old.parts, lambda _: True) for period in p.periods}
    shared &= {(p.location, period) for p in only_periods(spark, new.parts, lambda _: True) for period in p.periods}
    unchanged = {period for _, period in shared}
    sides = []
    for side, version in (("old", old), ("new", new)):
        parts = only_periods(spark, version.parts, lambda period: period not in unchanged)
        if parts:
            sides.append(read_parts(spark, parts).select(F.lit(side).alias("side"), *key, *measures))
    if not sides:
        sides = [read_parts(spark, new.parts).select(F.lit("new").alias("side"), *key, *measures).limit(0)]
    both = reduce(DataFrame.unionByName, sides).groupBy(*key).agg(*[
        F.coalesce(F.max(F.when(F.col("side") == side, F.col(m))), F.lit(0.0)).alias(f"{side}_{m}")
        for m in measures for side in ("old", "new")
    ])
    figures = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"old_{m}").alias("old_value"), F.col(f"new_{m}").alias("new_value"))
        for m in measures
    ])
    changed = F.filter(figures, lambda f: f["old_value"] != f["new_value"])
    return both.select(
        F.lit(new.name.removesuffix("_mart")).alias("mart"), *key, F.explode(changed).alias("figure")
    ).select("mart", *key, "figure.*")
