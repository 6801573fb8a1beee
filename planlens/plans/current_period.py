"""The monthly mart of the fiscal period still in progress."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.config import DEFAULT_TENANT, Tenant
from planlens.operators import metrics
from planlens.operators.fiscal import period_window
from planlens.plans import marts
from planlens.sources.raw import RawTables

_STOCK_METRICS = {"distributor": "stock_dist", "warehouse": "stock_ibn"}


def _newest_stock_weeks(raw: RawTables, year: int, week: int) -> dict[str, tuple[int, int]]:
    """The newest calendar week, up to the given one, with any stock of each site type."""
    known = raw.fiscal_weeks.select("year", "week").distinct()
    at = F.struct("year", "week")
    stock = raw.stock_snapshots.where(F.col("site_type").isin(*_STOCK_METRICS) & (at <= F.struct(F.lit(year), F.lit(week))))
    rows = stock.select("site_type", "year", "week").distinct().join(F.broadcast(known), ["year", "week"], "left_semi")
    return {r["site_type"]: tuple(r["newest"]) for r in rows.groupBy("site_type").agg(F.max(at).alias("newest")).collect()}


def current_period_mart(raw: RawTables, year: int, week: int, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Plan against actuals for the latest period that lists the given, current week.

    Sales, deliveries and sell-out count up to the last full week, and their
    averages look back from there. Stock is that of the newest week reported
    for distributors and for warehouses. Plans cover the whole period. What the
    current and later weeks sold changes nothing. No such week gives no rows.
    """
    current = raw.fiscal_weeks.where((F.col("year") == year) & (F.col("week") == week)).agg(F.max("period")).first()[0]

    def anchor(window: DataFrame) -> DataFrame:
        return window.where((F.col("anchor_year") == year) & (F.col("anchor_period") == current))

    plans = anchor(period_window(raw.fiscal_weeks, tenant))
    # Averages divide by the window sizes of the actuals alone.
    plans = plans.withColumns({n: F.lit(None).cast("bigint") for n in ("n13", "n5")})
    windows = {
        "family NOT IN ('trailing', 'snapshot')": plans,
        "family = 'trailing'": anchor(period_window(raw.fiscal_weeks, tenant, before=(year, week))),
    }
    for site_type, (y, w) in _newest_stock_weeks(raw, year, week).items():
        newest = plans.where("id = 1").withColumns({"member_year": F.lit(y), "member_week": F.lit(w)})
        windows[f"metric = '{_STOCK_METRICS[site_type]}'"] = newest
    everything = reduce(DataFrame.unionByName, windows.values())
    facts = metrics.week_facts(raw, tenant=tenant, window=everything, prune=True)
    anchored = [metrics.anchor_rows(facts.where(rows), window) for rows, window in windows.items()]
    return marts.monthly_mart(
        reduce(DataFrame.unionByName, anchored), raw.products, raw.hierarchy_names, raw.fiscal_weeks, tenant
    )
