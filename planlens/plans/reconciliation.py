"""What becomes of every raw row: the reports count it, or the first reason why not.

Rows are summed to the columns that decide their outcome, then looked up in
tables that hold each key once. So no lookup multiplies rows, and the outcomes
of a source add up to all its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.config import CHANNELS, DEFAULT_TENANT, Tenant
from planlens.operators.dimensions import channel_distributors, warehouse_channel
from planlens.operators.fiscal import period_window
from planlens.sources.raw import RawTables
from planlens.sources.staging import stage_assortment, stage_products, text_to_int

# source -> (when a fiscal period counts its rows, where they get their channel). See _counting_keys.
_SOURCES = {
    "salfo": ("vintage", "distributor"), "fdos_d2": ("first_week", "distributor"),
    "fdis_marketing": ("vintage", "label"), "fdis_export": ("vintage", None), "fdis_confirm": ("vintage", None),
    "mps": ("vintage", None), "header": ("header", "distributor"), "update": ("update", "distributor"),
    "confirm_days": ("vintage", None), "omset": ("trailing", "warehouse"), "fdis_actual": ("trailing", "warehouse"),
    "fdis_update": ("own_weeks", "warehouse"), "GT": ("trailing", "label"), "MT": ("trailing", "label"),
    "distributor": ("stock", "distributor"), "warehouse": ("stock", "warehouse"),
}
_KEYS = ["year", "week", "year_upload", "period_upload", "period"]


def _counting_keys(window: DataFrame) -> DataFrame:
    """Weeks, upload periods and target periods with which a row counts for some period, by rule; each once."""
    own, week = F.col("in_period"), {"year": "member_year", "week": "member_week"}
    upload = {"year_upload": "prev_year", "period_upload": "prev_period"}
    rules = {
        "trailing": (F.lit(True), week),
        "stock": (F.col("id") == 1, week),
        "own_weeks": (own, week),
        "vintage": (own, week | upload),
        "first_week": (F.col("wk_rank") == 1, week | upload),
        "update": (own, week | {"period": "anchor_period"}),
        "header": (F.lit(True), upload | {"period": "anchor_period"}),
    }
    tables = [
        window.where(which & (F.col("prev_year").isNotNull() | F.lit("year_upload" not in columns))).select(F.lit(rule).alias("rule"), *[
            (F.col(columns[k]) if k in columns else F.lit(None)).cast("int").alias(k) for k in _KEYS])
        for rule, (which, columns) in rules.items()
    ]
    return reduce(DataFrame.unionByName, tables).distinct()


def _raw_rows(raw: RawTables) -> DataFrame:
    """All raw fact rows under common names."""
    def rows(name: str, source: str, site: str | None, **changed: Column) -> DataFrame:
        table = raw.table(name).withColumns(changed)
        nothing = F.lit(None)
        return table.select(
            F.lit(name).alias("table_name"), (F.col(source) if source in table.columns else F.lit(source)).alias("source"),
            "pcode", (F.col(site) if site else nothing).cast("string").alias("site"),
            *[(F.col(k) if k in table.columns else nothing).cast("int").alias(k) for k in _KEYS],
            (F.col("flag_proc") if "flag_proc" in table.columns else nothing).cast("int").alias("flag"),
            F.col("qty").cast("decimal(38,4)").alias("qty"))

    days = reduce(Column.__add__, [F.coalesce(f"day{n}", F.lit(0).cast("decimal(18,4)")) for n in range(1, 7)])
    return reduce(DataFrame.unionByName, [
        rows("plan_lines", "plan", "site_id"),
        rows("order_plans", "kind", "distributor_id"),
        rows("confirm_days", "confirm_days", None, qty=days),
        rows("warehouse_flows", "flow", "wh_id"),
        rows("sellout_feed", "feed", "feed", year=text_to_int("year"), week=text_to_int("week")),
        rows("stock_snapshots", "site_type", "site_id"),
    ])


def source_reconciliation(raw: RawTables, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Rows and quantity of each source by outcome: (table_name, source, outcome, rows, qty).

    The first outcome that applies: ``no_product`` (not in the master with a
    division), ``no_week`` (not in the calendar), ``no_channel`` (neither GT nor
    MT where the metric needs one), ``unused`` (no period counts the row, for its
    vintage, flag, country or allow-list) and ``counted``.
    """
    source = F.col("source")
    attribute = {i: F.create_map(*[F.lit(x) for s, v in _SOURCES.items() if v[i] for x in (s, v[i])])[source] for i in (0, 1)}
    known = F.col("table_name") != "sellout_feed"
    grouped = _raw_rows(raw).groupBy("table_name", "source", "pcode", "site", *_KEYS, "flag").agg(
        F.count("*").alias("rows"), F.sum(F.coalesce("qty", F.lit(0).cast("decimal(38,4)"))).alias("qty"))
    facts = grouped.withColumns({
        "rule": F.when(known, attribute[0]).otherwise("trailing"),
        "route": F.when(known, attribute[1]).otherwise("label"),
    })

    products = stage_products(raw.products).groupBy("pcode").agg(*[
        F.max(F.coalesce(F.col("ct_id") == country, F.lit(False))).alias(name)
        for name, country in (("local", tenant.local_country), ("export", tenant.export_country))])
    facts = facts.join(products, "pcode", "left").withColumn("has_product", F.col("local").isNotNull())

    weeks = raw.fiscal_weeks.select("year", "week").distinct().withColumn("has_week", F.lit(True))
    periods = raw.fiscal_weeks.select("period").distinct().withColumn("has_period", F.lit(True))
    facts = facts.join(F.broadcast(weeks), ["year", "week"], "left").join(F.broadcast(periods), "period", "left")
    in_calendar = F.when(F.col("rule") == "header", F.col("has_period")).otherwise(F.col("has_week"))

    sites = channel_distributors(raw.distributors).select(F.lit("distributor").alias("route"), F.col("distributor_id").alias("site"))
    sites = sites.unionByName(warehouse_channel(raw.warehouse_links, raw.distributors).select(
        F.lit("warehouse").alias("route"), F.col("wh_id").alias("site")))
    facts = facts.join(sites.distinct().withColumn("has_site", F.lit(True)), ["route", "site"], "left")
    in_channel = F.col("route").isNull() | F.when(
        F.col("route") == "label", F.col("site").isin(*CHANNELS)).otherwise(F.col("has_site"))

    allowed = stage_assortment(raw.assortment).select(
        F.lit("distributor").alias("source"), F.col("distributor_id").alias("site"), "pcode", F.lit(True).alias("allowed"))
    facts = facts.join(allowed, ["source", "site", "pcode"], "left")

    # A rule compares only its own keys; the others are NULL on its side.
    keys = _counting_keys(period_window(raw.fiscal_weeks, tenant)).select(
        *[F.col(c).alias(f"c_{c}") for c in ("rule", *_KEYS)], F.lit(True).alias("counts"))
    upload = F.col("rule").isin("vintage", "first_week", "header")
    used = {
        "year": F.col("rule") != "header", "week": F.col("rule") != "header", "year_upload": upload,
        "period_upload": upload, "period": F.col("rule").isin("header", "update"),
    }
    same = [F.coalesce(F.when(which, F.col(k)), F.lit(-1)) == F.coalesce(f"c_{k}", F.lit(-1)) for k, which in used.items()]
    facts = facts.join(F.broadcast(keys), reduce(Column.__and__, same, F.col("rule") == F.col("c_rule")), "left")
    counted = (
        F.col("counts")
        & (~source.isin("mps", "confirm_days") | (F.col("flag") == 1))
        & ((source != "fdis_marketing") | F.col("local"))
        & ((source != "fdis_export") | F.col("export"))
        & ((source != "distributor") | F.col("allowed"))
    )
    outcome = (
        F.when(~F.col("has_product"), "no_product")
        .when(~F.coalesce(in_calendar, F.lit(False)), "no_week")
        .when(~F.coalesce(in_channel, F.lit(False)), "no_channel")
        .when(F.coalesce(counted, F.lit(False)), "counted")
        .otherwise("unused")
    )
    return facts.groupBy("table_name", "source", outcome.alias("outcome")).agg(
        F.sum("rows").alias("rows"), F.sum("qty").cast("decimal(38,4)").alias("qty"))
