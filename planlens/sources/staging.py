"""Staged sources: the 27 operational relations the reports are built from.

The raw tables bundle several operational relations each (``plan_lines``
holds six plan types, ``warehouse_flows`` three flows, and so on). Staging
splits them back out under their operational names, keeps only the columns
each report needs, casts quantities to the exact decimal type and applies
the few row rules the source system documents (no product without a
division, no link without a warehouse, sell-out year and week read from
text). Everything stays lazy: a consumer's filters reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.config import DEFAULT_TENANT, Tenant

HIERARCHY_LEVELS = {
    # level name in hierarchy_names -> (staged name, id columns, name column)
    "division": ("m_division", ["div_id"], "div_nm"),
    "brand": ("m_brand", ["brand_id"], "brand_nm"),
    "subbrand": ("m_subbrand", ["brand_id", "subbrand_id"], "subbrand_nm"),
    "parent": ("m_parent", ["parent_id"], "parent_nm"),
    "country": ("m_country", ["ct_id"], "ct_nm"),
    "export_country": ("export_m_country", ["ct_id"], "ct_nm"),
}

PLAN_KINDS = {
    # plan label in plan_lines -> (staged name, site column or None, quantity column)
    "salfo": ("t_salfo_confirm_d", "sub_id", "qty"),
    "fdos_d2": ("t_fdos_d2", "sub_id", "qty_adj"),
    "fdis_marketing": ("t_fdis_marketing_d", "sls_div", "qty_final"),
    "fdis_confirm": ("t_fdis_confirm", None, "qty"),
    "mps": ("t_upload_mps", None, "qty_adj"),
    "fdis_export": ("export_t_fdis_export_d", None, "qty_adj"),
}

WAREHOUSE_FLOWS = {
    # flow label in warehouse_flows -> (staged name, quantity column)
    "omset": ("t_omset", "qty_omset"),
    "fdis_actual": ("t_fdis_actual", "qty_actual"),
    "fdis_update": ("t_fdis_update_d", "fdis_finish"),
}


def _qty(col: str, tenant: Tenant = DEFAULT_TENANT) -> Column:
    return F.col(col).cast(tenant.quantity_type)


def stage_products(products: DataFrame) -> DataFrame:
    """Product master without products lacking a division; repeats stay."""
    return products.select(
        "pcode", "div_id", "brand_id", "subbrand_id", "parent_id", "ct_id", "pcodename"
    ).where(F.col("div_id").isNotNull())


def stage_lookup(hierarchy_names: DataFrame, level: str) -> DataFrame:
    """One name lookup (division, brand, subbrand, parent, country, export country)."""
    _, ids, name_col = HIERARCHY_LEVELS[level]
    rows = hierarchy_names.where(F.col("level") == F.lit(level))
    if ids == ["brand_id", "subbrand_id"]:
        cols = [F.col("brand_id"), F.col("code").alias("subbrand_id")]
    else:
        cols = [F.col("code").alias(ids[0])]
    return rows.select(*cols, F.col("name").alias(name_col))


def stage_warehouse_links(warehouse_links: DataFrame) -> DataFrame:
    """Distributor-warehouse links with a warehouse; ids are not trimmed."""
    return warehouse_links.select("distributor_id", "wh_id").where(
        F.col("wh_id").isNotNull() & (F.col("wh_id") != F.lit(""))
    )


def stage_assortment(assortment: DataFrame) -> DataFrame:
    """Distinct (distributor_id, pcode) allow-list."""
    return assortment.select("distributor_id", "pcode").distinct()


def stage_distributors(distributors: DataFrame) -> DataFrame:
    return distributors.select("distributor_id", "sls_div")


def stage_calendar(fiscal_weeks: DataFrame) -> DataFrame:
    return fiscal_weeks.select("year", "period", "week")


def text_to_int(col: str) -> Column:
    """Integer from text with surrounding spaces; NULL stays NULL.

    Any other text stops the job, whatever the session's ANSI setting, so a
    malformed feed can never be reported as missing data.
    """
    trimmed = F.trim(F.col(col))
    # Every part is named once, as Spark works out a repeated expression each time it is named.
    number = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))
    wrong = F.raise_error(F.concat(F.lit(f"sell-out {col} is not an integer: "), F.col(col)))
    return F.coalesce(number, F.when(F.col(col).isNotNull(), wrong).cast("int"))


def stage_sellout(sellout_feed: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Sell-out feed with integer year and week and the feed as channel.

    Every feed row stays, re-sent lines included.
    """
    return sellout_feed.select(
        text_to_int("year").alias("year"),
        text_to_int("week").alias("week"),
        "distributor_id",
        "pcode",
        _qty("qty", tenant).alias("qty"),
        F.col("feed").alias("channel"),
    )


def stage_plan(plan_lines: DataFrame, plan: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """One plan type of plan_lines under its operational column names."""
    _, site_col, qty_col = PLAN_KINDS[plan]
    rows = plan_lines.where(F.col("plan") == F.lit(plan))
    cols = [F.col("year_upload"), F.col("period_upload")]
    if plan == "mps":
        cols.append(F.col("flag_proc"))
    cols += [F.col("year"), F.col("week")]
    cols.append(F.col("pcode").alias("pcode_gdp") if plan == "fdis_export" else F.col("pcode"))
    if site_col:
        cols.append(F.col("site_id").alias(site_col))
    cols.append(_qty("qty", tenant).alias(qty_col))
    return rows.select(*cols)


def stage_flow(warehouse_flows: DataFrame, flow: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """One warehouse flow (sales, deliveries or updated distribution plan)."""
    _, qty_col = WAREHOUSE_FLOWS[flow]
    return warehouse_flows.where(F.col("flow") == F.lit(flow)).select(
        "year", "week", "wh_id", "pcode", _qty("qty", tenant).alias(qty_col)
    )


def stage_order_headers(order_plans: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    return order_plans.where(F.col("kind") == F.lit("header")).select(
        "year_upload", "period_upload", "period", "pcode",
        F.col("distributor_id").alias("sub_id"), _qty("qty", tenant).alias("qty_adj"),
    )


def stage_order_updates(order_plans: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    return order_plans.where(F.col("kind") == F.lit("update")).select(
        "year", "period", "week", "pcode", "distributor_id",
        _qty("qty", tenant).alias("qty_adj"),
    )


def stage_daily_confirmations(confirm_days: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    return confirm_days.select(
        "year_upload", "period_upload", "flag_proc", "year", "week", "pcode",
        *[_qty(f"day{n}", tenant).alias(f"day{n}") for n in range(1, 7)],
    )


def stage_stock(stock_snapshots: DataFrame, site_type: str, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    site_col = "sub_id" if site_type == "distributor" else "wh_id"
    return stock_snapshots.where(F.col("site_type") == F.lit(site_type)).select(
        "year", "period", "week", "pcode", F.col("site_id").alias(site_col),
        _qty("qty", tenant).alias("qty"),
    )


def stage_sources(raw: dict[str, DataFrame], tenant: Tenant = DEFAULT_TENANT) -> dict[str, DataFrame]:
    """All 27 staged sources, keyed by operational name."""
    staged: dict[str, DataFrame] = {
        "m_product": stage_products(raw["products"]),
        "m_distributor": stage_distributors(raw["distributors"]),
        "m_wh_dist": stage_warehouse_links(raw["warehouse_links"]),
        "m_mapping_product": stage_assortment(raw["assortment"]),
        "m_cycle2": stage_calendar(raw["fiscal_weeks"]),
    }
    for level, (name, _, _) in HIERARCHY_LEVELS.items():
        staged[name] = stage_lookup(raw["hierarchy_names"], level)
    for plan, (name, _, _) in PLAN_KINDS.items():
        staged[name] = stage_plan(raw["plan_lines"], plan, tenant)
    for flow, (name, _) in WAREHOUSE_FLOWS.items():
        staged[name] = stage_flow(raw["warehouse_flows"], flow, tenant)
    sellout = stage_sellout(raw["sellout_feed"], tenant)
    staged["t_tmp_stm"] = sellout.where(F.col("channel") == "GT").drop("channel")
    staged["t_tmp_stm_mt"] = sellout.where(F.col("channel") == "MT").drop("channel")
    staged["t_fdos_h"] = stage_order_headers(raw["order_plans"], tenant)
    staged["t_fdos_update_d"] = stage_order_updates(raw["order_plans"], tenant)
    staged["t_fdis_confirm_update"] = stage_daily_confirmations(raw["confirm_days"], tenant)
    staged["t_stock_dist"] = stage_stock(raw["stock_snapshots"], "distributor", tenant)
    staged["t_stock_wh"] = stage_stock(raw["stock_snapshots"], "warehouse", tenant)
    return staged


def publish_staged_views(staged: dict[str, DataFrame]) -> list[str]:
    """Register every staged source as a temporary view for SQL users."""
    for name, df in staged.items():
        df.createOrReplaceTempView(f"stg_{name}")
    return sorted(f"stg_{name}" for name in staged)
