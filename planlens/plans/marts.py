"""Monthly and weekly plan-versus-actual marts.

One row per fiscal period, report channel (GT, MT, ALL), product listing
and country, with hierarchy names, the measures, the number of weeks in
the period and the twelve KPIs. Products are joined by code only, after
aggregation, so a product listed twice gives two rows and a product that
lost its division vanishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.config import DEFAULT_TENANT, Tenant
from planlens.functions.kpis import KPI_COLUMNS, with_kpis
from planlens.operators.assembly import MONTHLY_MEASURES, WEEKLY_MEASURES, expand_wide, wide_rows
from planlens.operators.dimensions import product_dimension
from planlens.operators.fiscal import weeks_per_period

DESCRIPTORS = [
    "year", "period", "channel", "pcode", "pcodename", "div_id", "div_nm", "brand_id", "brand_nm",
    "subbrand_id", "subbrand_nm", "parent_id", "parent_nm", "country_id", "country_name",
]
MONTHLY_COLUMNS = DESCRIPTORS + [m for m, _, _ in MONTHLY_MEASURES] + ["jml_week"] + KPI_COLUMNS
_WEEKLY_BASE_NAMES = [m for m, _, _ in WEEKLY_MEASURES if "_w" not in m]
_WEEKLY_WEEK_NAMES = [m for m, _, _ in WEEKLY_MEASURES if "_w" in m]
WEEKLY_COLUMNS = DESCRIPTORS + _WEEKLY_BASE_NAMES + ["jml_week"] + _WEEKLY_WEEK_NAMES + KPI_COLUMNS
MEASURE_COLUMNS = [m for m, _, _ in MONTHLY_MEASURES]


def name_rows(rows: DataFrame, products: DataFrame, hierarchy_names: DataFrame) -> DataFrame:
    """Join hierarchy ids and names by product code (a code listed twice gives two rows)."""
    dim = product_dimension(products, hierarchy_names).drop("ct_id").withColumnRenamed("ct_nm", "country_name")
    return rows.withColumnRenamed("ct_id", "country_id").join(dim, "pcode", "inner")


def with_weeks(named: DataFrame, fiscal_weeks: DataFrame) -> DataFrame:
    """Add the number of weeks in the period to measure rows."""
    # One row per fiscal period: bounded by the calendar, safe to broadcast.
    weeks = F.broadcast(weeks_per_period(fiscal_weeks))
    return named.join(weeks, ["year", "period"], "left").withColumn(
        "jml_week", F.coalesce(F.col("jml_week"), F.lit(0)).cast("bigint"))


def build_mart(anchored: DataFrame, measures, products: DataFrame, hierarchy_names: DataFrame,
               fiscal_weeks: DataFrame, columns: list[str], tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """A mart from anchored fact rows.

    Names are joined to the wide rows (one per period, product and country)
    before they are expanded to the three report channels, so the name join
    moves a third of the mart's rows.
    """
    named = named_wide_rows(anchored, measures, products, hierarchy_names, tenant)
    return with_kpis(measures_from_wide(named, measures, fiscal_weeks, tenant)).select(*columns)


def named_wide_rows(anchored: DataFrame, measures, products: DataFrame, hierarchy_names: DataFrame,
                    tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Wide rows of ``measures`` with hierarchy names: what marts of any of these measures are made from."""
    return name_rows(wide_rows(anchored, measures, tenant), products, hierarchy_names)


def measures_from_wide(named: DataFrame, measures, fiscal_weeks: DataFrame,
                       tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """A mart's rows without KPIs from named wide rows, which may hold more measures than the mart."""
    carry = [c for c in DESCRIPTORS if c not in ("year", "period", "channel", "pcode", "country_id")]
    expanded = expand_wide(named.withColumnRenamed("country_id", "ct_id"), measures, carry, tenant)
    return with_weeks(expanded.withColumnRenamed("ct_id", "country_id"), fiscal_weeks)


def monthly_mart(anchored: DataFrame, products: DataFrame, hierarchy_names: DataFrame,
                 fiscal_weeks: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """The monthly mart from anchored fact rows (see ``metrics.anchored_facts``)."""
    return build_mart(anchored, MONTHLY_MEASURES, products, hierarchy_names, fiscal_weeks,
                      MONTHLY_COLUMNS, tenant)


def weekly_mart(anchored: DataFrame, products: DataFrame, hierarchy_names: DataFrame,
                fiscal_weeks: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """The weekly view: first-week values, with KPIs computed on them."""
    return build_mart(anchored, WEEKLY_MEASURES, products, hierarchy_names, fiscal_weeks,
                      WEEKLY_COLUMNS, tenant)


def kpi_columns(mart: DataFrame) -> DataFrame:
    """The KPI columns of a mart with the row key."""
    return mart.select("year", "period", "channel", "pcode", "country_id", *KPI_COLUMNS)
