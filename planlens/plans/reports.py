"""Report requests answered from a mart.

A roll-up filters one period and channel of a mart, sums the measures to a
hierarchy level and recomputes the KPIs on the sums (a ratio of sums, never
a sum of ratios). With the mart published partitioned by year and period
the filter reads one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.config import DEFAULT_TENANT, Tenant
from planlens.functions.kpis import KPI_COLUMNS, with_kpis
from planlens.operators.fiscal import previous_period
from planlens.plans.marts import MEASURE_COLUMNS

LEVELS = {"division": "div_id", "brand": "brand_id", "subbrand": "subbrand_id", "parent": "parent_id"}
ROLLUP_COLUMNS = ["ket_brand_id", "ket"] + MEASURE_COLUMNS + ["jml_week"] + KPI_COLUMNS


def exact_sum(measure: str, tenant: Tenant = DEFAULT_TENANT) -> Column:
    """Sum of a mart measure that does not depend on the order of rows.

    Mart quantities are exact decimals of the tenant's scale held in doubles,
    so they are summed as whole units and a group whose quantities cancel
    gives exactly 0 (which the KPI guards test). Moving averages are not of
    that scale and are summed as 18-place decimals. NULLs are skipped.
    """
    if measure.startswith("avg"):
        total = F.sum(F.col(measure).cast("decimal(38,18)"))
    else:
        total = F.sum(F.round(F.col(measure) * F.lit(10 ** tenant.quantity_scale)).cast("bigint")) / F.lit(
            float(10 ** tenant.quantity_scale))
    return total.cast("double")


def filter_mart(
    mart: DataFrame,
    year: int,
    period: int,
    channel: str,
    country_id: Sequence[str] | None = None,
    div_id: Sequence[str] | None = None,
    brand_id: Sequence[str] | None = None,
    subbrand_id: Sequence[str] | None = None,
    parent_id: Sequence[str] | None = None,
) -> DataFrame:
    cond = (F.col("year") == year) & (F.col("period") == period) & (F.col("channel") == channel)
    for col, values in (("country_id", country_id), ("div_id", div_id), ("brand_id", brand_id),
                        ("subbrand_id", subbrand_id), ("parent_id", parent_id)):
        if values is not None:
            cond = cond & F.col(col).isin(*values)
    return mart.where(cond)


def hierarchy_rollup(mart: DataFrame, level: str, year: int, period: int, channel: str,
                     **lists: Sequence[str] | None) -> DataFrame:
    """Sum a mart's rows for one period and channel to a hierarchy level.

    ``ket`` is the group id; for subbrands the group is (brand, subbrand) and
    ``ket_brand_id`` holds the brand. ``jml_week`` is the group's maximum.
    A NULL id forms its own group.
    """
    if level not in LEVELS:
        raise ValueError(f"level must be one of {sorted(LEVELS)}")
    rows = filter_mart(mart, year, period, channel, **lists)
    ket_brand = F.col("brand_id") if level == "subbrand" else F.lit(None).cast("string")
    grouped = rows.groupBy(ket_brand.alias("ket_brand_id"), F.col(LEVELS[level]).alias("ket")).agg(
        *[exact_sum(m).alias(m) for m in MEASURE_COLUMNS],
        F.max("jml_week").cast("bigint").alias("jml_week"),
    )
    return with_kpis(grouped).select(*ROLLUP_COLUMNS)


SALES = ("sta", "std", "stm")


def _compared_periods(fiscal_weeks: DataFrame) -> DataFrame:
    """Which periods a report on one period reads, and in which role.

    Bounded by the calendar: at most two years of periods for each one.
    """
    periods = previous_period(fiscal_weeks)
    source = periods.select(F.col("year").alias("from_year"), F.col("period").alias("from_period"))
    earlier = F.explode(F.array(F.lit(0), F.lit(1))).alias("ago")
    in_year = periods.select("year", "period", earlier).join(
        source, (F.col("from_year") == F.col("year") - F.col("ago")) & (F.col("from_period") <= F.col("period")))
    same = F.col("from_period") == F.col("period")
    return in_year.select(
        "year", "period", "from_year", "from_period",
        F.when(F.col("ago") == 0, "ytd").otherwise("last_year_ytd").alias("role"), same.alias("same"),
    ).unionByName(periods.where("prev_year IS NOT NULL").select(
        "year", "period", F.col("prev_year").alias("from_year"), F.col("prev_period").alias("from_period"),
        F.lit("previous").alias("role"), F.lit(True).alias("same")))


def sales_growth(mart: DataFrame, fiscal_weeks: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Brand sales per period against the period before, the same one last year, and the year to date.

    One row per period, channel, brand (NULL is one) and sales measure in the
    mart. A brand without rows in a compared period has 0 there; a period that
    the calendar lacks gives NULL. Changes are in percent, 0 against 0. The
    mart is summed once to brands; each sum then goes to the periods that
    compare with it.
    """
    scale = 10 ** tenant.quantity_scale
    brands = mart.groupBy(F.col("year").alias("from_year"), F.col("period").alias("from_period"), "channel", "brand_id").agg(
        *[F.sum(F.round(F.col(m) * scale).cast("bigint")).alias(m) for m in SALES])
    read = brands.join(F.broadcast(_compared_periods(fiscal_weeks)), ["from_year", "from_period"])
    roles = {
        "value": (F.col("role") == "ytd") & F.col("same"),
        "previous_value": F.col("role") == "previous",
        "last_year_value": (F.col("role") == "last_year_ytd") & F.col("same"),
        "ytd_value": F.col("role") == "ytd",
        "last_year_ytd_value": F.col("role") == "last_year_ytd",
    }
    summed = read.groupBy("year", "period", "channel", "brand_id").agg(
        F.max(roles["value"]).alias("reported"),
        *[(F.coalesce(F.sum(F.when(cond, F.col(m))), F.lit(0)) / float(scale)).alias(f"{m}_{name}")
          for m in SALES for name, cond in roles.items()],
    ).where("reported")
    rows = summed.select("year", "period", "channel", "brand_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}_{name}").alias(name) for name in roles]) for m in SALES
    ])).alias("sales")).select("year", "period", "channel", "brand_id", "sales.*")
    known = previous_period(fiscal_weeks)
    last_year = known.select((F.col("year") + 1).alias("year"), "period", F.lit(True).alias("has_last_year"))
    known = known.select("year", "period", F.col("prev_year").isNotNull().alias("has_previous")).join(
        last_year, ["year", "period"], "left")
    rows = rows.join(F.broadcast(known), ["year", "period"], "left").withColumns({
        "previous_value": F.when(F.col("has_previous"), F.col("previous_value")),
        "last_year_value": F.when(F.col("has_last_year"), F.col("last_year_value")),
        "last_year_ytd_value": F.when(F.col("has_last_year"), F.col("last_year_ytd_value")),
    })

    def change(value: str, base: str) -> Column:
        return F.when(F.col(base) == 0, 0.0).otherwise((F.col(value) - F.col(base)) / F.col(base) * 100)

    return rows.select(
        "year", "period", "channel", "brand_id", "measure", *roles,
        change("value", "previous_value").alias("previous_pct"),
        change("value", "last_year_value").alias("last_year_pct"),
        change("ytd_value", "last_year_ytd_value").alias("ytd_pct"),
    )
