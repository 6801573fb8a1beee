"""Fiscal-calendar operators.

The calendar lists fiscal weeks as ``(year, period, week)`` rows; it has no
dates. Reports are anchored on a fiscal period and look back over the
trailing 13 and 5 calendar weeks, across year ends and gaps. Everything
here works on the distinct calendar rows, so an exact repeat counts once.

The calendar is a fixed-size dimension: one row per fiscal week. The period
window has at most ``long_window`` rows per fiscal period (about 160 rows a
year), so it is broadcast to the fact joins; its size does not grow with
the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planlens.config import DEFAULT_TENANT, Tenant


def distinct_calendar(fiscal_weeks: DataFrame) -> DataFrame:
    return fiscal_weeks.select("year", "period", "week").distinct()


def previous_period(fiscal_weeks: DataFrame) -> DataFrame:
    """Each distinct (year, period) with the previous one present in the calendar.

    Gaps and year ends are crossed; the first period's previous is NULL.
    The ordering window is global, but it runs over the distinct periods of
    the calendar only (about twelve rows a year).
    """
    periods = fiscal_weeks.select("year", "period").distinct()
    order = Window.orderBy("year", "period")
    return periods.select(
        "year",
        "period",
        F.lag("year").over(order).alias("prev_year"),
        F.lag("period").over(order).alias("prev_period"),
    )


def week_of_period(fiscal_weeks: DataFrame) -> DataFrame:
    """Ascending position ``wk_rank`` of each week within its period."""
    cal = distinct_calendar(fiscal_weeks)
    return cal.withColumn(
        "wk_rank",
        F.row_number().over(Window.partitionBy("year", "period").orderBy("week")).cast("bigint"),
    )


def weeks_per_period(fiscal_weeks: DataFrame) -> DataFrame:
    """``jml_week``: the number of distinct weeks listed for each period."""
    return (
        distinct_calendar(fiscal_weeks)
        .groupBy("year", "period")
        .agg(F.count(F.lit(1)).cast("bigint").alias("jml_week"))
    )


def period_window(fiscal_weeks: DataFrame, tenant: Tenant = DEFAULT_TENANT,
                  before: tuple[int, int] | None = None) -> DataFrame:
    """Every fiscal period (anchor) with its trailing calendar weeks (members).

    Members of an anchor are the calendar weeks of periods up to and
    including the anchor, newest first by ``year*100+week`` (a week listed in
    two periods: the later period first), numbered ``id`` and cut at
    ``long_window``. ``in_period`` marks the anchor's own weeks, ``wk_rank``
    their position in the period, ``n13``/``n5`` the window sizes, which are
    smaller at the start of the calendar. Averages divide by these sizes so
    they stay additive across products. With ``before`` (year, week) only
    earlier weeks are members.
    """
    long_n, short_n = tenant.long_window, tenant.short_window
    members = week_of_period(fiscal_weeks).select(
        F.col("year").alias("member_year"),
        F.col("period").alias("member_period"),
        F.col("week").alias("member_week"),
        F.col("wk_rank").alias("pos_in_period"),
        (F.col("year") * 100 + F.col("period")).alias("member_pkey"),
    )
    if before is not None:
        members = members.where(F.struct("member_year", "member_week") < F.struct(*map(F.lit, before)))
    anchors = previous_period(fiscal_weeks).select(
        F.col("year").alias("anchor_year"),
        F.col("period").alias("anchor_period"),
        "prev_year",
        "prev_period",
        (F.col("year") * 100 + F.col("period")).alias("anchor_pkey"),
    )
    # Range join on the (bounded) calendar: candidate members of each anchor.
    candidates = members.join(
        F.broadcast(anchors), F.col("member_pkey") <= F.col("anchor_pkey"), "inner"
    )
    by_anchor = Window.partitionBy("anchor_year", "anchor_period")
    newest_first = by_anchor.orderBy(
        (F.col("member_year") * 100 + F.col("member_week")).desc(),
        F.col("member_period").desc(),
    )
    ranked = candidates.withColumn("id", F.row_number().over(newest_first).cast("bigint"))
    kept = ranked.where(F.col("id") <= long_n)
    in_period = (F.col("member_year") == F.col("anchor_year")) & (
        F.col("member_period") == F.col("anchor_period")
    )
    return kept.select(
        "anchor_year",
        "anchor_period",
        "prev_year",
        "prev_period",
        "member_year",
        "member_period",
        "member_week",
        "id",
        in_period.alias("in_period"),
        (F.col("id") <= long_n).alias("in_w13"),
        (F.col("id") <= short_n).alias("in_w5"),
        F.when(in_period, F.col("pos_in_period")).cast("bigint").alias("wk_rank"),
        F.count(F.lit(1)).over(by_anchor).cast("bigint").alias("n13"),
        F.count(F.when(F.col("id") <= short_n, F.lit(1))).over(by_anchor).cast("bigint").alias("n5"),
    )


def anchors_with_previous(window: DataFrame) -> DataFrame:
    """Distinct anchors with their previous period (one row per fiscal period)."""
    return window.select("anchor_year", "anchor_period", "prev_year", "prev_period").distinct()


# DuckDB statement of the period window, over a view named fiscal_weeks.
PERIOD_WINDOW_SQL = """
with cal as (select distinct year, period, week from fiscal_weeks),
pos as (
  select *, row_number() over (partition by year, period order by week) as pos_in_period from cal
),
anchors as (
  select year, period,
         lag(year) over (order by year, period) as prev_year,
         lag(period) over (order by year, period) as prev_period
  from (select distinct year, period from cal)
),
ranked as (
  select a.year as anchor_year, a.period as anchor_period, a.prev_year, a.prev_period,
         p.year as member_year, p.period as member_period, p.week as member_week,
         p.pos_in_period,
         row_number() over (partition by a.year, a.period
                            order by p.year * 100 + p.week desc, p.period desc) as id
  from anchors a join pos p on p.year * 100 + p.period <= a.year * 100 + a.period
),
kept as (select * from ranked where id <= 13)
select anchor_year, anchor_period, prev_year, prev_period, member_year, member_period, member_week,
       cast(id as bigint) as id,
       (member_year = anchor_year and member_period = anchor_period) as in_period,
       id <= 13 as in_w13, id <= 5 as in_w5,
       cast(case when member_year = anchor_year and member_period = anchor_period
                 then pos_in_period end as bigint) as wk_rank,
       cast(count(*) over (partition by anchor_year, anchor_period) as bigint) as n13,
       cast(count(*) filter (where id <= 5) over (partition by anchor_year, anchor_period) as bigint) as n5
from kept
"""

PREVIOUS_PERIOD_SQL = """
select year, period,
       lag(year) over (order by year, period) as prev_year,
       lag(period) over (order by year, period) as prev_period
from (select distinct year, period from fiscal_weeks)
"""

WEEKS_PER_PERIOD_SQL = """
select year, period, cast(count(*) as bigint) as jml_week
from (select distinct year, period, week from fiscal_weeks)
group by year, period
"""
