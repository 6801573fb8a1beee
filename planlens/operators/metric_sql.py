"""DuckDB statements of the thirteen metrics, written join by join.

They state each metric the way a planner describes it (fact, window,
product, channel), in a different shape from the single-pass Spark engine,
and serve as its reference in the tests. Views are named after the raw
tables.
"""

from __future__ import annotations

from planlens.operators.dimensions import WAREHOUSE_CHANNEL_SQL
from planlens.operators.fiscal import PERIOD_WINDOW_SQL


def _m(cond: str) -> str:
    # Sum over matching rows: 0 with none, NULL when all quantities are NULL.
    return (f"cast(case when count(*) filter (where {cond}) = 0 then 0"
            f" else sum(f.qty) filter (where {cond}) end as double)")


_WITH = f"""with pw as ({PERIOD_WINDOW_SQL}),
prod as (select pcode, ct_id from products where div_id is not null),
dist as (select distributor_id, sls_div as channel from distributors where sls_div in ('GT', 'MT')),
whc as ({WAREHOUSE_CHANNEL_SQL})"""

_WEEKS5 = ", ".join(f"{_m(f'pw.wk_rank = {k}')} as {{name}}_w{k}" for k in range(1, 6))


def _period_sql(name: str, source: str, channel_join: str, channel_col: str, vintage: bool,
                extra: str = "") -> str:
    vint = "and f.year_upload = pw.prev_year and f.period_upload = pw.prev_period" if vintage else ""
    weeks = _WEEKS5.replace("{name}", name)
    return f"""{_WITH}
select pw.anchor_year as year, pw.anchor_period as period, {channel_col} f.pcode, p.ct_id,
       {_m('true')} as {name}, {weeks}
from ({source}) f
join pw on f.year = pw.member_year and f.week = pw.member_week and pw.in_period {vint} {extra}
join prod p on f.pcode = p.pcode
{channel_join}
group by all"""


def _trailing_sql(name: str, source: str, channel_join: str) -> str:
    return f"""{_WITH}
select pw.anchor_year as year, pw.anchor_period as period, c.channel, f.pcode, p.ct_id,
       {_m('pw.in_period')} as {name}, {_m('pw.wk_rank = 1')} as {name}_w1,
       {_m('true')} / max(pw.n13) as avg13{name}, {_m('pw.id <= 5')} / max(pw.n5) as avg5{name}
from ({source}) f
join pw on f.year = pw.member_year and f.week = pw.member_week
join prod p on f.pcode = p.pcode
{channel_join}
group by all"""


def _stock_sql(name: str, site_type: str, channel_join: str, extra_join: str = "") -> str:
    return f"""{_WITH}
select pw.anchor_year as year, pw.anchor_period as period, c.channel, f.pcode, p.ct_id,
       cast(sum(f.qty) as double) as {name}
from (select * from stock_snapshots where site_type = '{site_type}') f
join pw on f.year = pw.member_year and f.week = pw.member_week and pw.id = 1
join prod p on f.pcode = p.pcode
{channel_join}
{extra_join}
group by all"""


_DIST_JOIN = "join dist c on f.site_id = c.distributor_id"
_WH_JOIN = "join whc c on f.wh_id = c.wh_id"

METRIC_SALFO_SQL = f"""{_WITH}
select pw.anchor_year as year, pw.anchor_period as period, c.channel, f.pcode, p.ct_id,
       {_m('true')} as salfo, {_m('pw.wk_rank = 1')} as salfo_w1
from (select * from plan_lines where plan = 'salfo') f
join pw on f.year = pw.member_year and f.week = pw.member_week and pw.in_period
       and f.year_upload = pw.prev_year and f.period_upload = pw.prev_period
join prod p on f.pcode = p.pcode
{_DIST_JOIN}
group by all"""

METRIC_STA_SQL = _trailing_sql("sta", "select * from warehouse_flows where flow = 'omset'", _WH_JOIN)
METRIC_STD_SQL = _trailing_sql("std", "select * from warehouse_flows where flow = 'fdis_actual'", _WH_JOIN)
METRIC_STM_SQL = _trailing_sql(
    "stm",
    "select cast(trim(year) as int) as year, cast(trim(week) as int) as week, feed as channel, pcode, qty"
    " from sellout_feed",
    "cross join (select 1) c",
).replace("c.channel, f.pcode", "f.channel, f.pcode")

METRIC_FDOS_PLAN_SQL = f"""{_WITH},
anchors as (select distinct anchor_year, anchor_period, prev_year, prev_period from pw),
h as (
  select a.anchor_year as year, a.anchor_period as period, c.channel, f.pcode, p.ct_id, f.qty, 'h' as side
  from (select * from order_plans where kind = 'header') f
  join anchors a on f.year_upload = a.prev_year and f.period_upload = a.prev_period
                and f.period = a.anchor_period
  join prod p on f.pcode = p.pcode
  join dist c on f.distributor_id = c.distributor_id
),
d as (
  select pw.anchor_year as year, pw.anchor_period as period, c.channel, f.pcode, p.ct_id, f.qty, 'd' as side
  from (select * from plan_lines where plan = 'fdos_d2') f
  join pw on f.year = pw.member_year and f.week = pw.member_week and pw.wk_rank = 1
         and f.year_upload = pw.prev_year and f.period_upload = pw.prev_period
  join prod p on f.pcode = p.pcode
  {_DIST_JOIN}
)
select year, period, channel, pcode, ct_id,
       coalesce({_m("side = 'h'")}, 0) as fdos_plan, coalesce({_m("side = 'd'")}, 0) as fdos_plan_w1
from (select * from h union all select * from d) f
group by all"""

METRIC_FDOS_UPD_SQL = _period_sql(
    "fdos_upd", "select * from order_plans where kind = 'update'",
    "join dist c on f.distributor_id = c.distributor_id", "c.channel,", False,
    "and f.period = pw.anchor_period",
)
METRIC_FDIS_PLAN_SQL = f"""{_WITH},
legs as (
  select year, week, year_upload, period_upload, pcode, site_id as channel, qty, '120001' as gate
  from plan_lines where plan = 'fdis_marketing' and site_id in ('GT', 'MT')
  union all
  select year, week, year_upload, period_upload, pcode, 'EXP' as channel, qty, '120002' as gate
  from plan_lines where plan = 'fdis_export'
)
select pw.anchor_year as year, pw.anchor_period as period, f.channel, f.pcode, p.ct_id,
       {_m('true')} as fdis_plan, {_WEEKS5.replace('{name}', 'fdis_plan')}
from legs f
join pw on f.year = pw.member_year and f.week = pw.member_week and pw.in_period
       and f.year_upload = pw.prev_year and f.period_upload = pw.prev_period
join prod p on f.pcode = p.pcode and p.ct_id = f.gate
group by all"""
METRIC_FDIS_UPD_SQL = _period_sql(
    "fdis_upd", "select * from warehouse_flows where flow = 'fdis_update'", _WH_JOIN, "c.channel,", False
)
METRIC_FDIS_CONF_SQL = _period_sql(
    "fdis_conf", "select * from plan_lines where plan = 'fdis_confirm'", "", "", True
)
METRIC_FDIS_CONF_UPD_SQL = _period_sql(
    "fdis_conf_upd",
    "select year_upload, period_upload, year, week, pcode, coalesce(day1, 0) + coalesce(day2, 0)"
    " + coalesce(day3, 0) + coalesce(day4, 0) + coalesce(day5, 0) + coalesce(day6, 0) as qty"
    " from confirm_days where flag_proc = 1",
    "", "", True,
)
METRIC_MPS_SQL = _period_sql(
    "mps", "select * from plan_lines where plan = 'mps' and flag_proc = 1", "", "", True
)
METRIC_STOCK_DIST_SQL = _stock_sql(
    "stock_dist", "distributor", _DIST_JOIN,
    "join (select distinct distributor_id, pcode from assortment) a"
    " on f.site_id = a.distributor_id and f.pcode = a.pcode",
)
METRIC_STOCK_IBN_SQL = _stock_sql("stock_ibn", "warehouse", "join whc c on f.site_id = c.wh_id")

METRIC_SQL = {
    "salfo": METRIC_SALFO_SQL,
    "sta": METRIC_STA_SQL,
    "std": METRIC_STD_SQL,
    "stm": METRIC_STM_SQL,
    "fdos_plan": METRIC_FDOS_PLAN_SQL,
    "fdos_upd": METRIC_FDOS_UPD_SQL,
    "fdis_plan": METRIC_FDIS_PLAN_SQL,
    "fdis_upd": METRIC_FDIS_UPD_SQL,
    "fdis_conf": METRIC_FDIS_CONF_SQL,
    "fdis_conf_upd": METRIC_FDIS_CONF_UPD_SQL,
    "mps": METRIC_MPS_SQL,
    "stock_dist": METRIC_STOCK_DIST_SQL,
    "stock_ibn": METRIC_STOCK_IBN_SQL,
}
