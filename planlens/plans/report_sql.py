"""DuckDB statements of the planning reports, row by row and pair by pair, for the tests."""

from __future__ import annotations

from planlens.operators.fiscal import PERIOD_WINDOW_SQL

_MASTERS = """
with listed as (
  select pcode, min(brand_id) as brand_id, bool_or(coalesce(ct_id = '120001', false)) as loc,
         bool_or(coalesce(ct_id = '120002', false)) as exp
  from products where div_id is not null group by pcode),
cal as (select distinct year, week, period from fiscal_weeks),
weeks as (select year, week, row_number() over (order by year, week) as pos from (select distinct year, week from cal)),
periods as (select year, period, row_number() over (order by year, period) as pos from (select distinct year, period from cal)),
feed as (select feed, distributor_id, pcode, coalesce(qty, 0) as qty, trim(year)::int as year, trim(week)::int as week
         from sellout_feed)"""

FORECAST_ACCURACY_SQL = f"""{_MASTERS},
sides as (select distinct distributor_id, sls_div as channel from distributors where sls_div in ('GT', 'MT')),
p as (select c.year as ty, c.period as tp, l.year_upload as sy, l.period_upload as sp, s.channel, l.pcode, coalesce(l.qty, 0) as qty
      from plan_lines l join sides s on s.distributor_id = l.site_id join cal c using (year, week) join listed using (pcode)
      where plan = 'salfo'),
a as (select c.year as ty, c.period as tp, f.feed as channel, f.pcode, f.qty
      from feed f join cal c using (year, week) join listed using (pcode) where feed in ('GT', 'MT')),
pp as (select * from p union all select * replace ('ALL' as channel) from p),
aa as (select * from a union all select * replace ('ALL' as channel) from a),
pairs as (
  select ty, tp, sy, sp, channel, pcode, qty as plan, 0 as actual from pp union all
  select s.ty, s.tp, s.sy, s.sp, aa.channel, aa.pcode, 0, aa.qty
  from (select distinct ty, tp, sy, sp from p) s join aa on aa.ty = s.ty and aa.tp = s.tp),
products_of as (
  select ty, tp, sy, sp, channel, pcode, sum(plan) as plan, sum(actual) as actual from pairs group by all),
brands as (
  select ty, tp, sy, sp, channel, brand_id, sum(plan)::double as plan, sum(actual)::double as actual,
         sum(abs(plan - actual))::double as abs_error
  from products_of join listed using (pcode) group by all)
select b.ty as target_year, b.tp as target_period, b.sy as submit_year, b.sp as submit_period, channel, brand_id,
       t.pos - s.pos as lag, plan, actual, abs_error,
       case when actual = 0 then 0 else (plan - actual) / actual * 100 end as bias_pct,
       case when actual = 0 then 0 else abs_error / actual * 100 end as error_pct
from brands b join periods t on t.year = b.ty and t.period = b.tp
left join periods s on s.year = b.sy and s.period = b.sp"""

FEED_GAPS_SQL = f"""{_MASTERS},
seen as (
  select distinct table_name, source, site_id, pos from (
    select 'sellout_feed' as table_name, feed as source, distributor_id as site_id, year, week from feed union all
    select 'warehouse_flows', flow, wh_id, year, week from warehouse_flows) join weeks using (year, week)
  where site_id is not null),
span as (
  select table_name, source, site_id, min(pos) as start, any_value(stop) as stop
  from seen join (select table_name, source, max(pos) as stop from seen group by all) using (table_name, source) group by all),
missing as (
  select s.*, w.pos, w.pos - row_number() over (partition by table_name, source, site_id order by w.pos) as run
  from span s join weeks w on w.pos between s.start and s.stop
  where not exists (select 1 from seen x where x.table_name = s.table_name and x.source = s.source
                    and x.site_id = s.site_id and x.pos = w.pos))
select table_name, source, site_id, f.year as first_year, f.week as first_week, l.year as last_year, l.week as last_week,
       n as weeks, l.pos = stop as still_open
from (select table_name, source, site_id, stop, min(pos) as a, max(pos) as b, count(*) as n from missing
      group by table_name, source, site_id, stop, run) g
join weeks f on f.pos = a join weeks l on l.pos = b"""

SUPPLY_PROJECTION_SQL = f"""{_MASTERS},
now as (select max(pos) as pos from weeks join cal using (year, week) where year = 2025 and period = 6),
lines as (
  select pcode, w.pos, case when plan = 'mps' then qty else 0 end as production,
         case when plan = 'mps' then 0 else qty end as distribution
  from plan_lines l join listed p using (pcode) join weeks w using (year, week), now
  where year_upload = 2025 and period_upload = 6 and w.pos > now.pos
    and ((plan = 'mps' and flag_proc = 1) or (plan = 'fdis_marketing' and site_id in ('GT', 'MT') and p.loc)
         or (plan = 'fdis_export' and p.exp))),
stock as (
  select pcode, coalesce(sum(qty), 0) as qty from stock_snapshots join listed using (pcode) join weeks using (year, week)
  join now using (pos) where site_type = 'warehouse' group by pcode),
grid as (
  select k.pcode, w.* from (select pcode from stock union select pcode from lines) k, weeks w, now
  where w.pos > now.pos and w.pos <= (select max(pos) from lines)),
sums as (
  select g.pcode, g.pos, g.year, g.week, coalesce(sum(production), 0) as production, coalesce(sum(distribution), 0) as distribution
  from grid g left join lines l on l.pcode = g.pcode and l.pos = g.pos group by all),
closed as (
  select *, coalesce((select qty from stock where stock.pcode = s.pcode), 0)
            + sum(production - distribution) over (partition by pcode order by pos) as closing
  from sums s)
select pcode, year, week, production, distribution, closing as closing_stock, closing < 0 as short from closed"""

SOURCE_RECONCILIATION_SQL = f"""{_MASTERS},
pw as ({PERIOD_WINDOW_SQL}),
sold_by as (select distributor_id as site from distributors where sls_div in ('GT', 'MT')),
kept_in as (select wh_id as site from warehouse_links join distributors using (distributor_id)
            where sls_div in ('GT', 'MT') and wh_id <> ''),
rows_of as (
  select 'plan_lines' as t, plan as s, pcode, year, week, qty,
         plan not in ('salfo', 'fdos_d2', 'fdis_marketing') or (plan = 'fdis_marketing' and coalesce(site_id in ('GT', 'MT'), false))
           or (plan <> 'fdis_marketing' and exists (select 1 from sold_by where site = site_id)) as sided,
         exists (select 1 from pw where member_year = l.year and member_week = l.week and prev_year = year_upload
                 and prev_period = period_upload and in_period and (plan <> 'fdos_d2' or wk_rank = 1))
           and (plan <> 'mps' or coalesce(flag_proc = 1, false))
           and (plan not in ('fdis_marketing', 'fdis_export') or exists (
             select 1 from listed x where x.pcode = l.pcode and case when plan = 'fdis_export' then exp else loc end)) as used
  from plan_lines l
  union all
  select 'order_plans', kind, pcode, case when kind = 'header' then (select min(year) from cal where cal.period = o.period) else year end,
         case when kind = 'header' then (select arg_min(week, year) from cal where cal.period = o.period) else week end, qty,
         exists (select 1 from sold_by where site = distributor_id),
         exists (select 1 from pw where anchor_period = o.period and case when kind = 'header'
                 then prev_year = year_upload and prev_period = period_upload
                 else member_year = o.year and member_week = o.week and in_period end)
  from order_plans o
  union all
  select 'confirm_days', 'confirm_days', pcode, year, week, coalesce(day1, 0) + coalesce(day2, 0) + coalesce(day3, 0)
         + coalesce(day4, 0) + coalesce(day5, 0) + coalesce(day6, 0), true,
         coalesce(flag_proc = 1, false) and exists (select 1 from pw where member_year = d.year and member_week = d.week
           and prev_year = year_upload and prev_period = period_upload and in_period)
  from confirm_days d
  union all
  select 'warehouse_flows', flow, pcode, year, week, qty, exists (select 1 from kept_in where site = wh_id),
         exists (select 1 from pw where member_year = f.year and member_week = f.week and (flow <> 'fdis_update' or in_period))
  from warehouse_flows f
  union all
  select 'sellout_feed', feed, pcode, year, week, qty, coalesce(feed in ('GT', 'MT'), false),
         exists (select 1 from pw where member_year = f.year and member_week = f.week)
  from feed f
  union all
  select 'stock_snapshots', site_type, pcode, year, week, qty,
         case when site_type = 'warehouse' then exists (select 1 from kept_in where site = site_id)
              else exists (select 1 from sold_by where site = site_id) end,
         exists (select 1 from pw where member_year = k.year and member_week = k.week and id = 1)
         and (site_type = 'warehouse' or exists (select 1 from assortment a where a.distributor_id = site_id and a.pcode = k.pcode))
  from stock_snapshots k)
select t as table_name, s as source,
       case when not exists (select 1 from listed where listed.pcode = r.pcode) then 'no_product'
            when not exists (select 1 from weeks where weeks.year = r.year and weeks.week = r.week) then 'no_week'
            when not sided then 'no_channel' when used then 'counted' else 'unused' end as outcome,
       count(*) as rows, sum(coalesce(qty, 0)) as qty
from rows_of r group by all"""

PRODUCT_SEGMENTS_SQL = f"""{_MASTERS},
year_of as (select year, week from weeks where (year, week) <= (2025, 26) order by year desc, week desc limit 52),
grid as (
  select l.pcode, y.year, y.week, coalesce(sum(f.qty), 0) as qty
  from listed l cross join year_of y left join warehouse_flows f
    on f.pcode = l.pcode and f.year = y.year and f.week = y.week and f.flow = 'omset' group by all),
sums as (select pcode, sum(qty) as qty, stddev_pop(qty::double) as spread, avg(qty::double) as mean from grid group by pcode),
ranked as (
  select *, coalesce(sum(greatest(qty, 0)) over (order by qty desc, pcode rows between unbounded preceding and 1 preceding), 0)
            as before, sum(greatest(qty, 0)) over () as total, case when qty > 0 then spread / mean end as variation
  from sums)
select pcode, qty, variation,
       case when qty <= 0 then 'C' when before * 100 < total * 80 then 'A' when before * 100 < total * 95 then 'B' else 'C' end
         as volume_class,
       case when variation <= 0.5 then 'X' when variation <= 1 then 'Y' else 'Z' end as steadiness_class
from ranked"""

REPLENISHMENT_PROPOSAL_SQL = f"""{_MASTERS},
recent as (select year, week from weeks where (year, week) <= (2025, 26) order by year desc, week desc limit 5),
stock as (select site_type, site_id, pcode, sum(coalesce(qty, 0)) as qty from stock_snapshots
          where year = 2025 and week = 26 group by all),
needs as (
  select distributor_id, pcode, sum(f.qty) / 5.0 * 2 - coalesce(any_value(s.qty), 0) as need
  from feed f join recent using (year, week) join listed using (pcode)
  left join stock s on s.site_type = 'distributor' and s.site_id = distributor_id and s.pcode = f.pcode
  where distributor_id is not null group by all having need > 0),
links as (select distinct distributor_id, wh_id from warehouse_links where wh_id <> ''),
split as (
  select n.*, l.wh_id, need::double / greatest(1, (select count(*) from links x where x.distributor_id = n.distributor_id)) as part
  from needs n left join links l using (distributor_id)),
held as (
  select p.*, case when p.wh_id is null then 0 else greatest(coalesce(s.qty, 0), 0) end::double as available,
         sum(part) over (partition by p.wh_id, p.pcode) as wanted
  from split p left join stock s on s.site_type = 'warehouse' and s.site_id = p.wh_id and s.pcode = p.pcode)
select wh_id, distributor_id, pcode, part as need, available, part * least(1, available / wanted) as ship,
       exists (select 1 from assortment a where a.distributor_id = h.distributor_id and a.pcode = h.pcode) as listed
from held h"""

REPORT_SQL = {
    "replenishment_proposal": REPLENISHMENT_PROPOSAL_SQL,
    "product_segments": PRODUCT_SEGMENTS_SQL,
    "forecast_accuracy": FORECAST_ACCURACY_SQL,
    "feed_gaps": FEED_GAPS_SQL,
    "supply_projection": SUPPLY_PROJECTION_SQL,
    "source_reconciliation": SOURCE_RECONCILIATION_SQL,
}
