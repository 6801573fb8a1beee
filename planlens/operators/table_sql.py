"""DuckDB statements of the table-utility jobs' instances."""

_PLANS = ["salfo", "fdos_d2", "fdis_marketing", "fdis_confirm", "mps", "fdis_export"]
_DAYS = [f"day{n}" for n in range(1, 7)]

TABLE_SQL = {
    "deduplicate": """
select line_id, feed, year, week, distributor_id, pcode, qty, loaded_at from (
  select *, row_number() over (partition by line_id order by loaded_at desc nulls last) as rn from sellout_feed)
where rn = 1""",
    "union_tables": """
select 'sellout_feed' as _source, line_id, feed, year, week, distributor_id, pcode, qty, loaded_at,
       cast(null as varchar) as flow, cast(null as varchar) as wh_id from sellout_feed
union all
select 'warehouse_flows', line_id, null, cast(year as varchar), cast(week as varchar), null, pcode, qty,
       loaded_at, flow, wh_id from warehouse_flows""",
    "union_by_pattern": """
select 'order_plans' as _source, kind, year_upload, period_upload, year, period, week, pcode, distributor_id, qty,
       cast(null as varchar) as plan, cast(null as int) as flag_proc, cast(null as varchar) as site_id
from order_plans
union all
select 'plan_lines', null, year_upload, period_upload, year, null, week, pcode, null, qty, plan, flag_proc, site_id
from plan_lines""",
    "pivot_table": "select year_upload, period_upload, "
    + ", ".join(f"cast(sum(case when plan = '{p}' then 1 else 0 end) as bigint) as {p}" for p in _PLANS)
    + " from plan_lines group by year_upload, period_upload",
    "unpivot_table": " union all ".join(
        f"select year_upload, period_upload, year, week, pcode, '{d}' as field_name,"
        f" cast({d} as decimal(18,4)) as value from confirm_days"
        for d in _DAYS
    ),
    "top_values": """
select cast(row_number() over (order by n desc, value asc nulls last) as bigint) as rank, value, n
from (select pcode as value, count(*) as n from plan_lines group by pcode)
order by n desc, value asc nulls last limit 20""",
    "date_spine": """
select cast(unnest(generate_series(date_trunc('day', min(loaded_at)), date_trunc('day', max(loaded_at)),
                                   interval 1 day)) as timestamp) as date_day
from sellout_feed""",
    "number_spine": """
select generate_series as generated_number from generate_series(1, (select count(*) from plan_lines))""",
    "conform_table": """
select distributor_id as src_distributor_id, nullif(wh_id, '') as src_wh_id from warehouse_links""",
    "histogram": """
select cast(case when cast(qty as double) < 0 then 0 when cast(qty as double) >= 10000 then 21
            else floor(cast(qty as double) / 500.0) + 1 end as bigint) as bucket, count(*) as n
from plan_lines where qty is not null group by 1""",
    "url_breakdown": """
with r as (
  select url, case when instr(url, '//') > 0 then substr(url, instr(url, '//') + 2) else url end as rest from pages
)
select regexp_extract(rest, '^([^/?#]*)', 1) as host,
       case when instr(rest, '/') > 0 then split_part(substr(rest, instr(rest, '/') + 1), '?', 1)
            when instr(rest, '?') > 0 then '' else rest end as path,
       nullif(split_part(split_part(url, 'id=', 2), '&', 1), '') as id,
       count(*) as n
from r group by all""",
}
