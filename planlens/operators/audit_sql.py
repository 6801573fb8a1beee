"""DuckDB statements of the audit jobs' instances, over views named after the raw tables."""

from planlens.operators.dimensions import WAREHOUSE_CHANNEL_SQL

CHANNEL_EXCLUSIVITY_SQL = f"""
select wh_id, count(distinct channel) as channels from ({WAREHOUSE_CHANNEL_SQL}) w
group by wh_id having count(distinct channel) > 1
union all
select distributor_id as wh_id, count(distinct sls_div) as channels from distributors
where sls_div in ('GT', 'MT') group by distributor_id having count(distinct sls_div) > 1"""

AUDIT_SQL = {
    "channel_exclusivity_audit": CHANNEL_EXCLUSIVITY_SQL,
    "audit_not_null": "select * from products where ct_id is null",
    "audit_accepted_values": """
select sls_div as value_field, count(*) as n_records from distributors
where sls_div is not null and sls_div not in ('GT', 'MT', 'OT') group by sls_div""",
    "audit_unique_combination": "select pcode, count(*) as n from products group by pcode having count(*) > 1",
    "audit_accepted_range": "select * from stock_snapshots where qty < 0",
    "audit_at_least_one": "select plan, count(*) as n from plan_lines group by plan having count(flag_proc) = 0",
    "audit_cardinality_equality": """
with a as (select cast(pcode as varchar) as value, count(*) as num_rows from assortment group by 1),
b as (select cast(pcode as varchar) as value, count(*) as num_rows from products group by 1)
select 'a' as side, * from (select * from a except select * from b)
union all
select 'b' as side, * from (select * from b except select * from a)""",
    "audit_equal_rowcount": """
select count_a, count_b, abs(count_a - count_b) as diff
from (select (select count(*) from sellout_feed) as count_a, (select count(*) from warehouse_flows) as count_b)
where count_a <> count_b""",
    "audit_fewer_rows_than": """
select count_a, count_b, case when count_a = count_b then 1 else count_a - count_b end as delta
from (select (select count(*) from assortment) as count_a, (select count(*) from products) as count_b)
where count_a >= count_b""",
    "audit_equality": """
select 'a_minus_b' as which_diff, * from (
  select pcode, div_id, brand_id, subbrand_id, parent_id, ct_id, pcodename from products
  except
  select pcode, div_id, brand_id, subbrand_id, parent_id, ct_id, pcodename from products where div_id is not null)
union all
select 'b_minus_a' as which_diff, * from (
  select pcode, div_id, brand_id, subbrand_id, parent_id, ct_id, pcodename from products where div_id is not null
  except
  select pcode, div_id, brand_id, subbrand_id, parent_id, ct_id, pcodename from products)""",
    "audit_expression": "select * from plan_lines where not (qty >= 0)",
    "audit_exclusive_ranges": """
with r as (
  select user_id, ts as lower_bound, lead(ts) over (partition by user_id order by ts nulls last) as upper_bound
  from events
),
n as (
  select *, lead(lower_bound) over (partition by user_id
                                    order by lower_bound nulls last, upper_bound nulls last) as next_lower
  from r
)
select user_id, lower_bound, upper_bound from n
where lower_bound is null or upper_bound is null or lower_bound >= upper_bound
   or (next_lower is not null and not (upper_bound <= next_lower))""",
    "audit_not_accepted_values": "select distinct site_id as value_field from plan_lines where site_id in ('OT', 'gt')",
    "audit_not_constant": """
select brand_id, min(ct_id) as ct_id from products group by brand_id having count(distinct ct_id) = 1""",
    "audit_not_empty_string": "select distributor_id, wh_id from warehouse_links where trim(wh_id, ' ') = ''",
    "audit_not_null_proportion": """
select brand_id, count(ct_id) / count(*) as not_null_share from products group by brand_id
having count(ct_id) / count(*) < 0.99 or count(ct_id) / count(*) > 1""",
    "audit_recency": """
select feed, max(loaded_at) as most_recent from sellout_feed group by feed
having max(loaded_at) is null
    or max(loaded_at) < (select max(loaded_at) from sellout_feed) - interval 7 day""",
    "audit_relationships": """
select f.pcode from plan_lines f
where f.pcode is not null and not exists (select 1 from products p where p.pcode = f.pcode)""",
    "audit_sequential_values": """
with c as (select distinct year, period, week from fiscal_weeks),
l as (select year, week, lag(week) over (partition by year order by week) as previous_week from c)
select year, week, previous_week from l where previous_week is not null and week <> previous_week + 1""",
}
