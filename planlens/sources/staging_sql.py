"""DuckDB statements of the staged sources exposed as jobs."""

STAGE_PRODUCTS_SQL = """
select pcode, div_id, brand_id, subbrand_id, parent_id, ct_id, pcodename
from products where div_id is not null"""

STAGE_WAREHOUSE_LINKS_SQL = """
select distributor_id, wh_id from warehouse_links where wh_id is not null and wh_id <> ''"""

STAGE_ASSORTMENT_SQL = "select distinct distributor_id, pcode from assortment"

STAGE_SELLOUT_SQL = """
select cast(trim(year) as int) as year, cast(trim(week) as int) as week, distributor_id, pcode,
       qty, feed as channel
from sellout_feed"""

SELLOUT_STREAM_INGEST_SQL = """
select line_id, loaded_at, cast(trim(year) as int) as year, cast(trim(week) as int) as week,
       distributor_id, pcode, qty, feed as channel
from sellout_feed"""

STAGING_SQL = {
    "stage_products": STAGE_PRODUCTS_SQL,
    "stage_warehouse_links": STAGE_WAREHOUSE_LINKS_SQL,
    "stage_assortment": STAGE_ASSORTMENT_SQL,
    "stage_sellout": STAGE_SELLOUT_SQL,
    "sellout_stream_ingest": SELLOUT_STREAM_INGEST_SQL,
}
