"""Product and channel dimensions.

Dimension rows are joined as they are: a product listed twice, or a
warehouse serving both channels, multiplies the facts it matches. The
audits in :mod:`planlens.operators.audits` report such fan-out. Joins carry
no broadcast hints: these tables grow with the business, so Spark decides
from their measured size (and re-plans at run time under AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.config import CHANNELS
from planlens.sources.staging import (
    stage_lookup,
    stage_products,
    stage_warehouse_links,
)


def product_dimension(products: DataFrame, hierarchy_names: DataFrame) -> DataFrame:
    """Products with a division, with division, brand, subbrand, parent and country names.

    A subbrand is keyed by (brand_id, subbrand_id). The export country list
    names a country in preference to the main list. A missing name is NULL
    and keeps the product.
    """
    p = stage_products(products).alias("p")
    div = stage_lookup(hierarchy_names, "division").alias("d")
    brand = stage_lookup(hierarchy_names, "brand").alias("b")
    sub = stage_lookup(hierarchy_names, "subbrand").alias("s")
    parent = stage_lookup(hierarchy_names, "parent").alias("g")
    country = stage_lookup(hierarchy_names, "country").alias("c")
    export = stage_lookup(hierarchy_names, "export_country").alias("e")
    joined = (
        p.join(div, F.col("p.div_id") == F.col("d.div_id"), "left")
        .join(brand, F.col("p.brand_id") == F.col("b.brand_id"), "left")
        .join(
            sub,
            (F.col("p.brand_id") == F.col("s.brand_id"))
            & (F.col("p.subbrand_id") == F.col("s.subbrand_id")),
            "left",
        )
        .join(parent, F.col("p.parent_id") == F.col("g.parent_id"), "left")
        .join(country, F.col("p.ct_id") == F.col("c.ct_id"), "left")
        .join(export, F.col("p.ct_id") == F.col("e.ct_id"), "left")
    )
    return joined.select(
        F.col("p.pcode").alias("pcode"),
        F.col("p.pcodename").alias("pcodename"),
        F.col("p.div_id").alias("div_id"),
        F.col("d.div_nm").alias("div_nm"),
        F.col("p.brand_id").alias("brand_id"),
        F.col("b.brand_nm").alias("brand_nm"),
        F.col("p.subbrand_id").alias("subbrand_id"),
        F.col("s.subbrand_nm").alias("subbrand_nm"),
        F.col("p.parent_id").alias("parent_id"),
        F.col("g.parent_nm").alias("parent_nm"),
        F.col("p.ct_id").alias("ct_id"),
        F.coalesce(F.col("e.ct_nm"), F.col("c.ct_nm")).alias("ct_nm"),
    )


def channel_distributors(distributors: DataFrame) -> DataFrame:
    """Distributor rows whose channel is exactly GT or MT (repeats kept)."""
    return distributors.select(
        "distributor_id", F.col("sls_div").alias("channel")
    ).where(F.col("channel").isin(*CHANNELS))


#: Channel listings of distributors and warehouses that a join may send to every executor.
BROADCAST_CHANNELS = 500_000


def broadcast_channels(listings: DataFrame) -> DataFrame:
    """``listings`` marked for broadcast if a bounded count says they fit; Spark picks the join otherwise."""
    small = listings.limit(BROADCAST_CHANNELS + 1).count() <= BROADCAST_CHANNELS
    return F.broadcast(listings) if small else listings


def warehouse_channel(warehouse_links: DataFrame, distributors: DataFrame) -> DataFrame:
    """Distinct (wh_id, channel): the channels each warehouse serves.

    A warehouse linked to distributors of both channels appears twice.
    """
    links = stage_warehouse_links(warehouse_links)
    return (
        links.join(channel_distributors(distributors), "distributor_id", "inner")
        .select("wh_id", "channel")
        .distinct()
    )


PRODUCT_DIMENSION_SQL = """
select p.pcode, p.pcodename, p.div_id, d.name as div_nm, p.brand_id, b.name as brand_nm,
       p.subbrand_id, s.name as subbrand_nm, p.parent_id, g.name as parent_nm, p.ct_id,
       coalesce(e.name, c.name) as ct_nm
from products p
left join (select code, name from hierarchy_names where level = 'division') d on p.div_id = d.code
left join (select code, name from hierarchy_names where level = 'brand') b on p.brand_id = b.code
left join (select brand_id, code, name from hierarchy_names where level = 'subbrand') s
       on p.brand_id = s.brand_id and p.subbrand_id = s.code
left join (select code, name from hierarchy_names where level = 'parent') g on p.parent_id = g.code
left join (select code, name from hierarchy_names where level = 'country') c on p.ct_id = c.code
left join (select code, name from hierarchy_names where level = 'export_country') e on p.ct_id = e.code
where p.div_id is not null
"""

WAREHOUSE_CHANNEL_SQL = """
select distinct l.wh_id, d.sls_div as channel
from warehouse_links l join distributors d on l.distributor_id = d.distributor_id
where l.wh_id is not null and l.wh_id <> '' and d.sls_div in ('GT', 'MT')
"""
