"""Reports on the plans and feeds themselves: accuracy, projected stock, missing weeks.

All of them number the calendar's weeks or periods, so that year ends need no
rule of their own. The calendar is small and fixed, and is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlens.config import CHANNELS, DEFAULT_TENANT, Tenant
from planlens.operators.dimensions import broadcast_channels, channel_distributors, warehouse_channel
from planlens.operators.fiscal import period_window
from planlens.operators.tables import total_before, union_from_catalog
from planlens.sources.raw import RawTables
from planlens.sources.staging import stage_assortment, stage_products, stage_warehouse_links, text_to_int


def numbered(fiscal_weeks: DataFrame, *unit: str) -> DataFrame:
    """The distinct weeks or periods of the calendar with their place ``at`` in it, from 1."""
    return fiscal_weeks.select(*unit).distinct().withColumn("at", F.row_number().over(Window.orderBy(*unit)))


def _units(tenant: Tenant) -> Column:
    return F.coalesce(F.expr(tenant.units_sql("qty")), F.lit(0).cast("bigint"))


def _sellout_weeks(sellout_feed: DataFrame) -> DataFrame:
    return sellout_feed.withColumns({"year": text_to_int("year"), "week": text_to_int("week")})


# --- forecast accuracy ---------------------------------------------------

def _per_channel(rows: DataFrame, keys: list[str], tenant: Tenant) -> DataFrame:
    """``rows`` summed by ``keys`` for GT, MT and both together, where they have any."""
    sums = rows.groupBy(*keys, "channel").agg(F.sum(_units(tenant)).alias("units"))
    both = F.explode(F.array("channel", F.lit("ALL"))).alias("channel")
    return sums.select(*keys, "units", both).groupBy(*keys, "channel").agg(F.sum("units").alias("units"))


def forecast_accuracy(raw: RawTables, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """How far every submitted sales forecast was from sell-out, by brand and channel.

    A submission is compared with the actuals of all products, planned or not.
    Products are never paired with submissions for that: a brand's total actuals
    stand for the products without a plan, and are corrected where there is one.
    """
    target = ["target_year", "target_period"]
    submit = ["submit_year", "submit_period"]
    weeks = F.broadcast(raw.fiscal_weeks.distinct().select("year", "week", F.col("year").alias("target_year"),
                                                           F.col("period").alias("target_period")))
    brands = stage_products(raw.products).groupBy("pcode").agg(F.min("brand_id").alias("brand_id"))
    channels = broadcast_channels(channel_distributors(raw.distributors).distinct())
    forecasts = raw.plan_lines.where("plan = 'salfo'").join(channels, F.col("site_id") == F.col("distributor_id"))
    forecasts = forecasts.join(weeks, ["year", "week"]).select(
        *target, F.col("year_upload").alias("submit_year"), F.col("period_upload").alias("submit_period"),
        "channel", "pcode", "qty")
    sellout = _sellout_weeks(raw.sellout_feed).where(F.col("feed").isin(*CHANNELS)).join(weeks, ["year", "week"])
    sellout = sellout.select(*target, F.col("feed").alias("channel"), "pcode", "qty")
    plan = _per_channel(forecasts, [*target, *submit, "pcode"], tenant).join(brands, "pcode")
    actual = _per_channel(sellout, [*target, "pcode"], tenant).join(brands, "pcode")

    sold = F.coalesce("sold", F.lit(0))
    planned = plan.join(
        actual.select(*target, "pcode", "channel", F.col("units").alias("sold")), [*target, "pcode", "channel"], "left"
    ).groupBy(*target, *submit, "channel", "brand_id").agg(
        F.sum("units").alias("plan"), F.lit(0).cast("bigint").alias("actual"),
        F.sum(F.abs(F.col("units") - sold) - F.abs(sold)).alias("error"))
    unplanned = actual.groupBy(*target, "channel", "brand_id").agg(
        F.lit(0).cast("bigint").alias("plan"), F.sum("units").alias("actual"), F.sum(F.abs("units")).alias("error"))
    submissions = planned.select(*target, *submit).distinct()
    both = planned.unionByName(submissions.join(unplanned, target))
    scale = float(10 ** tenant.quantity_scale)
    keys = [*target, *submit, "channel", "brand_id"]
    rows = both.groupBy(*keys).agg(*[(F.sum(c) / scale).alias(name) for c, name in
                                     (("plan", "plan"), ("actual", "actual"), ("error", "abs_error"))])
    periods = numbered(raw.fiscal_weeks, "year", "period")
    for side, names in (("target", target), ("submit", submit)):
        place = periods.select(*[F.col(c).alias(n) for c, n in zip(("year", "period"), names)], F.col("at").alias(side))
        rows = rows.join(F.broadcast(place), names, "left")
    share = [F.when(F.col("actual") == 0, 0.0).otherwise(error / F.col("actual") * 100)
             for error in (F.col("plan") - F.col("actual"), F.col("abs_error"))]
    return rows.select(*keys, (F.col("target") - F.col("submit")).cast("bigint").alias("lag"), "plan", "actual", "abs_error",
                       share[0].alias("bias_pct"), share[1].alias("error_pct"))


# --- missing feed weeks --------------------------------------------------

def feed_gaps(raw: RawTables) -> DataFrame:
    """Every run of calendar weeks that a site's feed misses after its first one.

    A site is followed up to the newest week that any site of its source
    reported. Repeated rows change nothing: rows are reduced to distinct weeks
    first, and a site has no more of those than the calendar.
    """
    weeks = numbered(raw.fiscal_weeks, "year", "week")
    feeds = [
        _sellout_weeks(raw.sellout_feed).select(
            F.lit("sellout_feed").alias("table_name"), F.col("feed").alias("source"),
            F.col("distributor_id").alias("site_id"), "year", "week"),
        raw.warehouse_flows.select(
            F.lit("warehouse_flows").alias("table_name"), F.col("flow").alias("source"),
            F.col("wh_id").alias("site_id"), "year", "week"),
    ]
    source = ["table_name", "source"]
    reported = reduce(DataFrame.unionByName, feeds).where("site_id IS NOT NULL").distinct()
    reported = reported.join(F.broadcast(weeks), ["year", "week"])
    sites = reported.groupBy(*source, "site_id").agg(F.array_sort(F.collect_set("at")).alias("seen"))
    # One row per source.
    newest = sites.groupBy(*source).agg(F.max(F.element_at("seen", -1)).alias("newest"))
    following = F.concat(F.slice("seen", F.lit(2), F.size("seen")), F.array(F.col("newest") + 1))
    runs = F.filter(
        F.zip_with("seen", following, lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last"))),
        lambda run: run["first"] <= run["last"])
    gaps = sites.join(F.broadcast(newest), source).select(*source, "site_id", "newest", F.explode(runs).alias("run"))
    for end in ("first", "last"):
        place = weeks.select(F.col("at").alias(end), F.col("year").alias(f"{end}_year"), F.col("week").alias(f"{end}_week"))
        gaps = gaps.join(F.broadcast(place), F.col(f"run.{end}") == F.col(end))
    return gaps.select(
        *source, "site_id", "first_year", "first_week", "last_year", "last_week",
        (F.col("last") - F.col("first") + 1).cast("bigint").alias("weeks"), (F.col("last") == F.col("newest")).alias("still_open"))


# --- projected stock -----------------------------------------------------

def supply_projection(raw: RawTables, year: int, period: int, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Each product's warehouse stock, week by week after the given period, by the plans submitted in it.

    Planned production comes in, planned distribution goes out. Every product
    has a row for each week up to the newest planned one, planned or not.
    """
    weeks = numbered(raw.fiscal_weeks, "year", "week")
    own = raw.fiscal_weeks.where((F.col("year") == year) & (F.col("period") == period)).select("year", "week")
    last = weeks.join(own, ["year", "week"], "left_semi").agg(F.max("at")).first()[0]
    products = stage_products(raw.products).groupBy("pcode").agg(*[
        F.max(F.coalesce(F.col("ct_id") == country, F.lit(False))).alias(name)
        for name, country in (("local", tenant.local_country), ("export", tenant.export_country))])
    plan = F.col("plan")
    lines = (
        raw.plan_lines.where((F.col("year_upload") == year) & (F.col("period_upload") == period))
        .where(((plan == "mps") & (F.col("flag_proc") == 1)) | (plan == "fdis_export")
               | ((plan == "fdis_marketing") & F.col("site_id").isin(*CHANNELS)))
        .join(F.broadcast(weeks.where(F.col("at") > last)), ["year", "week"])
        .groupBy("pcode", "plan", "at").agg(F.sum(_units(tenant)).alias("units"))
        .join(products, "pcode")
        .where((plan == "mps") | ((plan == "fdis_marketing") & F.col("local")) | ((plan == "fdis_export") & F.col("export")))
    )
    stock = (
        raw.stock_snapshots.where("site_type = 'warehouse'").join(F.broadcast(weeks.where(F.col("at") == last)), ["year", "week"])
        .groupBy("pcode").agg(F.sum(_units(tenant)).alias("units")).join(products, "pcode", "left_semi")
    )
    newest = lines.agg(F.max("at")).first()[0] or last or 0
    none = F.lit(0).cast("bigint")
    moves = lines.select(
        "pcode", "at", F.when(plan == "mps", F.col("units")).otherwise(none).alias("production"),
        F.when(plan != "mps", F.col("units")).otherwise(none).alias("distribution"), none.alias("opening"))
    opening = stock.select("pcode", F.lit((last or 0) + 1).alias("at"), none.alias("production"), none.alias("distribution"),
                           F.col("units").alias("opening"))
    known = moves.unionByName(opening)
    every_week = known.select("pcode").distinct().select(
        "pcode", F.explode(F.array(*[F.lit(at) for at in range((last or 0) + 1, newest + 1)]).cast("array<int>")).alias("at"),
        *[none.alias(c) for c in ("production", "distribution", "opening")])
    sums = known.unionByName(every_week).groupBy("pcode", "at").agg(
        *[F.sum(c).alias(c) for c in ("production", "distribution", "opening")])
    # A product has one row for each planned week.
    so_far = Window.partitionBy("pcode").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("opening") + F.col("production") - F.col("distribution")).over(so_far)
    scale = float(10 ** tenant.quantity_scale)
    return sums.withColumn("closing", closing).join(F.broadcast(weeks.where(F.col("at") <= newest)), "at").select(
        "pcode", "year", "week", (F.col("production") / scale).alias("production"),
        (F.col("distribution") / scale).alias("distribution"), (F.col("closing") / scale).alias("closing_stock"),
        (F.col("closing") < 0).alias("short"))


# --- product classes -----------------------------------------------------

def product_segments(raw: RawTables, year: int, week: int, n_weeks: int = 52, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Every product's sales class: A, B or C by its place in the volume, X, Y or Z by how much its weeks vary.

    Products that hold the first 80% of the volume are A, those up to 95% B.
    Weekly sums that vary by half their mean at most are X, by the whole Y.
    Weeks without sales count as 0; products without positive sales are C and Z.
    """
    weeks = numbered(raw.fiscal_weeks, "year", "week").where(F.struct("year", "week") <= F.struct(F.lit(year), F.lit(week)))
    weeks = weeks.orderBy(F.desc("at")).limit(n_weeks)
    count = weeks.count()
    sales = raw.warehouse_flows.where("flow = 'omset'").join(F.broadcast(weeks), ["year", "week"])
    weekly = sales.groupBy("pcode", "at").agg(F.sum(_units(tenant)).alias("units"))
    sums = weekly.groupBy("pcode").agg(
        F.sum("units").alias("units"), F.sum(F.col("units").cast("double") * F.col("units")).alias("squares"))
    products = stage_products(raw.products).select("pcode").distinct().join(sums, "pcode", "left")
    products = products.select("pcode", F.coalesce("units", F.lit(0)).alias("units"), "squares").withColumn(
        "sold", F.greatest("units", F.lit(0)))
    total = products.agg(F.sum("sold")).first()[0] or 0
    ranked = total_before(products, [F.col("units").desc(), F.col("pcode")], "sold", "before")
    mean = F.col("units") / count
    variation = F.when(F.col("units") > 0, F.sqrt(F.greatest(F.col("squares") / count - mean * mean, F.lit(0.0))) / mean)
    sells = F.col("units") > 0
    return ranked.withColumn("variation", variation).select(
        "pcode", (F.col("units").cast("decimal(34,0)") / 10 ** tenant.quantity_scale).cast("decimal(38,4)").alias("qty"),
        "variation",
        F.when(sells & (F.col("before") * 100 < 80 * total), "A").when(sells & (F.col("before") * 100 < 95 * total), "B")
        .otherwise("C").alias("volume_class"),
        F.when(F.col("variation") <= 0.5, "X").when(F.col("variation") <= 1, "Y").otherwise("Z").alias("steadiness_class"),
    )


# --- sell-out of all tenants ---------------------------------------------

def tenant_sellout(spark: SparkSession, fiscal_weeks: DataFrame, schema_pattern: str, table_pattern: str) -> DataFrame:
    """Sell-out lines and quantity of every tenant, channel and fiscal period.

    A tenant is a schema that matches, in any letter case; a new one appears by
    itself. Tables that end in ``_mt`` hold modern trade, the others general
    trade. Lines whose week the calendar lacks are summed without a period.
    """
    lines = _sellout_weeks(union_from_catalog(spark, schema_pattern, table_pattern))
    periods = fiscal_weeks.groupBy("year", "week").agg(F.max("period").alias("period"))
    placed = lines.join(F.broadcast(periods), ["year", "week"], "left")
    modern = F.lower("_source").endswith("_mt")
    return placed.groupBy(
        F.substring_index("_source", ".", 1).alias("tenant"), F.when(modern, "MT").otherwise("GT").alias("channel"),
        F.when(F.col("period").isNotNull(), F.col("year")).alias("year"), "period",
    ).agg(F.count("*").alias("lines"), F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(38,4)").alias("qty"))


# --- forecasts from history ----------------------------------------------

def demand_forecast(raw: RawTables, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """Each product's next weekly sell-out per channel, by simple exponential smoothing of its own weeks.

    A series runs from the product's first week to the newest week of any
    series, without gaps, so the calendar bounds its length. Of the smoothing
    factors 0.1 to 0.9 the one with the smallest squared errors is taken.
    """
    weeks = numbered(raw.fiscal_weeks, "year", "week")
    products = stage_products(raw.products).select("pcode").distinct()
    weekly = (
        _sellout_weeks(raw.sellout_feed).join(F.broadcast(weeks), ["year", "week"])
        .groupBy(F.col("feed").alias("channel"), "pcode", "at").agg(F.sum(_units(tenant)).alias("units"))
        .join(products, "pcode", "left_semi")
    )
    known = weekly.groupBy("channel", "pcode").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.map_from_entries(F.collect_list(F.struct("at", "units"))).alias("sold"))
    newest = F.broadcast(known.agg(F.max("last").alias("newest")))
    scale = float(10 ** tenant.quantity_scale)
    series = known.join(newest).withColumn("demand", F.transform(
        F.sequence("first", "newest"), lambda at: F.coalesce(F.element_at("sold", at), F.lit(0)) / scale))

    def smoothed(alpha: float) -> Column:
        def step(state: Column, demand: Column) -> Column:
            error = demand - state["level"]
            return F.struct((state["level"] + alpha * error).alias("level"), (state["errors"] + error * error).alias("errors"))

        start = F.struct(F.element_at("demand", 1).alias("level"), F.lit(0.0).alias("errors"))
        end = F.aggregate(F.slice("demand", F.lit(2), F.size("demand")), start, step)
        return F.struct(end["errors"].alias("errors"), F.lit(alpha).alias("alpha"), end["level"].alias("level"))

    best = series.withColumn("best", F.array_min(F.array(*[smoothed(tenth / 10) for tenth in range(1, 10)])))
    length = F.size("demand")
    return best.select(
        "channel", "pcode", length.cast("bigint").alias("weeks"), F.col("best.alpha").alias("alpha"),
        F.col("best.level").alias("forecast"),
        F.when(length > 1, F.sqrt(F.col("best.errors") / (length - 1))).otherwise(0.0).alias("rmse"))


# --- replenishment -------------------------------------------------------

def replenishment_proposal(raw: RawTables, year: int, week: int, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """What each warehouse should ship to its distributors after the given week.

    A distributor needs two weeks of its recent sales, less its stock, evenly
    from all its warehouses. Where a warehouse has too little of a product, all
    its distributors get the same share of their need.
    """
    site = ["distributor_id", "pcode"]
    weeks = numbered(raw.fiscal_weeks, "year", "week")
    at = weeks.where((F.col("year") == year) & (F.col("week") == week)).agg(F.max("at")).first()[0] or 0
    recent = F.broadcast(weeks.where(F.col("at").between(at - 4, at)))
    products = stage_products(raw.products).select("pcode").distinct()
    sales = _sellout_weeks(raw.sellout_feed).where("distributor_id IS NOT NULL").join(recent, ["year", "week"], "left_semi")
    sales = sales.groupBy(*site).agg(F.sum(_units(tenant)).alias("sold")).join(products, "pcode", "left_semi")
    stock = raw.stock_snapshots.where((F.col("year") == year) & (F.col("week") == week)).groupBy(
        "site_type", "site_id", "pcode").agg(F.sum(_units(tenant)).alias("held"))
    own = stock.where("site_type = 'distributor'").select(F.col("site_id").alias("distributor_id"), "pcode", "held")
    # Two weeks' sales less stock, in fifths of a unit.
    missing = 2 * F.col("sold") - 5 * F.coalesce("held", F.lit(0))
    needs = sales.join(own, site, "left").select(*site, missing.alias("missing")).where("missing > 0")

    links = stage_warehouse_links(raw.warehouse_links).distinct()
    shares = links.groupBy("distributor_id").agg(F.collect_list("wh_id").alias("warehouses"))
    scale = 5.0 * 10 ** tenant.quantity_scale
    needs = needs.join(shares, "distributor_id", "left").select(
        *site, (F.col("missing") / scale / F.greatest(F.size(F.coalesce("warehouses", F.array())), F.lit(1))).alias("need"),
        F.explode_outer("warehouses").alias("wh_id"))
    available = stock.where("site_type = 'warehouse'").select(
        F.col("site_id").alias("wh_id"), "pcode", (F.greatest("held", F.lit(0)) / float(10 ** tenant.quantity_scale)).alias("available"))
    wanted = needs.groupBy("wh_id", "pcode").agg(F.sum("need").alias("wanted")).join(available, ["wh_id", "pcode"], "left")
    wanted = wanted.where("wh_id IS NOT NULL").select("wh_id", "pcode", "wanted", F.coalesce("available", F.lit(0.0)).alias("available"))
    listed = stage_assortment(raw.assortment).withColumn("listed", F.lit(True))
    rows = needs.join(wanted, ["wh_id", "pcode"], "left").join(listed, site, "left")
    held = F.coalesce("available", F.lit(0.0))
    part = F.when(F.col("wanted") > held, held / F.col("wanted")).when(F.col("wanted").isNull(), 0.0).otherwise(1.0)
    return rows.select("wh_id", *site, "need", held.alias("available"), (F.col("need") * part).alias("ship"),
                       F.coalesce("listed", F.lit(False)).alias("listed"))


# --- lines counted twice -------------------------------------------------

def double_count_report(raw: RawTables, mart: DataFrame, tenant: Tenant = DEFAULT_TENANT) -> DataFrame:
    """How much of each period's sales and deliveries in the monthly mart is a feed line counted again.

    A reported total splits into the newest version of each line, earlier
    versions of re-sent lines, lines of warehouses that serve both channels
    (once more), and the rest, from products that are listed repeatedly.
    """
    flows = {"omset": "sta", "fdis_actual": "std", "fdis_update": "fdis_upd"}
    measures = [*flows.values(), "stm"]
    served = warehouse_channel(raw.warehouse_links, raw.distributors).groupBy("wh_id").agg(F.count("*").alias("channels"))
    names = F.create_map(*[F.lit(x) for pair in flows.items() for x in pair])
    newest_first = Window.partitionBy("line_id").orderBy(F.desc("loaded_at"))
    current = (F.row_number().over(newest_first) == 1).alias("current")
    common = ["year", "week", "pcode", _units(tenant).alias("units"), current]
    lines = raw.warehouse_flows.select("wh_id", names[F.col("flow")].alias("measure"), *common).join(
        broadcast_channels(served), "wh_id").drop("wh_id")
    sellout = _sellout_weeks(raw.sellout_feed).select("feed", F.lit("stm").alias("measure"), *common).where(
        F.col("feed").isin(*CHANNELS)).drop("feed").withColumn("channels", F.lit(1).cast("bigint"))
    own = period_window(raw.fiscal_weeks, tenant).where("in_period").select(
        F.col("anchor_year").alias("of_year"), F.col("anchor_period").alias("period"),
        F.col("member_year").alias("year"), F.col("member_week").alias("week"))
    products = stage_products(raw.products).where("ct_id IS NOT NULL").select("pcode").distinct()
    sums = lines.unionByName(sellout).join(F.broadcast(own), ["year", "week"]).groupBy(
        F.col("of_year").alias("year"), "period", "measure", "pcode").agg(
        F.sum(F.when(F.col("current"), F.col("units"))).alias("true_qty"),
        F.sum(F.when(~F.col("current"), F.col("units"))).alias("resent_qty"),
        F.sum(F.when(F.col("channels") > 1, F.col("units"))).alias("both_channels_qty"))
    parts = ["true_qty", "resent_qty", "both_channels_qty"]
    counted = sums.join(products, "pcode", "left_semi").select("year", "period", "measure", *parts)
    scale = 10 ** tenant.quantity_scale
    totals = mart.where("channel = 'ALL'").select("year", "period", *[
        F.round(F.col(m) * scale).cast("bigint").alias(m) for m in measures]).groupBy("year", "period").agg(
        *[F.sum(m).alias(m) for m in measures]).unpivot(["year", "period"], measures, "measure", "reported")
    every = raw.fiscal_weeks.select("year", "period").distinct().select(
        "year", "period", F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    tables = [t.select("year", "period", "measure", *[
        (F.col(c) if c in t.columns else F.lit(None)).cast("bigint").alias(c) for c in ("reported", *parts)])
        for t in (every, totals, counted)]
    rows = reduce(DataFrame.unionByName, tables).groupBy("year", "period", "measure").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reported", *parts)])
    rest = (F.col("reported") - F.col("true_qty") - F.col("resent_qty") - F.col("both_channels_qty")).alias("listings_qty")
    rows = rows.select("*", rest)
    return rows.select("year", "period", "measure", *[
        (F.col(c).cast("decimal(34,0)") / scale).cast("decimal(38,4)").alias(c) for c in ("reported", *parts, "listings_qty")])
