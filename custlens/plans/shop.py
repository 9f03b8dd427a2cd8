"""Online shop questions: where users drop out, what a supply change did, what
sells each month, and which brands interest whom.

Scale notes. Every question reduces its large table with partial aggregation
early: events to one row per user and day, orders to one row per customer,
order lines to one row per order and brand.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.dates import as_date, month_start
from custlens.functions.money import percent

STEPS = ("view", "click", "purchase")


def funnel_fallout(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Users who reach each step of a funnel on each day, and the share that
    falls out: day, step_no, step, users, fallout_pct.

    A user reaches a step with an event of its type that is later than the
    event with which they reached the step before, on the same day. The
    earliest such event is the best one to go on from, so each step is one
    minimum per user and day. A very busy user's events are only compared with
    one row, so Spark can split them.
    """
    known = (events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isin(*steps))
             .select(F.to_date("ts").alias("day"), "user_id", "event_type", "ts"))
    first = known.where(F.col("event_type") == steps[0]).groupBy("day", "user_id").agg(F.min("ts").alias("at"))
    reached = first.select("day", "user_id", F.lit(1).alias("step_no"))
    for number, step in enumerate(steps[1:], 2):
        later = known.where(F.col("event_type") == step).join(first, ["day", "user_id"]).where("ts > at")
        first = later.groupBy("day", "user_id").agg(F.min("ts").alias("at"))
        reached = reached.unionAll(first.select("day", "user_id", F.lit(number)))
    counts = [F.count_if(F.col("step_no") == n) for n in range(1, len(steps) + 1)]
    rows = F.array(*(F.struct(
        F.lit(n).alias("step_no"), F.lit(step).alias("step"), counts[n - 1].alias("users"),
        (percent(counts[n - 2] - counts[n - 1], counts[n - 2]) if n > 1 else F.lit(None).cast("double")).alias("fallout_pct"))
        for n, step in enumerate(steps, 1)))
    return reached.groupBy("day").agg(rows.alias("rows")).select("day", F.inline("rows"))


def sales_change_impact(orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame,
                        change_date: str | dt.date, days: int = 84) -> DataFrame:
    """Sales in the ``days`` before a change and in as many from that day on,
    over all orders, per region and per customer segment: area_type, area,
    sales_before, sales_after, change, change_pct.

    Orders whose region or segment is unknown form an area without a name.
    Orders are scanned once; the three kinds of area are totals of the small
    table of regions and segments.
    """
    change = as_date(change_date)
    first, end = change - dt.timedelta(days=days), change + dt.timedelta(days=days)
    day, price = F.col("o_orderdate"), F.col("o_totalprice")

    def at(date: dt.date):
        return F.lit(date).cast("timestamp_ntz")

    sales = [F.coalesce(F.sum(F.when(period, price)), F.lit(0.0)).alias(name)
             for name, period in (("sales_before", day < at(change)), ("sales_after", day >= at(change)))]
    by_customer = (orders.where(price.isNotNull() & (day >= at(first)) & (day < at(end)))
                   .groupBy(F.col("o_custkey").alias("c_custkey")).agg(*sales))
    places = (nations.join(regions, nations["n_regionkey"] == regions["r_regionkey"])
              .groupBy(F.col("n_nationkey").alias("c_nationkey")).agg(F.min("r_name").alias("r_name")))
    known = customers.join(places, "c_nationkey", "left").select("c_custkey", "r_name", "c_mktsegment")
    totals = [F.sum(c).alias(c) for c in ("sales_before", "sales_after")]
    small = by_customer.join(known, "c_custkey", "left").groupBy("r_name", "c_mktsegment").agg(*totals)
    areas = F.array(*(F.struct(F.lit(kind).alias("area_type"), area.alias("area")) for kind, area in (
        ("all", F.lit("all")), ("region", F.col("r_name")), ("segment", F.col("c_mktsegment")))))
    per_area = small.select(F.inline(areas), "sales_before", "sales_after").groupBy("area_type", "area").agg(*totals)
    difference = F.col("sales_after") - F.col("sales_before")
    return per_area.select("*", difference.alias("change"), percent(difference, F.col("sales_before")).alias("change_pct"))


def merchandising_report(lines: DataFrame, orders: DataFrame, parts: DataFrame) -> DataFrame:
    """Monthly sales in total, per category and per brand: month, level ('all',
    'category' or 'brand'), category, brand, orders, units, gross_sales,
    discounts, net_sales, share_pct (of the month's net sales).

    Unknown orders, dates and parts form groups with null month, category or
    brand; null amounts add 0. Lines are first summed per order, category and
    brand. There each order marks its first row, and its first of each
    category, so that plain sums count distinct orders at every level.
    """
    money = {"units": F.col("l_quantity"), "gross_sales": F.col("l_extendedprice"), "discounts": F.col("l_extendedprice") * F.col("l_discount")}
    sold = (lines.join(parts.withColumnRenamed("p_partkey", "l_partkey"), "l_partkey", "left")
            .groupBy("l_orderkey", F.col("p_type").alias("category"), F.col("p_brand").alias("brand"))
            .agg(*(F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in money.items())))
    of_order = Window.partitionBy("l_orderkey").orderBy("category", "brand")
    of_category = Window.partitionBy("l_orderkey", "category").orderBy("brand")
    marked = sold.select("*", (F.row_number().over(of_order) == 1).cast("int").alias("first"),
                         (F.row_number().over(of_category) == 1).cast("int").alias("first_of_category"))
    months = orders.select(F.col("o_orderkey").alias("l_orderkey"), month_start(F.col("o_orderdate")).alias("month"))
    totals = [F.sum(c).alias(c) for c in money]
    small = marked.join(months, "l_orderkey", "left").groupBy("month", "category", "brand").agg(
        F.sum("first").alias("in_all"), F.sum("first_of_category").alias("in_category"), F.count(F.lit(1)).alias("in_brand"), *totals)
    none = F.lit(None).cast("string")
    levels = F.array(*(F.struct(F.lit(level).alias("level"), category.alias("category"), brand.alias("brand"), F.col(f"in_{level}").alias("orders"))
                       for level, category, brand in (("all", none, none), ("category", F.col("category"), none), ("brand", F.col("category"), F.col("brand")))))
    per_level = (small.select("month", *money, levels.alias("levels")).select("month", *money, F.inline("levels"))
                 .groupBy("month", "level", "category", "brand").agg(F.sum("orders").alias("orders"), *totals)
                 .withColumn("net_sales", F.col("gross_sales") - F.col("discounts")))
    of_month = F.max(F.when(F.col("level") == "all", F.col("net_sales"))).over(Window.partitionBy("month"))
    return per_level.withColumn("share_pct", percent(F.col("net_sales"), of_month))


def segment_interests(customers: DataFrame, orders: DataFrame, lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Which brands each customer segment buys every month: month, segment,
    brand, customers (who bought it), composition_pct (of all the segment's
    customers), interest_rank (by customers, equal ones share a rank).

    Orders without a date or a known customer, and lines without a known order
    or brand, are ignored. Repeated rows change nothing.
    """
    brands = parts.where(F.col("p_brand").isNotNull()).select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("brand"))
    bought = lines.join(brands, "l_partkey").select(F.col("l_orderkey").alias("o_orderkey"), "brand").distinct()
    dated = orders.where(F.col("o_orderdate").isNotNull()).select("o_orderkey", F.col("o_custkey").alias("c_custkey"), month_start(F.col("o_orderdate")).alias("month"))
    people = customers.select("c_custkey", F.col("c_mktsegment").alias("segment")).distinct()
    interested = bought.join(dated, "o_orderkey").select("month", "brand", "c_custkey").distinct().join(people, "c_custkey")
    sizes = people.groupBy(F.col("segment").alias("of_segment")).agg(F.count(F.lit(1)).alias("people"))
    counted = interested.groupBy("month", "segment", "brand").agg(F.count(F.lit(1)).alias("customers"))
    by_interest = Window.partitionBy("month", "segment").orderBy(F.desc("customers"))
    return counted.join(sizes, F.col("segment").eqNullSafe(F.col("of_segment"))).select(
        "month", "segment", "brand", "customers", percent(F.col("customers"), F.col("people")).alias("composition_pct"),
        F.dense_rank().over(by_interest).alias("interest_rank"))
