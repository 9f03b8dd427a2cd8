"""Retail loyalty questions over ``purchases``, ``menu`` and ``members``.

Conventions shared by every query:

* A purchase is priced by the menu row with its ``product_id``; a null or
  unknown product id has no menu row and drops out of priced questions.
* ``customer_id`` matches exactly: case and blanks matter.
* Identical purchase rows are real repeat purchases and are never removed;
  a diner listed twice in ``members`` pairs with each of the rows.

Scale notes. ``purchases`` is the large, skewed fact table (a few diners buy
very often). Questions that need only totals first collapse purchases to one
row per (customer, day, product) with a ``copies`` count: a map-side partial
aggregate that shrinks the data before any shuffle and bounds every later
group by the calendar and the menu. Per-customer windows only ever see those
bounded rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.dates import as_date
from custlens.operators.asof import asof_rows, latest_anchor_on_or_before
from custlens.operators.partitions import spread
from custlens.operators.ranking import keep_max, top_per_group

# Default programme parameters: 10 points per unit of price, doubled
# for the bonus dish; a 7-day promotion week after joining.
RATE = 10
MULTIPLIER = 2
BONUS_PRODUCT = "sushi"
PROMO_DAYS = 7
PROMO_CUTOFF = "2021-01-31"


def daily_items(purchases: DataFrame) -> DataFrame:
    """(customer_id, order_date, product_id, copies): purchases collapsed to
    one row per diner, day and product, keeping how many rows each stands for."""
    return (purchases.groupBy("customer_id", "order_date", "product_id")
                     .agg(F.count(F.lit(1)).alias("copies")))


def _priced(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Inner join with the menu: null and unknown product ids drop out."""
    return items.join(menu, "product_id")


def _member_ids(members: DataFrame) -> DataFrame:
    return members.select("customer_id").distinct().withColumn("is_member", F.lit(True))


def _points(price: Column, name: Column, earns: Column, rate: int, multiplier: int,
            bonus_product: str) -> Column:
    """Points for one item: bonus dish x multiplier, other named dish x 1,
    null name or not earning 0; a null price gives null (skipped by sums)."""
    p = price.cast("bigint")
    return (F.when(earns & (name == F.lit(bonus_product)), p * rate * multiplier)
             .when(earns & name.isNotNull(), p * rate)
             .otherwise(F.lit(0).cast("bigint")))


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of all purchases per diner (customer_id, total_spent).

    The size-checked menu is joined map-side, so the only shuffle is the
    per-diner sum, partially aggregated before it (a hot diner's rows
    collapse to one partial sum per task).
    """
    return (_priced(purchases.select("customer_id", "product_id"), menu)
            .groupBy("customer_id")
            .agg(F.sum(F.col("price").cast("bigint")).alias("total_spent")))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per diner (customer_id, visit_count)."""
    return (purchases.select("customer_id", "order_date").distinct()
                     .groupBy("customer_id").agg(F.count(F.lit(1)).alias("visit_count")))


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every distinct menu product a diner bought on their first purchase day.

    The first day counts all purchases, even of unknown products; a diner
    whose first-day products are all unknown is absent.
    """
    items = purchases.select("customer_id", "order_date", "product_id").distinct()
    dated = items.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    on_first = top_per_group(dated, ["customer_id"], [F.col("order_date")])
    return (_priced(on_first, menu)
            .select("customer_id", "order_date", "product_id", "product_name"))


def product_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases of each sold menu product (product_id, product_name, product_count).

    Counts per product id before the join, so only one row per product
    meets the menu.
    """
    counts = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_count"))
    return _priced(counts, menu).select("product_id", "product_name", "product_count")


def product_sales_by_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases of each menu product by each diner."""
    counts = (purchases.groupBy("customer_id", "product_id")
                       .agg(F.count(F.lit(1)).alias("product_count")))
    return _priced(counts, menu).select("product_id", "product_name", "product_count",
                                        "customer_id")


def top_product(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The best-selling menu product or products overall, ties kept."""
    return keep_max(product_sales(purchases, menu), "product_count")


def favorite_product(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each diner's most-bought product(s), ties kept.

    Counts include null and unknown product ids as products of their own;
    those winners drop out at the menu join, and nothing replaces them.
    """
    counts = (purchases.where(F.col("customer_id").isNotNull())
                       .groupBy("customer_id", "product_id")
                       .agg(F.count(F.lit(1)).alias("frequency")))
    top = top_per_group(counts, ["customer_id"], [F.desc("frequency")])
    return _priced(top, menu).select("customer_id", "product_id", "product_name", "frequency")


def _member_pairs_on_day(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                         side: str, pick: str) -> DataFrame:
    priced = _priced(purchases.select("customer_id", "order_date", "product_id"), menu)
    return (asof_rows(priced, members.select("customer_id", "join_date"), "customer_id",
                      "order_date", "join_date", side=side, pick=pick)
            .select("customer_id", "product_name", "order_date", "join_date"))


def first_purchase_as_member(purchases: DataFrame, members: DataFrame,
                             menu: DataFrame) -> DataFrame:
    """What each member bought on the first day on or after joining; every
    purchase x enrolment pair on that day is a row."""
    return _member_pairs_on_day(purchases, members, menu, "on_or_after", "earliest")


def purchase_before_membership(purchases: DataFrame, members: DataFrame,
                               menu: DataFrame, pick: str = "earliest") -> DataFrame:
    """Purchases on one day before a member joined, every pair kept.

    ``pick='earliest'`` (the default, as the classic report computes it) takes the
    earliest day before joining; ``pick='latest'`` the day just before.
    """
    return _member_pairs_on_day(purchases, members, menu, "before", pick)


def last_purchase_before_membership(purchases: DataFrame, members: DataFrame,
                                    menu: DataFrame) -> DataFrame:
    """What each member bought on the last day before joining."""
    return purchase_before_membership(purchases, members, menu, pick="latest")


def pre_membership_spend(purchases: DataFrame, members: DataFrame,
                         menu: DataFrame) -> DataFrame:
    """Items bought and money spent by each member before joining
    (customer_id, total_items, total_spent); a diner enrolled twice counts
    each purchase once per enrolment row."""
    priced = _priced(daily_items(purchases), menu)
    pairs = (priced.join(members.select("customer_id", "join_date"), "customer_id")
                   .where(F.col("order_date") < F.col("join_date")))
    return (pairs.groupBy("customer_id")
                 .agg(F.sum("copies").cast("bigint").alias("total_items"),
                      F.sum(F.col("price").cast("bigint") * F.col("copies")).alias("total_spent")))


def loyalty_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                   rate: int = RATE, multiplier: int = MULTIPLIER,
                   bonus_product: str = BONUS_PRODUCT, since_join: bool = False) -> DataFrame:
    """Loyalty points per diner with a priced purchase (customer_id, total_points).

    Members earn ``rate`` points per unit of price, ``multiplier`` times that
    on ``bonus_product`` (matched exactly). By default a member earns
    whatever the purchase date (as the classic report does); ``since_join=True``
    lets only purchases on or after the member's earliest join date earn.
    Non-members appear with 0.
    """
    items = purchases.groupBy("customer_id", "order_date", "product_id") \
        .agg(F.count(F.lit(1)).alias("copies")) if since_join else \
        purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("copies"))
    priced = _priced(items, menu)
    if since_join:
        joined = members.groupBy("customer_id").agg(F.min("join_date").alias("_first_join"))
        flagged = priced.join(joined, "customer_id", "left")
        earns = F.coalesce(F.col("_first_join") <= F.col("order_date"), F.lit(False))
    else:
        flagged = priced.join(_member_ids(members), "customer_id", "left")
        earns = F.coalesce(F.col("is_member"), F.lit(False))
    pts = _points(F.col("price"), F.col("product_name"), earns, rate, multiplier, bonus_product)
    return (flagged.groupBy("customer_id")
                   .agg(F.sum(pts * F.col("copies")).alias("total_points")))


def item_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                rate: int = RATE, multiplier: int = MULTIPLIER,
                bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """Points of each priced purchase row (customer_id, points), with the
    rules of :func:`loyalty_points`; one row per purchase, no aggregation,
    so it also applies row by row to a stream of purchases."""
    flagged = (_priced(purchases.select("customer_id", "product_id"), menu)
               .join(_member_ids(members), "customer_id", "left"))
    earns = F.coalesce(F.col("is_member"), F.lit(False))
    return flagged.select("customer_id", _points(F.col("price"), F.col("product_name"), earns,
                                                 rate, multiplier, bonus_product).alias("points"))


def loyalty_points_since_join(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                              rate: int = RATE, multiplier: int = MULTIPLIER,
                              bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """Loyalty points where only purchases on or after joining earn."""
    return loyalty_points(purchases, menu, members, rate, multiplier, bonus_product,
                          since_join=True)


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                 cutoff: str | dt.date = PROMO_CUTOFF, promo_days: int = PROMO_DAYS,
                 rate: int = RATE, multiplier: int = MULTIPLIER,
                 bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """Member points up to ``cutoff`` with a promotion week after joining.

    Each purchase x enrolment pair up to the cutoff earns price x rate,
    times ``multiplier`` inside [join_date, join_date + promo_days - 1] or for
    the bonus dish; multipliers never stack. Pre-join purchases earn too.
    """
    cutoff = as_date(cutoff)
    items = daily_items(purchases.where(F.col("order_date") <= F.lit(cutoff)))
    pairs = _priced(items, menu).join(members.select("customer_id", "join_date"), "customer_id")
    p = F.col("price").cast("bigint")
    in_week = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), promo_days - 1))
    pts = (F.when(in_week, p * rate * multiplier)
            .when(F.col("product_name") == F.lit(bonus_product), p * rate * multiplier)
            .otherwise(p * rate))
    return pairs.groupBy("customer_id").agg(F.sum(pts * F.col("copies")).alias("total_points"))


def sales_with_membership(purchases: DataFrame, menu: DataFrame,
                          members: DataFrame) -> DataFrame:
    """Every priced purchase with a Y/N flag: was the buyer a member that day.

    One row per purchase and enrolment row (one row for non-members).
    """
    priced = _priced(purchases.select("customer_id", "order_date", "product_id"), menu)
    return (priced.join(members.select("customer_id", "join_date"), "customer_id", "left")
                  .select("customer_id", "order_date", "product_name", "price",
                          F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y"))
                           .otherwise(F.lit("N")).alias("member")))


def member_purchase_ranking(purchases: DataFrame, menu: DataFrame,
                            members: DataFrame) -> DataFrame:
    """sales_with_membership plus ``ranking``: the dense rank of a member
    row's day among the diner's member days; null on 'N' rows.

    Membership and rank are worked out on distinct (customer, day) pairs;
    the purchases themselves are joined once.
    """
    priced = _priced(purchases.select("customer_id", "order_date", "product_id"), menu)
    days = priced.select("customer_id", "order_date").distinct()
    member = F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y")).otherwise(F.lit("N"))
    flagged = (days.join(members.select("customer_id", "join_date"), "customer_id", "left")
                   .select(F.col("customer_id").alias("diner"), F.col("order_date").alias("day"), member.alias("member")))
    rank = F.dense_rank().over(Window.partitionBy("diner", "member").orderBy("day"))
    ranked = flagged.withColumn("ranking", F.when(F.col("member") == "Y", rank).cast("int"))
    same_day = F.col("customer_id").eqNullSafe(F.col("diner")) & F.col("order_date").eqNullSafe(F.col("day"))
    return (priced.join(ranked, same_day)
                  .select("customer_id", "order_date", "product_name", "price", "member", "ranking"))


def purchase_membership_as_of(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase row with ``member_since``: the diner's latest join
    date on or before the order date (null when none)."""
    return (latest_anchor_on_or_before(
                purchases.select("customer_id", "order_date", "product_id"),
                members, "customer_id", "order_date", "join_date", "member_since")
            .select("customer_id", "order_date", "product_id", "member_since"))


def customer_loyalty_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                             rate: int = RATE, multiplier: int = MULTIPLIER,
                             bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """One row per diner: first and last order day, visit days, purchase
    rows, total spent and points (as customer_spend and loyalty_points, null
    without a priced purchase) and membership.

    Two aggregation levels (per day, then per diner) replace a distinct
    count, so no row is expanded. Points are summed up both for a member and for
    a non-member, so that only one row per diner meets the members.
    """
    menu_cols = menu.select("product_id", "product_name", "price", F.lit(True).alias("_on_menu"))
    items = (spread(purchases.select("customer_id", "order_date", "product_id"), "customer_id", "order_date")
             .join(F.broadcast(menu_cols), "product_id", "left"))

    def points(earns: bool) -> Column:
        return F.sum(F.when(F.col("_on_menu"), _points(F.col("price"), F.col("product_name"), F.lit(earns),
                                                       rate, multiplier, bonus_product)))

    per_day = items.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("bigint")).alias("spent"),
        points(True).alias("member_pts"), points(False).alias("other_pts"))
    per_diner = per_day.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("visit_count"), F.sum("n").alias("purchase_count"), F.sum("spent").alias("total_spent"),
        F.sum("member_pts").alias("member_pts"), F.sum("other_pts").alias("other_pts"))
    is_member = F.coalesce("is_member", F.lit(False))
    return per_diner.join(_member_ids(members), "customer_id", "left").select(
        "customer_id", "first_order_date", "last_order_date", "visit_count", "purchase_count", "total_spent",
        is_member.alias("is_member"), F.when(is_member, F.col("member_pts")).otherwise(F.col("other_pts")).alias("total_points"))
