"""Marketing questions about diners: what joining the club changes, which
dishes to offer, and which diners are alike.

Scale notes. A diner may have a third of all purchases. Every question first
reduces purchases to one row per diner and day, or diner and dish, with partial
aggregation; such rows are bounded by the calendar and the menu.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.dates import month_start
from custlens.operators.partitions import spread
from custlens.session import ensure_checkpoint_dir


def _spent(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per diner and day with what they spent; unknown dishes and
    null prices cost nothing. Equal purchases are summed up before the menu is
    joined."""
    sold = purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("copies"))
    paid = F.coalesce(F.sum(F.col("copies") * F.col("price")), F.lit(0)).cast("bigint")
    return sold.join(menu.select("product_id", "price"), "product_id", "left").groupBy("customer_id", "order_date").agg(paid.alias("spent"))


def membership_effect(members: DataFrame, purchases: DataFrame, menu: DataFrame, days: int = 90) -> DataFrame:
    """Visits and spending of members in the ``days`` before they joined and in
    as many from that day on, per joining month: join_month, members,
    visits_before, visits_after, spent_before, spent_after.

    A member's joining day is their earliest. Only members whose two periods
    lie within the purchases' dates count, also those who bought nothing. A
    visit is a day on which the member ordered.
    """
    span = purchases.agg(F.struct(F.min("order_date").alias("first"), F.max("order_date").alias("last")).alias("span")).scalar()
    joined = (members.groupBy("customer_id").agg(F.min("join_date").alias("joined"))
              .where((F.date_sub("joined", days) >= span["first"]) & (F.date_add("joined", days - 1) <= span["last"])))
    visits = _spent(purchases, menu)
    offset = F.datediff("order_date", "joined")
    before, after = offset.between(-days, -1), offset.between(0, days - 1)
    per_member = joined.join(visits, "customer_id", "left")
    spent = {name: F.coalesce(F.sum(F.when(period, F.col("spent"))), F.lit(0)) for name, period in (("before", before), ("after", after))}
    totals = per_member.groupBy("customer_id", "joined").agg(
        F.count_if(before).alias("visits_before"), F.count_if(after).alias("visits_after"),
        spent["before"].alias("spent_before"), spent["after"].alias("spent_after"))
    return totals.groupBy(month_start(F.col("joined")).alias("join_month")).agg(
        F.count(F.lit(1)).alias("members"), *(F.sum(c).cast("bigint").alias(c) for c in ("visits_before", "visits_after", "spent_before", "spent_after")))


def dish_neighbours(baskets: DataFrame, most: int = 20) -> DataFrame:
    """For every dish the ``most`` dishes that are most often bought by the same
    diners: dish, product_id and likeness, the cosine of their sets of buyers.

    ``baskets`` has each diner's distinct dishes as an array, so pairs are made
    of dishes only and summed up before any shuffle."""
    pairs = (baskets.select(F.explode("dishes").alias("dish"), "dishes").select("dish", F.explode("dishes").alias("product_id"))
             .groupBy("dish", "product_id").agg(F.count(F.lit(1)).alias("diners")))
    buyers = pairs.where("dish = product_id").select("dish", F.col("diners").alias("buyers"))
    likeness = F.col("diners") / F.sqrt(F.col("buyers") * F.col("other_buyers"))
    ranked = (pairs.where("dish <> product_id").join(buyers, "dish")
              .join(buyers.select(F.col("dish").alias("product_id"), F.col("buyers").alias("other_buyers")), "product_id")
              .select("dish", "product_id", likeness.alias("likeness")))
    order = Window.partitionBy("dish").orderBy(F.desc("likeness"), "product_id")
    return ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def dish_recommendations(purchases: DataFrame, menu: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` dishes each diner is likeliest to enjoy among those of the menu
    that others bought and they did not: customer_id, rank, product_id,
    product_name, score.

    A dish scores by its likeness to the diner's own dishes. The best sellers,
    with a score below that of any likeness, fill up what is missing, so diners
    without known dishes get suggestions, too.
    """
    dishes = menu.select("product_id").where("product_id is not null").distinct().withColumn("dish", F.col("product_id"))
    # One array per diner, bounded by the menu. All that follows per diner stays in its partition.
    baskets = (purchases.select("customer_id", "product_id").join(F.broadcast(dishes), "product_id", "left")
               .groupBy("customer_id").agg(F.collect_set("dish").alias("dishes")))
    own = spread(baskets, "customer_id", total=purchases.count())
    sold = own.select(F.explode("dishes").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    best = sold.agg(F.sort_array(F.collect_list(F.struct((-F.col("buyers")).alias("rank"), "product_id")))["product_id"].alias("best")).scalar()

    unbought = F.slice(F.array_except(F.coalesce(best, F.array().cast("array<int>")), F.col("dishes")), 1, k)
    # The place among the best sellers orders them; real likenesses are larger.
    filler = F.col("place") - F.size("dishes") + 1
    scored = (own.select("customer_id", "dishes", F.posexplode(F.concat("dishes", unbought)).alias("place", "listed"))
              .select("customer_id", "dishes", "listed", filler.alias("filler"), F.when(filler <= 0, F.col("listed")).alias("dish"))
              .join(F.broadcast(dish_neighbours(own)), "dish", "left")
              .select("customer_id", "dishes", F.coalesce("product_id", "listed").alias("product_id"),
                      F.coalesce("likeness", F.lit(1e-9) / F.col("filler")).alias("likeness"))
              .where(~F.array_contains("dishes", F.col("product_id")))
              .groupBy("customer_id", "product_id").agg(F.sum("likeness").alias("score")))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    names = menu.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "product_id").select("customer_id", "rank", "product_id", "product_name", "score"))


MEASURES = ("recency_days", "visit_count", "total_spent")


def diner_measures(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Days since the last order, visits and total spending of every diner."""
    latest = purchases.agg(F.max("order_date")).scalar()
    return _spent(purchases, menu).groupBy("customer_id").agg(
        F.datediff(latest, F.max("order_date")).alias("recency_days"),
        F.count("order_date").alias("visit_count"), F.sum("spent").cast("bigint").alias("total_spent"))


def _distance(point: Sequence[Column], centre: Sequence[float]) -> Column:
    return sum(((p - F.lit(float(c))) * (p - F.lit(float(c))) for p, c in zip(point, centre)), F.lit(0.0))


def _nearest(point: Sequence[Column], centres: dict[int, tuple]) -> Column:
    """The nearest centre as a struct of distance (squared) and segment."""
    return F.least(*(F.struct(_distance(point, c).alias("distance"), F.lit(s).alias("segment")) for s, c in centres.items()),
                   F.struct(F.lit(float("inf")).alias("distance"), F.lit(0).alias("segment")))


def diner_segments(purchases: DataFrame, menu: DataFrame, k: int = 5, unsettled: float = 0.005, most_rounds: int = 300) -> DataFrame:
    """Group diners of similar recency, visits and spending: customer_id,
    recency_days, visit_count, total_spent and segment, 1 to ``k``.

    Measures are compared on a logarithmic scale in standard deviations. Each
    round moves the centres to the mean of their diners, summed up by Spark,
    and deals the diners anew, until at most the share ``unsettled`` of them is
    nearer to another segment's centre. Diners with equal measures count as one
    weighted point. A segment that runs empty starts again at the point farthest
    from its centre, so all ``k`` occur if there are as many different diners.
    """
    ensure_checkpoint_dir(purchases.sparkSession)
    diners = diner_measures(purchases, menu).checkpoint()
    scaled = [F.log1p(F.greatest(F.col(m), F.lit(0)).cast("double")) for m in MEASURES]
    moments = diners.agg(*(F.avg(s) for s in scaled), *(F.stddev_pop(s) for s in scaled)).first()
    if moments[0] is None:
        return diners.withColumn("segment", F.lit(1))
    z = [(s - F.lit(moments[i])) / F.lit(moments[i + 3]) if moments[i + 3] else F.lit(0.0) for i, s in enumerate(scaled)]
    points = (diners.groupBy(*(c.alias(n) for c, n in zip(z, "xyz"))).agg(F.count(F.lit(1)).alias("weight"))).checkpoint()
    point = [F.col(c) for c in "xyz"]

    def means(segment: Column) -> dict[int, tuple]:
        weight = F.sum("weight")
        found = points.groupBy(segment.alias("segment")).agg(*(F.sum(p * F.col("weight")) / weight for p in point)).collect()
        return {r[0]: tuple(r)[1:] for r in found}

    # Start with k groups of about equal size, from lapsed to loyal diners.
    value = point[1] + point[2] - point[0]
    cuts = points.agg(F.percentile_approx(value, [i / k for i in range(1, k)], 10_000, ).alias("cuts")).first()[0] if k > 1 else []
    dealt = sum((F.when(value > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(1))
    centres = means(dealt)
    for _ in range(most_rounds):
        missing = [s for s in range(1, k + 1) if s not in centres]
        for segment in missing:
            far = points.select(*point, _nearest(point, centres)["distance"].alias("d")).orderBy(F.desc("d"), *point).first()
            if far["d"] > 0:
                centres[segment] = tuple(far)[:3]
        segment = _nearest(point, centres)["segment"]
        moved = means(segment)
        own = F.element_at(F.create_map(*(x for s, c in moved.items() for x in (F.lit(s), _distance(point, c)))), segment)
        off = points.agg(F.sum(F.when(own > _nearest(point, moved)["distance"], F.col("weight")).otherwise(0)) / F.sum("weight")).first()[0]
        if off <= unsettled and len(moved) == len(centres):
            break
        centres = moved
    return diners.select("customer_id", *MEASURES, _nearest(z, centres)["segment"].alias("segment"))


def dish_combinations(purchases: DataFrame, menu: DataFrame, min_share: str | float = "0.0005") -> DataFrame:
    """Sets of two or more dishes that were all bought on at least ``min_share``
    of all visits: dishes (product ids, ascending, joined by commas),
    dish_count, visits, and lift (their share of visits against the product of
    the single dishes' shares).

    A visit is a diner's day with at least one dish of the menu, so however
    much a diner buys, a visit holds no more than the menu. Frequent sets are
    grown from the visits that share their rarest dishes, and never listed
    within one visit. Without visits there are no rows.
    """
    visits = (purchases.join(menu.select("product_id").distinct(), "product_id").groupBy("customer_id", "order_date")
              .agg(F.collect_set("product_id").alias("items")).select("items"))
    total = visits.count()
    share = Fraction(str(min_share))
    # The least number of visits is kept clear of the rounding of the share.
    least = max(1, -(-total * share.numerator // share.denominator))
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(total, 1)).fit(visits).freqItemsets
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("dish"), (F.col("freq") / total).alias("share"))
    several = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    return (several.select("items", "freq", F.explode("items").alias("dish")).join(single, "dish").groupBy("items", "freq")
            .agg(F.product("share").alias("expected"))
            .select(F.array_join(F.col("items").cast("array<string>"), ",").alias("dishes"), F.size("items").alias("dish_count"),
                    F.col("freq").alias("visits"), (F.col("freq") / total / F.col("expected")).alias("lift")))
