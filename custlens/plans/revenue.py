"""Subscription revenue: what subscribers pay, and how recurring revenue moves.

A plan change lasts until the subscriber's next one. Changes to a plan that is
not in ``plans`` are ignored, copies don't matter, and a null price counts as 0.

Scale notes. Both questions first reduce the log to one row per subscriber and
day or month, with partial aggregation, so a subscriber with very many re-sent
rows costs no more than the calendar allows. Revenue is followed only where it
changes; months without a change add no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.dates import in_year, month_start_series, year_range
from custlens.plans.subscriptions import plan_rows

#: Plans paid every month and every year; all others are free.
MONTHLY_PLANS, YEARLY_PLANS = (1, 2), (3,)

#: Changes to a dearer plan, whose first payment the old plan's price reduces.
UPGRADES = ((1, 2), (1, 3), (2, 3))

MONEY = "decimal(20,2)"

MOVEMENTS = ("new_revenue", "returned", "expanded", "contracted", "lost")


def recurring_revenue_movements(changes: DataFrame, plans: DataFrame) -> DataFrame:
    """Yearly recurring revenue at every month end of the log's span, and what
    changed it since the month before: end_date, opening, new_revenue (from
    subscribers who had none at any month end), returned (from others who had
    none), expanded, contracted, lost, closing.

    A subscriber's value at a month end is that of their last change up to it,
    by start date, then plan id: the price of a year.
    """
    plan = F.col("plan_id")
    value = F.coalesce(F.when(plan.isin(*MONTHLY_PLANS), F.col("price") * 12).when(plan.isin(*YEARLY_PLANS), F.col("price")), F.lit(0)).cast(MONEY)
    at_month_end = (plan_rows(changes, plans).groupBy("customer_id", F.last_day("start_date").alias("end_date"))
                    .agg(F.max_by(value, F.struct("start_date", "plan_id")).alias("value")))
    by_month = Window.partitionBy("customer_id").orderBy("end_date")
    followed = at_month_end.select(
        "end_date", "value", F.coalesce(F.lag("value").over(by_month), F.lit(0)).cast(MONEY).alias("before"),
        F.coalesce(F.max("value").over(by_month.rowsBetween(Window.unboundedPreceding, -1)) > 0, F.lit(False)).alias("had_some"))
    rise = F.col("value") - F.col("before")
    kinds = {
        "new_revenue": F.when((F.col("before") == 0) & ~F.col("had_some"), rise),
        "returned": F.when((F.col("before") == 0) & F.col("had_some"), rise),
        "expanded": F.when((F.col("before") > 0) & (rise > 0), rise),
        "contracted": F.when((F.col("value") > 0) & (rise < 0), -rise),
        "lost": F.when((F.col("value") == 0) & (rise < 0), -rise),
    }
    moved = followed.groupBy("end_date").agg(*(F.sum(c).alias(name) for name, c in kinds.items()))
    months = (changes.agg(F.min("start_date").alias("first"), F.max("start_date").alias("last"))
              .select(F.explode(month_start_series(F.col("first"), F.col("last"))).alias("month")).select(F.last_day("month").alias("end_date")))
    filled = months.join(moved, "end_date", "left").select("end_date", *(F.coalesce(m, F.lit(0)).cast(MONEY).alias(m) for m in MOVEMENTS))
    net = F.col("new_revenue") + F.col("returned") + F.col("expanded") - F.col("contracted") - F.col("lost")
    # One row per month, so a single partition holds them.
    upto = Window.orderBy("end_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(net).over(upto)
    return filled.select("end_date", (closing - net).cast(MONEY).alias("opening"), *MOVEMENTS, closing.cast(MONEY).alias("closing"))


def plan_periods(changes: DataFrame, plans: DataFrame) -> DataFrame:
    """The periods in which a subscriber held one plan: customer_id, plan_id,
    plan_name, price, start_date, next_start (null for the last), old_plan,
    old_price and old_start of the period before.

    Of several changes on one day the highest plan id counts. A change to the
    plan already held starts no period."""
    of_day = plan_rows(changes, plans).groupBy("customer_id", "start_date").agg(
        F.max(F.struct("plan_id", "plan_name", F.coalesce("price", F.lit(0)).alias("price"))).alias("plan"))
    by_day = Window.partitionBy("customer_id").orderBy("start_date")
    starts = of_day.select("customer_id", "start_date", "plan.*", F.lag("plan.plan_id").over(by_day).alias("held")).where(
        ~F.col("plan_id").eqNullSafe(F.col("held"))).drop("held")
    return starts.select(
        "*", F.lead("start_date").over(by_day).alias("next_start"), F.lag("plan_id").over(by_day).alias("old_plan"),
        F.lag("price").over(by_day).alias("old_price"), F.lag("start_date").over(by_day).alias("old_start"))


def subscription_payments(changes: DataFrame, plans: DataFrame, year: int) -> DataFrame:
    """Every payment due in ``year``: customer_id, payment_date, plan_id,
    plan_name, amount.

    Paid plans are due on their start day and then every month or year on the
    same day of the month, or on the last day of a shorter month. An upgrade's
    first payment is reduced by the old plan's price, unless that one would
    have been due on this day as well.
    """
    first_day, next_year = year_range(year)
    periods = plan_periods(changes.where(F.col("start_date") < F.lit(next_year)), plans).where(
        F.col("plan_id").isin(*MONTHLY_PLANS, *YEARLY_PLANS) & (F.col("next_start").isNull() | (F.col("next_start") > F.lit(first_day))))
    # Payments are counted in months from the start; those of this year lie in
    # a range of 12, of which a yearly plan has one.
    january = F.lit(12 * year) - F.year("start_date") * 12 - F.month("start_date") + 1
    yearly = F.lit(12) * (F.lit(year) - F.year("start_date"))
    months = F.when(F.col("plan_id").isin(*YEARLY_PLANS), F.array(yearly)).otherwise(F.sequence(F.greatest(january, F.lit(0)), january + 11))
    due = (periods.withColumn("months", F.explode(months)).withColumn("payment_date", F.expr("add_months(start_date, months)"))
           .where(in_year(F.col("payment_date"), year) & (F.col("next_start").isNull() | (F.col("payment_date") < F.col("next_start")))))
    upgrade = F.lit(False)
    for old, new in UPGRADES:
        upgrade = upgrade | ((F.col("old_plan") == old) & (F.col("plan_id") == new))
    since_old = "(year(start_date) - year(old_start)) * 12 + month(start_date) - month(old_start)"
    credited = (F.col("months") == 0) & upgrade & (F.expr(f"add_months(old_start, {since_old})") != F.col("start_date"))
    amount = F.col("price") - F.when(credited, F.col("old_price")).otherwise(0)
    return due.select("customer_id", "payment_date", "plan_id", "plan_name", amount.cast("decimal(10,2)").alias("amount"))
