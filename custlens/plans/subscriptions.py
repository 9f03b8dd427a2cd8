"""Subscription lifecycle questions over ``plan_changes`` and ``plans``.

A plan change row starts a plan that lasts until the subscriber's next row;
churn is itself a plan. Rows whose plan id is null or not in ``plans`` drop
out wherever plan names are needed. Every percentage divides by all
distinct subscribers of the change log, whatever their rows.

"Next plan" has two orders. The classic report orders a subscriber's rows
by plan id (then start date), which is what the default of each query
reproduces; ``order_by='start_date'`` follows time (ties by plan id).

Scale notes. Sequences are compressed to one row per (subscriber, plan,
start date) with a copy count before any per-subscriber window (see
``custlens.operators.sequence``), so a subscriber with millions of re-sent
rows still has at most (days x plans) window rows. Pair statistics (days
from trial to annual plan) are computed algebraically or with range frames,
never by emitting all pairs. The subscriber total is a scalar subquery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.dates import as_date, in_year, month_start
from custlens.functions.money import (percent, percent_one_decimal, percent_rounded,
                                      percent_truncated)
from custlens.operators.sequence import compress, moves, with_next
from custlens.operators.series import buckets, month_spine

TRIAL = "trial"
CHURN = "churn"
PRO_MONTHLY = "pro monthly"
BASIC_MONTHLY = "basic monthly"
PRO_ANNUAL = "pro annual"
TRIAL_PLAN_ID = 0
PAID_PLAN_IDS = (1, 2, 3)
CHURN_PLAN_ID = 4

# Default report parameters.
JOURNEY_IDS = (1, 2, 11, 13, 15, 16, 18, 19)
YEAR = 2020
SNAPSHOT_DATE = "2020-12-31"

ORDERS = {"plan_id": ("plan_id", "start_date"), "start_date": ("start_date", "plan_id")}
KEY = ("customer_id",)


def _order(order_by: str) -> tuple[str, str]:
    if order_by not in ORDERS:
        raise ValueError(f"order_by must be one of {sorted(ORDERS)}")
    return ORDERS[order_by]


def plan_rows(changes: DataFrame, plans: DataFrame) -> DataFrame:
    """Change rows with a known plan, with its name and price."""
    return changes.join(plans, "plan_id")


def subscriber_total(changes: DataFrame) -> Column:
    """Distinct subscribers of the whole log, as a scalar subquery."""
    return changes.agg(F.countDistinct("customer_id")).scalar()


def _positions(changes: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per (subscriber, plan, start date) with ``copies``."""
    return compress(plan_rows(changes, plans), KEY, ["plan_id", "start_date"], ["plan_name"])


def customer_journey(changes: DataFrame, plans: DataFrame,
                     ids: Sequence[int] = JOURNEY_IDS) -> DataFrame:
    """Plan history of the listed subscribers (filter pushed to the scan)."""
    rows = changes.where(F.col("customer_id").isin(list(ids)))
    return plan_rows(rows, plans).select("customer_id", "plan_id", "start_date",
                                         "plan_name", "price")


def total_customers(changes: DataFrame) -> DataFrame:
    """Number of subscribers ever seen."""
    return changes.agg(F.countDistinct("customer_id").alias("total_customers"))


def trial_starts_by_month(changes: DataFrame, trial_plan_id: int = TRIAL_PLAN_ID,
                          grain: str = "month") -> DataFrame:
    """Trial rows per month.

    ``grain='month'`` (the classic report's) pools years by month number 1-12;
    ``grain='month_start'`` keeps calendar months, named by their first day.
    """
    if grain == "month":
        month = F.month("start_date")
    elif grain == "month_start":
        month = month_start(F.col("start_date"))
    else:
        raise ValueError("grain must be 'month' or 'month_start'")
    return (changes.where(F.col("plan_id") == trial_plan_id)
                   .groupBy(month.alias("month"))
                   .agg(F.count(F.lit(1)).alias("customer_count")))


def trial_starts_by_month_start(changes: DataFrame,
                                trial_plan_id: int = TRIAL_PLAN_ID) -> DataFrame:
    return trial_starts_by_month(changes, trial_plan_id, grain="month_start")


def plan_starts_after_year(changes: DataFrame, plans: DataFrame, year: int = YEAR) -> DataFrame:
    """Plan start rows per later year and plan name (rows, not subscribers)."""
    later = changes.where(F.col("start_date") >= F.lit(dt.date(year + 1, 1, 1)))
    return (plan_rows(later, plans)
            .groupBy(F.year("start_date").alias("year"), "plan_name")
            .agg(F.count(F.lit(1)).alias("customer_count")))


def churn_rate(changes: DataFrame, churn_plan_id: int = CHURN_PLAN_ID,
               decimals: int | None = None) -> DataFrame:
    """Churn rows and their share of all subscribers.

    Unrounded by default, as the classic report; ``decimals=1`` rounds to one
    decimal with halves up. Both null when nobody churned.
    """
    churns = F.sum(F.when(F.col("plan_id") == churn_plan_id, F.lit(1))).cast("bigint")
    agg = changes.agg(churns.alias("churn_count"),
                      F.countDistinct("customer_id").alias("_total"))
    if decimals is None:
        pct = percent(F.col("churn_count"), F.col("_total"))
    elif decimals == 1:
        pct = percent_one_decimal(F.col("churn_count"), F.col("_total"))
    else:
        raise ValueError("decimals must be None or 1")
    return agg.select("churn_count", pct.alias("churn_pct"))


def churn_rate_rounded(changes: DataFrame, churn_plan_id: int = CHURN_PLAN_ID) -> DataFrame:
    return churn_rate(changes, churn_plan_id, decimals=1)


def churn_after_trial(changes: DataFrame, plans: DataFrame, order_by: str = "plan_id",
                      rounding: str = "truncate") -> DataFrame:
    """Trial rows whose next plan is churn, and their share of subscribers.

    The share is truncated to a whole number by default (the classic
    report's integer division); ``rounding='nearest'`` rounds halves up.
    """
    nxt = with_next(_positions(changes, plans), KEY, _order(order_by), ["plan_name"])
    hit = (F.col("plan_name") == TRIAL) & (F.col("next_plan_name") == CHURN)
    count = nxt.agg(F.count(F.when(hit, F.lit(1))).alias("churn_after_trial"))
    total = subscriber_total(changes)
    if rounding == "truncate":
        pct = percent_truncated(F.col("churn_after_trial"), total)
    elif rounding == "nearest":
        pct = percent_rounded(F.col("churn_after_trial"), total)
    else:
        raise ValueError("rounding must be 'truncate' or 'nearest'")
    return count.select("churn_after_trial", pct.alias("churn_after_trial_pct"))


def churn_after_trial_rounded(changes: DataFrame, plans: DataFrame,
                              order_by: str = "plan_id") -> DataFrame:
    return churn_after_trial(changes, plans, order_by, rounding="nearest")


def plan_after_trial(changes: DataFrame, plans: DataFrame,
                     order_by: str = "plan_id") -> DataFrame:
    """Distribution of the plan following a trial row (next_plan,
    customer_count, customer_pct); a re-sent trial row is followed by its
    copy, so 'trial' can be a next plan."""
    mv = moves(_positions(changes, plans), KEY, _order(order_by), ["plan_name"])
    counts = (mv.where(F.col("from_plan_name") == TRIAL)
                .groupBy(F.col("to_plan_name").alias("next_plan"))
                .agg(F.sum("weight").cast("bigint").alias("customer_count")))
    return counts.select("next_plan", "customer_count",
                         percent(F.col("customer_count"), subscriber_total(changes))
                         .alias("customer_pct"))


def plan_after_trial_by_date(changes: DataFrame, plans: DataFrame) -> DataFrame:
    return plan_after_trial(changes, plans, order_by="start_date")


def plan_snapshot(changes: DataFrame, plans: DataFrame,
                  as_of: str | dt.date = SNAPSHOT_DATE, inclusive: bool = False) -> DataFrame:
    """Plan mix on ``as_of`` (plan_id, plan_name, customers, customer_pct).

    A row counts when it started before ``as_of`` (on or before with
    ``inclusive=True``) and the subscriber's next row, in (start date, plan
    id) order, starts after it. The strict default is the classic report's: a
    subscriber changing plan on the date is not counted at all.
    """
    day = F.lit(as_date(as_of))
    nxt = with_next(_positions(changes, plans), KEY, _order("start_date"), ["start_date"])
    started = F.col("start_date") <= day if inclusive else F.col("start_date") < day
    current = started & (F.col("next_start_date").isNull() | (F.col("next_start_date") > day))
    counts = (nxt.where(current)
                 .groupBy("plan_id", "plan_name")
                 .agg(F.count(F.lit(1)).alias("customers")))
    return counts.select("plan_id", "plan_name", "customers",
                         percent(F.col("customers"), subscriber_total(changes))
                         .alias("customer_pct"))


def plan_snapshot_inclusive(changes: DataFrame, plans: DataFrame,
                            as_of: str | dt.date = SNAPSHOT_DATE) -> DataFrame:
    return plan_snapshot(changes, plans, as_of, inclusive=True)


def annual_upgrades(changes: DataFrame, plans: DataFrame, year: int = YEAR,
                    plan: str = PRO_ANNUAL) -> DataFrame:
    """Distinct subscribers who started ``plan`` in ``year``."""
    rows = changes.where(in_year(F.col("start_date"), year))
    return (plan_rows(rows, plans).where(F.col("plan_name") == plan)
            .agg(F.countDistinct("customer_id").alias("customer_count")))


def _from_to_days(changes: DataFrame, plans: DataFrame, from_plan: str,
                  to_plan: str) -> DataFrame:
    """Per (subscriber, day): rows of ``from_plan`` (n_from) and of
    ``to_plan`` (n_to) starting that day, the day as an integer."""
    rows = plan_rows(changes, plans).where(F.col("plan_name").isin(from_plan, to_plan))
    return (rows.groupBy("customer_id", "start_date")
                .agg(F.count(F.when(F.col("plan_name") == from_plan, F.lit(1))).alias("n_from"),
                     F.count(F.when(F.col("plan_name") == to_plan, F.lit(1))).alias("n_to"))
                .withColumn("day", F.unix_date("start_date")))


def avg_days_to_annual(changes: DataFrame, plans: DataFrame, from_plan: str = TRIAL,
                       to_plan: str = PRO_ANNUAL) -> DataFrame:
    """Mean days from a ``from_plan`` start to a ``to_plan`` start over every
    such row pair of a subscriber (gaps may be zero or negative).

    Over a subscriber's pairs, sum(to - from) = n_from x sum(to) - n_to x
    sum(from) and the pair count is n_from x n_to, so the mean needs one
    aggregate per subscriber and no pair is ever materialised.
    """
    days = _from_to_days(changes, plans, from_plan, to_plan)
    per = (days.groupBy("customer_id")
               .agg(F.sum("n_from").alias("nf"), F.sum("n_to").alias("nt"),
                    F.sum(F.col("n_from") * F.col("day")).alias("sf"),
                    F.sum(F.col("n_to") * F.col("day")).alias("st")))
    return per.agg(
        F.try_divide(F.sum(F.col("nf") * F.col("st") - F.col("nt") * F.col("sf")).cast("double"),
                     F.sum(F.col("nf") * F.col("nt")).cast("double"))
        .alias("avg_days_to_annual"))


def days_to_annual_histogram(changes: DataFrame, plans: DataFrame, width: int = 30,
                             max_days: int = 360, empty: int = 1, from_plan: str = TRIAL,
                             to_plan: str = PRO_ANNUAL) -> DataFrame:
    """Pair gaps (as avg_days_to_annual) in closed buckets 0-width,
    width+1-2*width, ... up to ``max_days``; all buckets always reported.

    An empty bucket reports ``empty``: 1 by default, as the classic report's
    count after an outer join does; pass 0 for a true count. Pairs are counted
    per ``to_plan`` day with a range-frame sum over the subscriber's
    ``from_plan`` days [day - hi, day - lo], one frame per bucket.
    """
    n = max_days // width
    spec = [(0 if b == 0 else b * width + 1, (b + 1) * width) for b in range(n)]
    days = _from_to_days(changes, plans, from_plan, to_plan)
    w = Window.partitionBy("customer_id").orderBy("day")
    framed = days.select(
        "n_to", *[F.sum("n_from").over(w.rangeBetween(-hi, -lo)).alias(f"b{b}")
                  for b, (lo, hi) in enumerate(spec)])
    totals = framed.agg(*[F.coalesce(F.sum(F.col("n_to") * F.col(f"b{b}")), F.lit(0))
                          .cast("bigint").alias(f"b{b}") for b in range(n)])
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("bucket"), F.col(f"b{b}").alias("pairs")) for b in range(n)
    ])).alias("r")).select("r.*")
    spark = changes.sparkSession
    return (buckets(spark, width, n).join(rows, "bucket")
            .select("start_period", "end_period",
                    F.when(F.col("pairs") == 0, F.lit(empty).cast("bigint"))
                     .otherwise(F.col("pairs")).alias("customer_count")))


def days_to_annual_histogram_zero_filled(changes: DataFrame, plans: DataFrame,
                                         width: int = 30, max_days: int = 360) -> DataFrame:
    return days_to_annual_histogram(changes, plans, width, max_days, empty=0)


def plan_downgrades(changes: DataFrame, plans: DataFrame, year: int = YEAR,
                    from_plan: str = PRO_MONTHLY, to_plan: str = BASIC_MONTHLY,
                    order_by: str = "plan_id") -> DataFrame:
    """``from_plan`` rows followed by ``to_plan``.

    Default (the classic report's): rows ordered by plan id, the from-row starting
    in ``year``; with these plans that is always 0. ``order_by='start_date'``
    follows time and counts downgrades that took effect in ``year``.
    """
    nxt = with_next(_positions(changes, plans), KEY, _order(order_by),
                    ["plan_name", "start_date"])
    hit = (F.col("plan_name") == from_plan) & (F.col("next_plan_name") == to_plan)
    when = F.col("start_date") if order_by == "plan_id" else F.col("next_start_date")
    return nxt.agg(F.count(F.when(hit & in_year(when, year), F.lit(1)))
                   .alias("pro_to_basic_monthly"))


def plan_downgrades_by_date(changes: DataFrame, plans: DataFrame, year: int = YEAR,
                            from_plan: str = PRO_MONTHLY,
                            to_plan: str = BASIC_MONTHLY) -> DataFrame:
    return plan_downgrades(changes, plans, year, from_plan, to_plan, order_by="start_date")


def plan_transition_matrix(changes: DataFrame, plans: DataFrame) -> DataFrame:
    """Moves between consecutive plans in time order (from_plan_id,
    to_plan_id, moves, customers)."""
    mv = moves(_positions(changes, plans), KEY, _order("start_date"), ["plan_id"])
    return (mv.groupBy("from_plan_id", "to_plan_id")
              .agg(F.sum("weight").cast("bigint").alias("moves"),
                   F.countDistinct("customer_id").alias("customers")))


def monthly_plan_mix(changes: DataFrame, plans: DataFrame) -> DataFrame:
    """The inclusive plan snapshot at every month end of the log's span
    (end_date, plan_id, plan_name, customers).

    A row is current at month ends in [its start's month end, the next
    row's start's month end). Each row therefore adds +1 at one month end
    and -1 at another; a running sum of those deltas per plan over the
    month ends gives the snapshot counts without expanding rows to months.
    """
    nxt = with_next(_positions(changes, plans), KEY, _order("start_date"), ["start_date"])
    last_copy = nxt.select("plan_id", "plan_name", "start_date", "next_start_date")
    deltas = last_copy.select(
        "plan_id", "plan_name",
        F.explode(F.array(
            F.struct(F.last_day("start_date").alias("end_date"), F.lit(1).alias("delta")),
            F.struct(F.last_day("next_start_date").alias("end_date"), F.lit(-1).alias("delta"))
        )).alias("d")).where(F.col("d.end_date").isNotNull()).select("plan_id", "plan_name", "d.*")
    per_month = deltas.groupBy("plan_id", "plan_name", "end_date").agg(
        F.sum("delta").alias("delta"))
    lo = changes.agg(F.min("start_date")).scalar()
    hi = changes.agg(F.max("start_date")).scalar()
    grid = month_spine(plans.select("plan_id", "plan_name"), lo, hi)
    w = (Window.partitionBy("plan_id").orderBy("end_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    mix = (grid.join(per_month, ["plan_id", "plan_name", "end_date"], "left")
               .withColumn("customers",
                           F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w).cast("bigint")))
    return mix.where(F.col("customers") > 0).select("end_date", "plan_id", "plan_name", "customers")


def subscriber_lifecycle(changes: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per subscriber: first trial, paid and churn dates, latest
    plan (by start date, then plan id) and number of change rows."""
    known = plans.select("plan_id", F.lit(True).alias("_known"))
    rows = changes.join(known, "plan_id", "left")
    k = F.col("_known").isNotNull()
    pid = F.col("plan_id")

    def first(cond: Column) -> Column:
        return F.min(F.when(k & cond, F.col("start_date")))

    return (rows.groupBy("customer_id")
                .agg(first(pid == TRIAL_PLAN_ID).alias("trial_date"),
                     first(pid.isin(*PAID_PLAN_IDS)).alias("first_paid_date"),
                     first(pid == CHURN_PLAN_ID).alias("first_churn_date"),
                     F.max_by(pid, F.when(k, F.struct("start_date", "plan_id")))
                      .alias("latest_plan_id"),
                     F.count(F.lit(1)).alias("change_count")))


def trial_conversion_cohorts(changes: DataFrame) -> DataFrame:
    """Per month of first trial: subscribers, those who later paid, those
    who later churned (cohort_month, trial_customers, converted_customers,
    churned_customers)."""
    pid = F.col("plan_id")
    per = (changes.groupBy("customer_id")
                  .agg(F.min(F.when(pid == TRIAL_PLAN_ID, F.col("start_date"))).alias("t"),
                       F.max(F.when(pid.isin(*PAID_PLAN_IDS), F.col("start_date"))).alias("paid"),
                       F.max(F.when(pid == CHURN_PLAN_ID, F.col("start_date"))).alias("churn")))
    return (per.where(F.col("t").isNotNull())
               .groupBy(month_start(F.col("t")).alias("cohort_month"))
               .agg(F.count(F.lit(1)).alias("trial_customers"),
                    F.count(F.when(F.col("paid") >= F.col("t"), F.lit(1))).alias("converted_customers"),
                    F.count(F.when(F.col("churn") >= F.col("t"), F.lit(1))).alias("churned_customers")))


RETENTION_MONTHS = (1, 3, 6, 12)


def plan_intervals(changes: DataFrame, plans: DataFrame) -> DataFrame:
    """Each known plan row of a subscriber with the date it stops being
    current (customer_id, plan_id, start_date, next_start_date).

    A row is current on [start_date, next_start_date); rows follow (start
    date, plan id) order, so of two rows on one day the second is current
    and the first covers no day. The last row is open (null end). Runs on
    the compressed sequence, at most one row per (subscriber, plan, day).
    """
    nxt = with_next(_positions(changes, plans), KEY, _order("start_date"), ["start_date"])
    return nxt.select("customer_id", "plan_id", "start_date", "next_start_date")


def customer_retention_by_cohort(changes: DataFrame, plans: DataFrame,
                                 months_after: Sequence[int] = RETENTION_MONTHS,
                                 trial_plan_id: int = TRIAL_PLAN_ID,
                                 paid_plan_ids: Sequence[int] = PAID_PLAN_IDS) -> DataFrame:
    """Share of each trial cohort still on a paid plan k months later.

    A subscriber's cohort is the month of their first trial row. For each k
    in ``months_after`` the checkpoint is the trial date plus k months, and
    the plan current on that day is the last known row on or before it in
    (start date, plan id) order. A checkpoint after the log's latest start
    date cannot be judged yet; such subscribers are left out of
    ``observed_customers`` and of the share.

    Columns: cohort_month, months_after, trial_customers,
    observed_customers, paid_customers, retention_pct (null when nobody
    is observed yet).

    The current plan is found with an equi-join on the subscriber between
    at most ``len(months_after)`` checkpoints and the subscriber's
    compressed plan intervals, so the work is linear in distinct positions
    and never pairs raw rows.
    """
    intervals = plan_intervals(changes, plans)
    trials = (intervals.where(F.col("plan_id") == trial_plan_id)
                       .groupBy("customer_id").agg(F.min("start_date").alias("trial_date")))
    last_seen = changes.agg(F.max("start_date")).scalar()
    checks = trials.select(
        "customer_id", month_start(F.col("trial_date")).alias("cohort_month"),
        F.explode(F.array(*[F.lit(int(k)) for k in months_after])).alias("months_after"),
        "trial_date").withColumn("check_date",
                                 F.add_months(F.col("trial_date"), F.col("months_after")))
    i = intervals.alias("i")
    c = checks.alias("c")
    covers = ((F.col("c.customer_id") == F.col("i.customer_id"))
              & (F.col("i.start_date") <= F.col("c.check_date"))
              & (F.col("i.next_start_date").isNull()
                 | (F.col("i.next_start_date") > F.col("c.check_date"))))
    current = (c.join(i, covers, "left")
                .select("c.customer_id", "c.cohort_month", "c.months_after", "c.check_date",
                        F.col("i.plan_id").alias("current_plan_id")))
    observed = F.col("check_date") <= last_seen
    paid = observed & F.col("current_plan_id").isin(*paid_plan_ids)
    per = (current.groupBy("cohort_month", "months_after")
                  .agg(F.count(F.lit(1)).alias("trial_customers"),
                       F.count(F.when(observed, F.lit(1))).alias("observed_customers"),
                       F.count(F.when(paid, F.lit(1))).alias("paid_customers")))
    return per.select("cohort_month", "months_after", "trial_customers", "observed_customers",
                      "paid_customers",
                      percent(F.col("paid_customers"), F.col("observed_customers"))
                      .alias("retention_pct"))
