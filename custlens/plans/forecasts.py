"""Predictive questions from the same histories: next plan, churn risk and
next month's deposits.

Each model is a handful of grouped counts, so it trains and scores as
ordinary Spark aggregations and joins; every input is cut at ``as_of`` so
the same code can be evaluated on held-out later rows.

* ``next_plan_prediction``: a first-order Markov chain over plan changes in
  time order; a subscriber's next plan is the most frequent successor of
  the current plan.
* ``churn_risk_scores``: among past stays on the same plan that lasted at
  least as long as the subscriber's current stay, the share that ended in
  churn, shrunk toward the plan's overall churn share.
* ``monthly_deposit_forecast``: the mean of the customer's last few monthly
  deposit totals, idle months counting as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.dates import as_date, month_start
from custlens.operators.sequence import with_next
from custlens.operators.series import month_spine
from custlens.plans.subscriptions import CHURN_PLAN_ID, KEY, plan_rows

TENURE_BUCKET_DAYS = 30
TENURE_BUCKETS = 24
PRIOR_STAYS = 20
CHURN_HORIZON_DAYS = 90
FORECAST_MONTHS = 3


def _positions(changes: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    rows = plan_rows(changes, plans)
    if as_of is not None:
        rows = rows.where(F.col("start_date") <= F.lit(as_date(as_of)))
    pos = rows.select("customer_id", "plan_id", "start_date").distinct()
    return with_next(pos, KEY, ["start_date", "plan_id"], ["plan_id", "start_date"])


def _current(pos: DataFrame) -> DataFrame:
    return (pos.where(~F.col("has_next"))
               .select("customer_id", F.col("plan_id").alias("current_plan_id"),
                       F.col("start_date").alias("current_since")))


def next_plan_prediction(changes: DataFrame, plans: DataFrame,
                         as_of: str | dt.date | None = None) -> DataFrame:
    """Each subscriber's likely next plan (customer_id, current_plan_id,
    predicted_plan_id, probability); null when the current plan was never
    left in the history."""
    pos = _positions(changes, plans, as_of)
    moves = (pos.where(F.col("has_next"))
                .groupBy(F.col("plan_id").alias("from_id"), F.col("next_plan_id").alias("to_id"))
                .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("from_id")
    model = (moves.withColumn("total", F.sum("n").over(w))
                  .groupBy("from_id")
                  .agg(F.max_by(F.struct("to_id", (F.col("n") / F.col("total")).alias("p")),
                                F.struct(F.col("n"), -F.col("to_id"))).alias("best")))
    # one model row per plan left: bounded by the size-checked plans table
    return (_current(pos).join(model,
                               F.col("current_plan_id") == F.col("from_id"), "left")
            .select("customer_id", "current_plan_id",
                    F.col("best.to_id").alias("predicted_plan_id"),
                    F.col("best.p").alias("probability")))


def churn_risk_scores(changes: DataFrame, plans: DataFrame,
                      as_of: str | dt.date | None = None, horizon_days: int = CHURN_HORIZON_DAYS,
                      bucket_days: int = TENURE_BUCKET_DAYS, buckets: int = TENURE_BUCKETS,
                      prior: int = PRIOR_STAYS) -> DataFrame:
    """Risk that each active subscriber churns within ``horizon_days``
    (customer_id, current_plan_id, tenure_days, churn_risk).

    Every past or running stay on a plan is looked at once per ``bucket_days``
    of its length (the last bucket is open), but only where the whole horizon
    after that day lies before ``as_of``, so that its outcome is known. The
    estimate for plan p and tenure bucket b is (stays that churned within the
    horizon + prior x share_p) / (stays + prior), where share_p is the share
    over all buckets of p. Subscribers already churned are not scored; the
    risk is null while nothing is known about a plan.
    """
    pos = _positions(changes, plans, as_of)
    last_day = (F.lit(as_date(as_of)) if as_of is not None
                else changes.agg(F.max("start_date")).scalar())

    def bucket(days):
        return F.least(F.floor(days / bucket_days).cast("int"), F.lit(buckets))

    length = F.datediff(F.coalesce("next_start_date", last_day), "start_date")
    looks = (pos.where((F.col("plan_id") != CHURN_PLAN_ID) & F.col("start_date").isNotNull())
                .select("plan_id", "start_date", length.alias("days"),
                        (F.col("has_next") & (F.col("next_plan_id") == CHURN_PLAN_ID)).alias("churned"),
                        F.explode(F.sequence(F.lit(0), F.greatest(bucket(length), F.lit(0)))).alias("b"))
                .where(F.datediff(last_day, "start_date") >= F.col("b") * bucket_days + horizon_days))
    soon = F.col("churned") & (F.col("days") <= F.col("b") * bucket_days + horizon_days)
    per = looks.groupBy("plan_id", "b").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(soon, 1)).alias("c"))
    # one row per plan with its buckets, at most ``buckets + 1``
    model = (per.groupBy(F.col("plan_id").alias("current_plan_id"))
                .agg(F.map_from_entries(F.collect_list(F.struct("b", F.struct("n", "c")))).alias("seen"),
                     (F.sum("c") / F.sum("n")).alias("share")))
    scored = (_current(pos).where(F.col("current_plan_id") != CHURN_PLAN_ID)
              .withColumn("tenure_days", F.datediff(last_day, F.col("current_since")))
              .join(model, "current_plan_id", "left")
              .withColumn("same", F.try_element_at("seen", bucket(F.col("tenure_days")))))
    risk = F.try_divide(F.coalesce("same.c", F.lit(0)) + prior * F.col("share"), F.coalesce("same.n", F.lit(0)) + prior)
    return scored.select("customer_id", "current_plan_id", "tenure_days", risk.cast("double").alias("churn_risk"))


def monthly_deposit_forecast(txns: DataFrame, months: int = FORECAST_MONTHS,
                             as_of: str | dt.date | None = None) -> DataFrame:
    """Next month's deposit total per customer (customer_id, forecast_month,
    forecast_deposit_total): the mean of the last ``months`` monthly
    deposit totals up to the month of ``as_of`` (default: the ledger's last
    date), idle months counting 0. Every customer of the ledger is scored."""
    rows = txns if as_of is None else txns.where(F.col("txn_date") <= F.lit(as_date(as_of)))
    last = (F.lit(as_date(as_of)) if as_of is not None
            else rows.agg(F.max("txn_date")).scalar())
    first = F.add_months(month_start(last), -(months - 1))
    recent = rows.where((F.col("txn_type") == "deposit") & (F.col("txn_date") >= first))
    monthly = (recent.groupBy("customer_id", F.last_day("txn_date").alias("end_date"))
                     .agg(F.sum(F.col("txn_amount").cast("bigint")).alias("amount")))
    spine = month_spine(rows.select("customer_id").distinct(), first, last)
    filled = spine.join(monthly, ["customer_id", "end_date"], "left")
    return (filled.groupBy("customer_id")
                  .agg(F.avg(F.coalesce(F.col("amount"), F.lit(0))).alias(
                      "forecast_deposit_total"))
                  .select("customer_id",
                          F.add_months(month_start(last), 1).alias("forecast_month"),
                          "forecast_deposit_total"))
