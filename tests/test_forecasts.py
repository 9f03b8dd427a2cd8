"""Predictions: exact against a direct pandas computation of the same rule,
and better than a naive rule on held-out later rows."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from custlens.plans import forecasts
from custlens.sources.tables import Tables

from .conftest import data_root

CUTOFF = "2024-06-30"


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.01"))


def _history(t) -> pd.DataFrame:
    known = t.plan_changes.join(t.plans.select("plan_id"), "plan_id")
    pdf = known.select("customer_id", "plan_id", "start_date").distinct().toPandas()
    return pdf.sort_values(["customer_id", "start_date", "plan_id"])


def test_next_plan_matches_direct_markov_counts(t):
    pdf = _history(t)
    pdf["nxt"] = pdf.groupby("customer_id")["plan_id"].shift(-1)
    moves = pdf.dropna(subset=["nxt"]).groupby(["plan_id", "nxt"]).size().reset_index(name="n")
    moves = moves.sort_values(["plan_id", "n", "nxt"], ascending=[True, False, True])
    best = moves.groupby("plan_id").head(1).set_index("plan_id")["nxt"].to_dict()
    current = pdf.groupby("customer_id").tail(1).set_index("customer_id")["plan_id"]
    got = {r["customer_id"]: r["predicted_plan_id"]
           for r in forecasts.next_plan_prediction(t.plan_changes, t.plans).collect()}
    assert set(got) == set(current.index)
    for cust, plan in current.items():
        want = best.get(plan)
        assert (got[cust] is None and want is None) or got[cust] == int(want)


def test_next_plan_beats_global_majority_on_later_rows(t):
    pred = forecasts.next_plan_prediction(t.plan_changes, t.plans, as_of=CUTOFF).toPandas()
    pdf = _history(t)
    later = pdf[pdf["start_date"] > pd.Timestamp(CUTOFF).date()]
    first_later = later.groupby("customer_id").head(1).set_index("customer_id")["plan_id"]
    joined = pred.set_index("customer_id").join(first_later.rename("actual"), how="inner")
    assert len(joined) > 20
    model_acc = (joined["predicted_plan_id"] == joined["actual"]).mean()
    majority = joined["actual"].mode()[0]
    assert model_acc >= (joined["actual"] == majority).mean()


def test_churn_risk_ranks_subscribers_who_churn_within_the_horizon_higher(t):
    scores = forecasts.churn_risk_scores(t.plan_changes, t.plans, as_of=CUTOFF, horizon_days=90).toPandas()
    assert scores["churn_risk"].between(0, 1).all()
    pdf = _history(t)
    start, end = pd.Timestamp(CUTOFF).date(), (pd.Timestamp(CUTOFF) + pd.Timedelta(days=90)).date()
    soon = pdf[(pdf["start_date"] > start) & (pdf["start_date"] <= end)]
    churners = set(soon[soon["plan_id"] == 4]["customer_id"])
    # everyone scored takes part, also subscribers without any later change
    churned = scores[scores["customer_id"].isin(churners)]["churn_risk"]
    stayed = scores[~scores["customer_id"].isin(churners)]["churn_risk"]
    assert len(churned) > 5 and len(stayed) > 5
    # probability that a churner outranks another subscriber
    auc = sum((c > stayed).mean() + 0.5 * (c == stayed).mean() for c in churned) / len(churned)
    assert auc > 0.5


def test_churn_risk_counts_running_stays_and_only_churns_within_the_horizon(spark):
    # made-up log: on plan 1 from 1 January; one churns after 10 days, one after 150, two stay
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(1, 1, day(0)), (1, 4, day(10)), (2, 1, day(0)), (2, 4, day(150)), (3, 1, day(0)), (4, 1, day(0))]
    changes = spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date")
    plans = spark.createDataFrame([(1, "basic", 10), (4, "churn", None)], "plan_id int, plan_name string, price int")
    got = forecasts.churn_risk_scores(changes, plans, as_of=day(100), horizon_days=90, prior=0).collect()
    assert {r.customer_id: r.churn_risk for r in got} == {2: None, 3: None, 4: None}  # nobody seen 90 days beyond day 90
    got = forecasts.churn_risk_scores(changes, plans, as_of=day(100), horizon_days=90, bucket_days=200, prior=0).collect()
    assert {r.customer_id: r.churn_risk for r in got} == {2: 0.25, 3: 0.25, 4: 0.25}


def test_deposit_forecast_matches_direct_mean_and_beats_zero(spark, t):
    txns = t.bank_txns
    got = forecasts.monthly_deposit_forecast(txns, months=3, as_of=CUTOFF).toPandas()
    pdf = txns.where(F.col("txn_date") <= F.lit(CUTOFF)).toPandas()
    customers = set(pdf["customer_id"])
    dep = pdf[(pdf["txn_type"] == "deposit")
              & (pd.to_datetime(pdf["txn_date"]) >= pd.Timestamp("2024-04-01"))]
    want = (dep.groupby("customer_id")["txn_amount"].sum() / 3.0).to_dict()
    assert set(got["customer_id"]) == customers
    for r in got.itertuples():
        assert r.forecast_deposit_total == pytest.approx(want.get(r.customer_id, 0.0))
    actual = txns.where((F.col("txn_type") == "deposit")
                        & (F.trunc("txn_date", "month") == F.lit("2024-07-01").cast("date"))) \
        .groupBy("customer_id").agg(F.sum("txn_amount").alias("a")).toPandas() \
        .set_index("customer_id")["a"]
    err = sum(abs(r.forecast_deposit_total - actual.get(r.customer_id, 0))
              for r in got.itertuples())
    zero = sum(abs(actual.get(c, 0)) for c in got["customer_id"])
    assert err < zero
