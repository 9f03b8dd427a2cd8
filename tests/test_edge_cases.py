"""Edge cases where a question and its documented variant must differ.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custlens.plans import ledger, loyalty, subscriptions

D = dt.date.fromisoformat
TS = dt.datetime(2024, 12, 31)


def purchases(spark, rows):
    return spark.createDataFrame([(c, D(o), p, TS) for c, o, p in rows],
                                 "customer_id string, order_date date, product_id int, "
                                 "loaded_at timestamp")


@pytest.fixture(scope="module")
def menu(spark):
    return spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15)],
                                 "product_id int, product_name string, price int")


def members(spark, rows):
    return spark.createDataFrame([(c, D(j) if j else None) for c, j in rows],
                                 "customer_id string, join_date date")


def test_same_item_twice_on_first_member_day(spark, menu):
    p = purchases(spark, [("A", "2021-01-07", 2), ("A", "2021-01-07", 2), ("A", "2021-01-08", 1)])
    b = members(spark, [("A", "2021-01-07")])
    assert loyalty.first_purchase_as_member(p, b, menu).count() == 2


def test_promo_multipliers_do_not_stack(spark, menu):
    p = purchases(spark, [("A", "2021-01-13", 2), ("A", "2021-01-14", 2), ("A", "2021-01-07", 1)])
    b = members(spark, [("A", "2021-01-07")])
    got = loyalty.promo_points(p, menu, b, cutoff="2021-01-31").first()["total_points"]
    assert got == 15 * 20 + 15 * 10 + 10 * 20


def test_repeated_enrolment_does_not_change_points(spark, menu):
    p = purchases(spark, [("A", "2021-01-01", 1), ("A", "2021-01-02", 2)])
    once = loyalty.loyalty_points(p, menu, members(spark, [("A", "2021-01-07")])).first()[1]
    twice = loyalty.loyalty_points(
        p, menu, members(spark, [("A", "2021-01-07"), ("A", "2021-01-20")])).first()[1]
    assert once == twice == 10 * 20 + 15 * 10


@pytest.fixture(scope="module")
def plans(spark):
    return spark.createDataFrame(
        [(0, "trial"), (1, "basic monthly"), (2, "pro monthly"), (3, "pro annual"), (4, "churn")],
        "plan_id int, plan_name string")


def changes(spark, rows):
    return spark.createDataFrame([(c, p, D(s), TS) for c, p, s in rows],
                                 "customer_id long, plan_id int, start_date date, "
                                 "loaded_at timestamp")


def test_trial_months_pool_years_unless_month_start(spark):
    c = changes(spark, [(1, 0, "2020-01-05"), (2, 0, "2021-01-09")])
    assert subscriptions.trial_starts_by_month(c).count() == 1
    assert subscriptions.trial_starts_by_month_start(c).count() == 2


def test_no_churn_and_one_third_churn(spark, plans):
    c = changes(spark, [(1, 0, "2020-01-01"), (2, 0, "2020-01-01")])
    assert tuple(subscriptions.churn_rate(c).first()) == (None, None)
    assert tuple(subscriptions.churn_after_trial(c, plans).first()) == (0, 0)
    c = changes(spark, [(1, 0, "2020-01-01"), (2, 0, "2020-01-01"), (3, 4, "2020-01-02")])
    assert subscriptions.churn_rate(c).first()[1] == pytest.approx(100 / 3)
    assert subscriptions.churn_rate_rounded(c).first()[1] == 33.3


def test_next_plan_by_id_or_by_date(spark, plans):
    c = changes(spark, [(1, 0, "2020-01-01"), (1, 2, "2020-01-08"), (1, 1, "2020-03-01")])
    by_id = [r[0] for r in subscriptions.plan_after_trial(c, plans).collect()]
    by_date = [r[0] for r in subscriptions.plan_after_trial_by_date(c, plans).collect()]
    assert by_id == ["basic monthly"] and by_date == ["pro monthly"]
    assert subscriptions.plan_downgrades(c, plans, 2020).first()[0] == 0
    assert subscriptions.plan_downgrades_by_date(c, plans, 2020).first()[0] == 1


def test_change_on_snapshot_date(spark, plans):
    c = changes(spark, [(1, 0, "2020-12-24"), (1, 1, "2020-12-31")])
    assert subscriptions.plan_snapshot(c, plans, "2020-12-31").count() == 0
    inc = subscriptions.plan_snapshot_inclusive(c, plans, "2020-12-31").collect()
    assert [(r["plan_name"], r["customers"]) for r in inc] == [("basic monthly", 1)]


def test_histogram_edges(spark, plans):
    rows = []
    for i, gap in enumerate((-1, 0, 30, 31, 360, 361)):
        rows += [(i, 0, "2021-01-01"), (i, 3, str(D("2021-01-01") + dt.timedelta(days=gap)))]
    c = changes(spark, rows)
    got = {r["start_period"]: r["customer_count"] for r in
           subscriptions.days_to_annual_histogram_zero_filled(c, plans).collect()}
    assert got[0] == 2 and got[31] == 1 and got[331] == 1
    assert sum(got.values()) == 4


def txns(spark, rows):
    return spark.createDataFrame([(c, D(t), ty, a, TS) for c, t, ty, a in rows],
                                 "customer_id long, txn_date date, txn_type string, "
                                 "txn_amount int, loaded_at timestamp")


def test_deposit_averages(spark):
    t = txns(spark, [(1, "2020-01-01", "deposit", 10), (2, "2020-01-01", "deposit", 10),
                     (2, "2020-01-02", "deposit", 10)])
    assert ledger.avg_deposits(t).first()[0] == 1
    assert ledger.avg_deposits_exact(t).first()[0] == 1.5


def test_active_exactly_or_at_least(spark):
    t = txns(spark, [(1, "2020-01-01", "deposit", 1), (1, "2020-01-02", "deposit", 1),
                     (1, "2020-01-03", "purchase", 1), (1, "2020-01-04", "purchase", 1)])
    assert ledger.monthly_active_customers(t).count() == 0
    assert ledger.monthly_active_customers_at_least(t).count() == 1


def test_spine_and_balance_edges(spark):
    t = txns(spark, [(1, "2020-02-10", "deposit", 5), (1, "2019-12-01", "deposit", 99),
                     (1, "2020-03-01", "refund", 7)])
    rows = sorted(ledger.monthly_closing_balance(t, "2020-01-31").collect(),
                  key=lambda r: r["end_date"])
    assert [(r["transactions"], r["closing_balance"]) for r in rows] == \
        [(0, None), (5, 5), (7, 12)]


def test_growth_signed_and_abs(spark):
    def share(rows, **kw):
        return ledger.balance_growth_share(txns(spark, rows), first_month="2020-01-31",
                                           **kw).first()[0]

    flat = [(1, "2020-01-05", "deposit", 100), (1, "2020-02-05", "deposit", 5),
            (2, "2020-01-05", "deposit", 0), (2, "2020-02-05", "deposit", 50)]
    assert share(flat) == 0.0 and share(flat, denominator="abs") == 0.0
    down = [(1, "2020-01-05", "purchase", 100), (1, "2020-02-05", "purchase", 100)]
    up = [(1, "2020-01-05", "purchase", 100), (1, "2020-02-05", "deposit", 150)]
    assert share(down) == 100.0 and share(down, denominator="abs") == 0.0
    assert share(up) == 0.0 and share(up, denominator="abs") == 100.0


def test_results_do_not_depend_on_partitioning(spark, menu):
    p = purchases(spark, [("A", "2021-01-01", 1), ("A", "2021-01-02", 2), ("B", "2021-01-01", 2)])
    b = members(spark, [("A", "2021-01-01")])
    one = sorted(tuple(r) for r in loyalty.customer_loyalty_profile(p, menu, b).collect())
    many = sorted(tuple(r) for r in loyalty.customer_loyalty_profile(
        p.repartition(7, F.col("order_date")), menu, b.repartition(3)).collect())
    assert one == many
