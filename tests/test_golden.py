"""Hand-worked answers on tiny tables: a three-diner restaurant, eight
subscribers and two bank customers. The rows are samples of a public SQL
exercise, and the answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custlens.plans import allocation, ledger, loyalty, subscriptions


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def retail(spark):
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)],
                                 "product_id int, product_name string, price int")
    members = spark.createDataFrame([("A", d("2021-01-07")), ("B", d("2021-01-09"))],
                                    "customer_id string, join_date date")
    buys = {"A": [("01-01", 1), ("01-01", 2), ("01-07", 2), ("01-10", 3), ("01-11", 3),
                  ("01-11", 3)],
            "B": [("01-01", 2), ("01-02", 2), ("01-04", 1), ("01-11", 1), ("01-16", 3),
                  ("02-01", 3)],
            "C": [("01-01", 3), ("01-01", 3), ("01-07", 3)]}
    rows = [(c, d(f"2021-{day}"), p, dt.datetime(2021, 3, 1)) for c, items in buys.items()
            for day, p in items]
    purchases = spark.createDataFrame(
        rows, "customer_id string, order_date date, product_id int, loaded_at timestamp")
    return purchases, menu, members


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_retail_totals(retail):
    p, m, b = retail
    assert as_map(loyalty.customer_spend(p, m), "customer_id", "total_spent") == \
        {"A": 76, "B": 74, "C": 36}
    assert as_map(loyalty.visit_days(p), "customer_id", "visit_count") == {"A": 4, "B": 6, "C": 2}
    assert as_map(loyalty.product_sales(p, m), "product_name", "product_count") == \
        {"sushi": 3, "curry": 4, "ramen": 8}
    assert [r["product_name"] for r in loyalty.top_product(p, m).collect()] == ["ramen"]
    got = {(r["customer_id"], r["product_name"]): r["product_count"]
           for r in loyalty.product_sales_by_customer(p, m).collect()}
    assert got == {("A", "sushi"): 1, ("A", "curry"): 2, ("A", "ramen"): 3,
                   ("B", "sushi"): 2, ("B", "curry"): 2, ("B", "ramen"): 2, ("C", "ramen"): 3}


def test_retail_first_and_favourite(retail):
    p, m, _ = retail
    first = sorted((r["customer_id"], r["product_name"], r["order_date"])
                   for r in loyalty.first_purchase(p, m).collect())
    assert first == [("A", "curry", d("2021-01-01")), ("A", "sushi", d("2021-01-01")),
                     ("B", "curry", d("2021-01-01")), ("C", "ramen", d("2021-01-01"))]
    fav = sorted((r["customer_id"], r["product_name"], r["frequency"])
                 for r in loyalty.favorite_product(p, m).collect())
    assert fav == [("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2),
                   ("C", "ramen", 3)]


def test_retail_membership_days(retail):
    p, m, b = retail

    def rows(df):
        return sorted((r["customer_id"], r["product_name"], r["order_date"]) for r in df.collect())

    assert rows(loyalty.first_purchase_as_member(p, b, m)) == [
        ("A", "curry", d("2021-01-07")), ("B", "sushi", d("2021-01-11"))]
    assert rows(loyalty.purchase_before_membership(p, b, m)) == [
        ("A", "curry", d("2021-01-01")), ("A", "sushi", d("2021-01-01")),
        ("B", "curry", d("2021-01-01"))]
    assert rows(loyalty.last_purchase_before_membership(p, b, m)) == [
        ("A", "curry", d("2021-01-01")), ("A", "sushi", d("2021-01-01")),
        ("B", "sushi", d("2021-01-04"))]
    spend = {r["customer_id"]: (r["total_items"], r["total_spent"])
             for r in loyalty.pre_membership_spend(p, b, m).collect()}
    assert spend == {"A": (2, 25), "B": (3, 40)}


def test_retail_points(retail):
    p, m, b = retail
    assert as_map(loyalty.loyalty_points(p, m, b), "customer_id", "total_points") == \
        {"A": 860, "B": 940, "C": 0}
    assert as_map(loyalty.loyalty_points_since_join(p, m, b), "customer_id", "total_points") == \
        {"A": 510, "B": 440, "C": 0}
    assert as_map(loyalty.promo_points(p, m, b, cutoff="2021-01-31"), "customer_id",
                  "total_points") == {"A": 1370, "B": 820}


def test_retail_membership_flags_and_ranks(retail):
    p, m, b = retail
    flagged = loyalty.sales_with_membership(p, m, b).collect()
    assert len(flagged) == 15
    ys = {}
    for r in flagged:
        ys[r["customer_id"]] = ys.get(r["customer_id"], 0) + (r["member"] == "Y")
    assert ys == {"A": 4, "B": 3, "C": 0}
    ranks = {}
    for r in sorted(loyalty.member_purchase_ranking(p, m, b).collect(),
                    key=lambda r: (r["customer_id"], r["order_date"])):
        ranks.setdefault(r["customer_id"], []).append(r["ranking"])
    assert ranks == {"A": [None, None, 1, 2, 3, 3], "B": [None, None, None, 1, 2, 3],
                     "C": [None, None, None]}


@pytest.fixture(scope="module")
def subs(spark):
    plans = spark.sql("SELECT * FROM VALUES (0, 'trial', 0.00), (1, 'basic monthly', 9.90), "
                      "(2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL) "
                      "AS t(plan_id, plan_name, price)").selectExpr(
        "CAST(plan_id AS INT) plan_id", "plan_name", "CAST(price AS DECIMAL(5,2)) price")
    hist = {1: [(0, "2020-08-01"), (1, "2020-08-08")],
            2: [(0, "2020-09-20"), (3, "2020-09-27")],
            11: [(0, "2020-11-19"), (4, "2020-11-26")],
            13: [(0, "2020-12-15"), (1, "2020-12-22"), (2, "2021-03-29")],
            15: [(0, "2020-03-17"), (2, "2020-03-24"), (4, "2020-04-29")],
            16: [(0, "2020-05-31"), (1, "2020-06-07"), (3, "2020-10-21")],
            18: [(0, "2020-07-06"), (2, "2020-07-13")],
            19: [(0, "2020-06-22"), (2, "2020-06-29"), (3, "2020-08-29")]}
    rows = [(c, pid, d(s), dt.datetime(2021, 6, 1)) for c, h in hist.items() for pid, s in h]
    changes = spark.createDataFrame(
        rows, "customer_id long, plan_id int, start_date date, loaded_at timestamp")
    return changes, plans


def test_subscription_counts(subs):
    c, p = subs
    assert subscriptions.customer_journey(c, p).count() == 20
    assert subscriptions.total_customers(c).first()[0] == 8
    assert as_map(subscriptions.trial_starts_by_month(c), "month", "customer_count") == \
        {m: 1 for m in (3, 5, 6, 7, 8, 9, 11, 12)}
    assert [tuple(r) for r in subscriptions.plan_starts_after_year(c, p, 2020).collect()] == \
        [(2021, "pro monthly", 1)]
    assert tuple(subscriptions.churn_rate(c).first()) == (2, 25.0)
    assert tuple(subscriptions.churn_after_trial(c, p).first()) == (1, 12)
    assert tuple(subscriptions.churn_after_trial_rounded(c, p).first()) == (1, 13)
    assert subscriptions.annual_upgrades(c, p, 2020).first()[0] == 3
    assert subscriptions.plan_downgrades(c, p, 2020).first()[0] == 0


def test_subscription_distributions(subs):
    c, p = subs
    after = {r["next_plan"]: (r["customer_count"], r["customer_pct"])
             for r in subscriptions.plan_after_trial(c, p).collect()}
    assert after == {"basic monthly": (3, 37.5), "pro monthly": (3, 37.5),
                     "pro annual": (1, 12.5), "churn": (1, 12.5)}
    snap = {r["plan_name"]: (r["customers"], r["customer_pct"])
            for r in subscriptions.plan_snapshot(c, p, "2020-12-31").collect()}
    assert snap == {"basic monthly": (2, 25.0), "pro monthly": (1, 12.5),
                    "pro annual": (3, 37.5), "churn": (2, 25.0)}
    assert subscriptions.avg_days_to_annual(c, p).first()[0] == pytest.approx(218 / 3)
    hist = [r["customer_count"] for r in
            subscriptions.days_to_annual_histogram(c, p).orderBy("start_period").collect()]
    assert hist == [1] * 12
    zero = [r["customer_count"] for r in
            subscriptions.days_to_annual_histogram_zero_filled(c, p)
            .orderBy("start_period").collect()]
    assert zero == [1, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0]


@pytest.fixture(scope="module")
def bank(spark):
    regions = spark.createDataFrame([(1, "Australia"), (2, "America"), (3, "Africa"),
                                     (4, "Asia"), (5, "Europe")],
                                    "region_id int, region_name string")
    stays = {1: [(4, "01-02"), (4, "01-04"), (2, "01-15"), (5, "01-17"), (3, "01-29"),
                 (2, "02-19"), (2, "03-17")],
             2: [(5, "01-03"), (3, "01-18"), (3, "02-10"), (5, "02-22"), (2, "03-08"),
                 (4, "03-13"), (4, "03-14")]}
    rows = []
    for cust, seq in stays.items():
        for i, (node, start) in enumerate(seq):
            end = (d(f"2020-{seq[i + 1][1]}") - dt.timedelta(days=1)
                   if i + 1 < len(seq) else d("9999-12-31"))
            rows.append((cust, 3, node, d(f"2020-{start}"), end))
    alloc = spark.createDataFrame(rows, "customer_id long, region_id int, node_id int, "
                                        "start_date date, end_date date")
    txns = spark.createDataFrame(
        [(1, d("2020-01-02"), "deposit", 312), (1, d("2020-03-05"), "purchase", 612),
         (1, d("2020-03-17"), "deposit", 324), (1, d("2020-03-19"), "purchase", 664),
         (2, d("2020-01-03"), "deposit", 549), (2, d("2020-03-24"), "deposit", 61)],
        "customer_id long, txn_date date, txn_type string, txn_amount int"
    ).withColumn("loaded_at", F.to_timestamp(F.lit("2020-05-01")))
    return alloc, regions, txns


def test_allocation(bank):
    a, r, _ = bank
    assert allocation.unique_nodes(a).first()[0] == 4
    assert allocation.nodes_per_region(a, r).first()["node_count"] == 14
    assert allocation.distinct_nodes_per_region(a, r).first()["node_count"] == 4
    assert allocation.customers_per_region(a, r).first()["customer_count"] == 14
    assert allocation.distinct_customers_per_region(a, r).first()["customer_count"] == 2
    assert allocation.avg_reallocation_days(a).first()[0] == pytest.approx(97 / 6)
    assert allocation.avg_reallocation_days_by_stay(a).first()[0] == pytest.approx(14.75)
    row = allocation.reallocation_percentiles(a, r).first()
    assert (row["median"], row["pct_80"], row["pct_95"]) == (12.5, 15.0, 41.25)


def test_ledger(bank):
    _, _, t = bank
    summary = {r["txn_type"]: (r["unique_count"], r["amount_total"])
               for r in ledger.txn_type_summary(t).collect()}
    assert summary == {"purchase": (2, 1276), "deposit": (4, 1246)}
    assert tuple(ledger.avg_deposits(t).first()) == (2, 623)
    assert ledger.monthly_active_customers(t).count() == 0
    bal = {(r["customer_id"], r["end_date"]): (r["transactions"], r["closing_balance"])
           for r in ledger.monthly_closing_balance(t, "2020-01-31").collect()}
    assert bal == {(1, d("2020-01-31")): (312, 312), (1, d("2020-02-29")): (0, 312),
                   (1, d("2020-03-31")): (-952, -640), (2, d("2020-01-31")): (549, 549),
                   (2, d("2020-02-29")): (0, 549), (2, d("2020-03-31")): (61, 610)}
    assert ledger.balance_growth_share(t, first_month="2020-01-31").first()[0] == 50.0
