"""Hand-worked answers of the revenue, marketing, shop and posting jobs. All
rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from custlens.plans import diners, ledger, quality, revenue, shop
from custlens.sources import posting
from custlens.sources.tables import SCHEMAS, Tables

from .oracle import rows_of


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


@pytest.fixture(scope="module")
def plans(spark):
    return spark.createDataFrame([(0, "trial", Decimal(0)), (1, "basic monthly", Decimal("10.00")), (2, "pro monthly", Decimal("20.00")),
                                  (3, "pro annual", Decimal("200.00")), (4, "churn", None)], SCHEMAS["plans"])


def changes_of(spark, rows):
    return spark.createDataFrame([(c, p, d(day), None) for c, p, day in rows], SCHEMAS["plan_changes"])


# --- posting ------------------------------------------------------------------

def feed_of(spark, rows):
    now = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([(i, file, i, *fields, now) for i, file, *fields in rows], SCHEMAS["ledger_feed"])


LINES = [
    (1, "a.csv", "7", "2024-04-30", "deposit", "50"), (2, "a.csv", " 7 ", "2024-04-30", "Deposit", "050"),  # two equal ones in one file
    (3, "b.csv", "7", "2024-04-30", "deposit", "50"),  # delivered again
    (4, "b.csv", "8", "2024-04-30", "purchase", "20"), (5, "b.csv", "8", "2024-13-01", "purchase", "20"),
]


def test_redelivered_lines_are_posted_once_whatever_the_runs(spark):
    txns = spark.createDataFrame([(7, d("2024-01-01"), "deposit", 100, None), (9, d("2024-01-01"), None, None, None)], SCHEMAS["bank_txns"])
    root = tempfile.mkdtemp()
    expected = [(7, 100, 2, 100, 200), (8, 0, 1, -20, -20), (9, 0, 0, 0, 0)]

    def run(lines, folder):
        return sorted(map(tuple, posting.post_ledger_feed(feed_of(spark, lines), txns, f"{folder}/posted", f"{folder}/bad").collect()))

    assert run(LINES, root) == expected
    assert run(LINES, root) == expected  # nothing twice
    later = [(6, "c.csv", "7", "2024-04-30", "deposit", "50"), (7, "c.csv", "7", "2024-04-30", "deposit", "50"), (8, "c.csv", "7", "2024-04-30", "deposit", "50")]
    assert run(later, root)[0] == (7, 100, 3, 150, 250)  # one file has three of them
    assert [tuple(r) for r in spark.read.parquet(f"{root}/bad").select("feed_row_id", "failed_field").collect()] == [(5, "txn_date")]
    in_parts = tempfile.mkdtemp()
    assert [run(LINES[k:k + 1], in_parts) for k in (2, 0, 3, 4)][-1] == [(7, 100, 1, 50, 150), *expected[1:]]
    assert run(LINES, in_parts) == expected


def test_a_write_that_stopped_halfway_is_completed(spark):
    root = tempfile.mkdtemp()
    valid = spark.createDataFrame([(1, d("2024-04-30"), "deposit", 5, "a.csv")] * 3, "customer_id long, txn_date date, txn_type string, txn_amount int, file_name string")
    half = spark.createDataFrame([(1, d("2024-04-30"), "deposit", 5, 2, d("2024-04-01"))], posting.POSTED)
    half.write.mode("append").partitionBy("txn_month").parquet(root)
    posting.post_transactions(valid, root)
    assert sorted(r.copy_no for r in posting.read_posted(spark, root).collect()) == [1, 2, 3]


def test_an_empty_feed_posts_nothing(spark):
    root = tempfile.mkdtemp()
    txns = spark.createDataFrame([(7, d("2024-01-01"), "purchase", 100, None)], SCHEMAS["bank_txns"])
    got = posting.post_ledger_feed(feed_of(spark, []), txns, f"{root}/a", f"{root}/b").collect()
    assert [tuple(r) for r in got] == [(7, -100, 0, 0, -100)]


# --- ledger and revenue ---------------------------------------------------------

def test_average_daily_balance(spark):
    rows = [(1, "2024-01-11", "deposit", 310), (1, "2024-03-02", "withdrawal", 620), (1, "2024-01-01", "deposit", None), (2, "2024-03-31", None, 31)]
    txns = spark.createDataFrame([(c, d(day), t, a, None) for c, day, t, a in rows], SCHEMAS["bank_txns"])
    assert rows_of(ledger.average_daily_balance(txns)) == [
        (1, d("2024-01-01"), 210.0, 0, 0),  # 310 on 21 of 31 days
        (1, d("2024-02-01"), 310.0, 310, 0),
        (1, d("2024-03-01"), -290.0, -310, 30),  # 310 on one day, then -310
        (2, d("2024-03-01"), 1.0, 0, 0)]


def test_recurring_revenue_movements(spark, plans):
    changes = changes_of(spark, [(1, 0, "2024-01-05"), (1, 1, "2024-01-12"), (1, 2, "2024-02-12"), (1, 3, "2024-03-01"), (1, 4, "2024-03-31"),
                                 (1, 1, "2024-05-31"), (2, 1, "2024-02-01"), (2, 4, "2024-02-02"), (3, 9, "2024-06-01")])
    got = [tuple(map(float, r[1:])) for r in sorted(revenue.recurring_revenue_movements(changes, plans).collect())]
    assert got == [(0, 120, 0, 0, 0, 0, 120), (120, 0, 0, 120, 0, 0, 240), (240, 0, 0, 0, 0, 240, 0),
                   (0, 0, 0, 0, 0, 0, 0), (0, 0, 120, 0, 0, 0, 120), (120, 0, 0, 0, 0, 0, 120)]
    assert revenue.recurring_revenue_movements(changes.limit(0), plans).collect() == []


def test_subscription_payments(spark, plans):
    changes = changes_of(spark, [
        (1, 1, "2022-12-31"), (1, 2, "2023-03-15"), (1, 2, "2023-04-01"), (1, 4, "2023-05-15"),  # upgrade between two due days
        (2, 1, "2023-10-10"), (2, 3, "2023-12-10"),  # upgrade on a due day
        (3, 3, "2020-02-29"), (4, 0, "2023-01-01"), (5, 1, "2024-01-01"), (5, 2, "2023-12-31"), (5, 1, "2023-12-31")])
    got = [(r[0], str(r[1]), r[2], float(r[4])) for r in sorted(revenue.subscription_payments(changes, plans, 2023).collect())]
    assert got == [(1, "2023-01-31", 1, 10), (1, "2023-02-28", 1, 10), (1, "2023-03-15", 2, 10), (1, "2023-04-15", 2, 20),
                   (2, "2023-10-10", 1, 10), (2, "2023-11-10", 1, 10), (2, "2023-12-10", 3, 200),
                   (3, "2023-02-28", 3, 200), (5, "2023-12-31", 2, 20)]


# --- shop -------------------------------------------------------------------------

def test_funnel_needs_the_order_of_events(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, 1, "view"), (1, 2, "click"), (1, 3, "purchase"),
            (2, 2, "view"), (2, 2, "click"), (2, 3, "purchase"),  # equal times are not later
            (3, 1, "view"), (3, 5, "click"), (3, 4, "purchase"),
            (4, 1, "click"), (4, 2, "purchase"), (None, 1, "view"), (1, 30, "click")]
    events = spark.createDataFrame([(day + dt.timedelta(hours=h), u, t) for u, h, t in rows], SCHEMAS["events"])
    assert rows_of(shop.funnel_fallout(events)) == [
        (day.date(), 1, "view", 3, None), (day.date(), 2, "click", 2, round(100 / 3, 6)), (day.date(), 3, "purchase", 1, 50.0)]


# --- diners -------------------------------------------------------------------------

def purchases_of(spark, rows):
    return spark.createDataFrame([(c, d(day), p, None) for c, day, p in rows], SCHEMAS["purchases"])


@pytest.fixture(scope="module")
def menu(spark):
    return spark.createDataFrame([(k, f"dish {k}", 10 * k) for k in range(1, 7)] + [(7, None, None), (8, "never sold", 1)], SCHEMAS["menu"])


def test_membership_effect(spark, menu):
    purchases = purchases_of(spark, [("z", "2024-01-01", 1), ("a", "2024-01-31", 1), ("a", "2024-01-31", 1), ("a", "2024-02-10", 2), ("a", "2024-02-11", 7), ("z", "2024-12-31", 1)])
    members = spark.createDataFrame([("a", d("2024-02-10")), ("a", d("2024-03-10")), ("b", d("2024-02-20")), ("c", d("2024-01-05")), ("e", None)], SCHEMAS["members"])
    assert rows_of(diners.membership_effect(members, purchases, menu, days=30)) == [(d("2024-02-01"), 2, 1, 2, 20, 20)]


def test_diners_are_offered_what_similar_diners_buy(spark, menu):
    day = "2024-01-01"
    rows = [(f"{kind}{i}", day, p) for kind, dishes in (("s", (1, 2, 3)), ("r", (4, 5, 6))) for i in range(20) for p in dishes]
    rows += [("new", day, 1), ("none", day, None), ("none", day, 99), ("all", day, 7), *(("all", day, p) for p in range(1, 7))]
    found = defaultdict(list)
    for r in sorted(diners.dish_recommendations(purchases_of(spark, rows), menu, k=3).collect(), key=lambda r: (r.customer_id, r["rank"])):
        found[r.customer_id].append(r)
    assert {r.product_id for r in found["new"][:2]} == {2, 3}
    assert "all" not in found and len(found["none"]) == 3
    for diner, rows_found in found.items():
        own = {p for c, _, p in rows if c == diner}
        assert [r["rank"] for r in rows_found] == [1, 2, 3] and not own & {r.product_id for r in rows_found} and 8 not in {r.product_id for r in rows_found}
        assert sorted((r.score for r in rows_found), reverse=True) == [r.score for r in rows_found]


def settled_share(rows) -> float:
    measures = np.log1p(np.array([[max(v, 0) for v in r[1:4]] for r in rows], float))
    spread = measures.std(axis=0)
    z = (measures - measures.mean(axis=0)) / np.where(spread > 0, spread, 1)
    segment = np.array([r[4] for r in rows])
    centres = {s: z[segment == s].mean(axis=0) for s in set(segment)}
    distance = {s: np.linalg.norm(z - c, axis=1) for s, c in centres.items()}
    own = np.choose(0, [np.array([distance[s][i] for i, s in enumerate(segment)])])
    return float((own <= np.min(list(distance.values()), axis=0) + 1e-9).mean())


def test_segments_are_settled(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    rows = diners.diner_segments(tables.purchases, tables.menu).collect()
    assert len(rows) == tables.purchases.select("customer_id").distinct().count()
    assert {r.segment for r in rows} == {1, 2, 3, 4, 5} and settled_share(rows) >= 0.99


def test_few_different_diners_fill_as_many_segments(spark, menu):
    purchases = purchases_of(spark, [("a", "2024-01-01", 1), ("b", "2024-01-01", 1), ("c", "2024-02-01", 6)])
    segments = {r.customer_id: r.segment for r in diners.diner_segments(purchases, menu, k=2).collect()}
    assert segments["a"] == segments["b"] != segments["c"]
    three = purchases.union(purchases_of(spark, [("e", "2024-03-01", 6), ("e", "2024-03-02", 5)]))
    assert {r.segment for r in diners.diner_segments(three, menu, k=3).collect()} == {1, 2, 3}
    assert diners.diner_segments(purchases.limit(0), menu).collect() == []


# --- interest, audit and dishes bought together -------------------------------

def interest_day_by_day(rows, rate, last):
    """The statement from a walk over every single day."""
    result = []
    for customer in sorted({r[0] for r in rows if r[3] is not None}):
        flows = defaultdict(int)
        for c, day, kind, amount, _ in rows:
            if c == customer and amount is not None:
                flows[day] += -amount if kind in ("purchase", "withdrawal") else amount
        day = min(flows).replace(day=1)
        balance = Decimal(0)
        while day <= last:
            month, moved, total = day, 0, Decimal(0)
            while day.month == month.month:
                moved += flows[day]
                balance += flows[day]
                total += max(balance, Decimal(0))
                day += dt.timedelta(days=1)
            interest = (total * rate / 36500).quantize(Decimal("0.01"), ROUND_HALF_UP)
            balance += interest
            result.append((customer, month, moved, interest, balance))
    return result


def test_interest_is_credited_once_and_earns_interest(spark):
    rng = np.random.default_rng(5)
    rows = [(int(c), d("2023-11-15") + dt.timedelta(days=int(n)), str(t), int(a), None) for c, n, t, a in zip(
        rng.integers(1, 6, 90), rng.integers(0, 200, 90), rng.choice(["deposit", "withdrawal", "purchase", "refund"], 90, p=[.5, .2, .2, .1]), rng.integers(0, 90_000, 90))]
    rows += [(1, d("2023-01-01"), "deposit", None, None), (8, d("2024-01-31"), None, 12_167, None), (9, d("2024-07-02"), "withdrawal", 5, None)]
    root = tempfile.mkdtemp() + "/credits"

    def run(some):
        return sorted(map(tuple, posting.credit_interest(spark.createDataFrame(some, SCHEMAS["bank_txns"]), root).collect()))

    def credits():
        return sorted(map(tuple, spark.read.parquet(root).groupBy("customer_id", "month").agg({"credit": "sum"}).collect()))

    for some in (rows[10:], rows):  # the first ten arrive late
        expected = interest_day_by_day(some, 6, d("2024-07-31"))
        assert run(some) == expected
        written = spark.read.parquet(root).count()
        assert run(some) == expected and spark.read.parquet(root).count() == written  # nothing twice
        assert [c for c in credits() if c[2]] == [(c, m, i) for c, m, _, i, _ in expected if i]
    assert posting.credit_interest(spark.createDataFrame([], SCHEMAS["bank_txns"]), tempfile.mkdtemp() + "/none").collect() == []


def test_audit_lists_every_bad_row(spark):
    day = [d(f"2024-01-{n:02}") for n in range(1, 32)]
    tables = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in {
        "menu": [(1, "soup", 5), (2, "tea", None)], "plans": [(0, "trial", Decimal(0))], "regions": [(1, "north")],
        "members": [("a", day[0]), ("a", None), ("A", day[0])],
        "purchases": [("a", day[0], 1, None), ("a", day[0], 2, None), ("a", day[0], 3, None), ("a", day[0], None, None)],
        "plan_changes": [(1, 0, day[0], None)],
        "node_allocations": [(1, 1, 1, day[0], day[9]), (1, 1, 1, day[3], day[4]), (1, 1, 1, day[9], day[12]), (1, 0, 1, day[13], day[14]),
                             (2, 1, 1, day[0], None), (2, 1, 1, day[5], day[4]), (2, 1, 1, day[5], day[5]), (3, 1, 1, day[0], day[1]), (3, 1, 1, day[0], day[1])],
        "bank_txns": [(1, day[0], "deposit ", -1, None), (1, day[0], None, None, None), (1, day[0], "deposit", 0, None)]}.items()}
    root = tempfile.mkdtemp()
    for _ in range(2):
        found = {(r.table_name, r.rule): (r.checked_rows, r.failed_rows) for r in quality.audit_tables(tables, root).collect()}
        assert found == {
            ("members", "repeated_member"): (3, 2), ("members", "no_join_date"): (3, 1), ("purchases", "unknown_product"): (4, 2), ("purchases", "no_price"): (4, 1),
            ("plan_changes", "unknown_plan"): (1, 0), ("node_allocations", "unknown_region"): (9, 1), ("node_allocations", "bad_interval"): (9, 2),
            ("node_allocations", "overlap"): (9, 5), ("bank_txns", "unknown_type"): (3, 2), ("bank_txns", "bad_amount"): (3, 2)}
    bad = [json.loads(r.bad_row) for r in spark.read.parquet(root).where("version = 1 and rule = 'no_price'").collect()]
    assert bad == [{"customer_id": "a", "order_date": "2024-01-01", "product_id": 2, "loaded_at": None}]


def test_dishes_bought_together_match_all_subsets(spark):
    rng = np.random.default_rng(3)
    rows = [(f"c{c}", d("2024-01-01") + dt.timedelta(days=int(n)), int(p), None) for c, n, p in zip(rng.integers(0, 9, 400), rng.integers(0, 12, 400), rng.integers(1, 12, 400))]
    rows += [("c1", d("2024-03-01"), 99, None), ("c1", d("2024-03-01"), None, None)]  # no visit: not on the menu
    menu = spark.createDataFrame([(p, "x", 1) for p in range(1, 12)], SCHEMAS["menu"])
    visits = defaultdict(set)
    for customer, day, dish, _ in rows:
        if dish in range(1, 12):
            visits[customer, day].add(dish)
    counts = defaultdict(int)
    for dishes in visits.values():
        for size in range(1, len(dishes) + 1):
            for some in itertools.combinations(sorted(dishes), size):
                counts[some] += 1
    total = len(visits)
    expected = {",".join(map(str, s)): (len(s), n, n / total / np.prod([counts[p,] / total for p in s])) for s, n in counts.items() if len(s) > 1 and n >= 0.05 * total}
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    found = {r.dishes: (r.dish_count, r.visits, r.lift) for r in diners.dish_combinations(purchases, menu, "0.05").collect()}
    assert found.keys() == expected.keys() and len(found) > 5
    assert all(found[s] == pytest.approx(expected[s]) for s in found)
    assert diners.dish_combinations(purchases.where("false"), menu).collect() == []


def test_unusual_amounts_match_sorted_histories(spark):
    rng = np.random.default_rng(8)
    rows = [(int(c), d("2024-01-01") + dt.timedelta(days=int(n)), None, int(a), None) for c, n, a in zip(
        rng.integers(0, 4, 500), rng.integers(0, 200, 500), np.concatenate([rng.integers(-1, 40, 400), rng.integers(0, 900, 100)]))]
    rows += [rows[0], (7, d("2024-01-01"), None, None, None), (7, d("2024-01-02"), None, 2_147_483_647, None)]
    expected = []
    for customer, day, _, amount, _ in rows:
        history = [r[3] for r in rows if r[0] == customer and r[3] is not None and 1 <= (day - r[1]).days <= 20]
        if amount is not None and len(history) >= 3 and amount > 4 * np.median(history):
            expected.append((customer, day, amount, float(np.median(history)), len(history)))
    found = ledger.unusual_transactions(spark.createDataFrame(rows, SCHEMAS["bank_txns"]), days=20, factor=4, least=3)
    assert len(expected) > 20
    assert sorted(map(tuple, found.drop("txn_type", "loaded_at").collect())) == sorted(expected)
