"""Cohort retention and monthly node load on small hand-built tables with
odd rows: same-day changes, re-sent copies, damaged plan codes, null and
open end dates, unknown regions. All rows are made up for the tests."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest

from custlens.plans import allocation, subscriptions

D = dt.date.fromisoformat
TS = dt.datetime(2024, 12, 31)
OPEN = "9999-12-31"


@pytest.fixture(scope="module")
def plans(spark):
    return spark.createDataFrame(
        [(0, "trial", None), (1, "basic monthly", 9.9), (2, "pro monthly", 19.9),
         (3, "pro annual", 199.0), (4, "churn", None)],
        "plan_id int, plan_name string, price double")


def changes(spark, rows):
    return spark.createDataFrame([(c, p, D(s), TS) for c, p, s in rows],
                                 "customer_id bigint, plan_id int, start_date date, "
                                 "loaded_at timestamp")


def test_retention_by_cohort(spark, plans):
    log = changes(spark, [
        # trial on a month's last day: one month later is the next month's last day
        (1, 0, "2022-01-31"), (1, 1, "2022-02-07"), (1, 4, "2022-04-10"),
        # a re-sent trial row, two changes on one day, an unknown plan code
        (2, 0, "2022-01-05"), (2, 0, "2022-01-05"), (2, 1, "2022-02-05"), (2, 2, "2022-02-05"),
        (2, 9, "2022-03-01"),
        # no trial row: in no cohort, but its last row ends the log
        (3, 9, "2022-01-10"), (3, 1, "2022-09-01"),
        # churn, then back on the annual plan
        (4, 0, "2022-03-15"), (4, 4, "2022-03-22"), (4, 3, "2022-05-01"),
    ])
    got = {(r["cohort_month"], r["months_after"]): tuple(r)[2:]
           for r in subscriptions.customer_retention_by_cohort(log, plans).collect()}
    jan, mar = D("2022-01-01"), D("2022-03-01")
    assert got == {
        (jan, 1): (2, 2, 2, 100.0),
        (jan, 3): (2, 2, 1, 50.0),
        (jan, 6): (2, 2, 1, 50.0),
        (jan, 12): (2, 0, 0, None),
        (mar, 1): (1, 1, 0, 0.0),
        (mar, 3): (1, 1, 1, 100.0),
        (mar, 6): (1, 0, 0, None),
        (mar, 12): (1, 0, 0, None),
    }


def test_retention_matches_brute_force(spark, plans):
    """Every subscriber's plan on every checkpoint, looked up row by row."""
    rows = [(c, p, f"2022-{m:02d}-{d:02d}") for c, p, m, d in [
        (10, 0, 1, 3), (10, 2, 1, 10), (10, 1, 3, 3), (10, 4, 5, 20), (10, 2, 5, 20),
        (11, 0, 2, 28), (11, 3, 3, 6), (11, 3, 3, 6), (11, 4, 8, 31),
        (12, 0, 1, 30), (12, 4, 2, 1), (12, 1, 12, 31),
        (13, 1, 1, 1), (13, 0, 4, 4), (13, 2, 4, 30),
    ]]
    log = changes(spark, rows)
    known = sorted({(c, p, D(s)) for c, p, s in rows if p in (0, 1, 2, 3, 4)},
                   key=lambda r: (r[0], r[2], r[1]))
    last_seen = max(D(s) for _, _, s in rows)

    def add_months(day, k):
        y, m = divmod(day.month - 1 + k, 12)
        year, month = day.year + y, m + 1
        return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))

    want = {}
    for c in sorted({r[0] for r in known}):
        mine = [r for r in known if r[0] == c]
        trials = [r[2] for r in mine if r[1] == 0]
        if not trials:
            continue
        t = min(trials)
        for k in subscriptions.RETENTION_MONTHS:
            check = add_months(t, k)
            current = [r[1] for r in mine if r[2] <= check]
            plan = current[-1] if current else None
            key = (t.replace(day=1), k)
            n, obs, paid = want.get(key, (0, 0, 0))
            seen = check <= last_seen
            want[key] = (n + 1, obs + seen, paid + (seen and plan in (1, 2, 3)))
    got = {(r["cohort_month"], r["months_after"]): tuple(r)[2:5]
           for r in subscriptions.customer_retention_by_cohort(log, plans).collect()}
    assert got == want


def test_node_load_by_month(spark):
    alloc = spark.createDataFrame(
        [(c, r, n, D(s), D(e) if e else None) for c, r, n, s, e in [
            (1, 1, 1, "2022-01-10", "2022-02-14"),
            (1, 1, 2, "2022-02-15", OPEN),
            (1, 1, 2, "2022-02-15", OPEN),       # an exact copy
            (2, 2, 1, "2022-01-31", "2022-01-31"),  # one day, on a month end
            (3, 1, 1, "2022-02-01", None),       # no end date: never counts
            (4, 0, 3, "2022-03-01", OPEN),       # a region missing from the dimension
        ]], "customer_id bigint, region_id int, node_id int, start_date date, end_date date")
    regions = spark.createDataFrame([(1, "North"), (2, "South")],
                                    "region_id int, region_name string")
    got = sorted(tuple(r) for r in allocation.node_load_by_month(alloc, regions).collect())
    jan, feb, mar = D("2022-01-31"), D("2022-02-28"), D("2022-03-31")
    assert got == [
        (jan, 1, "North", 1, 1, 1),
        (jan, 2, "South", 1, 1, 1),
        (feb, 1, "North", 2, 2, 1),
        (mar, 0, None, 3, 1, 1),
        (mar, 1, "North", 2, 2, 1),
    ]
