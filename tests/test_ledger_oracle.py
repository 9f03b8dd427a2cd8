"""Ledger and data-quality queries against their SQL statements."""

from __future__ import annotations

import os

import pytest

from custlens import jobs
from custlens.plans import ledger_sql as q

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (jobs.txn_type_summary, q.TXN_TYPE_SUMMARY_SQL),
    (jobs.avg_deposits, q.AVG_DEPOSITS_SQL),
    (jobs.avg_deposits_exact, q.AVG_DEPOSITS_EXACT_SQL),
    (jobs.monthly_active_customers, q.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (jobs.monthly_active_customers_at_least, q.MONTHLY_ACTIVE_CUSTOMERS_AT_LEAST_SQL),
    (jobs.customer_month_spine, q.CUSTOMER_MONTH_SPINE_SQL),
    (jobs.monthly_closing_balance, q.MONTHLY_CLOSING_BALANCE_SQL),
    (jobs.balance_growth_share, q.BALANCE_GROWTH_SHARE_SQL),
    (jobs.balance_growth_share_abs, q.BALANCE_GROWTH_SHARE_ABS_SQL),
    (jobs.balance_as_of, q.BALANCE_AS_OF_SQL),
    (jobs.monthly_balance_overview, q.MONTHLY_BALANCE_OVERVIEW_SQL),
    (jobs.ledger_duplicate_report, q.LEDGER_DUPLICATE_REPORT_SQL),
    (jobs.late_arrivals_by_month, q.LATE_ARRIVALS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck(base), sql)
