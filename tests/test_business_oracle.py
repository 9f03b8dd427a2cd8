"""Revenue, marketing, shop and posting queries against their SQL statements."""

from __future__ import annotations

import os

import pytest

from custlens import jobs
from custlens.plans import diners_sql, ledger_sql, quality_sql, revenue_sql, shop_sql
from custlens.sources import loaders_sql

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (jobs.average_daily_balance, ledger_sql.AVERAGE_DAILY_BALANCE_SQL),
    (jobs.recurring_revenue_movements, revenue_sql.RECURRING_REVENUE_MOVEMENTS_SQL),
    (jobs.subscription_payments, revenue_sql.SUBSCRIPTION_PAYMENTS_SQL),
    (jobs.membership_effect, diners_sql.MEMBERSHIP_EFFECT_SQL),
    (jobs.funnel_fallout, shop_sql.FUNNEL_FALLOUT_SQL),
    (jobs.sales_change_impact, shop_sql.SALES_CHANGE_IMPACT_SQL),
    (jobs.unusual_transactions, ledger_sql.UNUSUAL_TRANSACTIONS_SQL),
    (jobs.merchandising_report, shop_sql.MERCHANDISING_REPORT_SQL),
    (jobs.segment_interests, shop_sql.SEGMENT_INTERESTS_SQL),
    (jobs.audit_tables, quality_sql.AUDIT_TABLES_SQL),
    (jobs.post_ledger_feed, loaders_sql.POST_LEDGER_FEED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck(base), sql)
