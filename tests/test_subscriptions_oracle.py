"""Subscription queries against their SQL statements on the delivered tables."""

from __future__ import annotations

import os

import pytest

from custlens import jobs
from custlens.plans import subscriptions_sql as q

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (jobs.customer_journey, q.CUSTOMER_JOURNEY_SQL),
    (jobs.total_customers, q.TOTAL_CUSTOMERS_SQL),
    (jobs.trial_starts_by_month, q.TRIAL_STARTS_BY_MONTH_SQL),
    (jobs.trial_starts_by_month_start, q.TRIAL_STARTS_BY_MONTH_START_SQL),
    (jobs.plan_starts_after_year, q.PLAN_STARTS_AFTER_YEAR_SQL),
    (jobs.churn_rate, q.CHURN_RATE_SQL),
    (jobs.churn_rate_rounded, q.CHURN_RATE_ROUNDED_SQL),
    (jobs.churn_after_trial, q.CHURN_AFTER_TRIAL_SQL),
    (jobs.churn_after_trial_rounded, q.CHURN_AFTER_TRIAL_ROUNDED_SQL),
    (jobs.plan_after_trial, q.PLAN_AFTER_TRIAL_SQL),
    (jobs.plan_after_trial_by_date, q.PLAN_AFTER_TRIAL_BY_DATE_SQL),
    (jobs.plan_snapshot, q.PLAN_SNAPSHOT_SQL),
    (jobs.plan_snapshot_inclusive, q.PLAN_SNAPSHOT_INCLUSIVE_SQL),
    (jobs.annual_upgrades, q.ANNUAL_UPGRADES_SQL),
    (jobs.avg_days_to_annual, q.AVG_DAYS_TO_ANNUAL_SQL),
    (jobs.days_to_annual_histogram, q.DAYS_TO_ANNUAL_HISTOGRAM_SQL),
    (jobs.days_to_annual_histogram_zero_filled, q.DAYS_TO_ANNUAL_HISTOGRAM_ZERO_FILLED_SQL),
    (jobs.plan_downgrades, q.PLAN_DOWNGRADES_SQL),
    (jobs.plan_downgrades_by_date, q.PLAN_DOWNGRADES_BY_DATE_SQL),
    (jobs.plan_transition_matrix, q.PLAN_TRANSITION_MATRIX_SQL),
    (jobs.monthly_plan_mix, q.MONTHLY_PLAN_MIX_SQL),
    (jobs.subscriber_lifecycle, q.SUBSCRIBER_LIFECYCLE_SQL),
    (jobs.trial_conversion_cohorts, q.TRIAL_CONVERSION_COHORTS_SQL),
    (jobs.customer_retention_by_cohort, q.CUSTOMER_RETENTION_BY_COHORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck(base), sql)
