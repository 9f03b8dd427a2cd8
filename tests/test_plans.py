"""Physical plan checks: every read-only question stays on built-in
expressions, never plans a cross product or nested-loop join, partitions
every window, and reads only the columns it needs."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from custlens import jobs
from custlens.operators.partitions import spread

from .conftest import data_root

READ_ONLY = [
    "customer_spend", "visit_days", "first_purchase", "product_sales",
    "product_sales_by_customer", "top_product", "favorite_product",
    "first_purchase_as_member", "purchase_before_membership",
    "last_purchase_before_membership", "pre_membership_spend", "loyalty_points",
    "loyalty_points_since_join", "promo_points", "sales_with_membership",
    "member_purchase_ranking", "purchase_membership_as_of", "customer_loyalty_profile",
    "customer_journey", "total_customers", "trial_starts_by_month",
    "trial_starts_by_month_start", "plan_starts_after_year", "churn_rate",
    "churn_rate_rounded", "churn_after_trial", "churn_after_trial_rounded",
    "plan_after_trial", "plan_after_trial_by_date", "plan_snapshot",
    "plan_snapshot_inclusive", "annual_upgrades", "avg_days_to_annual",
    "days_to_annual_histogram", "days_to_annual_histogram_zero_filled", "plan_downgrades",
    "plan_downgrades_by_date", "plan_transition_matrix", "monthly_plan_mix",
    "subscriber_lifecycle", "trial_conversion_cohorts", "unique_nodes", "nodes_per_region",
    "customers_per_region", "distinct_nodes_per_region", "distinct_customers_per_region",
    "avg_reallocation_days", "avg_reallocation_days_by_stay", "reallocation_percentiles",
    "reallocation_percentiles_by_stay", "node_occupancy_as_of", "customer_node_history",
    "region_activity_by_month", "txn_type_summary", "avg_deposits", "avg_deposits_exact",
    "monthly_active_customers", "monthly_active_customers_at_least", "customer_month_spine",
    "monthly_closing_balance", "balance_growth_share", "balance_growth_share_abs",
    "balance_as_of", "monthly_balance_overview", "ledger_duplicate_report",
    "late_arrivals_by_month", "approx_total_customers", "approx_depositors_by_month",
    "approx_reallocation_percentiles", "approx_balance_quartiles", "approx_top_products",
    "customer_retention_by_cohort", "node_load_by_month", "next_plan_prediction",
    "churn_risk_scores", "monthly_deposit_forecast",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
WINDOW = re.compile(r"Window \[.*?\], \[([^\]]*)\](, \[[^\]]*\])?\s*$")


def _plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, name):
    base = os.path.join(data_root(), "sf0.001")
    plan = _plan(getattr(jobs, name)(spark, base))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"
    for line in plan.splitlines():
        if "Window [" in line:
            m = WINDOW.search(line)
            assert m and m.group(1).strip(), f"{name}: window without partition key: {line}"


def test_projection_and_date_filters_reach_the_scan(spark):
    base = os.path.join(data_root(), "sf0.001")
    plan = _plan(jobs.visit_days(spark, base), "formatted")
    assert "ReadSchema: struct<customer_id:string,order_date:date>" in plan
    plan = _plan(jobs.annual_upgrades(spark, base), "formatted")
    assert "GreaterThanOrEqual(start_date," in plan and "LessThan(start_date," in plan
    plan = _plan(jobs.node_occupancy_as_of(spark, base), "formatted")
    assert "LessThanOrEqual(start_date," in plan and "GreaterThanOrEqual(end_date," in plan


def test_closing_balances_read_the_ledger_once_and_never_shuffle_idle_months(spark):
    balances = jobs.monthly_closing_balance(spark, os.path.join(data_root(), "sf0.001"))
    balances.collect()
    final = _plan(balances, "extended").split("== Physical Plan ==")[1].split("== Final Plan ==", 1)[1]
    after_filling = final.split("Generate explode")[0]
    assert "Exchange" not in after_filling and "QueryStage 0" not in after_filling
    assert "ReusedExchange" in final  # the latest month comes from the same flows


@pytest.mark.parametrize("name, day", [("unusual_transactions", "txn_date"), ("customer_loyalty_profile", "order_date")])
def test_rows_are_dealt_out_by_day_in_bounded_tasks(spark, name, day):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert re.search(rf"hashpartitioning\(customer_id#\d+L?, {day}#\d+, \d+\), REPARTITION_BY_NUM", plan)


def test_tasks_grow_in_number_not_in_size(spark):
    assert spread(spark.range(1000), "id", per_task=10).rdd.getNumPartitions() == 100
    assert spread(spark.range(10), "id", total=5000, per_task=10).rdd.getNumPartitions() == 500


def test_recommendations_shuffle_diners_not_their_candidates(spark):
    plan = _plan(jobs.dish_recommendations(spark, os.path.join(data_root(), "sf0.001")))
    assert not re.search(r"Exchange hashpartitioning\(customer_id#\d+, product_id", plan)
