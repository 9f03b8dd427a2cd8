"""Runnable jobs: each reads the warehouse tables below ``base_dir`` and
returns one query's DataFrame.

Every job has the signature ``job(spark, base_dir) -> DataFrame`` so a
scheduler, a notebook or a test can run any question by name. Parameters
that the classic reports fix (a cutoff date, a year, a list of
customers) take the values below, chosen for the delivered tables, whose
business dates run from 2022 to 2024.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.plans import (allocation, approximate, diners, forecasts, ledger, loyalty, quality, reports,
                            revenue, shop, subscriptions)
from custlens.session import job_dir
from custlens.sources import feed, loaders, posting
from custlens.sources.tables import Tables
from custlens.streaming import jobs as streaming
from custlens.streaming.sources import table_stream

# Parameter values for the delivered tables.
PROMO_CUTOFF = "2023-01-31"
JOURNEY_IDS = (200000000001, 200000000002, 200000000011, 200000000013,
               200000000015, 200000000016, 200000000018, 200000000019)
STARTS_AFTER_YEAR = 2022
PLAN_YEAR = 2023
SNAPSHOT_DATE = "2023-12-31"
FIRST_MONTH = "2022-01-31"
AS_OF_DATE = "2023-06-30"
SUPPLY_CHANGE_DATE = "1998-06-01"


# --- retail loyalty -------------------------------------------------------

def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.customer_spend(t.purchases, t.menu)


def visit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return loyalty.visit_days(Tables(spark, base_dir).purchases)


def first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.first_purchase(t.purchases, t.menu)


def product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.product_sales(t.purchases, t.menu)


def product_sales_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.product_sales_by_customer(t.purchases, t.menu)


def top_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.top_product(t.purchases, t.menu)


def favorite_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.favorite_product(t.purchases, t.menu)


def first_purchase_as_member(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.first_purchase_as_member(t.purchases, t.members, t.menu)


def purchase_before_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.purchase_before_membership(t.purchases, t.members, t.menu)


def last_purchase_before_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.last_purchase_before_membership(t.purchases, t.members, t.menu)


def pre_membership_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.pre_membership_spend(t.purchases, t.members, t.menu)


def loyalty_points(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.loyalty_points(t.purchases, t.menu, t.members)


def loyalty_points_since_join(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.loyalty_points_since_join(t.purchases, t.menu, t.members)


def promo_points(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.promo_points(t.purchases, t.menu, t.members, cutoff=PROMO_CUTOFF)


def sales_with_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.sales_with_membership(t.purchases, t.menu, t.members)


def member_purchase_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.member_purchase_ranking(t.purchases, t.menu, t.members)


def purchase_membership_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.purchase_membership_as_of(t.purchases, t.members)


def customer_loyalty_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty.customer_loyalty_profile(t.purchases, t.menu, t.members)


# --- subscription lifecycle -----------------------------------------------

def customer_journey(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.customer_journey(t.plan_changes, t.plans, ids=JOURNEY_IDS)


def total_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscriptions.total_customers(Tables(spark, base_dir).plan_changes)


def trial_starts_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscriptions.trial_starts_by_month(Tables(spark, base_dir).plan_changes)


def trial_starts_by_month_start(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscriptions.trial_starts_by_month_start(Tables(spark, base_dir).plan_changes)


def plan_starts_after_year(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.plan_starts_after_year(t.plan_changes, t.plans, year=STARTS_AFTER_YEAR)


def churn_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscriptions.churn_rate(Tables(spark, base_dir).plan_changes)


def churn_rate_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscriptions.churn_rate_rounded(Tables(spark, base_dir).plan_changes)


def churn_after_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.churn_after_trial(t.plan_changes, t.plans)


def churn_after_trial_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.churn_after_trial_rounded(t.plan_changes, t.plans)


def plan_after_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.plan_after_trial(t.plan_changes, t.plans)


def plan_after_trial_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.plan_after_trial_by_date(t.plan_changes, t.plans)


def plan_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.plan_snapshot(t.plan_changes, t.plans, as_of=SNAPSHOT_DATE)


def plan_snapshot_inclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.plan_snapshot_inclusive(t.plan_changes, t.plans, as_of=SNAPSHOT_DATE)


def annual_upgrades(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.annual_upgrades(t.plan_changes, t.plans, year=PLAN_YEAR)


def avg_days_to_annual(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.avg_days_to_annual(t.plan_changes, t.plans)


def days_to_annual_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.days_to_annual_histogram(t.plan_changes, t.plans)


def days_to_annual_histogram_zero_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.days_to_annual_histogram_zero_filled(t.plan_changes, t.plans)


def plan_downgrades(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.plan_downgrades(t.plan_changes, t.plans, year=PLAN_YEAR)


def plan_downgrades_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.plan_downgrades_by_date(t.plan_changes, t.plans, year=PLAN_YEAR)


def plan_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.plan_transition_matrix(t.plan_changes, t.plans)


def monthly_plan_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.monthly_plan_mix(t.plan_changes, t.plans)


def subscriber_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.subscriber_lifecycle(t.plan_changes, t.plans)


def trial_conversion_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscriptions.trial_conversion_cohorts(Tables(spark, base_dir).plan_changes)


def customer_retention_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subscriptions.customer_retention_by_cohort(t.plan_changes, t.plans)


# --- node allocation --------------------------------------------------------

def unique_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.unique_nodes(Tables(spark, base_dir).node_allocations)


def nodes_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return allocation.nodes_per_region(t.node_allocations, t.regions)


def customers_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return allocation.customers_per_region(t.node_allocations, t.regions)


def distinct_nodes_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return allocation.distinct_nodes_per_region(t.node_allocations, t.regions)


def distinct_customers_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return allocation.distinct_customers_per_region(t.node_allocations, t.regions)


def avg_reallocation_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.avg_reallocation_days(Tables(spark, base_dir).node_allocations)


def avg_reallocation_days_by_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.avg_reallocation_days_by_stay(Tables(spark, base_dir).node_allocations)


def reallocation_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return allocation.reallocation_percentiles(t.node_allocations, t.regions)


def reallocation_percentiles_by_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return allocation.reallocation_percentiles_by_stay(t.node_allocations, t.regions)


def node_occupancy_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.node_occupancy_as_of(Tables(spark, base_dir).node_allocations,
                                           as_of=AS_OF_DATE)


def customer_node_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.customer_node_history(Tables(spark, base_dir).node_allocations)


def node_load_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return allocation.node_load_by_month(t.node_allocations, t.regions)


def region_activity_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return allocation.region_activity_by_month(t.bank_txns, t.node_allocations, t.regions)


# --- account ledger ---------------------------------------------------------

def txn_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.txn_type_summary(Tables(spark, base_dir).bank_txns)


def avg_deposits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.avg_deposits(Tables(spark, base_dir).bank_txns)


def avg_deposits_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.avg_deposits_exact(Tables(spark, base_dir).bank_txns)


def monthly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.monthly_active_customers(Tables(spark, base_dir).bank_txns)


def monthly_active_customers_at_least(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.monthly_active_customers_at_least(Tables(spark, base_dir).bank_txns)


def customer_month_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.customer_month_spine(Tables(spark, base_dir).bank_txns, FIRST_MONTH)


def monthly_closing_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.monthly_closing_balance(Tables(spark, base_dir).bank_txns, FIRST_MONTH)


def balance_growth_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.balance_growth_share(Tables(spark, base_dir).bank_txns,
                                       first_month=FIRST_MONTH)


def balance_growth_share_abs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.balance_growth_share_abs(Tables(spark, base_dir).bank_txns,
                                           first_month=FIRST_MONTH)


def balance_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.balance_as_of(Tables(spark, base_dir).bank_txns, AS_OF_DATE)


def monthly_balance_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.monthly_balance_overview(Tables(spark, base_dir).bank_txns, FIRST_MONTH)


def average_daily_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.average_daily_balance(Tables(spark, base_dir).bank_txns)


def unusual_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.unusual_transactions(Tables(spark, base_dir).bank_txns)


# --- revenue, marketing and the online shop ---------------------------------

def recurring_revenue_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.recurring_revenue_movements(t.plan_changes, t.plans)


def subscription_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.subscription_payments(t.plan_changes, t.plans, PLAN_YEAR)


def membership_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return diners.membership_effect(t.members, t.purchases, t.menu)


def dish_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return diners.dish_recommendations(t.purchases, t.menu)


def diner_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return diners.diner_segments(t.purchases, t.menu)


def funnel_fallout(spark: SparkSession, base_dir: str) -> DataFrame:
    return shop.funnel_fallout(Tables(spark, base_dir).events)


def sales_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return shop.sales_change_impact(t.orders, t.customer, t.nation, t.region, SUPPLY_CHANGE_DATE)


def merchandising_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return shop.merchandising_report(t.lineitem, t.orders, t.part)


def segment_interests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return shop.segment_interests(t.customer, t.orders, t.lineitem, t.part)


def dish_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return diners.dish_combinations(t.purchases, t.menu)


# --- data quality -----------------------------------------------------------

def audit_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    names = ("menu", "plans", "regions", "members", "purchases", "plan_changes", "node_allocations", "bank_txns")
    return quality.audit_tables({name: getattr(t, name) for name in names}, f"{job_dir(spark, 'table_audit', base_dir)}/bad_rows")


def ledger_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.ledger_duplicate_report(Tables(spark, base_dir).bank_txns)


def late_arrivals_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.late_arrivals_by_month(t.bank_txns, t.purchases, t.plan_changes)


# --- loading, appending and merging ----------------------------------------
# These jobs write below a folder derived from the session's shared folder
# (``spark.checkpoint.dir``) and the source folder, so a rerun over the same
# source replaces or resumes its own output.

def load_loyalty_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    target = job_dir(spark, "loyalty_tables", base_dir)
    return loaders.load_tables(spark, base_dir, target, loaders.LOYALTY_TABLES)


def load_subscription_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    target = job_dir(spark, "subscription_tables", base_dir)
    return loaders.load_tables(spark, base_dir, target, loaders.SUBSCRIPTION_TABLES)


def load_bank_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    target = job_dir(spark, "bank_tables", base_dir)
    return loaders.load_tables(spark, base_dir, target, loaders.BANK_TABLES)


def append_ledger_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "ledger_batches", base_dir)
    return loaders.append_ledger_batches(spark, Tables(spark, base_dir).bank_txns,
                                         f"{root}/ledger", f"{root}/finished")


def ingest_ledger_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "ledger_feed", base_dir)
    return feed.ingest_ledger_feed(Tables(spark, base_dir).ledger_feed,
                                   f"{root}/ledger", f"{root}/quarantine")


def post_ledger_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "ledger_posting", base_dir)
    t = Tables(spark, base_dir)
    return posting.post_ledger_feed(t.ledger_feed, t.bank_txns, f"{root}/posted", f"{root}/quarantine")


def credit_interest(spark: SparkSession, base_dir: str) -> DataFrame:
    return posting.credit_interest(Tables(spark, base_dir).bank_txns, f"{job_dir(spark, 'interest', base_dir)}/credits")


def merge_plan_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "plan_log", base_dir)
    return loaders.merge_plan_changes(spark, Tables(spark, base_dir).plan_changes,
                                      f"{root}/log", state_dir=f"{root}/merged_days")


def upsert_members(spark: SparkSession, base_dir: str) -> DataFrame:
    root = job_dir(spark, "member_table", base_dir)
    return loaders.upsert_members(spark, Tables(spark, base_dir).members, root)


# --- streaming --------------------------------------------------------------
# The delivered folder is read as a file-drop source; state and progress live
# below the shared folder, so rerunning a job resumes where it stopped.

def _stream(spark: SparkSession, base_dir: str, name: str):
    return table_stream(spark, base_dir, name, max_files_per_trigger=1)


def streaming_txn_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    state = job_dir(spark, "stream_txn_type_summary", base_dir)
    return streaming.txn_type_summary(spark, _stream(spark, base_dir, "bank_txns"), state)


def streaming_closing_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    state = job_dir(spark, "stream_closing_balance", base_dir)
    return streaming.closing_balance(spark, _stream(spark, base_dir, "bank_txns"), state,
                                     first_month=FIRST_MONTH)


def streaming_monthly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    state = job_dir(spark, "stream_monthly_active", base_dir)
    return streaming.monthly_active_customers(spark, _stream(spark, base_dir, "bank_txns"), state)


def streaming_current_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    state = job_dir(spark, "stream_current_plan", base_dir)
    return streaming.current_plan(spark, _stream(spark, base_dir, "plan_changes"),
                                  Tables(spark, base_dir).plans, state)


def streaming_loyalty_points(spark: SparkSession, base_dir: str) -> DataFrame:
    state = job_dir(spark, "stream_loyalty_points", base_dir)
    t = Tables(spark, base_dir)
    return streaming.loyalty_points(spark, _stream(spark, base_dir, "purchases"),
                                    t.menu, t.members, state)


def daily_ledger_totals_on_time(spark: SparkSession, base_dir: str) -> DataFrame:
    state = job_dir(spark, "stream_daily_totals", base_dir)
    return streaming.daily_ledger_totals_on_time(spark, _stream(spark, base_dir, "bank_txns"),
                                                 state)


def ledger_feed_stream_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    state = job_dir(spark, "stream_ledger_feed", base_dir)
    return streaming.ledger_feed(spark, _stream(spark, base_dir, "ledger_feed"), state)


# --- approximate answers ---------------------------------------------------

def approx_total_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return approximate.approx_total_customers(t.plan_changes, t.bank_txns, t.purchases)


def approx_depositors_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_depositors_by_month(Tables(spark, base_dir).bank_txns)


def approx_reallocation_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return approximate.approx_reallocation_percentiles(t.node_allocations, t.regions)


def approx_balance_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_balance_quartiles(Tables(spark, base_dir).bank_txns, FIRST_MONTH)


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return approximate.approx_top_products(t.purchases, t.menu)


# --- reports ----------------------------------------------------------------
# Each report loads its tables (replacing an earlier load), answers its
# questions over the loaded copies and writes one result set per question.

LOYALTY_QUESTIONS = {
    "customer_spend": customer_spend, "visit_days": visit_days,
    "first_purchase": first_purchase, "product_sales": product_sales,
    "product_sales_by_customer": product_sales_by_customer,
    "favorite_product": favorite_product, "first_purchase_as_member": first_purchase_as_member,
    "purchase_before_membership": purchase_before_membership,
    "pre_membership_spend": pre_membership_spend, "loyalty_points": loyalty_points,
    "promo_points": promo_points, "sales_with_membership": sales_with_membership,
    "member_purchase_ranking": member_purchase_ranking,
}
SUBSCRIPTION_QUESTIONS = {
    "customer_journey": customer_journey, "total_customers": total_customers,
    "trial_starts_by_month": trial_starts_by_month,
    "plan_starts_after_year": plan_starts_after_year, "churn_rate": churn_rate,
    "churn_after_trial": churn_after_trial, "plan_after_trial": plan_after_trial,
    "plan_snapshot": plan_snapshot, "annual_upgrades": annual_upgrades,
    "avg_days_to_annual": avg_days_to_annual,
    "days_to_annual_histogram": days_to_annual_histogram, "plan_downgrades": plan_downgrades,
}
ALLOCATION_QUESTIONS = {
    "unique_nodes": unique_nodes, "nodes_per_region": nodes_per_region,
    "customers_per_region": customers_per_region,
    "avg_reallocation_days": avg_reallocation_days,
    "reallocation_percentiles": reallocation_percentiles,
}
LEDGER_QUESTIONS = {
    "txn_type_summary": txn_type_summary, "avg_deposits": avg_deposits,
    "monthly_active_customers": monthly_active_customers,
    "monthly_closing_balance": monthly_closing_balance,
    "balance_growth_share": balance_growth_share,
}


def _report(spark: SparkSession, base_dir: str, name: str, tables, questions) -> DataFrame:
    warehouse = job_dir(spark, f"{name}_tables", base_dir)
    loaders.load_tables(spark, base_dir, warehouse, tables)
    return reports.run_report(spark, warehouse, job_dir(spark, name, base_dir), questions)


def loyalty_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, base_dir, "loyalty_report", loaders.LOYALTY_TABLES, LOYALTY_QUESTIONS)


def subscription_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, base_dir, "subscription_report", loaders.SUBSCRIPTION_TABLES,
                   SUBSCRIPTION_QUESTIONS)


def allocation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, base_dir, "allocation_report", ("regions", "node_allocations"),
                   ALLOCATION_QUESTIONS)


def ledger_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, base_dir, "ledger_report", ("bank_txns",), LEDGER_QUESTIONS)


# --- predictions --------------------------------------------------------------

def next_plan_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return forecasts.next_plan_prediction(t.plan_changes, t.plans)


def churn_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return forecasts.churn_risk_scores(t.plan_changes, t.plans)


def monthly_deposit_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts.monthly_deposit_forecast(Tables(spark, base_dir).bank_txns)
