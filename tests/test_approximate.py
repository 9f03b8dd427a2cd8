"""Approximate queries within their stated error bounds of exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from custlens import jobs
from custlens.plans import allocation, ledger, loyalty
from custlens.sources.tables import Tables

from .conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def test_total_customers_within_5_percent(spark, base):
    t = Tables(spark, base)
    exact = {"plan_changes": t.plan_changes.select("customer_id").distinct().count(),
             "bank_txns": t.bank_txns.select("customer_id").distinct().count(),
             "purchases": t.purchases.select("customer_id").distinct().count()}
    got = {r[0]: r[1] for r in jobs.approx_total_customers(spark, base).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_depositors_by_month_within_5_percent(spark, base):
    t = Tables(spark, base)
    exact = {r[0]: r[1] for r in t.bank_txns.where(F.col("txn_type") == "deposit")
             .groupBy(F.trunc("txn_date", "month")).agg(F.countDistinct("customer_id")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_depositors_by_month(spark, base).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _rank_ok(values: list, v, q: float) -> bool:
    n = len(values)
    le = sum(1 for x in values if x <= v)
    return v in values and (q - 0.01) * n <= le <= (q + 0.01) * n + 1


def test_reallocation_percentiles_rank_bounds(spark, base):
    t = Tables(spark, base)
    moves = allocation.first_arrival_moves(t.node_allocations)
    values: dict = {}
    for r in moves.collect():
        values.setdefault(r["region_id"], []).append(r["moving_days"])
    rows = jobs.approx_reallocation_percentiles(spark, base).collect()
    assert {r["region_id"] for r in rows} == {rid for rid in values} & {
        r["region_id"] for r in t.regions.collect()}
    for r in rows:
        vals = values[r["region_id"]]
        for name, q in zip(allocation.QUANTILE_NAMES, allocation.QUANTILES):
            if any(_rank_ok(vals, v, q) for v in set(vals)):
                assert _rank_ok(vals, r[name], q), (r, name)
            else:
                # a run of tied values covers the whole band: exact lower quantile
                ranked = sorted(vals)
                assert r[name] == min(v for v in ranked
                                      if sum(1 for x in vals if x <= v) >= q * len(vals))


def test_balance_quartiles_rank_bounds(spark, base):
    t = Tables(spark, base)
    bal = ledger.monthly_closing_balance(t.bank_txns, "2022-01-31").where(
        F.col("closing_balance").isNotNull())
    values: dict = {}
    for r in bal.select("end_date", "closing_balance").collect():
        values.setdefault(r[0], []).append(r[1])
    rows = jobs.approx_balance_quartiles(spark, base).collect()
    assert {r["end_date"] for r in rows} == set(values)
    for r in rows:
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(values[r["end_date"]], r[name], q)


def test_top_products_are_the_largest(spark, base):
    t = Tables(spark, base)
    exact = {r["product_id"]: r["product_count"]
             for r in loyalty.product_sales(t.purchases, t.menu).collect()}
    got = jobs.approx_top_products(spark, base).collect()
    assert len(got) == min(10, len(exact))
    kth = sorted(exact.values(), reverse=True)[len(got) - 1]
    for r in got:
        assert r["approx_count"] == exact[r["product_id"]]
        assert r["approx_count"] >= kth
