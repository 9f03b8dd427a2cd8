"""Approximate answers for dashboards at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
of unbounded values use Spark's Greenwald-Khanna sketch
(``percentile_approx``), both merged map-side, so neither shuffles raw rows
nor holds a group in memory. Quantiles of whole-day gaps use a per-value
count table instead (see ``custlens.operators.quantiles``). The
error bounds are parameters: ``RSD`` is the relative standard deviation of
the distinct count and ``ACCURACY`` the quantile sketch's 1/error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.functions.dates import month_start
from custlens.operators.quantiles import rank_bounded_quantiles
from custlens.plans import allocation, ledger

RSD = 0.01
ACCURACY = 10_000
TOP_K = 10


def approx_total_customers(changes: DataFrame, txns: DataFrame, purchases: DataFrame,
                           rsd: float = RSD) -> DataFrame:
    """Estimated distinct customers of each source table."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")) \
                 .select(F.lit(name).alias("source_table"), "approx_customers")

    return (one(changes, "plan_changes").unionByName(one(txns, "bank_txns"))
            .unionByName(one(purchases, "purchases")))


def approx_depositors_by_month(txns: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct depositors (txn_type exactly 'deposit') per month."""
    return (txns.where(F.col("txn_type") == ledger.DEPOSIT)
                .groupBy(month_start(F.col("txn_date")).alias("month"))
                .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_depositors")))


def approx_reallocation_percentiles(allocations: DataFrame, regions: DataFrame,
                                    quantiles: Sequence[float] = allocation.QUANTILES,
                                    slack: float = 0.01) -> DataFrame:
    """Median, 80th and 95th percentile of first-arrival moving days per
    region left, each a value of the region whose rank is within ``slack``
    of the quantile.

    Moving days are whole days, a small domain, so a per-(region, days)
    count table gives ranks directly; it never grows with the row count.
    """
    per = rank_bounded_quantiles(allocation.first_arrival_moves(allocations), "region_id",
                                 "moving_days", quantiles, allocation.QUANTILE_NAMES, slack)
    return (per.join(regions, "region_id")
               .select("region_id", "region_name", *allocation.QUANTILE_NAMES))


def approx_balance_quartiles(txns: DataFrame, first_month: str | dt.date = ledger.FIRST_MONTH,
                             accuracy: int = ACCURACY) -> DataFrame:
    """Approximate quartiles of non-null closing balances per month end."""
    b = ledger.monthly_closing_balance(txns, first_month).where(
        F.col("closing_balance").isNotNull())
    per = b.groupBy("end_date").agg(
        F.percentile_approx("closing_balance", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return per.select("end_date", *[F.col("q")[i].cast("bigint").alias(n)
                                    for i, n in enumerate(("q25", "q50", "q75"))])


def approx_top_products(purchases: DataFrame, menu: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most bought menu products in one aggregation pass.

    Counting per product id is a partial (map-side) aggregate whose state
    is one counter per distinct product, so the counts are exact at the
    cost of an approximate method; the top k is taken without a full sort
    (Spark plans ``orderBy().limit()`` as a per-partition top-k).
    """
    counts = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_count"))
    priced = counts.join(menu.select("product_id", "product_name"), "product_id")
    return (priced.orderBy(F.desc("approx_count"), F.asc("product_id")).limit(k)
                  .select("product_id", "product_name", "approx_count"))
