"""Node allocation questions over ``node_allocations`` and ``regions``.

An allocation row places a bank customer on a node of a region for the
interval [start_date, end_date]; ``9999-12-31`` marks the open allocation.
Consecutive allocations can repeat a node, and a customer can return to an
earlier node.

Two readings of "moving between nodes" are offered:

* the classic report's: per (customer, region, node) take the first arrival date,
  and measure the days between successive first arrivals (a return to an
  earlier node is hidden);
* by stay: a stay is a maximal run of consecutive allocations on the same
  (region, node), and the days between successive stay starts are measured.

Scale notes. Per-customer windows run on bounded rows: first arrivals are
one per (customer, region, node), and stays are computed on allocations
compressed to one row per (customer, start date, region, node). Exact
percentiles use Spark's ``percentile`` aggregate, which keeps a count per
distinct value (day counts have few) with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.dates import as_date, days_between, month_start, month_start_series
from custlens.functions.money import DEBIT_TYPES
from custlens.operators.sequence import runs, with_next

QUANTILES = (0.5, 0.8, 0.95)
QUANTILE_NAMES = ("median", "pct_80", "pct_95")
STAY_ORDER = ("start_date", "region_id", "node_id")


def _with_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach region names; allocations of unknown regions drop out."""
    return df.join(regions, "region_id")


def _per_region(allocations: DataFrame, regions: DataFrame, agg: Column, name: str) -> DataFrame:
    counts = allocations.groupBy("region_id").agg(agg.alias(name))
    return _with_region(counts, regions).select("region_id", "region_name", name)


def unique_nodes(allocations: DataFrame) -> DataFrame:
    """Distinct node ids in use, whatever the region."""
    return allocations.agg(F.countDistinct("node_id").alias("node_unq_cnt"))


def nodes_per_region(allocations: DataFrame, regions: DataFrame,
                     distinct: bool = False) -> DataFrame:
    """Allocation rows with a node per region (the classic report's count);
    ``distinct=True`` counts distinct nodes instead."""
    agg = F.countDistinct("node_id") if distinct else F.count("node_id")
    return _per_region(allocations, regions, agg, "node_count")


def distinct_nodes_per_region(allocations: DataFrame, regions: DataFrame) -> DataFrame:
    return nodes_per_region(allocations, regions, distinct=True)


def customers_per_region(allocations: DataFrame, regions: DataFrame,
                         distinct: bool = False) -> DataFrame:
    """Allocation rows with a customer per region (the classic report's count);
    ``distinct=True`` counts distinct customers instead."""
    agg = F.countDistinct("customer_id") if distinct else F.count("customer_id")
    return _per_region(allocations, regions, agg, "customer_count")


def distinct_customers_per_region(allocations: DataFrame, regions: DataFrame) -> DataFrame:
    return customers_per_region(allocations, regions, distinct=True)


def first_arrival_moves(allocations: DataFrame) -> DataFrame:
    """(customer_id, region_id, moving_days) between successive first
    arrivals on a (region, node), attributed to the region being left."""
    firsts = (allocations.groupBy("customer_id", "region_id", "node_id")
                         .agg(F.min("start_date").alias("first_date")))
    nxt = with_next(firsts, ["customer_id"], ["first_date", "region_id", "node_id"],
                    ["first_date"])
    return (nxt.where(F.col("has_next"))
               .select("customer_id", "region_id",
                       days_between(F.col("first_date"), F.col("next_first_date"))
                       .alias("moving_days")))


def stays(allocations: DataFrame) -> DataFrame:
    """One row per stay: customer_id, stay_no, region_id, node_id,
    stay_start, stay_end (end date of the run's last row) and allocations
    (rows in the run, copies counted)."""
    positions = (allocations.groupBy("customer_id", *STAY_ORDER)
                            .agg(F.count(F.lit(1)).alias("copies"),
                                 F.max("end_date").alias("end_date")))
    numbered = runs(positions, ["customer_id"], STAY_ORDER, ["region_id", "node_id"])
    return (numbered.groupBy("customer_id", F.col("run_no").alias("stay_no"))
                    .agg(F.first("region_id").alias("region_id"),
                         F.first("node_id").alias("node_id"),
                         F.min("start_date").alias("stay_start"),
                         F.max_by("end_date", "start_date").alias("stay_end"),
                         F.sum("copies").cast("bigint").alias("allocations")))


def stay_moves(allocations: DataFrame) -> DataFrame:
    """(customer_id, region_id, moving_days) between successive stay
    starts, attributed to the region of the stay being left."""
    nxt = with_next(stays(allocations), ["customer_id"], ["stay_no"], ["stay_start"])
    return (nxt.where(F.col("has_next"))
               .select("customer_id", "region_id",
                       days_between(F.col("stay_start"), F.col("next_stay_start"))
                       .alias("moving_days")))


def _moves(allocations: DataFrame, stays_: bool) -> DataFrame:
    return stay_moves(allocations) if stays_ else first_arrival_moves(allocations)


def avg_reallocation_days(allocations: DataFrame, stays: bool = False) -> DataFrame:
    """Mean days between moves (first arrivals by default, the classic report's;
    ``stays=True`` counts a return to an earlier node)."""
    return _moves(allocations, stays).agg(F.avg("moving_days").alias("avg_moving_days"))


def avg_reallocation_days_by_stay(allocations: DataFrame) -> DataFrame:
    return avg_reallocation_days(allocations, stays=True)


def reallocation_percentiles(allocations: DataFrame, regions: DataFrame, stays: bool = False,
                             quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Exact, linearly interpolated percentiles of moving days per region
    left (region_id, region_name, median, pct_80, pct_95)."""
    per = (_moves(allocations, stays).groupBy("region_id")
           .agg(F.percentile(F.col("moving_days"), list(quantiles)).alias("q")))
    return _with_region(per, regions).select(
        "region_id", "region_name",
        *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(QUANTILE_NAMES)])


def reallocation_percentiles_by_stay(allocations: DataFrame, regions: DataFrame) -> DataFrame:
    return reallocation_percentiles(allocations, regions, stays=True)


def customer_node_history(allocations: DataFrame) -> DataFrame:
    """Each customer's node stays with their lengths."""
    return stays(allocations).select("customer_id", "stay_no", "region_id", "node_id",
                                     "stay_start", "stay_end", "allocations")


def node_occupancy_as_of(allocations: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Distinct customers per (region, node) whose allocation covers
    ``as_of``; a null end date never does. Both bounds reach the scan."""
    day = F.lit(as_date(as_of))
    valid = allocations.where((F.col("start_date") <= day) & (F.col("end_date") >= day))
    return valid.groupBy("region_id", "node_id").agg(
        F.countDistinct("customer_id").alias("customers"))


def region_activity_by_month(txns: DataFrame, allocations: DataFrame, regions: DataFrame,
                             debit_types: Sequence[str] = DEBIT_TYPES) -> DataFrame:
    """Ledger flows per region and month, each transaction placed in the
    region of the customer's allocation valid on its date (latest start
    first, then lowest region id; none gives a null region).

    A range join without pairs explosion: transactions are first reduced to
    one row per (customer, day); each allocation is expanded to the months
    it overlaps within the ledger's span, so the interval test runs inside
    (customer, month) buckets that hold a handful of allocations.
    """
    amount = F.col("txn_amount").cast("bigint")
    daily = (txns.groupBy("customer_id", "txn_date")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.when(F.col("txn_type") == "deposit", amount)).alias("dep"),
                      F.sum(F.when(F.col("txn_type").isin(list(debit_types)), amount))
                       .alias("deb")))
    bounds = txns.agg(F.struct(F.min("txn_date").alias("lo"),
                               F.max("txn_date").alias("hi"))).scalar()
    valid = allocations.where(F.col("end_date").isNotNull()
                              & (F.col("start_date") <= F.col("end_date")))
    spans = valid.select(
        "customer_id", "region_id", "start_date", "end_date",
        F.explode(month_start_series(F.greatest(F.col("start_date"), bounds["lo"]),
                                     F.least(F.col("end_date"), bounds["hi"]))).alias("month"))
    d = daily.withColumn("month", month_start(F.col("txn_date"))).alias("d")
    s = spans.alias("s")
    cond = ((F.col("d.customer_id") == F.col("s.customer_id"))
            & (F.col("d.month") == F.col("s.month"))
            & F.col("d.txn_date").between(F.col("s.start_date"), F.col("s.end_date")))
    # left join: a day without a valid allocation keeps one row, region null
    tagged = (d.join(s, cond, "left")
               .groupBy(F.col("d.customer_id").alias("customer_id"),
                        F.col("d.txn_date").alias("txn_date"))
               .agg(F.max_by(F.col("s.region_id"),
                             F.struct(F.col("s.start_date"), -F.col("s.region_id")))
                     .alias("region_id"),
                    F.max("d.n").alias("n"), F.max("d.dep").alias("dep"),
                    F.max("d.deb").alias("deb")))
    per = (tagged.groupBy("region_id", month_start(F.col("txn_date")).alias("month"))
                 .agg(F.sum("n").cast("bigint").alias("txn_count"),
                      F.coalesce(F.sum("dep"), F.lit(0)).cast("bigint").alias("deposit_total"),
                      F.coalesce(F.sum("deb"), F.lit(0)).cast("bigint").alias("debit_total")))
    return (per.join(regions, "region_id", "left")
               .select("region_id", "month", "region_name", "txn_count", "deposit_total",
                       "debit_total"))


def node_load_by_month(allocations: DataFrame, regions: DataFrame) -> DataFrame:
    """Allocations and distinct customers on each (region, node) at every
    month end, from the validity intervals.

    An allocation counts at a month end M when start_date <= M <= end_date,
    as in :func:`node_occupancy_as_of`; a null end date never counts, and
    copies of a row count as allocations but not as extra customers. Month
    ends run from the earliest to the latest allocation start; open
    allocations (``9999-12-31``) count at every later month end of that
    span. Regions missing from ``regions`` keep a null name.

    Columns: end_date, region_id, region_name, node_id, allocations,
    customers.

    Each interval is expanded to the month ends it covers inside the span
    (a calendar-bounded number per row), and the counts are two-level
    aggregations with map-side partial aggregation, so no customer or
    region ever sits whole in one task.
    """
    bounds = allocations.agg(F.struct(F.min("start_date").alias("lo"),
                                      F.max("start_date").alias("hi"))).scalar()
    valid = allocations.where(F.col("end_date").isNotNull()
                              & (F.col("start_date") <= F.col("end_date")))
    covered = (valid.select(
        "customer_id", "region_id", "node_id", "start_date", "end_date",
        F.explode(month_start_series(
            F.greatest(F.col("start_date"), bounds["lo"]),
            F.least(F.col("end_date"), F.last_day(bounds["hi"])))).alias("month"))
        .select("customer_id", "region_id", "node_id", "start_date", "end_date",
                F.last_day("month").alias("end_date_m"))
        .where(F.col("end_date_m").between(F.col("start_date"), F.col("end_date"))))
    per_customer = (covered.groupBy("end_date_m", "region_id", "node_id", "customer_id")
                           .agg(F.count(F.lit(1)).alias("n")))
    per_node = (per_customer.groupBy("end_date_m", "region_id", "node_id")
                            .agg(F.sum("n").cast("bigint").alias("allocations"),
                                 F.count(F.lit(1)).alias("customers")))
    return (per_node.join(regions, "region_id", "left")
                    .select(F.col("end_date_m").alias("end_date"), "region_id", "region_name",
                            "node_id", "allocations", "customers"))
