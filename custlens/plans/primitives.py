"""The relational building blocks the questions are made of, each pinned by
one small question over the warehouse tables.

Every function is a job ``(spark, base_dir) -> DataFrame`` whose result is
stated independently in ``primitives_sql.py``; together they fix the
semantics the larger questions rely on (null handling of counts and sums,
closed ``between``, ``case`` without ``else``, integer division, month ends,
as-of and band joins, ``lead`` on the last row, running sums, exact
percentiles, and so on). None of them wraps Spark: each is the plain
DataFrame code a Spark user writes for that construct.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.dates import days_between, month_start
from custlens.functions.money import int_div, signed_amount
from custlens.operators.asof import asof_rows
from custlens.operators.ranking import top_per_group
from custlens.operators.sequence import compress, with_next
from custlens.operators.series import month_spine
from custlens.session import job_dir
from custlens.sources.tables import NODE_ALLOCATIONS, Tables, conform, table_path

BAND_WIDTH = 100
BAND_COUNT = 10


# --- scans, sources and sinks ----------------------------------------------

def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read a named table under an alias: every region."""
    r = Tables(spark, base_dir).regions.alias("r")
    return r.select("r.*")


def typed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load a table with its declared schema: allocations as delivered,
    cast column by column to the declared types."""
    raw = spark.read.parquet(table_path(base_dir, "node_allocations"))
    return conform(raw, NODE_ALLOCATIONS)


def append_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append a table in two batches (rows loaded before and from 2024),
    keeping every duplicate, and read the result back. The first batch
    starts the table afresh, so a rerun rebuilds the same table in the same
    folder instead of leaving another copy behind."""
    txns = Tables(spark, base_dir).bank_txns
    path = job_dir(spark, "append_batches", base_dir)
    cut = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    txns.where(F.col("loaded_at") < cut).write.mode("overwrite").parquet(path)
    txns.where(F.col("loaded_at") >= cut).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def replace_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a table twice with overwrite: the second write replaces the first."""
    regions = Tables(spark, base_dir).regions
    path = job_dir(spark, "replace_table", base_dir)
    regions.write.mode("overwrite").parquet(path)
    regions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def temp_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep an intermediate result under a name for a later statement:
    monthly signed flows, then the customers with a negative month."""
    txns = Tables(spark, base_dir).bank_txns
    flows = (txns.groupBy("customer_id", F.last_day("txn_date").alias("end_date"))
                 .agg(F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount")))
                      .alias("flow")))
    name = f"monthly_flows_{uuid.uuid4().hex}"
    flows.createOrReplaceTempView(name)
    return spark.table(name).where(F.col("flow") < 0).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("negative_months"))


# --- projections, filters and subqueries -----------------------------------

def project_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """All menu columns plus a computed, named column."""
    menu = Tables(spark, base_dir).menu
    return menu.select("*", (F.col("price").cast("bigint") * 10).alias("base_points"))


def filter_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparisons on numbers, dates and strings: large 2023 ledger rows."""
    t = Tables(spark, base_dir).bank_txns
    return t.where((F.col("txn_amount") >= 900) & (F.col("txn_date") > F.lit(dt.date(2022, 12, 31)))
                   & (F.col("txn_date") <= F.lit(dt.date(2023, 12, 31)))
                   & (F.col("txn_type") != "refund"))


def filter_boolean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested AND / OR: big deposits or tiny purchases."""
    t = Tables(spark, base_dir).bank_txns
    return t.where(((F.col("txn_type") == "deposit") & (F.col("txn_amount") > 950))
                   | ((F.col("txn_type") == "purchase") & (F.col("txn_amount") < 5)))


def filter_in_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership in a literal list: paid plan starts."""
    return Tables(spark, base_dir).plan_changes.where(F.col("plan_id").isin(1, 2, 3))


def filter_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed range with column bounds: purchases in a member's first week."""
    t = Tables(spark, base_dir)
    pairs = t.purchases.join(t.members, "customer_id")
    return (pairs.where(F.col("order_date").between(F.col("join_date"),
                                                    F.date_add(F.col("join_date"), 6)))
                 .select("customer_id", "order_date", "product_id", "join_date"))


def filter_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """IS NULL / IS NOT NULL: allocations whose end is unknown, with a known start."""
    a = Tables(spark, base_dir).node_allocations
    return a.where(F.col("end_date").isNull() & F.col("start_date").isNotNull())


def case_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searched CASE, first match wins, no ELSE gives null: direction of
    each ledger row."""
    t = Tables(spark, base_dir).bank_txns
    direction = (F.when(F.col("txn_type") == "deposit", F.lit("in"))
                  .when(F.col("txn_type").isin("withdrawal", "purchase"), F.lit("out")))
    return t.select("customer_id", "txn_date", "txn_type", direction.alias("direction"))


def cte_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named intermediates feeding each other: deposit totals, then the
    customers above 10,000, then their count per number of deposits."""
    t = Tables(spark, base_dir).bank_txns
    deposits = (t.where(F.col("txn_type") == "deposit").groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("total")))
    big = deposits.where(F.col("total") > 10000)
    return big.groupBy("n").agg(F.count(F.lit(1)).alias("customers"))


def scalar_subquery(spark: SparkSession, base_dir: str) -> DataFrame:
    """An uncorrelated one-value subquery: customers whose deposit total is
    above the average deposit total."""
    t = Tables(spark, base_dir).bank_txns
    totals = (t.where(F.col("txn_type") == "deposit").groupBy("customer_id")
               .agg(F.sum("txn_amount").alias("total")))
    avg_total = totals.agg(F.avg("total")).scalar()
    return totals.where(F.col("total") > avg_total)


# --- joins -------------------------------------------------------------------

def join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equi-join: every priced purchase."""
    t = Tables(spark, base_dir)
    return (t.purchases.join(t.menu, "product_id")
             .select("customer_id", "order_date", "product_name", "price"))


def join_multiway_theta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three tables, equi keys plus an inequality: priced purchases made
    before the diner's enrolment."""
    t = Tables(spark, base_dir)
    return (t.purchases.join(t.menu, "product_id")
             .join(t.members, "customer_id")
             .where(F.col("order_date") < F.col("join_date"))
             .select("customer_id", "order_date", "product_name", "price", "join_date"))


def join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left join on one key: every plan change with its plan name, null for
    unknown codes."""
    t = Tables(spark, base_dir)
    return (t.plan_changes.join(t.plans, "plan_id", "left")
             .select("customer_id", "plan_id", "start_date", "plan_name"))


def join_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest rows on or after a per-key date, ties kept: each member's
    first purchase day on or after joining."""
    t = Tables(spark, base_dir)
    rows = asof_rows(t.purchases.select("customer_id", "order_date"),
                     t.members.select("customer_id", "join_date"), "customer_id",
                     "order_date", "join_date", side="on_or_after", pick="earliest")
    return rows.select("customer_id", "join_date", "order_date").distinct()


def join_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band join: ledger rows per amount band 0-99, 100-199, ..., 900-999
    (every band reported). The regular bands become a computed bucket key,
    so the join is an equi-join on a 10-row table, not a nested loop."""
    t = Tables(spark, base_dir).bank_txns
    b = F.col("id").cast("int")
    bands = spark.range(BAND_COUNT).select(b.alias("band"), (b * BAND_WIDTH).alias("lo"),
                                           (b * BAND_WIDTH + BAND_WIDTH - 1).alias("hi"))
    counts = (t.where(F.col("txn_amount").between(0, BAND_COUNT * BAND_WIDTH - 1))
               .groupBy((F.col("txn_amount") / BAND_WIDTH).cast("int").alias("band"))
               .agg(F.count(F.lit(1)).alias("n")))
    return (bands.join(counts, "band", "left")
            .select("lo", "hi", F.coalesce(F.col("n"), F.lit(0)).alias("txn_count")))


def join_existence(spark: SparkSession, base_dir: str) -> DataFrame:
    """A membership flag that neither drops nor multiplies rows: every
    purchase with whether the diner is enrolled."""
    t = Tables(spark, base_dir)
    ids = t.members.select("customer_id").distinct().withColumn("_m", F.lit(True))
    return (t.purchases.join(ids, "customer_id", "left")
             .select("customer_id", "order_date", "product_id",
                     F.coalesce(F.col("_m"), F.lit(False)).alias("is_member")))


def join_self(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two filtered views of one log paired by customer: first trial and
    first annual start of each subscriber having both, and the days between."""
    c = Tables(spark, base_dir).plan_changes
    trial = c.where(F.col("plan_id") == 0).groupBy("customer_id").agg(
        F.min("start_date").alias("trial_date"))
    annual = c.where(F.col("plan_id") == 3).groupBy("customer_id").agg(
        F.min("start_date").alias("annual_date"))
    return (trial.join(annual, "customer_id")
                 .withColumn("days", days_between(F.col("trial_date"), F.col("annual_date"))))


# --- aggregations --------------------------------------------------------------

def agg_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """GROUP BY a column and an expression: purchases per product and year."""
    p = Tables(spark, base_dir).purchases
    return p.groupBy("product_id", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("purchases"))


def agg_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """No keys: exactly one row, even when no row qualifies (refunds over
    a million)."""
    t = Tables(spark, base_dir).bank_txns
    rows = t.where((F.col("txn_type") == "refund") & (F.col("txn_amount") > 1_000_000))
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("txn_amount").alias("amount"))


def agg_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """COUNT(*) counts rows, COUNT(x) skips nulls."""
    t = Tables(spark, base_dir).bank_txns
    return t.agg(F.count(F.lit(1)).alias("all_rows"), F.count("txn_amount").alias("with_amount"),
                 F.count("txn_type").alias("with_type"))


def agg_count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct count: customers per transaction type."""
    t = Tables(spark, base_dir).bank_txns
    return t.groupBy("txn_type").agg(F.countDistinct("customer_id").alias("customers"))


def agg_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """SUM skips nulls and is null over no value: amount per customer."""
    t = Tables(spark, base_dir).bank_txns
    return t.groupBy("customer_id").agg(F.sum(F.col("txn_amount").cast("bigint")).alias("amount"))


def agg_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fractional mean and integer (truncated) mean per transaction type."""
    t = Tables(spark, base_dir).bank_txns
    return t.groupBy("txn_type").agg(
        F.avg("txn_amount").alias("avg_amount"),
        int_div(F.sum("txn_amount"), F.count("txn_amount")).alias("avg_amount_int"))


def agg_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last ledger date of each customer."""
    t = Tables(spark, base_dir).bank_txns
    return t.groupBy("customer_id").agg(F.min("txn_date").alias("first_date"),
                                        F.max("txn_date").alias("last_date"))


def agg_conditional(spark: SparkSession, base_dir: str) -> DataFrame:
    """SUM(CASE ...): a hand-made pivot and a signed sum per customer; a
    pivot cell with no matching row is null."""
    t = Tables(spark, base_dir).bank_txns
    amt = F.col("txn_amount").cast("bigint")
    return t.groupBy("customer_id").agg(
        F.sum(F.when(F.col("txn_type") == "deposit", amt)).alias("deposits"),
        F.sum(F.when(F.col("txn_type") == "withdrawal", amt)).alias("withdrawals"),
        F.sum(F.when(F.col("txn_type") == "purchase", amt)).alias("purchases"),
        F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount"))).alias("net"))


def agg_two_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregate, filter the groups, aggregate again: how many customers
    made n deposits, for customers with at least two."""
    t = Tables(spark, base_dir).bank_txns
    per = (t.where(F.col("txn_type") == "deposit").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("deposits")))
    return per.where(F.col("deposits") >= 2).groupBy("deposits").agg(
        F.count(F.lit(1)).alias("customers"))


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """SELECT DISTINCT: the (customer, region) pairs of the allocations."""
    return Tables(spark, base_dir).node_allocations.select("customer_id", "region_id").distinct()


# --- windows -------------------------------------------------------------------

def _monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir).bank_txns
    return (t.groupBy("customer_id", month_start(F.col("txn_date")).alias("month"))
             .agg(F.sum(F.col("txn_amount").cast("bigint")).alias("amount")))


def window_dense_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """DENSE_RANK within a partition: each customer's months ranked by
    ledger amount, largest first (ties share a rank)."""
    w = Window.partitionBy("customer_id").orderBy(F.desc_nulls_last("amount"))
    return _monthly_totals(spark, base_dir).withColumn("rank", F.dense_rank().over(w))


def window_over_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank by an aggregate: each diner's products ranked by purchase count."""
    p = Tables(spark, base_dir).purchases
    counts = p.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("purchases"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("purchases"))
    return counts.withColumn("rank", F.dense_rank().over(w))


def window_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """LEAD, null on the last row: each distinct plan start of a subscriber
    with the next one in time order."""
    c = Tables(spark, base_dir).plan_changes.where(F.col("plan_id").isNotNull())
    pos = compress(c, ["customer_id"], ["start_date", "plan_id"])
    nxt = with_next(pos, ["customer_id"], ["start_date", "plan_id"], ["plan_id", "start_date"])
    return nxt.select("customer_id", "plan_id", "start_date", "next_plan_id", "next_start_date")


def window_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """SUM over ROWS UNBOUNDED PRECEDING: each customer's cumulative ledger
    amount by month."""
    w = (Window.partitionBy("customer_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return _monthly_totals(spark, base_dir).withColumn("running_amount", F.sum("amount").over(w))


def window_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated percentile per group: median amount per type."""
    t = Tables(spark, base_dir).bank_txns
    return t.groupBy("txn_type").agg(F.percentile("txn_amount", 0.5).alias("median_amount"))


# --- sorting and top-k ---------------------------------------------------------

def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """ORDER BY a column descending: regions by name."""
    return Tables(spark, base_dir).regions.orderBy(F.desc("region_name"))


def top_per_group_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best rows per group, ties kept: the most used node(s) of each region."""
    a = Tables(spark, base_dir).node_allocations
    counts = a.groupBy("region_id", "node_id").agg(F.count(F.lit(1)).alias("allocations"))
    return top_per_group(counts, ["region_id"], [F.desc("allocations")])


# --- set operations and generated series ---------------------------------------

def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """UNION ALL keeps duplicates: ledger dates and allocation starts as
    one event list."""
    t = Tables(spark, base_dir)
    txns = t.bank_txns.select("customer_id", F.col("txn_date").alias("event_date"),
                              F.lit("txn").alias("kind"))
    alloc = t.node_allocations.select("customer_id", F.col("start_date").alias("event_date"),
                                      F.lit("allocation").alias("kind"))
    return txns.unionByName(alloc)


def bucket_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """A generated series of 30-day buckets 0-30, 31-60, ... covering the
    longest allocation interval with a known end."""
    a = Tables(spark, base_dir).node_allocations.where(
        F.col("end_date") < F.lit(dt.date(9999, 12, 31)))
    longest = a.agg(F.max(days_between(F.col("start_date"), F.col("end_date")))).scalar()
    n = F.greatest(F.lit(1), F.ceil(longest / F.lit(30)).cast("int"))
    series = spark.range(1).select(F.explode(F.sequence(F.lit(0), n - 1)).alias("b"))
    b = F.col("b")
    return series.select(F.when(b == 0, F.lit(0)).otherwise(b * 30 + 1).alias("start_period"),
                         ((b + 1) * 30).alias("end_period"))


def month_spine_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every region in use paired with every month end of the allocation
    starts' span."""
    a = Tables(spark, base_dir).node_allocations
    regions = a.select("region_id").distinct()
    return month_spine(regions, a.agg(F.min("start_date")).scalar(),
                       a.agg(F.max("start_date")).scalar())


# --- scalar functions ------------------------------------------------------------

def date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """YEAR and MONTH of a date: plan starts per year and month."""
    c = Tables(spark, base_dir).plan_changes
    return c.groupBy(F.year("start_date").alias("year"), F.month("start_date").alias("month")) \
            .agg(F.count(F.lit(1)).alias("starts"))


def date_add(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adding days and months: each enrolment's promotion end and first
    renewal date."""
    m = Tables(spark, base_dir).members
    return m.select("customer_id", "join_date",
                    F.date_add("join_date", 6).alias("promo_end"),
                    F.add_months("join_date", 1).alias("renewal"))


def date_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between two dates: length of each closed allocation."""
    a = Tables(spark, base_dir).node_allocations.where(
        F.col("end_date") < F.lit(dt.date(9999, 12, 31)))
    return a.select("customer_id", "start_date", "end_date",
                    days_between(F.col("start_date"), F.col("end_date")).alias("days"))


def month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month end of a date: purchases per month end."""
    p = Tables(spark, base_dir).purchases
    return p.groupBy(F.last_day("order_date").alias("end_date")).agg(
        F.count(F.lit(1)).alias("purchases"))


def arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    """+, -, *, unary minus, integer division (toward zero), remainder and
    fractional division per deposit customer."""
    t = Tables(spark, base_dir).bank_txns.where(F.col("txn_type") == "deposit")
    per = t.groupBy("customer_id").agg(F.sum("txn_amount").alias("total"),
                                       F.count(F.lit(1)).alias("n"))
    return per.select("customer_id", "total", "n",
                      (-F.col("total")).alias("negated"),
                      (F.col("total") * 2 - F.col("n") + 1).alias("mixed"),
                      int_div(F.col("total"), F.col("n")).alias("int_mean"),
                      (F.col("total") % F.col("n")).alias("remainder"),
                      (F.col("total") / F.col("n")).alias("mean"))


def cast_coerce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Casts and typed literals: plan starts from 2023 on (a date literal),
    with the plan code as a double and the date as text."""
    c = Tables(spark, base_dir).plan_changes
    return (c.where(F.col("start_date") >= F.lit("2023-01-01").cast("date"))
             .select("customer_id", F.col("plan_id").cast("double").alias("plan_code"),
                     F.col("start_date").cast("string").alias("start_text")))


def coalesce_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """COALESCE(x, 0): amount per type with missing amounts counted as 0."""
    t = Tables(spark, base_dir).bank_txns
    return t.groupBy("txn_type").agg(
        F.sum(F.coalesce(F.col("txn_amount").cast("bigint"), F.lit(0))).alias("amount"),
        F.sum(F.when(F.col("txn_amount").isNull(), 1).otherwise(0)).alias("missing"))

