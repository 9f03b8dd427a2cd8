"""Streaming versions of the ledger, subscription and loyalty questions.

Every function takes a streaming DataFrame of arriving rows and a state
folder, runs the stream to the end of the available input, and returns the
current result. The final result equals the batch question over all rows,
whatever the batch boundaries, arrival order or restarts.

The additive questions are Structured Streaming aggregations in update
mode: Spark keeps the per-key state in its state store, checkpointed with
the query's progress, and each micro-batch writes only the keys it changed
(:class:`~custlens.streaming.sinks.UpdateLog`). Without a watermark every
key stays in state, so a row of any lateness still corrects its key. For
large state, run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk instead of executor memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import utc_date
from custlens.functions.money import DEBIT_TYPES
from custlens.plans import ledger, loyalty
from custlens.sources import feed, versioned
from custlens.streaming.sinks import UpdateLog, run_to_end

LATENESS_DAYS = 7
# Batches between snapshots of an aggregation's result table.
SNAPSHOT_EVERY = 100


def _sum_by(keys, cols):
    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    return combine


def _aggregate(spark: SparkSession, aggregated: DataFrame, keys, state: str) -> DataFrame:
    """Run a streaming aggregation to the end of the input; its current table."""
    sink = UpdateLog(f"{state}/table", keys, snapshot_every=SNAPSHOT_EVERY)
    run_to_end(aggregated, sink, f"{state}/checkpoint", output_mode="update")
    table = sink.table(spark)
    return spark.createDataFrame([], aggregated.schema) if table is None else table


def txn_type_summary(spark: SparkSession, stream: DataFrame, state: str) -> DataFrame:
    """Running rows and amount per exact transaction type."""
    return _aggregate(spark, ledger.txn_type_summary(stream), ["txn_type"], state)


def closing_balance(spark: SparkSession, stream: DataFrame, state: str,
                    first_month: str | dt.date = ledger.FIRST_MONTH) -> DataFrame:
    """Monthly closing balances kept current: batches update per-(customer,
    month) flows; a late row changes its month's flow and, through the
    running sum, every later balance."""
    flows = _aggregate(spark, ledger.monthly_flows(stream), ["customer_id", "end_date"], state)
    return ledger.closing_balances(flows, first_month)


def monthly_active_customers(spark: SparkSession, stream: DataFrame, state: str,
                             at_least: bool = False) -> DataFrame:
    """Month-number activity kept current from per-(customer, month number)
    type counts; a group can start and stop qualifying as rows arrive."""
    counts = _aggregate(spark, ledger.activity_counts(stream), ["customer_id", "months"], state)
    return ledger.active_from_counts(counts, at_least)


def current_plan(spark: SparkSession, stream: DataFrame, plans: DataFrame,
                 state: str) -> DataFrame:
    """Each subscriber's current plan (latest start date, then highest plan
    id) upserted per batch; a late row with an earlier start never wins."""
    known = stream.join(plans.select("plan_id"), "plan_id")
    latest = known.groupBy("customer_id").agg(
        F.max(F.struct("start_date", "plan_id")).alias("current"))
    cur = _aggregate(spark, latest, ["customer_id"], state)
    return (cur.select("customer_id", F.col("current.plan_id").alias("plan_id"),
                       F.col("current.start_date").alias("start_date"))
               .join(plans.select("plan_id", "plan_name"), "plan_id")
               .select("customer_id", "plan_id", "plan_name", "start_date"))


def loyalty_points(spark: SparkSession, stream: DataFrame, menu: DataFrame,
                   members: DataFrame, state: str) -> DataFrame:
    """Diner points kept current; menu and members are fixed lookups joined
    to each arriving purchase."""
    points = loyalty.item_points(stream, menu, members).groupBy("customer_id").agg(
        F.sum("points").alias("total_points"))
    return _aggregate(spark, points, ["customer_id"], state)


def on_time(txn_date, loaded_at, lateness_days: int = LATENESS_DAYS):
    """Arrived before 00:00 UTC of txn_date + lateness_days + 1."""
    deadline = F.date_add(txn_date, lateness_days + 1)
    return utc_date(loaded_at) < deadline


class DailyTotalsSink:
    """Per-day totals of on-time rows, late rows to a side table, and each
    day emitted once to a final table when no on-time row can still come.

    Arrival progress is the latest ``loaded_at`` seen; a day is final once
    progress reaches its on-time deadline.
    """

    def __init__(self, state: str, lateness_days: int = LATENESS_DAYS,
                 debit_types=DEBIT_TYPES):
        self.state = state
        self.lateness = lateness_days
        self.debit_types = list(debit_types)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ok = on_time(F.col("txn_date"), F.col("loaded_at"), self.lateness)
        late = batch.where(~ok)
        (late.withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{self.state}/late_rows"))
        amt = F.col("txn_amount").cast("bigint")
        t = F.col("txn_type")
        part = (batch.where(ok).groupBy("txn_date")
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     F.coalesce(F.sum(F.when(t == "deposit", amt)), F.lit(0)).alias("deposit_total"),
                     F.coalesce(F.sum(F.when(t.isin(self.debit_types), amt)), F.lit(0))
                      .alias("debit_total")))
        totals_root = f"{self.state}/totals"
        prev = versioned.read_latest(spark, totals_root, below=batch_id)
        merged = part if prev is None else _sum_by(
            ["txn_date"], ["txn_count", "deposit_total", "debit_total"])(prev.unionByName(part))
        versioned.write_version(merged, totals_root, batch_id)
        # arrival progress before and after this batch
        progress_root = f"{self.state}/progress"
        before = versioned.read_latest(spark, progress_root, below=batch_id)
        seen = batch.agg(F.max(utc_date(F.col("loaded_at"))).alias("day"))
        now = seen if before is None else before.unionByName(seen).agg(F.max("day").alias("day"))
        versioned.write_version(now, progress_root, batch_id)
        deadline = F.date_add(F.col("txn_date"), self.lateness + 1)
        now_day = versioned.read_version(spark, progress_root, batch_id).agg(F.max("day")).scalar()
        final = versioned.read_version(spark, totals_root, batch_id).where(deadline <= now_day)
        if before is not None:
            before_day = before.agg(F.max("day")).scalar()
            final = final.where(deadline > before_day)
        (final.withColumn("batch_id", F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(f"{self.state}/final_days"))

    def totals(self, spark: SparkSession) -> DataFrame:
        """The totals so far; an empty table before the first batch."""
        found = versioned.read_latest(spark, f"{self.state}/totals")
        columns = "txn_date date, txn_count long, deposit_total long, debit_total long"
        return spark.createDataFrame([], columns) if found is None else found


def daily_ledger_totals_on_time(spark: SparkSession, stream: DataFrame, state: str,
                                lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Daily deposit and debit totals of rows that arrived on time."""
    sink = DailyTotalsSink(state, lateness_days)
    run_to_end(stream, sink, f"{state}/checkpoint")
    return sink.totals(spark).select("txn_date", "txn_count", "deposit_total", "debit_total")


class FeedSink:
    """Validate feed lines per batch: valid lines to the ledger sink,
    invalid ones to quarantine, both written as partition ``batch_id`` so a
    re-run batch replaces its own output."""

    def __init__(self, state: str):
        self.state = state

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify(batch).withColumn("batch_id", F.lit(batch_id))
        for df, path in ((feed.typed_rows(classified, ("batch_id",)), "ledger"),
                         (feed.quarantined(classified, ("batch_id",)), "quarantine")):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("batch_id").parquet(f"{self.state}/{path}"))


def ledger_feed(spark: SparkSession, stream: DataFrame, state: str) -> DataFrame:
    """Consume the feed exactly once; returns the ledger sink's rows."""
    run_to_end(stream, FeedSink(state), f"{state}/checkpoint")
    columns = "feed_row_id long, customer_id long, txn_date date, txn_type string, txn_amount int"
    try:
        return spark.read.schema(columns).parquet(f"{state}/ledger").select(*feed.LEDGER_COLUMNS)
    except AnalysisException as error:  # nothing has arrived yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)
