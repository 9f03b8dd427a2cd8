"""Streaming jobs: fed in several arrival batches with a stop and restart
in between, each must end with exactly the batch answer."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from custlens.plans import ledger, loyalty
from custlens.sources import feed
from custlens.sources.tables import Tables
from custlens.streaming import jobs as streaming
from custlens.streaming.sinks import UpdateLog
from custlens.streaming.sources import table_stream

from .conftest import data_root
from .oracle import rows_of

FIRST_MONTH = "2022-01-31"


@pytest.fixture(scope="module")
def odd(spark):
    return Tables(spark, os.path.join(data_root(), "odd"))


def _staged(df, order_col: str, parts: int = 4) -> list[str]:
    """Write ``df`` as ``parts`` files in arrival order; return their paths."""
    stage = tempfile.mkdtemp(prefix="custlens-stage-")
    df.repartitionByRange(parts, order_col).write.mode("overwrite").parquet(f"{stage}/out")
    return sorted(glob.glob(f"{stage}/out/part-*.parquet"))


def _run_in_two_steps(spark, files, name, run):
    """Deliver the first half of the files, run, deliver the rest, restart."""
    drop = tempfile.mkdtemp(prefix="custlens-drop-")
    state = tempfile.mkdtemp(prefix="custlens-state-")
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        shutil.copy(f, f"{drop}/{i:03d}.parquet")
    run(table_stream(spark, drop, name, pattern="*.parquet", max_files_per_trigger=1), state)
    for i, f in enumerate(files[half:], start=half):
        shutil.copy(f, f"{drop}/{i:03d}.parquet")
    stream = table_stream(spark, drop, name, pattern="*.parquet", max_files_per_trigger=1)
    return run(stream, state)


def test_txn_type_summary(spark, odd):
    files = _staged(odd.bank_txns, "loaded_at")
    got = _run_in_two_steps(spark, files, "bank_txns",
                            lambda s, st: streaming.txn_type_summary(spark, s, st))
    assert rows_of(got) == rows_of(ledger.txn_type_summary(odd.bank_txns))


def test_closing_balance_with_late_rows(spark, odd):
    files = _staged(odd.bank_txns, "loaded_at")
    got = _run_in_two_steps(spark, files, "bank_txns",
                            lambda s, st: streaming.closing_balance(spark, s, st, FIRST_MONTH))
    assert rows_of(got) == rows_of(ledger.monthly_closing_balance(odd.bank_txns, FIRST_MONTH))


def test_closing_balance_with_a_snapshot_every_batch(spark, odd, monkeypatch):
    monkeypatch.setattr(streaming, "SNAPSHOT_EVERY", 1)
    files = _staged(odd.bank_txns, "loaded_at")
    got = _run_in_two_steps(spark, files, "bank_txns",
                            lambda s, st: streaming.closing_balance(spark, s, st, FIRST_MONTH))
    assert rows_of(got) == rows_of(ledger.monthly_closing_balance(odd.bank_txns, FIRST_MONTH))


def test_monthly_active_customers(spark, odd):
    files = _staged(odd.bank_txns, "loaded_at")
    got = _run_in_two_steps(spark, files, "bank_txns",
                            lambda s, st: streaming.monthly_active_customers(spark, s, st))
    assert rows_of(got) == rows_of(ledger.monthly_active_customers(odd.bank_txns))


def test_current_plan(spark, odd):
    files = _staged(odd.plan_changes, "loaded_at")
    got = _run_in_two_steps(spark, files, "plan_changes",
                            lambda s, st: streaming.current_plan(spark, s, odd.plans, st))
    known = odd.plan_changes.join(odd.plans.select("plan_id", "plan_name"), "plan_id")
    cur = known.groupBy("customer_id").agg(
        F.max(F.struct("start_date", "plan_id", "plan_name")).alias("c"))
    want = cur.select("customer_id", "c.plan_id", "c.plan_name", "c.start_date")
    assert rows_of(got) == rows_of(want)


def test_loyalty_points(spark, odd):
    files = _staged(odd.purchases, "loaded_at")
    got = _run_in_two_steps(
        spark, files, "purchases",
        lambda s, st: streaming.loyalty_points(spark, s, odd.menu, odd.members, st))
    assert rows_of(got) == rows_of(loyalty.loyalty_points(odd.purchases, odd.menu, odd.members))


def test_daily_totals_on_time(spark, odd):
    files = _staged(odd.bank_txns, "loaded_at")
    state_holder = {}

    def run(stream, state):
        state_holder["state"] = state
        return streaming.daily_ledger_totals_on_time(spark, stream, state)

    got = _run_in_two_steps(spark, files, "bank_txns", run)
    txns = odd.bank_txns
    ok = streaming.on_time(F.col("txn_date"), F.col("loaded_at"))
    amt = F.col("txn_amount").cast("bigint")
    want = (txns.where(ok).groupBy("txn_date")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.coalesce(F.sum(F.when(F.col("txn_type") == "deposit", amt)), F.lit(0)),
                 F.coalesce(F.sum(F.when(F.col("txn_type").isin("withdrawal", "purchase"), amt)),
                            F.lit(0))))
    assert rows_of(got) == rows_of(want)
    state = state_holder["state"]
    late = spark.read.parquet(f"{state}/late_rows")
    assert late.count() == txns.where(~ok).count()
    final = spark.read.parquet(f"{state}/final_days")
    assert final.count() == final.select("txn_date").distinct().count()


def test_ledger_feed_exactly_once(spark, odd):
    files = _staged(odd.ledger_feed, "received_at")
    got = _run_in_two_steps(spark, files, "ledger_feed",
                            lambda s, st: streaming.ledger_feed(spark, s, st))
    want = feed.typed_rows(feed.classify(odd.ledger_feed))
    assert rows_of(got) == rows_of(want)


def test_update_log_replayed_batch_counts_once(spark):
    """A micro-batch written again (a retry) replaces its own rows, and each
    key shows its value from the latest batch that changed it."""
    from custlens.streaming.sinks import UpdateLog

    log = UpdateLog(tempfile.mkdtemp(prefix="custlens-log-"), ["k"])
    assert log.table(spark) is None
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 5)], "k string, n bigint")
    second = spark.createDataFrame([("a", 3)], "k string, n bigint")
    log(first, 0)
    log(first, 0)
    log(second, 1)
    log(second, 1)
    got = {r["k"]: r["n"] for r in log.table(spark).collect()}
    assert got == {"a": 3, "b": 2, None: 5}
    assert log.table(spark).count() == 3


def test_update_log_snapshots_give_the_same_table(spark):
    """With a snapshot every two batches, replays included, the table is the
    latest value per key, and readers start from the last snapshot."""
    from custlens.streaming.sinks import UpdateLog

    root = tempfile.mkdtemp(prefix="custlens-log-")
    log = UpdateLog(root, ["k"], snapshot_every=2)
    plain = UpdateLog(tempfile.mkdtemp(prefix="custlens-log-"), ["k"], snapshot_every=0)
    batches = [[("a", 1), ("b", 2), (None, 5)], [("a", 3)], [("b", 7)], [("c", 1)], [("a", 9)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, n bigint")
        log(df, i)
        plain(df, i)
        if i in (1, 3):
            log(df, i)
    want = {"a": 9, "b": 7, None: 5, "c": 1}
    assert {r["k"]: r["n"] for r in log.table(spark).collect()} == want
    assert {r["k"]: r["n"] for r in plain.table(spark).collect()} == want
    listed = {r[0] for r in spark.read.parquet(f"{root}/snapshots").collect()}
    assert listed == {1, 3}
    snapshot = {r["k"]: r["n"] for r in spark.read.parquet(f"{root}/snapshot-3").collect()}
    assert snapshot == {"a": 3, "b": 7, None: 5, "c": 1}


def test_late_rows_first_and_feeds_without_valid_lines(spark):
    """Streams whose first files give no result; the rows are made up."""
    import datetime as dt
    import tempfile

    from custlens.sources.tables import SCHEMAS
    from custlens.streaming import jobs as streaming

    root = tempfile.mkdtemp(prefix="custlens-t-")
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    row = lambda late: spark.createDataFrame(
        [(1, day.date(), "deposit", 10, day + dt.timedelta(days=30 * late))], SCHEMAS["bank_txns"])
    stream = lambda name: spark.readStream.schema(SCHEMAS[name]).parquet(f"{root}/{name}")
    row(1).write.mode("append").parquet(f"{root}/bank_txns")
    totals = lambda: streaming.daily_ledger_totals_on_time(spark, stream("bank_txns"), f"{root}/state").collect()
    assert totals() == []
    row(0).write.mode("append").parquet(f"{root}/bank_txns")
    assert [r.txn_count for r in totals()] == [1]

    line = (1, "f", 1, "x", "x", "x", "x", day)
    spark.createDataFrame([line], SCHEMAS["ledger_feed"]).write.parquet(f"{root}/ledger_feed")
    assert streaming.ledger_feed(spark, stream("ledger_feed"), f"{root}/feed").collect() == []
    spark.createDataFrame([], SCHEMAS["bank_txns"]).limit(0).write.parquet(f"{root}/none/bank_txns")
    nothing = spark.readStream.schema(SCHEMAS["bank_txns"]).option("pathGlobFilter", "*.none").parquet(f"{root}/none/bank_txns")
    assert streaming.closing_balance(spark, nothing, f"{root}/balances").collect() == []


def test_a_micro_batch_writes_few_files(spark, tmp_path):
    sink = UpdateLog(str(tmp_path), ["key"], files_per_batch=2)
    sink(spark.range(100).select(F.col("id").alias("key"), F.lit(1).alias("n")).repartition(50), 0)
    assert len(spark.read.parquet(f"{tmp_path}/updates").inputFiles()) <= 2 and sink.table(spark).count() == 100
