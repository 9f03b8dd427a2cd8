"""Loading, appending, merging and feed validation."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from custlens.sources import feed, loaders, versioned
from custlens.sources.tables import Tables, read_table

from .conftest import data_root
from .oracle import rows_of


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="custlens-t-")


def test_load_tables_replaces_and_keeps_rows(spark):
    src = os.path.join(data_root(), "odd")
    target = _scratch()
    for _ in range(2):
        out = loaders.load_tables(spark, src, target, loaders.BANK_TABLES)
        counts = {r["table_name"]: r["row_count"] for r in out.collect()}
    for name in loaders.BANK_TABLES:
        assert counts[name] == spark.read.parquet(f"{src}/{name}.parquet").count()
        assert rows_of(read_table(spark, target, name)) == rows_of(read_table(spark, src, name))
    # the open interval end survives the load
    assert read_table(spark, target, "node_allocations").where(
        F.col("end_date") == F.lit(dt.date(9999, 12, 31))).count() > 0


def test_append_ledger_batches_resumes_without_duplicates(spark):
    txns = Tables(spark, os.path.join(data_root(), "odd")).bank_txns
    root = _scratch()
    ledger, state = f"{root}/ledger", f"{root}/state"
    loaders.append_ledger_batches(spark, txns, ledger, state, days_per_batch=120, max_batches=2)
    partial = loaders.read_ledger(spark, ledger).count()
    assert 0 < partial < txns.count()
    out = loaders.append_ledger_batches(spark, txns, ledger, state, days_per_batch=120)
    again = loaders.append_ledger_batches(spark, txns, ledger, state, days_per_batch=120)
    assert rows_of(loaders.read_ledger(spark, ledger)) == rows_of(txns)
    assert rows_of(out) == rows_of(again)
    assert sum(r["rows_appended"] for r in out.collect()) == txns.count()


def test_merge_plan_changes_is_idempotent(spark):
    changes = Tables(spark, os.path.join(data_root(), "odd")).plan_changes
    root = _scratch()
    first = rows_of(loaders.merge_plan_changes(spark, changes, root, days_per_batch=100))
    second = rows_of(loaders.merge_plan_changes(spark, changes, root, days_per_batch=100))
    expect = rows_of(changes.groupBy("customer_id", "plan_id", "start_date")
                     .agg(F.min("loaded_at").alias("first_loaded_at")))
    assert first == second == expect


def _files(spark, root: str) -> set[str]:
    return set(spark.read.parquet(root).inputFiles())


def test_merge_plan_changes_writes_only_new_days(spark):
    changes = Tables(spark, os.path.join(data_root(), "odd")).plan_changes
    root = _scratch()
    log, state = f"{root}/log", f"{root}/days"
    merge = lambda rows: rows_of(loaders.merge_plan_changes(spark, rows, log, days_per_batch=400, state_dir=state))
    merge(changes.where(F.col("loaded_at") < F.lit(dt.datetime(2023, 1, 1))))
    early = _files(spark, log)
    full = merge(changes)
    after = _files(spark, log)
    assert early < after  # earlier files stay as they are
    assert merge(changes) == full and _files(spark, log) == after
    assert full == rows_of(changes.groupBy("customer_id", "plan_id", "start_date").agg(F.min("loaded_at").alias("first_loaded_at")))


def test_members_without_news_write_nothing_and_many_files_are_merged(spark, monkeypatch):
    members = Tables(spark, os.path.join(data_root(), "odd")).members
    root = _scratch()
    table = rows_of(loaders.upsert_members(spark, members, root))
    files = _files(spark, root)
    assert rows_of(loaders.upsert_members(spark, members, root)) == table and _files(spark, root) == files
    monkeypatch.setattr(loaders, "MOST_FILES", 1)
    earlier = members.limit(1).select("customer_id", F.lit(dt.date(1999, 1, 1)).alias("join_date"))
    loaders.upsert_members(spark, earlier, root)
    assert versioned.latest_version(spark, root) == 1
    assert rows_of(loaders.upsert_members(spark, members, root)) == rows_of(
        members.unionByName(earlier).groupBy("customer_id").agg(F.min("join_date").alias("join_date")))


def test_upsert_members_keeps_first_enrolment(spark):
    # made-up enrolment rows for the test, including case and blank variants
    rows = [("cus_a", dt.date(2023, 5, 1)), ("cus_a", dt.date(2022, 1, 1)),
            ("CUS_A", dt.date(2021, 1, 1)), ("cus_a ", None), ("cus_b", None)]
    df = spark.createDataFrame(rows, "customer_id string, join_date date")
    root = _scratch()
    loaders.upsert_members(spark, df.limit(2), root)
    out = loaders.upsert_members(spark, df, root)
    assert rows_of(out) == sorted([("cus_a", dt.date(2022, 1, 1)), ("CUS_A", dt.date(2021, 1, 1)),
                                   ("cus_a ", None), ("cus_b", None)],
                                  key=lambda r: (r[0], str(r[1])))


def test_feed_validation_rules(spark):
    # made-up feed lines for the test, one per rule
    lines = [
        (1, " 42 ", "2024-02-29", "Deposit ", "100"),
        (2, "", "2024-01-01", "deposit", "1"),
        (3, "1234567890123456789", "2024-01-01", "deposit", "1"),
        (4, "7", "2024-02-30", "deposit", "1"),
        (5, "7", "03/01/2024", "deposit", "1"),
        (6, "7", "2024-01-01", "refund", "1"),
        (7, "7", "2024-01-01", "purchase", "12.50"),
        (8, "7", "2024-01-01", "purchase", "-40"),
        (9, "7", "2024-01-01", "purchase", "2147483648"),
        (10, "7", "2024-01-01", "purchase", "2147483647"),
        (11, "7", "2024-01-01", "withdrawal", "1,250"),
        (12, "x", "bad", "bad", "bad"),
    ]
    df = spark.createDataFrame(lines, "feed_row_id long, customer_id string, txn_date string, "
                                      "txn_type string, txn_amount string")
    got = {r["feed_row_id"]: r["failed_field"] for r in feed.classify(df).collect()}
    assert got == {1: None, 2: "customer_id", 3: "customer_id", 4: "txn_date", 5: "txn_date",
                   6: "txn_type", 7: "txn_amount", 8: "txn_amount", 9: "txn_amount", 10: None,
                   11: "txn_amount", 12: "customer_id"}
    typed = {r["feed_row_id"]: tuple(r)[1:] for r in feed.typed_rows(feed.classify(df)).collect()}
    assert typed[1] == (42, dt.date(2024, 2, 29), "deposit", 100)
    assert typed[10] == (7, dt.date(2024, 1, 1), "purchase", 2147483647)


def test_ingest_ledger_feed_places_every_line_once(spark):
    lines = Tables(spark, os.path.join(data_root(), "odd")).ledger_feed
    root = _scratch()
    first = feed.ingest_ledger_feed(lines, f"{root}/ok", f"{root}/bad").count()
    out = feed.ingest_ledger_feed(lines, f"{root}/ok", f"{root}/bad")
    ok = spark.read.parquet(f"{root}/ok").select("feed_row_id")
    bad = spark.read.parquet(f"{root}/bad").select("feed_row_id")
    assert ok.count() + bad.count() == lines.count()
    assert ok.union(bad).distinct().count() == lines.count()
    assert out.count() == ok.count() == first


def test_ingest_ledger_feed_in_parts_of_a_day(spark):
    """Files of one received day ingested in two runs, then everything
    again: no line is lost by the second run or written twice."""
    lines = Tables(spark, os.path.join(data_root(), "odd")).ledger_feed
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    early = lines.where(F.col("file_name").isin(files[: len(files) // 2]))
    late = lines.where(~F.col("file_name").isin(files[: len(files) // 2]))
    shared_days = (early.select(F.to_date("received_at").alias("d")).distinct()
                   .intersect(late.select(F.to_date("received_at").alias("d")).distinct()))
    assert shared_days.count() > 0
    root = _scratch()
    feed.ingest_ledger_feed(early, f"{root}/ok", f"{root}/bad")
    second = feed.ingest_ledger_feed(late, f"{root}/ok", f"{root}/bad")
    valid_late = feed.typed_rows(feed.classify(late)).count()
    assert second.count() == valid_late
    feed.ingest_ledger_feed(lines, f"{root}/ok", f"{root}/bad")
    ok = spark.read.parquet(f"{root}/ok").select("feed_row_id")
    bad = spark.read.parquet(f"{root}/bad").select("feed_row_id")
    assert ok.count() + bad.count() == lines.count()
    assert ok.union(bad).distinct().count() == lines.count()
    assert ok.count() == feed.typed_rows(feed.classify(lines)).count()


def test_ingest_ledger_feed_checks_only_the_feeds_days(spark):
    """The already-written check prunes the output to the feed's received
    days instead of reading every earlier day."""
    import contextlib
    import io

    lines = Tables(spark, os.path.join(data_root(), "odd")).ledger_feed
    root = _scratch()
    feed.ingest_ledger_feed(lines, f"{root}/ok", f"{root}/bad")
    days = [lines.first().received_at.date()]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        feed._existing(spark, f"{root}/ok", days).explain("formatted")
    plan = buf.getvalue()
    assert re.search(r"PartitionFilters: \[.*\(received_day#\d+ (IN|=) ", plan), plan


def test_rows_that_arrive_later_on_a_finished_day_are_kept(spark):
    """One arrival day split over two runs, with rows made up for the test."""
    day = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    txns = spark.createDataFrame(
        [(1, day.date(), "deposit", 10, day.replace(hour=9)), (1, day.date(), "deposit", 10, day.replace(hour=9)),
         (2, day.date(), "purchase", 5, day.replace(hour=18))],
        "customer_id long, txn_date date, txn_type string, txn_amount int, loaded_at timestamp")
    changes = txns.select("customer_id", F.lit(1).alias("plan_id"), F.col("txn_date").alias("start_date"), "loaded_at")
    root = _scratch()
    for seen in (txns.where("customer_id = 1"), txns, txns):
        loaders.append_ledger_batches(spark, seen, f"{root}/ledger", f"{root}/days")
        assert rows_of(loaders.read_ledger(spark, f"{root}/ledger")) == rows_of(seen)
    for seen in (changes.where("customer_id = 1"), changes, changes):
        log = loaders.merge_plan_changes(spark, seen, f"{root}/log", state_dir=f"{root}/merged")
        assert log.count() == seen.select("customer_id").distinct().count()


def test_empty_tables_give_empty_results_and_then_fill(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    root = _scratch()
    assert loaders.append_ledger_batches(spark, t.bank_txns.limit(0), f"{root}/a", f"{root}/b").collect() == []
    assert loaders.upsert_members(spark, t.members.limit(0), f"{root}/members").collect() == []
    full = loaders.upsert_members(spark, t.members, f"{root}/members")
    assert full.count() == t.members.select("customer_id").distinct().count()


def test_fields_that_end_in_a_line_break_are_quarantined(spark):
    """Made-up lines with the line ends of another system."""
    lines = [(1, "42\n", "2024-01-01", "deposit", "1"), (2, "42", "2024-01-01\r", "deposit", "1"),
             (3, "42", "2024-01-01", "deposit", "300\r")]
    df = spark.createDataFrame(lines, "feed_row_id long, customer_id string, txn_date string, txn_type string, txn_amount string")
    assert {r.feed_row_id: r.failed_field for r in feed.classify(df).collect()} == {
        1: "customer_id", 2: "txn_date", 3: "txn_amount"}
