"""Jobs that load, append and merge the warehouse tables.

* ``load_tables`` replaces typed copies of delivered tables (repeatable).
* ``append_ledger_batches`` appends the ledger in arrival-day batches and
  resumes after a stop without appending a finished day twice.
* ``merge_plan_changes`` and ``upsert_members`` keep keyed tables whose
  final state does not depend on batch order or reruns.

Writes are whole Spark jobs; a run writes a month of arrival
days per job, so a stop loses little, and never more jobs than there are
calendar days, whatever the data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import utc_date
from custlens.sources import versioned
from custlens.sources.tables import SCHEMAS, conform, read_and_cast, read_table, table_path

LOYALTY_TABLES = ("menu", "purchases", "members")
SUBSCRIPTION_TABLES = ("plans", "plan_changes")
BANK_TABLES = ("regions", "node_allocations", "bank_txns")


# Processed arrival days with the number of rows that they had.
DAY_STATE = "batch_day date, row_count long"


def load_tables(spark: SparkSession, source_dir: str, target_dir: str,
                names: Sequence[str]) -> DataFrame:
    """Write each named table below ``target_dir`` with its declared types,
    replacing any earlier load; no row is dropped or changed.

    Returns (table_name, row_count), counted from the written tables.
    """
    for name in names:
        (read_and_cast(spark, source_dir, name)
         .write.mode("overwrite").parquet(table_path(target_dir, name)))
    counts = [read_table(spark, target_dir, name)
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def arrival_days(df: DataFrame, ts_col: str = "loaded_at") -> list[dt.date]:
    """Distinct UTC arrival days, ascending (at most one per calendar day)."""
    rows = df.select(utc_date(F.col(ts_col)).alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows]


def _chunks(days: list[dt.date], days_per_batch: int) -> Iterable[list[dt.date]]:
    for i in range(0, len(days), days_per_batch):
        yield days[i:i + days_per_batch]


def _arrived_within(df: DataFrame, days: list[dt.date], ts_col: str) -> DataFrame:
    """Rows whose UTC arrival day is one of ``days`` (a contiguous run of the
    distinct days); written as a timestamp range so it reaches the scan."""
    lo = _day_start(days[0])
    hi = _day_start(days[-1] + dt.timedelta(days=1))
    return df.where((F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi)))


def pending_days(spark: SparkSession, df: DataFrame, state_dir: str,
                 ts_col: str = "loaded_at") -> dict[dt.date, int]:
    """UTC arrival days whose row count differs from the one recorded when
    they were last processed, ascending, with their row counts. A day on
    which rows still arrive is thus pending again."""
    counts = df.groupBy(utc_date(F.col(ts_col)).alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy("d").collect()
    try:
        recorded = spark.read.schema(DAY_STATE).parquet(state_dir)
        done = {r["batch_day"]: r["row_count"]
                for r in recorded.groupBy("batch_day").agg(F.max("row_count").alias("row_count")).collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        done = {}
    return {r["d"]: r["n"] for r in counts if done.get(r["d"]) != r["n"]}


def append_ledger_batches(spark: SparkSession, txns: DataFrame, ledger_dir: str,
                          state_dir: str, days_per_batch: int = 31,
                          max_batches: int | None = None) -> DataFrame:
    """Append ledger rows in arrival-day order, resumable and exactly once.

    Each UTC arrival day is one batch, written as its own ``batch_day=``
    partition that a rewrite replaces whole. Pending days are written in
    ascending order, ``days_per_batch`` days per write job; after each job
    its days and their row counts are recorded in ``state_dir``. ``txns``
    holds all rows so far: a day with more rows than recorded is rewritten
    whole, as is a day that a stop left unfinished, so no row is lost or
    appended twice and identical rows are all kept. ``max_batches`` stops
    after that many write jobs (a planned pause).

    Rows are range-partitioned on (batch_day, loaded_at) before the write,
    so each task holds a contiguous stretch of arrivals and writes few day
    folders, however the input files are ordered.

    Returns (batch_day, rows_appended) read back from the ledger.
    """
    todo = pending_days(spark, txns, state_dir)
    for i, days in enumerate(_chunks(list(todo), days_per_batch)):
        if max_batches is not None and i >= max_batches:
            break
        batch = (_arrived_within(txns, days, "loaded_at")
                 .withColumn("batch_day", utc_date(F.col("loaded_at")))
                 .where(F.col("batch_day").isin(days))
                 .repartitionByRange("batch_day", "loaded_at"))
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_day").parquet(ledger_dir))
        _record_days(spark, state_dir, {d: todo[d] for d in days})
    return ledger_batches(spark, ledger_dir, state_dir)


def ledger_batches(spark: SparkSession, ledger_dir: str, state_dir: str) -> DataFrame:
    """(batch_day, rows_appended) of the finished days."""
    try:
        finished = spark.read.schema(DAY_STATE).parquet(state_dir).select("batch_day").distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "batch_day date, rows_appended long")
    counts = (spark.read.parquet(ledger_dir).groupBy("batch_day")
              .agg(F.count(F.lit(1)).alias("rows_appended")))
    return counts.join(finished, "batch_day", "left_semi")


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The appended ledger with the bank_txns columns and types."""
    return conform(spark.read.parquet(ledger_dir), SCHEMAS["bank_txns"])


PLAN_LOG_KEY = ("customer_id", "plan_id", "start_date")


#: Files that a keyed table may collect before its parts are merged.
MOST_FILES = 1_000


def _minimum(rows: DataFrame) -> DataFrame:
    """One row per key: the minimum of the last column over all others."""
    *keys, value = rows.columns
    return rows.groupBy(*keys).agg(F.min(value).alias(value))


def _read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    version = versioned.latest_version(spark, root)
    return None if version is None else _minimum(versioned.read_version(spark, root, version))


def _add_to_keyed(rows: DataFrame, root: str) -> None:
    """Add a batch's minimum per key to the table below ``root``.

    Parts are only merged when the table is read, as a minimum doesn't depend
    on their order, so writing a batch costs what the batch holds. After
    ``MOST_FILES`` files the merged table becomes a new version."""
    spark = rows.sparkSession
    version = versioned.latest_version(spark, root)
    if version is not None and len(versioned.read_version(spark, root, version).inputFiles()) >= MOST_FILES:
        versioned.write_version(_read_keyed(spark, root), root, version + 1)
        version += 1
    _minimum(rows).write.mode("append").parquet(versioned.version_path(root, version or 0))


def _record_days(spark: SparkSession, state_dir: str, days: dict[dt.date, int]) -> None:
    (spark.createDataFrame(list(days.items()), DAY_STATE)
          .write.mode("append").parquet(state_dir))


def merge_plan_changes(spark: SparkSession, changes: DataFrame, log_root: str,
                       days_per_batch: int = 366, state_dir: str | None = None) -> DataFrame:
    """Merge plan change rows into a log keyed by (customer, plan, start).

    Batches follow the UTC arrival day in order. The log keeps one row per
    key with ``first_loaded_at``, the earliest arrival; a null plan id is a
    key value of its own. Merging takes a minimum per key, so a re-sent row,
    a rerun or a restart changes nothing.

    With ``state_dir``, each batch's arrival days and their row counts are
    recorded there once it is written, and later runs merge only
    days whose count has changed: a rerun with nothing new writes nothing,
    rows that arrive later on a recorded day are merged, and a batch stopped
    before it was recorded is merged again, which changes nothing.
    """
    rows = changes.select(*PLAN_LOG_KEY, F.col("loaded_at").alias("first_loaded_at"))
    counts = {} if state_dir is None else pending_days(spark, changes, state_dir)
    days = arrival_days(changes) if state_dir is None else list(counts)
    for chunk in _chunks(days, days_per_batch):
        _add_to_keyed(_arrived_within(rows, chunk, "first_loaded_at"), log_root)
        if state_dir is not None:
            _record_days(spark, state_dir, {d: counts[d] for d in chunk})
    log = _read_keyed(spark, log_root)
    return _minimum(rows.where(F.lit(False))) if log is None else log


def upsert_members(spark: SparkSession, members: DataFrame, table_root: str) -> DataFrame:
    """Upsert enrolment rows into a member table keyed by exact customer_id,
    keeping the earliest non-null join date (null when all are null). Any
    batch order or repeat gives the same table. Only new members and earlier
    dates are written; without any, nothing is."""
    rows = _minimum(members.select("customer_id", "join_date"))
    table = _read_keyed(spark, table_root)
    if table is not None:
        kept = table.select("customer_id", F.col("join_date").alias("known_date"))
        earlier = F.col("join_date").isNotNull() & (F.col("known_date").isNull() | (F.col("join_date") < F.col("known_date")))
        known = kept.withColumn("known", F.lit(True))
        rows = rows.join(known, "customer_id", "left").where(F.col("known").isNull() | earlier).select("customer_id", "join_date")
    rows = rows.persist()
    if table is None or not rows.isEmpty():
        _add_to_keyed(rows, table_root)
    rows.unpersist()
    return _read_keyed(spark, table_root)
