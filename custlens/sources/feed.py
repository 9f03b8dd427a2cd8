"""Validation of raw ledger feed lines.

Every field arrives as text. A line is valid when, after trimming spaces:

* ``customer_id`` is 1 to 18 ASCII digits;
* ``txn_date`` is ``YYYY-MM-DD`` and a real calendar day;
* ``txn_type``, lower-cased, is deposit, purchase or withdrawal;
* ``txn_amount`` is ASCII digits only, at most 2147483647.

An invalid line carries the first failing field, checked in that order.
All tests are built-in column expressions, so validation runs inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import utc_date

VALID_TYPES = ("deposit", "purchase", "withdrawal")
INT_MAX = 2147483647
LEDGER_COLUMNS = ("feed_row_id", "customer_id", "txn_date", "txn_type", "txn_amount")
LEDGER_ROW = "feed_row_id long, customer_id long, txn_date date, txn_type string, txn_amount int, received_day date"


def _trim(c: str) -> Column:
    return F.trim(F.col(c))


def customer_id_ok() -> Column:
    return _trim("customer_id").rlike(r"^[0-9]{1,18}\z")


def txn_date_ok() -> Column:
    s = _trim("txn_date")
    return s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(s, "yyyy-MM-dd").isNotNull()


def txn_type_ok() -> Column:
    return F.lower(_trim("txn_type")).isin(*VALID_TYPES)


def txn_amount_ok() -> Column:
    s = _trim("txn_amount")
    return s.rlike(r"^[0-9]+\z") & (s.try_cast("decimal(38,0)") <= F.lit(INT_MAX))


def failed_field() -> Column:
    """Name of the first failing field, or null for a valid line."""
    return (F.when(~F.coalesce(customer_id_ok(), F.lit(False)), F.lit("customer_id"))
             .when(~F.coalesce(txn_date_ok(), F.lit(False)), F.lit("txn_date"))
             .when(~F.coalesce(txn_type_ok(), F.lit(False)), F.lit("txn_type"))
             .when(~F.coalesce(txn_amount_ok(), F.lit(False)), F.lit("txn_amount")))


def classify(feed: DataFrame) -> DataFrame:
    """Feed lines with ``failed_field`` (null when valid)."""
    return feed.withColumn("failed_field", failed_field())


def typed_rows(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines converted to ledger types (plus ``keep`` columns)."""
    return (classified.where(F.col("failed_field").isNull())
            .select("feed_row_id",
                    _trim("customer_id").cast("bigint").alias("customer_id"),
                    F.to_date(_trim("txn_date"), "yyyy-MM-dd").alias("txn_date"),
                    F.lower(_trim("txn_type")).alias("txn_type"),
                    _trim("txn_amount").cast("int").alias("txn_amount"),
                    *keep))


def quarantined(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Invalid lines with the first failing field (plus ``keep`` columns)."""
    return (classified.where(F.col("failed_field").isNotNull())
            .select("feed_row_id", "failed_field", *keep))


def _received_days(classified: DataFrame) -> list:
    """Distinct UTC days on which the lines arrived (bounded by the
    calendar, so collecting them is cheap)."""
    return [r["received_day"] for r in classified.select("received_day").distinct().collect()]


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table below ``path``, or an empty one before its first write.
    Any other failure to read is an error: taking it for an unwritten table
    would append everything again."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _existing(spark: SparkSession, path: str, days: list) -> DataFrame:
    """Keys already written on ``days``; the filter prunes partitions."""
    return read_if_written(spark, path, "feed_row_id long, received_day date").where(F.col("received_day").isin(days))


def _append_new(df: DataFrame, path: str, days: list) -> None:
    """Append the rows of ``df`` whose feed_row_id is not yet below
    ``path``, one folder per received day."""
    df = df.join(_existing(df.sparkSession, path, days), ["received_day", "feed_row_id"], "left_anti")
    # Ranges of neighbouring lines: each task writes few of the day folders.
    (df.repartitionByRange("received_day", "feed_row_id")
       .write.mode("append").partitionBy("received_day").parquet(path))


@contextmanager
def classified_once(feed: DataFrame) -> Iterator[DataFrame]:
    """The classified lines with their ``received_day``, kept while they are
    written to several tables, so the feed is read and checked once. Parts
    lost with an executor are read again."""
    classified = classify(feed.withColumn("received_day", utc_date(F.col("received_at")))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield classified
    finally:
        classified.unpersist()


def quarantine(classified: DataFrame, quarantine_dir: str) -> None:
    """Append the invalid lines that are not yet in quarantine."""
    _append_new(quarantined(classified, ("received_day",)), quarantine_dir, _received_days(classified))


def ingest_ledger_feed(feed: DataFrame, ledger_dir: str, quarantine_dir: str) -> DataFrame:
    """Validate feed lines, append valid ones to ``ledger_dir`` as typed
    transactions and invalid ones to ``quarantine_dir`` with the failing field.

    Both outputs are partitioned by the UTC day a line was received. A line
    is appended only when its feed_row_id is not yet in the output (checked
    within the feed's days only), so a rerun, a restart after a failed
    write, or a later run over a part of a day already ingested appends
    nothing twice and loses nothing. Every line lands in exactly one output.
    Returns the typed ledger rows of this feed, read back from the ledger.
    """
    with classified_once(feed) as classified:
        days = _received_days(classified)
        if days:
            _append_new(typed_rows(classified, ("received_day",)), ledger_dir, days)
            _append_new(quarantined(classified, ("received_day",)), quarantine_dir, days)
    ledger = read_if_written(feed.sparkSession, ledger_dir, LEDGER_ROW)
    return (ledger.where(F.col("received_day").isin(days))
                  .join(feed.select("feed_row_id"), "feed_row_id", "left_semi")
                  .select(*LEDGER_COLUMNS))
