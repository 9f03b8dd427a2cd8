"""The nightly close: posting the ledger feed and bringing balances up to date.

Feed files are sometimes delivered again under another name, so a line may
arrive more than once. Equal lines within one file are separate transactions;
the same lines in another file are a re-delivery. A set of equal lines is
therefore due as often as it occurs in the one file that has most of it.

The posted ledger numbers the copies of equal transactions. Each run appends
only the copies that are due and not yet there, whatever the runs before it have seen: the same
feed, a part of it, or later re-deliveries. So a rerun, or a restart after a
write that stopped halfway, posts nothing twice and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.functions.dates import month_start
from custlens.functions.money import signed_amount
from custlens.plans.ledger import interest_statement
from custlens.session import ensure_checkpoint_dir
from custlens.sources import feed as lines

#: What makes two valid lines equal.
TRANSACTION = ("customer_id", "txn_date", "txn_type", "txn_amount")

POSTED = "customer_id long, txn_date date, txn_type string, txn_amount int, copy_no long, txn_month date"


def due_transactions(valid: DataFrame) -> DataFrame:
    """How often each distinct transaction of valid lines is due, as ``due``."""
    per_file = valid.groupBy(*TRANSACTION, "file_name").agg(F.count(F.lit(1)).alias("copies"))
    return per_file.groupBy(*TRANSACTION).agg(F.max("copies").alias("due"))


def read_posted(spark, ledger_dir: str) -> DataFrame:
    """All transactions posted so far; none before the first run."""
    return lines.read_if_written(spark, ledger_dir, POSTED)


def post_transactions(valid: DataFrame, ledger_dir: str) -> None:
    """Append the transactions of valid lines that are not yet posted.

    The ledger is stored by month, and only the months that occur in the feed
    are looked up, so a night's work depends on the night's feed."""
    spark = valid.sparkSession
    due = due_transactions(valid).withColumn("txn_month", month_start(F.col("txn_date")))
    months = [r[0] for r in valid.select(month_start(F.col("txn_date"))).distinct().collect()]  # bounded by the calendar
    posted = read_posted(spark, ledger_dir).where(F.col("txn_month").isin(months))
    new = (due.withColumn("copy_no", F.explode(F.expr("sequence(1, due)")))
           .join(posted, ["txn_month", *TRANSACTION, "copy_no"], "left_anti"))
    (new.select(*TRANSACTION, "copy_no", "txn_month").repartitionByRange("txn_month", "customer_id")
     .write.mode("append").partitionBy("txn_month").parquet(ledger_dir))


def updated_balances(txns: DataFrame, posted: DataFrame) -> DataFrame:
    """Every customer's balance before and after the posted transactions:
    customer_id, opening_balance, posted_txns, posted_amount, closing_balance."""
    amount = signed_amount(F.col("txn_type"), F.col("txn_amount"))
    before = txns.select("customer_id", amount.alias("opening"), F.lit(0).alias("posted"), F.lit(None).cast("long").alias("amount"))
    after = posted.select("customer_id", F.lit(None).cast("long").alias("opening"), F.lit(1).alias("posted"), amount.alias("amount"))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in ("opening", "posted", "amount")}
    return before.unionAll(after).groupBy("customer_id").agg(
        total["opening"].alias("opening_balance"), total["posted"].alias("posted_txns"), total["amount"].alias("posted_amount"),
        (total["opening"] + total["amount"]).alias("closing_balance"))


def post_ledger_feed(feed: DataFrame, txns: DataFrame, ledger_dir: str, quarantine_dir: str) -> DataFrame:
    """Post the valid feed lines and return every customer's balances.

    ``txns`` is the ledger before the feed. Posted transactions are appended to
    ``ledger_dir``; ``copy_no`` numbers equal ones. Invalid lines are appended
    to ``quarantine_dir`` with their feed_row_id and the first failing field,
    each once. Lines are valid by the rules of :mod:`custlens.sources.feed`.
    An empty feed posts nothing. See :func:`updated_balances` for the result.
    """
    with lines.classified_once(feed) as classified:
        post_transactions(lines.typed_rows(classified, ("file_name",)), ledger_dir)
        lines.quarantine(classified, quarantine_dir)
    return updated_balances(txns, read_posted(feed.sparkSession, ledger_dir))


def credit_interest(txns: DataFrame, credits_dir: str, annual_rate: str | int = 6) -> DataFrame:
    """Credit every customer's monthly interest and return the statement of
    :func:`custlens.plans.ledger.interest_statement`.

    ``credits_dir`` receives what is due and not yet credited, as customer_id,
    month and credit. A rerun therefore credits nothing twice, and transactions
    that arrive late lead to a further credit, which may be negative.
    """
    spark = txns.sparkSession
    ensure_checkpoint_dir(spark)
    statement = interest_statement(txns, annual_rate).checkpoint()
    credited = lines.read_if_written(spark, credits_dir, "customer_id long, month date, credit decimal(20,2)").groupBy(
        "customer_id", "month").agg(F.sum("credit").alias("credited"))
    credit = (F.col("interest") - F.coalesce("credited", F.lit(0))).cast("decimal(20,2)")
    (statement.join(credited, ["customer_id", "month"], "left").select("customer_id", "month", credit.alias("credit"))
     .where("credit <> 0").write.mode("append").parquet(credits_dir))
    return statement
