"""Account ledger questions over ``bank_txns``.

Amounts are unsigned and take their sign from the type: an exact
'withdrawal' or 'purchase' is a debit, every other type (other spellings,
'refund', null) a credit. Types match exactly, so 'Deposit' and 'deposit '
are not deposits.

Scale notes. The ledger is the largest table and one treasury account holds
about a tenth of it. Every question first aggregates to one row per
(customer, month) or (customer, month number) with partial, map-side
aggregation, so the hot account costs no more than any other after the
first shuffle. The month-end spine is generated per customer with
``explode(sequence(...))``, not joined; its only window is per customer
over month ends, which is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.dates import as_date, month_start, month_start_series
from custlens.functions.money import DEBIT_TYPES, int_div, percent, signed_amount
from custlens.operators.partitions import spread
from custlens.operators.series import month_spine

DEPOSIT = "deposit"
PURCHASE = "purchase"
WITHDRAWAL = "withdrawal"
# Default report parameters.
FIRST_MONTH = "2020-01-31"
GROWTH_THRESHOLD = 5


def txn_type_summary(txns: DataFrame) -> DataFrame:
    """Rows and total amount per exact transaction type (null its own
    row): txn_type, unique_count, amount_total."""
    return txns.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("unique_count"),
        F.sum(F.col("txn_amount").cast("bigint")).alias("amount_total"))


def _per_depositor(txns: DataFrame, txn_type: str) -> DataFrame:
    return (txns.where(F.col("txn_type") == txn_type)
                .groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("deposit_count"),
                     F.sum(F.col("txn_amount").cast("bigint")).alias("deposit_total")))


def avg_deposits(txns: DataFrame, txn_type: str = DEPOSIT, truncate: bool = True) -> DataFrame:
    """Mean deposit count and total per depositor.

    Truncated toward zero by default, as the classic report's integer
    averages are; ``truncate=False`` keeps fractions. Null when nobody deposited.
    """
    per = _per_depositor(txns, txn_type)
    if not truncate:
        return per.agg(F.avg("deposit_count").alias("avg_deposit_count"),
                       F.avg("deposit_total").alias("avg_deposit_total"))
    return per.agg(
        int_div(F.sum("deposit_count"), F.count(F.lit(1))).alias("avg_deposit_count"),
        int_div(F.sum("deposit_total"), F.count("deposit_total")).alias("avg_deposit_total"))


def avg_deposits_exact(txns: DataFrame, txn_type: str = DEPOSIT) -> DataFrame:
    return avg_deposits(txns, txn_type, truncate=False)


def activity_counts(txns: DataFrame) -> DataFrame:
    """Deposits (d), purchases (p) and withdrawals (w) per customer and
    month number, years pooled; exact type names, copies counted. The
    counts add up across batches of rows."""
    t = F.col("txn_type")
    return (txns.groupBy("customer_id", F.month("txn_date").alias("months"))
                .agg(F.count(F.when(t == DEPOSIT, F.lit(1))).alias("d"),
                     F.count(F.when(t == PURCHASE, F.lit(1))).alias("p"),
                     F.count(F.when(t == WITHDRAWAL, F.lit(1))).alias("w")))


def active_from_counts(counts: DataFrame, at_least: bool = False) -> DataFrame:
    """Qualifying (customer, month number) groups per month number."""
    if at_least:
        other = (F.col("p") >= 1) | (F.col("w") >= 1)
    else:
        other = (F.col("p") == 1) | (F.col("w") == 1)
    return (counts.where((F.col("d") > 1) & other)
                  .groupBy("months").agg(F.count(F.lit(1)).alias("customer_count")))


def monthly_active_customers(txns: DataFrame, at_least: bool = False) -> DataFrame:
    """Per month number (years pooled), customers with more than one
    deposit and exactly one purchase or exactly one withdrawal that month
    (``at_least=True``: at least one of either). Columns months, customer_count."""
    return active_from_counts(activity_counts(txns), at_least)


def monthly_active_customers_at_least(txns: DataFrame) -> DataFrame:
    return monthly_active_customers(txns, at_least=True)


def _last_txn_date(txns: DataFrame) -> Column:
    return txns.agg(F.max("txn_date")).scalar()


def customer_month_spine(txns: DataFrame, first_month: str | dt.date = FIRST_MONTH) -> DataFrame:
    """Every ledger customer with every month end from ``first_month`` to
    the month of the ledger's latest date (customers x months rows)."""
    customers = txns.select("customer_id").distinct()
    return month_spine(customers, F.lit(as_date(first_month)), _last_txn_date(txns))


def monthly_flows(txns: DataFrame, debit_types: Sequence[str] = DEBIT_TYPES) -> DataFrame:
    """Signed net flow per customer and month end (customer_id, end_date,
    flow); flow is null when the month has no non-null amount. Every
    customer has at least one row, and flows of row batches add up."""
    return (txns.groupBy("customer_id", F.last_day("txn_date").alias("end_date"))
                .agg(F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount"), debit_types))
                     .alias("flow")))


def closing_balances(flows: DataFrame, first_month: str | dt.date = FIRST_MONTH) -> DataFrame:
    """Monthly closing balances from per-month flows.

    Every customer with a flow row gets every month end from ``first_month``
    to the latest flow month; flows before ``first_month`` are ignored.

    The running sum covers only months with transactions. Each of these rows
    then fills the idle months up to the next one, so the far larger table of
    all months is never shuffled.
    """
    first = F.last_day(F.lit(as_date(first_month)))
    # Both aggregates are needed for the subquery to read the flows as they are
    # used below, so that Spark computes and shuffles them only once.
    latest = flows.agg(F.struct(F.max("end_date").alias("month"), F.count("flow")).alias("latest")).scalar()
    by_month = Window.partitionBy("customer_id").orderBy("end_date")
    upto = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.when(F.col("end_date") >= first, F.col("flow"))
    sparse = flows.select(
        "customer_id", F.col("end_date").alias("month"), counted.alias("flow"), F.sum(counted).over(upto).alias("balance"),
        F.when(F.row_number().over(by_month) > 1, F.greatest("end_date", first)).otherwise(first).alias("fill_from"),
        F.lead("end_date").over(by_month).alias("next_month"))
    last_filled = F.coalesce(F.last_day(F.add_months("next_month", -1)), F.greatest(latest["month"], first))
    # Rows before the first month fill nothing unless they are the last of them.
    filled = F.when(F.col("fill_from") <= last_filled, month_start_series(F.col("fill_from"), last_filled))
    months = (sparse.withColumn("end_date", F.explode(filled))
              .withColumn("end_date", F.last_day("end_date")))
    return months.select(
        "customer_id", "end_date",
        F.when(F.col("end_date") == F.col("month"), F.coalesce("flow", F.lit(0))).otherwise(0).cast("bigint").alias("transactions"),
        F.when(F.col("month").isNull() | (F.col("end_date") >= F.col("month")), F.col("balance"))
         .cast("bigint").alias("closing_balance"))


def monthly_closing_balance(txns: DataFrame, first_month: str | dt.date = FIRST_MONTH,
                            debit_types: Sequence[str] = DEBIT_TYPES) -> DataFrame:
    """Net flow and running closing balance of every customer at every month
    end (customer_id, end_date, transactions, closing_balance).

    ``transactions`` is 0 in an idle month; ``closing_balance`` is null
    until the customer's first amount. Months before ``first_month`` are
    ignored, not carried in.
    """
    return closing_balances(monthly_flows(txns, debit_types), first_month)


def balance_growth_share(txns: DataFrame, threshold: int = GROWTH_THRESHOLD,
                         first_month: str | dt.date = FIRST_MONTH,
                         debit_types: Sequence[str] = DEBIT_TYPES,
                         denominator: str = "signed") -> DataFrame:
    """Percentage of customers whose closing balance grew by more than
    ``threshold`` percent between some pair of adjacent month ends.

    growth = 100 x (next - cur) / cur with the divisor's sign kept (the
    classic report's; -100 to -200 counts) or, with ``denominator='abs'``,
    divided by |cur|. Pairs with a null or zero cur, or a null next, are
    skipped. The test is done exactly in integers: 100 x (next - cur)
    compared with threshold x cur.
    """
    balances = monthly_closing_balance(txns, first_month, debit_types)
    w = Window.partitionBy("customer_id").orderBy("end_date")
    cur = F.col("closing_balance")
    nxt = F.lead("closing_balance", 1).over(w)
    rise = (nxt - cur) * 100
    if denominator == "signed":
        grew = F.when(cur > 0, rise > cur * threshold).when(cur < 0, rise < cur * threshold)
    elif denominator == "abs":
        grew = F.when(cur != 0, rise > F.abs(cur) * threshold)
    else:
        raise ValueError("denominator must be 'signed' or 'abs'")
    flagged = balances.select("customer_id", F.coalesce(grew, F.lit(False)).alias("grew"))
    per = flagged.groupBy("customer_id").agg(F.max("grew").alias("grew"))
    return per.agg(percent(F.count(F.when(F.col("grew"), F.lit(1))), F.count(F.lit(1)))
                   .alias("pct_customers"))


def balance_growth_share_abs(txns: DataFrame, threshold: int = GROWTH_THRESHOLD,
                             first_month: str | dt.date = FIRST_MONTH) -> DataFrame:
    return balance_growth_share(txns, threshold, first_month, denominator="abs")


def balance_as_of(txns: DataFrame, as_of: str | dt.date,
                  debit_types: Sequence[str] = DEBIT_TYPES) -> DataFrame:
    """Each customer's transactions up to ``as_of`` and their signed sum
    (null when none); customers whose rows are all later appear with 0."""
    upto = F.col("txn_date") <= F.lit(as_date(as_of))
    return txns.groupBy("customer_id").agg(
        F.count(F.when(upto, F.lit(1))).alias("txn_count"),
        F.sum(F.when(upto, signed_amount(F.col("txn_type"), F.col("txn_amount"), debit_types)))
         .alias("balance"))


def monthly_balance_overview(txns: DataFrame, first_month: str | dt.date = FIRST_MONTH) -> DataFrame:
    """Per month end: customers holding a balance, their total, overdrawn
    customers and the month's net flow."""
    b = monthly_closing_balance(txns, first_month)
    bal = F.col("closing_balance")
    return b.groupBy("end_date").agg(
        F.count(bal).alias("customers_with_balance"),
        F.sum(bal).alias("total_balance"),
        F.count(F.when(bal < 0, F.lit(1))).alias("negative_customers"),
        F.sum("transactions").cast("bigint").alias("net_flow"))


def _monthly_stretches(txns: DataFrame, debit_types: Sequence[str]) -> DataFrame:
    """The stretches of days within a month on which a customer's balance stays
    the same: customer_id, month, txn_date (of the last transaction before its
    end), balance, days."""
    daily = (txns.where(F.col("txn_amount").isNotNull()).groupBy("customer_id", "txn_date")
             .agg(F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount"), debit_types)).alias("flow")))
    by_day = Window.partitionBy("customer_id").orderBy("txn_date")
    stretches = daily.select(
        "customer_id", "txn_date", F.sum("flow").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("balance"),
        F.coalesce(F.date_sub(F.lead("txn_date").over(by_day), 1), F.last_day(_last_txn_date(txns))).alias("last_date"))
    days = F.datediff(F.least("last_date", F.last_day("month")), F.greatest("txn_date", "month")) + 1
    return (stretches.withColumn("month", F.explode(month_start_series(F.col("txn_date"), F.col("last_date"))))
            .select("customer_id", "month", "txn_date", "balance", days.alias("days")))


def average_daily_balance(txns: DataFrame, debit_types: Sequence[str] = DEBIT_TYPES) -> DataFrame:
    """Each customer's average and lowest balance over the days of every month,
    and the days below 0 (customer_id, month, average_balance, lowest_balance,
    overdrawn_days).

    Months run from the customer's first amount to the ledger's latest month.
    A balance lasts from its day to the day before the next transaction, so
    whole stretches are weighed by their length; no row per day is made. Days
    of the first month before the first amount have balance 0.
    """
    whole = F.dayofmonth(F.last_day("month"))
    lowest = F.min("balance")
    return (_monthly_stretches(txns, debit_types).groupBy("customer_id", "month").agg(
                (F.sum(F.col("balance") * F.col("days")) / whole).cast("double").alias("average_balance"),
                F.when(F.sum("days") < whole, F.least(lowest, F.lit(0))).otherwise(lowest).cast("bigint").alias("lowest_balance"),
                F.sum(F.when(F.col("balance") < 0, F.col("days")).otherwise(0)).cast("int").alias("overdrawn_days")))


def interest_statement(txns: DataFrame, annual_rate: str | int = 6, debit_types: Sequence[str] = DEBIT_TYPES) -> DataFrame:
    """Monthly interest on positive daily balances, which itself earns interest
    from the next month on: customer_id, month, transactions (their signed sum),
    interest, closing_balance.

    Months run from the customer's first amount to the ledger's latest month.
    ``annual_rate`` is in percent of a year of 365 days; a month's interest is
    rounded half up to cents. Each month depends on the one before, so a
    customer's months are folded in order. They hold at most one stretch per
    day, however many transactions the customer has.
    """
    rate = Fraction(str(annual_rate)) / 36500
    months = _monthly_stretches(txns, debit_types).groupBy("customer_id", "month").agg(
        F.max_by("balance", "txn_date").alias("balance"), F.collect_list(F.struct("balance", "days")).alias("stretches"))
    customers = months.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("month", "balance", "stretches"))).alias("months"))
    # Cents credited by the start of each month; whole numbers keep the sums exact.
    balance_days = """aggregate(m.stretches, cast(0 as decimal(38,0)), (total, s) ->
        cast(total + greatest(cast(s.balance as decimal(25,0)) * 100 + element_at(credited, -1), 0) * s.days as decimal(38,0)))"""
    interest = f"({balance_days} * {2 * rate.numerator} + {rate.denominator}) div {2 * rate.denominator}"
    folded = customers.withColumn("credited", F.expr(
        f"aggregate(months, array(0L), (credited, m) -> concat(credited, array(element_at(credited, -1) + {interest})))"))
    return folded.select("customer_id", F.expr("""inline(transform(months, (m, i) -> struct(
        m.month as month, m.balance - if(i = 0, 0L, months[greatest(i - 1, 0)].balance) as transactions,
        cast((credited[i + 1] - credited[i]) * 0.01BD as decimal(20,2)) as interest,
        cast(m.balance + credited[i + 1] * 0.01BD as decimal(20,2)) as closing_balance)))"""))


#: Amounts are counted by their number of binary digits: class 0 holds negative
#: ones, class 1 zero, and class k from 2 on those from 2^(k-2) to 2^(k-1) - 1.
AMOUNT_CLASSES = 33


def _usual_amounts(amounts: DataFrame, days: int, factor: float, least: int) -> DataFrame:
    """The median amount and the number of transactions of the ``days`` before,
    for those of a customer's days whose largest amount is above ``factor``
    times that median: customer_id, txn_date, usual_amount, earlier_txns.

    ``amounts`` has one row per customer, day and amount, with its copies and
    class. A sliding count per class tells between which powers of two a
    median lies. This settles most days; only for the others are the amounts of
    the median's own class looked up."""
    upto = [F.sum(F.when(F.col("class") <= k, F.col("copies")).otherwise(0)).alias(f"upto_{k}") for k in range(AMOUNT_CLASSES)]
    daily = amounts.groupBy("customer_id", "txn_date").agg(F.max("txn_amount").alias("largest"), *upto)
    before = Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date")).rangeBetween(-days, -1)
    slid = daily.select("customer_id", "txn_date", "largest", F.array(*(F.sum(f"upto_{k}").over(before) for k in range(AMOUNT_CLASSES))).alias("upto"))
    middle = """array_distinct(transform(array((earlier_txns + 1) div 2, earlier_txns div 2 + 1),
        r -> struct(r as place, size(filter(upto, n -> n < r)) as class)))"""
    floor = F.expr("case middle[0].class when 0 then -2147483648D when 1 then 0D else power(2D, middle[0].class - 2) end")
    open_days = (slid.withColumn("earlier_txns", F.col("upto")[AMOUNT_CLASSES - 1]).where(F.col("earlier_txns") >= least)
                 .withColumn("middle", F.expr(middle)).where(F.col("largest") > floor * factor))
    first, last = F.date_sub("txn_date", days), F.date_sub("txn_date", 1)
    sought = (open_days.select("customer_id", "txn_date", "largest", "earlier_txns", "upto", F.inline("middle"))
              .select("customer_id", F.col("txn_date").alias("day"), "largest", "earlier_txns", "class",
                      (F.col("place") - F.expr("if(class = 0, 0L, upto[greatest(class - 1, 0)])")).alias("place"),
                      F.explode(month_start_series(first, last)).alias("month")))
    history = amounts.withColumn("month", month_start(F.col("txn_date")))
    found = (sought.join(history, ["customer_id", "class", "month"])
             .where((F.col("txn_date") < F.col("day")) & (F.col("txn_date") >= F.date_sub("day", days)))
             .groupBy("customer_id", "day", "largest", "earlier_txns", "class", "place", "txn_amount").agg(F.sum("copies").alias("copies")))
    by_amount = Window.partitionBy("customer_id", "day", "class", "place").orderBy("txn_amount")
    medians = (found.withColumn("reached", F.sum("copies").over(by_amount)).where("reached >= place")
               .groupBy("customer_id", "day", "largest", "earlier_txns", "class", "place").agg(F.min("txn_amount").alias("amount"))
               .groupBy("customer_id", F.col("day").alias("txn_date"), "largest", "earlier_txns").agg(F.avg("amount").alias("usual_amount")))
    return medians.where(F.col("largest") > F.col("usual_amount") * factor).drop("largest")


def unusual_transactions(txns: DataFrame, days: int = 90, factor: float = 10, least: int = 5) -> DataFrame:
    """Transactions above ``factor`` times the median amount of the customer's
    ``days`` before that day, if these have at least ``least`` transactions:
    the columns of the ledger, usual_amount (that median) and earlier_txns.

    Null amounts are ignored, copies count. All transactions of a day share
    one history, so medians are found per day, from counts of equal amounts: a
    busy customer costs what the calendar and the range of amounts allow. Equal
    amounts are counted in the tasks that then sum up each day, a bounded number
    of transactions at a time.
    """
    known = txns.where(F.col("txn_amount").isNotNull())
    digits = F.when(F.col("txn_amount") < 0, 0).when(F.col("txn_amount") == 0, 1).otherwise(F.length(F.bin("txn_amount")) + 1)
    by_day = spread(known.select("customer_id", "txn_date", "txn_amount"), "customer_id", "txn_date")
    amounts = by_day.groupBy("customer_id", "txn_date", "txn_amount").agg(F.count(F.lit(1)).alias("copies")).withColumn("class", digits)
    usual = _usual_amounts(amounts, days, factor, least)
    return (known.join(usual, ["customer_id", "txn_date"]).where(F.col("txn_amount") > F.col("usual_amount") * factor)
            .select("customer_id", "txn_date", "txn_type", "txn_amount", "loaded_at", "usual_amount", "earlier_txns"))
