"""Data-quality reports over the delivered tables: repeated deliveries,
late arrivals, and rows that break the rules which the reports rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.dates import days_between, month_start, utc_date
from custlens.sources.versioned import latest_version, read_version, write_version

LEDGER_COLUMNS = ("customer_id", "txn_date", "txn_type", "txn_amount", "loaded_at")
LATENESS_DAYS = 7


def ledger_duplicate_report(txns: DataFrame) -> DataFrame:
    """Ledger rows delivered more than once (all five columns equal, nulls
    equal to nulls) with their number of copies."""
    return (txns.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))


def late_arrivals_by_month(txns: DataFrame, purchases: DataFrame, changes: DataFrame,
                           lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per table and business month: rows, rows that arrived more than
    ``lateness_days`` after their business date (by UTC day of loaded_at),
    and the worst delay in days."""
    def side(df: DataFrame, name: str, date_col: str) -> DataFrame:
        return df.select(F.lit(name).alias("source_table"),
                         F.col(date_col).alias("business_date"),
                         days_between(F.col(date_col), utc_date(F.col("loaded_at")))
                         .alias("delay"))

    rows = (side(txns, "bank_txns", "txn_date")
            .unionByName(side(purchases, "purchases", "order_date"))
            .unionByName(side(changes, "plan_changes", "start_date")))
    return (rows.groupBy("source_table", month_start(F.col("business_date")).alias("month"))
                .agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count(F.when(F.col("delay") > lateness_days, F.lit(1))).alias("late_rows"),
                     F.max("delay").alias("max_delay_days")))


def overlapping_intervals(allocations: DataFrame) -> DataFrame:
    """Distinct intervals (customer_id, start_date, end_date) that share a day
    with another row of the customer. Copies are counted first, so a customer's
    window holds each interval once."""
    start, end = F.col("start_date"), F.col("end_date")
    intervals = allocations.where(end >= start).groupBy("customer_id", "start_date", "end_date").agg(F.count(F.lit(1)).alias("copies"))
    in_order = Window.partitionBy("customer_id").orderBy("start_date", "end_date")
    latest_end = F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    shared = (F.col("copies") > 1) | F.coalesce(latest_end >= start, F.lit(False)) | F.coalesce(F.lead("start_date").over(in_order) <= end, F.lit(False))
    return intervals.select("customer_id", "start_date", "end_date", shared.alias("shared")).where("shared")


def _checks(tables: Mapping[str, DataFrame]) -> list[tuple[str, DataFrame, dict[str, Column]]]:
    """Per table: its name, its rows with what the rules need, and the rules as
    conditions that hold for bad rows."""
    def known(name: str, *columns: str) -> DataFrame:
        return tables[name].select(*columns, F.lit(True).alias("known"))

    members, unknown = tables["members"], F.col("known").isNull()
    repeated = members.groupBy("customer_id").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    start, end, kind, amount = (F.col(c) for c in ("start_date", "end_date", "txn_type", "txn_amount"))
    return [
        ("members", members.join(repeated, "customer_id", "left"),
         {"repeated_member": F.col("repeated"), "no_join_date": F.col("join_date").isNull()}),
        ("purchases", tables["purchases"].join(known("menu", "product_id", "price"), "product_id", "left"),
         {"unknown_product": unknown, "no_price": F.col("known") & F.col("price").isNull()}),
        ("plan_changes", tables["plan_changes"].join(known("plans", "plan_id"), "plan_id", "left"), {"unknown_plan": unknown}),
        ("node_allocations", tables["node_allocations"].join(known("regions", "region_id"), "region_id", "left")
         .join(overlapping_intervals(tables["node_allocations"]), ["customer_id", "start_date", "end_date"], "left"),
         {"unknown_region": unknown, "bad_interval": end.isNull() | (end < start), "overlap": F.col("shared")}),
        ("bank_txns", tables["bank_txns"],
         {"unknown_type": kind.isNull() | ~kind.isin("deposit", "purchase", "withdrawal"), "bad_amount": amount.isNull() | (amount < 0)}),
    ]


def audit_tables(tables: Mapping[str, DataFrame], bad_rows_dir: str) -> DataFrame:
    """Count the rows that break each rule: table_name, rule, checked_rows,
    failed_rows, also where nothing fails.

    Every bad row is written below ``bad_rows_dir``, once per rule it breaks, as
    table_name, rule and bad_row (JSON with all its columns). Each run adds a
    version there, and changes nothing in the tables. ``tables`` maps names to
    menu, plans, regions, members, purchases, plan_changes, node_allocations
    and bank_txns.
    """
    spark = tables["members"].sparkSession
    checks, bad, sizes = _checks(tables), None, None
    for name, rows, rules in checks:
        broken = F.array_compact(F.array(*(F.when(condition, F.lit(rule)) for rule, condition in rules.items())))
        row = F.to_json(F.struct(*tables[name].columns), {"ignoreNullFields": "false"})
        found = rows.select(F.lit(name).alias("table_name"), F.explode(broken).alias("rule"), row.alias("bad_row"))
        size = tables[name].agg(F.count(F.lit(1)).alias("checked_rows")).select(F.lit(name).alias("table_name"), "checked_rows")
        bad, sizes = (found, size) if bad is None else (bad.unionAll(found), sizes.unionAll(size))
    latest = latest_version(spark, bad_rows_dir)
    version = 0 if latest is None else latest + 1
    write_version(bad, bad_rows_dir, version)
    failed = read_version(spark, bad_rows_dir, version).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failed_rows"))
    all_rules = spark.createDataFrame([(name, rule) for name, _, rules in checks for rule in rules], "table_name string, rule string")
    return (all_rules.join(sizes, "table_name").join(failed, ["table_name", "rule"], "left")
            .select("table_name", "rule", "checked_rows", F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows")))
