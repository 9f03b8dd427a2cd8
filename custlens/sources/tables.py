"""Declared schemas of the warehouse tables and typed readers.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet`` (a file or a
folder of part files). Queries read a table with its declared schema: Spark
then skips footer-based schema inference, prunes to the declared columns and
widens compatible physical types (int to bigint, say) in the reader. A load
from raw deliveries instead infers the written schema and casts each column
to its declared type (:func:`read_and_cast`). Nothing is trimmed,
case-folded or deduplicated: identical rows are real events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MENU = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.IntegerType()),
])
MEMBERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("join_date", T.DateType()),
])
PURCHASES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])
PLANS = T.StructType([
    T.StructField("plan_id", T.IntegerType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("price", T.DecimalType(5, 2)),
])
PLAN_CHANGES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("plan_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])
REGIONS = T.StructType([
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
])
NODE_ALLOCATIONS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])
BANK_TXNS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("txn_amount", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])
LEDGER_FEED = T.StructType([
    T.StructField("feed_row_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_date", T.StringType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("txn_amount", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Online shop tables. Times are kept as written, without a time zone.
EVENTS = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
])
ORDERS = T.StructType([
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderkey", T.LongType()),
])
LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
])
PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_brand", T.StringType()),
    T.StructField("p_type", T.StringType()),
])
CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_mktsegment", T.StringType()),
])
NATION = T.StructType([
    T.StructField("n_nationkey", T.IntegerType()),
    T.StructField("n_regionkey", T.IntegerType()),
])
REGION = T.StructType([
    T.StructField("r_regionkey", T.IntegerType()),
    T.StructField("r_name", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "menu": MENU,
    "members": MEMBERS,
    "purchases": PURCHASES,
    "plans": PLANS,
    "plan_changes": PLAN_CHANGES,
    "regions": REGIONS,
    "node_allocations": NODE_ALLOCATIONS,
    "bank_txns": BANK_TXNS,
    "ledger_feed": LEDGER_FEED,
    "events": EVENTS,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "part": PART,
    "customer": CUSTOMER,
    "nation": NATION,
    "region": REGION,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_and_cast(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one delivered table as written and cast it to its declared
    schema, for loads of raw files whose writer may have used other types."""
    return conform(spark.read.parquet(table_path(base_dir, name)), SCHEMAS[name])


class Tables:
    """Lazy access to the tables below one folder: ``Tables(spark, d).purchases``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
