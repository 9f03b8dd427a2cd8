"""Generated series: month-end calendars and fixed-width buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import month_start_series


def month_spine(keys: DataFrame, first: Column, last: Column, out: str = "end_date") -> DataFrame:
    """Every row of ``keys`` paired with every month end from ``first`` to ``last``.

    ``first`` and ``last`` are literals or one-value scalar subqueries. Each
    key row generates its own months (``explode`` of a ``sequence``), so no
    join is needed and the spine is born partitioned like ``keys``.
    """
    months = keys.select("*", F.explode(month_start_series(first, last)).alias(out))
    return months.withColumn(out, F.last_day(out))


def buckets(spark: SparkSession, width: int, count: int) -> DataFrame:
    """``count`` closed buckets 0..width, width+1..2*width, ... as
    (bucket, start_period, end_period); the first holds width + 1 values."""
    b = F.col("id").cast("int")
    return spark.range(count).select(
        b.alias("bucket"),
        F.when(b == 0, F.lit(0)).otherwise(b * width + 1).alias("start_period"),
        ((b + 1) * width).alias("end_period"))
