"""Keep the best rows of each group, ties included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows ranked first by ``order`` within each ``keys`` group, all ties kept.

    Spark plans the ``rank = 1`` filter as a partial and final
    WindowGroupLimit, so only candidate rows are shuffled. Callers should
    aggregate to a bounded grain first (per customer and day, say), since a
    window holds a whole group in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_max(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the column's overall maximum (ties kept).

    The maximum is a one-value scalar subquery, so no window without a
    partition key and no cross join is needed.
    """
    top = df.agg(F.max(value)).scalar()
    return df.where(F.col(value) == top)
