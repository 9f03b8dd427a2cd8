"""Rank-bounded quantiles over a small value domain.

When values come from a small domain (whole days between events), a
per-(group, value) count table is small however many rows there are, and it
gives exact ranks. ``rank_bounded_quantiles`` picks, for each quantile q, a
value of the group whose rank (rows <= value) lies within
[(q - slack) n, (q + slack) n + 1], the one closest to q n; when a long run
of tied values leaves no such value it falls back to the exact lower
quantile (the smallest value with rank >= q n).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_bounded_quantiles(df: DataFrame, group: str, value: str, quantiles: Sequence[float],
                           names: Sequence[str], slack: float = 0.01) -> DataFrame:
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    ranked = (counts.withColumn("_rank", F.sum("_c").over(by_value))
                    .withColumn("_n", F.sum("_c").over(whole)))
    aggs = []
    for q, name in zip(quantiles, names):
        target = F.col("_n") * q
        inside = ((F.col("_rank") >= F.col("_n") * (q - slack))
                  & (F.col("_rank") <= F.col("_n") * (q + slack) + 1))
        best = F.min_by(F.col(value), F.when(inside, F.struct(
            F.abs(F.col("_rank") - target).alias("d"), F.col(value).alias("v"))))
        lower = F.min(F.when(F.col("_rank") >= target, F.col(value)))
        aggs.append(F.coalesce(best, lower).cast("double").alias(name))
    return ranked.groupBy(group).agg(*aggs)
