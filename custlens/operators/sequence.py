"""Look-ahead over per-key event sequences, safe against hot keys.

A window holds one partition key's rows in one task, so a customer with a
third of all rows would stall a plain ``lead`` over raw rows. Every sequence
here is first compressed to one row per distinct ordering position with a
``copies`` count. Ordering positions are (date, code) pairs, so a key has at
most (days in the calendar x codes) of them however many raw rows it has.

Copies of one position are adjacent in the order, so the row after each copy
but the last is another copy; only the last copy looks ahead to the next
position. The operators below turn that into exact counts without expanding
the copies again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compress(df: DataFrame, keys: Sequence[str], position: Sequence[str],
             carry: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, position) with ``copies``.

    ``carry`` columns must be functions of the position (the plan name of a
    plan id, say); they ride along as grouping columns.
    """
    return df.groupBy(*keys, *position, *carry).agg(F.count(F.lit(1)).alias("copies"))


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><col>`` for each of ``cols`` (the value on the following
    row of the same key in ascending ``order``, null on the last row) and
    ``has_next``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    out = df.withColumn("has_next", F.lead(F.lit(True), 1).over(w).isNotNull())
    for c in cols:
        out = out.withColumn(prefix + c, F.lead(c, 1).over(w))
    return out


def moves(df: DataFrame, keys: Sequence[str], order: Sequence[str],
          state: Sequence[str]) -> DataFrame:
    """Every move from a row to the row after it, as weighted pairs.

    ``df`` is compressed (one row per position, with ``copies``). The result
    has ``keys``, ``from_<s>`` and ``to_<s>`` for each ``s`` in ``state``,
    and ``weight``, the number of raw moves the row stands for: a position
    with n copies moves n - 1 times to itself and once to the next position,
    when there is one. Rows of weight 0 are dropped.
    """
    nxt = with_next(df, keys, order, state)
    to_self = F.struct(*[F.col(s).alias("to_" + s) for s in state],
                       (F.col("copies") - 1).cast("bigint").alias("weight"))
    to_next = F.struct(*[F.col("next_" + s).alias("to_" + s) for s in state],
                       F.when(F.col("has_next"), F.lit(1)).otherwise(F.lit(0))
                       .cast("bigint").alias("weight"))
    return (nxt
            .select(*keys, *order,
                    *[F.col(s).alias("from_" + s) for s in state],
                    F.explode(F.array(to_self, to_next)).alias("_m"))
            .select(*keys, *order, *["from_" + s for s in state], "_m.*")
            .where(F.col("weight") > 0))


def runs(df: DataFrame, keys: Sequence[str], order: Sequence[str],
         value: Sequence[str]) -> DataFrame:
    """Number maximal runs of equal ``value`` columns along ``order``.

    Adds ``run_no`` (1 for the first run of each key). Values compare
    null-safely, so nulls continue a run of nulls.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    same = F.lit(True)
    for v in value:
        same = same & F.col(v).eqNullSafe(F.lag(v, 1).over(w))
    first = F.lag(F.lit(True), 1).over(w).isNull()
    starts = F.when(first | ~same, F.lit(1)).otherwise(F.lit(0))
    return (df.withColumn("_start", starts)
              .withColumn("run_no", F.sum("_start").over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
              .drop("_start"))
