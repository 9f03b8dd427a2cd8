"""Tables dealt out to tasks that each hold a bounded number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def spread(rows: DataFrame, *keys: str, total: int | None = None, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` partitioned by ``keys``, about ``per_task`` to a task. ``total``
    is their number, or that of the rows that they sum up; by default they are
    counted.

    Adaptive execution merges partitions by their compressed bytes. Ids, dates
    and counts take so few of them that one task would hold millions of rows in
    memory, and more as the table grows. Groupings by ``keys`` and further
    columns need no other shuffle.
    """
    total = rows.count() if total is None else total
    tasks = max(-(-total // per_task), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys)
