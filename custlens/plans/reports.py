"""Report runner: answer a set of questions over loaded tables and write
each result set as its own Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Question = Callable[[SparkSession, str], DataFrame]
#: Questions answered at the same time.
AT_ONCE = 4


def run_report(spark: SparkSession, tables_dir: str, out_dir: str,
               questions: Mapping[str, Question]) -> DataFrame:
    """Run every question over the tables in ``tables_dir`` and write each
    result to ``<out_dir>/<question>`` (replacing an earlier run).

    Each question is its own Spark job, planned and optimised on its own. A few
    run at once, so that one's last tasks don't leave the other cores idle.
    Returns (question, row_count), counted from the written results.
    """
    def answer(name: str) -> None:
        questions[name](spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/{name}")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        # Every call gets a copy of the caller's job settings of its own.
        for answered in [pool.submit(inheritable_thread_target(spark)(answer), name) for name in questions]:
            answered.result()
    parts = [spark.read.parquet(f"{out_dir}/{name}")
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("question"), "row_count") for name in questions]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
