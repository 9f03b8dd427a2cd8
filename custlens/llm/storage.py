"""Reading tables, and writing intermediate ones to the folder that all machines share."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from custlens.session import shared_dir
from custlens.sources.tables import table_path


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the session's shared folder."""
    return f"{shared_dir(spark)}/custlens/llm/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: when an executor is lost later, its tasks read the
    written files instead of repeating everything before them. It also gives
    the next step true sizes to plan with.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def import_on_workers(spark: SparkSession) -> None:
    """Let Python workers import this library from where it is installed here;
    machines without that folder need it installed or shipped."""
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *paths])


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    import_on_workers(spark)
    return spark.read.parquet(table_path(base_dir, name))
