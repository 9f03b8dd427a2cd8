"""Parquet tables kept as immutable, numbered versions.

Plain Parquet has no in-place update, so a table that is upserted keeps each
state as a partition ``<root>/version=<n>/`` written in one job. Readers take
the highest version; a version is visible only once its write job commits,
so a stopped writer never exposes half a table, and rewriting version n
(after a retry) replaces it instead of adding to it. Old versions stay for
audit and time travel.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

VERSION = "version"


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Highest committed version (below ``below`` if given), or None."""
    try:
        files = spark.read.parquet(root).inputFiles()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    found = {int(v) for f in files for v in re.findall(rf"/{VERSION}=(\d+)/", f)}
    return max((v for v in found if below is None or v < below), default=None)


def version_path(root: str, version: int) -> str:
    return f"{root}/{VERSION}={version}"


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """One version's rows, without the version column. Its folder is read
    directly, so the cost does not grow with the number of versions."""
    return spark.read.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """The highest version (below ``below`` if given), or None. Writers that
    number versions by batch usually find ``below - 1``, read at once."""
    if below is not None and below > 0:
        try:
            return read_version(spark, root, below - 1)
        except AnalysisException:
            pass
    v = latest_version(spark, root, below)
    return None if v is None else read_version(spark, root, v)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version``, replacing only that version. An
    empty table is a version, too."""
    df.write.mode("overwrite").parquet(version_path(root, version))
