"""Streaming readers over file-drop folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    ``pattern`` selects the files (default ``<name>.parquet``, the delivered
    layout; a drop folder of parts would use ``*.parquet``). Files are taken
    oldest first, ``max_files_per_trigger`` per micro-batch.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", pattern or f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
