"""Micro-batch sink for streaming aggregations, and a runner.

:class:`UpdateLog` receives the changed rows of a streaming aggregation in
update mode. Spark's state store keeps the aggregation state (checkpointed
with the query, so a restart resumes it); the sink stores only what each
micro-batch changed, so a batch costs what it touches, not the table size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table below ``path``, or None before its first row was written. Any
    other failure is an error: it would hide rows that are there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class UpdateLog:
    """Keyed result table of a streaming aggregation in update mode.

    Each micro-batch brings the keys whose aggregate changed, with their new
    values; they are written below ``<root>/updates`` as partition
    ``batch_id=<n>``, replacing that partition only, so a replayed batch
    rewrites its own rows and nothing is counted twice. The current table
    is, per key, the row of the highest batch.

    Every ``snapshot_every`` batches the current table is also written whole
    as ``<root>/snapshot-<n>``, and ``n`` is added to ``<root>/snapshots``
    once that write has finished. Readers start from the latest listed
    snapshot and apply only the later updates, so reading stays bounded by
    the table size plus the recent changes, however long the stream runs. A
    snapshot is derived from an earlier snapshot and the updates after it,
    so a replayed batch writes the same one again.
    """

    def __init__(self, root: str, keys: Sequence[str], snapshot_every: int = 100, files_per_batch: int = 8):
        self.root = root
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.files_per_batch = files_per_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A micro-batch has a task for every part of the state, most of them
        # nearly empty, so its changed rows are dealt to a few writers.
        (batch.repartition(self.files_per_batch, *self.keys).withColumn(BATCH, F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(BATCH).parquet(f"{self.root}/updates"))
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            spark = batch.sparkSession
            if self._latest_snapshot(spark, batch_id + 1) == batch_id:
                # a replay after the snapshot was listed: it is complete, and
                # rewriting it would hide it from readers meanwhile
                return
            current = self._current(spark, below=batch_id + 1, snapshot_below=batch_id)
            if current is not None:
                current.write.mode("overwrite").parquet(f"{self.root}/snapshot-{batch_id}")
                (spark.createDataFrame([(batch_id,)], f"{BATCH} long")
                      .write.mode("append").parquet(f"{self.root}/snapshots"))

    def table(self, spark: SparkSession) -> DataFrame | None:
        current = self._current(spark)
        return None if current is None else current.drop(BATCH)

    def _latest_snapshot(self, spark: SparkSession, below: int | None) -> int | None:
        ids = read_written(spark, f"{self.root}/snapshots")
        if ids is None:
            return None
        if below is not None:
            ids = ids.where(F.col(BATCH) < below)
        row = ids.agg(F.max(BATCH)).first()
        return None if row is None or row[0] is None else int(row[0])

    def _current(self, spark: SparkSession, below: int | None = None,
                 snapshot_below: int | None = None) -> DataFrame | None:
        """Latest row per key over batches < ``below``, with its batch id."""
        snap = self._latest_snapshot(spark, snapshot_below if snapshot_below is not None else below)
        parts = []
        if snap is not None:
            parts.append(spark.read.parquet(f"{self.root}/snapshot-{snap}"))
        updates = read_written(spark, f"{self.root}/updates")
        if updates is not None:
            if snap is not None:
                updates = updates.where(F.col(BATCH) > snap)
            if below is not None:
                updates = updates.where(F.col(BATCH) < below)
            parts.append(updates)
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        values = [c for c in rows.columns if c not in self.keys and c != BATCH]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, F.col(BATCH)), F.col(BATCH)).alias("_latest"))
        return latest.select(*self.keys, *[F.col("_latest")[c].alias(c) for c in values],
                             F.col("_latest")[BATCH].cast("long").alias(BATCH))


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None],
               checkpoint: str, name: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress (and any aggregation state) is kept in ``checkpoint``; a later
    call resumes after the last committed batch. Streaming aggregations run
    with ``output_mode='update'``.
    """
    writer = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
