"""Structured Streaming jobs that keep results current as rows arrive.

Each job reads a file-drop folder as a stream. Additive questions are
streaming aggregations in update mode whose state lives in Spark's state
store; each micro-batch writes the keys it changed as its own ``batch_id``
partition, so a batch re-run after a failure rewrites only its own rows.
Feed validation writes each batch's lines under its batch id, and the daily
on-time totals keep their small per-day state as numbered versions. The
stream's checkpoint records which batches are done, so a stop and restart
neither loses nor double-counts rows.
"""
