"""Token ids as Arrow stream files of equal-length sequences.

Each shard is two files in Arrow's stream format, uncompressed:

* ``ids-<shard>.arrows``: ``ids``, a fixed-size list of token ids, and
  ``mask``, a fixed-size list that is false for the padding at the shard's end.
  All batches but the last have the same number of rows, so a row is found by
  division, and memory-mapping the file gives numpy views without a copy.
* ``documents-<shard>.arrows``: ``doc_id`` and ``n_tokens`` of the shard's
  documents, in the order of their ids in the sequences.

Shards hold ascending ranges of doc_id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.text import text_chunks
from custlens.llm.tokens import encoder

#: Rows of a record batch in a file of sequences.
BATCH_ROWS = 256

SHARD = "shard int, ids_file string, documents_file string, n_documents long, n_tokens long"
DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _schema(dtype: np.dtype, length: int) -> pa.Schema:
    return pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int,
                 length: int) -> Iterator[pa.RecordBatch]:
    """Write one task's documents. Each attempt writes files of its own; only
    those of the attempt that succeeds are named in the result."""
    encode = encoder(tokenizer)
    schema = _schema(encode.dtype, length)
    store, path = fs.FileSystem.from_uri(folder)
    shard = TaskContext.get().partitionId()
    names = [f"{kind}-{shard:06d}-{uuid.uuid4().hex[:8]}.arrows" for kind in ("ids", "documents")]
    documents = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
    n_documents = n_tokens = 0

    def write(out: pa.RecordBatchStreamWriter, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // length) * length, dtype=encode.dtype)
        padded[:len(ids)] = ids
        columns = [pa.array(padded), pa.array(np.arange(len(padded)) < len(ids))]
        out.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(c, length) for c in columns], schema=schema))

    with (store.open_output_stream(f"{path}/{names[0]}") as ids_file, pa.ipc.new_stream(ids_file, schema) as ids_out,
          store.open_output_stream(f"{path}/{names[1]}") as index_file, pa.ipc.new_stream(index_file, documents) as index):
        waiting = np.empty(0, dtype=encode.dtype)
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                encoded = encode.encode_chunk(data, offsets)
                counts = np.array([len(ids) + 1 for ids in encoded])
                index.write_batch(pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(counts)], schema=documents))
                n_documents += len(counts)
                n_tokens += int(counts.sum())
                last = np.array([end_id], dtype=encode.dtype)
                waiting = np.concatenate([waiting, *(part for ids in encoded for part in (ids, last))])
                whole = len(waiting) // (length * BATCH_ROWS) * length * BATCH_ROWS
                for at in range(0, whole, length * BATCH_ROWS):
                    write(ids_out, waiting[at:at + length * BATCH_ROWS])
                waiting = waiting[whole:].copy()
        if len(waiting):
            write(ids_out, waiting)
    yield pa.RecordBatch.from_pydict(
        {"shard": pa.array([shard], pa.int32()), "ids_file": [names[0]], "documents_file": [names[1]],
         "n_documents": [n_documents], "n_tokens": [n_tokens]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode every text and write all ids in ascending order of doc_id.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``end_id`` follows
    each document; a null or empty text is that id alone. Rows without doc_id
    come first; rows with the same doc_id are written one after the other. An
    empty table gives shards without documents or none.

    ``folder`` is a folder or URI that every machine can write. Returns the
    shards: shard (their order), ids_file, documents_file, n_documents and
    n_tokens. The files are written once, when this function is called.
    """
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        partial(_write_shard, folder=folder, tokenizer=tokenizer, end_id=end_id, length=length), SHARD)
    return docs.sparkSession.createDataFrame(sorted(shards.collect()), SHARD)  # one row per file


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        start = shard["start"]
        with (store.open_input_stream(f"{path}/{shard['ids_file']}") as ids_file, pa.ipc.open_stream(ids_file) as sequences,
              store.open_input_stream(f"{path}/{shard['documents_file']}") as index_file,
              pa.ipc.open_stream(index_file) as documents):
            ids = np.empty(0, dtype="<u4")
            for index in documents:
                counts = index.column("n_tokens").to_numpy()
                parts, here = [ids], len(ids)
                while here < counts.sum():
                    batch = sequences.read_next_batch()
                    flat, mask = batch.column("ids").flatten(), batch.column("mask").flatten()
                    parts.append(flat.filter(mask).to_numpy(zero_copy_only=False).astype("<u4"))
                    here += len(parts[-1])
                ids = np.concatenate(parts)
                ends = np.cumsum(counts)
                sums = [crc32(ids[a:b].tobytes()) for a, b in zip(ends - counts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [index.column("doc_id"), pa.array(start + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])
                start += int(counts.sum())
                ids = ids[ends[-1]:].copy() if len(ends) else ids


def read_documents(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """Read all documents back: doc_id, start (the ids of all documents before
    it), n_tokens and the ids' crc32, taken from the files alone."""
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    rows = sorted(shards.collect())  # one row per file
    starts = accumulate((r.n_tokens for r in rows), initial=0)
    files = [(r.ids_file, r.documents_file, start) for r, start in zip(rows, starts) if r.n_documents]
    schema = "ids_file string, documents_file string, start long"
    table = spark.createDataFrame(files, schema).repartition(max(1, len(files)))
    return table.mapInArrow(partial(_read_shards, folder=folder), DOCUMENT)


def open_sequences(path: str) -> list[tuple[np.ndarray, pa.Array]]:
    """Memory-map a local file of sequences: per batch, its ids as a (rows,
    length) view without a copy, and the masks. Row r of the file is row
    ``r % BATCH_ROWS`` of batch ``r // BATCH_ROWS``."""
    with pa.ipc.open_stream(pa.memory_map(path)) as stream:
        return [(b.column("ids").flatten().to_numpy(zero_copy_only=True).reshape(b.num_rows, -1), b.column("mask"))
                for b in stream]
