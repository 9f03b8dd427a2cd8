"""Packing documents into fixed-length training sequences.

Best-fit with a bounded number of open sequences: each piece goes to the open
sequence it fills most. The free spaces that open sequences have are bits of
one integer, so the best fit is its lowest set bit from the piece's length on.
When too many sequences are open, the fullest one closes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.storage import materialize
from custlens.llm.text import text_chunks
from custlens.llm.tokens import encoder

#: Pieces that one task packs, and how many sequences it keeps open.
PIECES_PER_TASK, OPEN_SEQUENCES = 60_000, 32_768

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE = ", sequence_id long, offset long"


class OpenSequences:
    """A fixed number of partly filled sequences, found by their free space."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.spaces = 0  # bit s is set while a sequence with s free places is open
        self.open: defaultdict[int, list[int]] = defaultdict(list)
        self.count = self.opened = 0

    def _take(self, space: int) -> int:
        sequence = self.open[space].pop()
        if not self.open[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of 1 to ``capacity`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.opened
            self.opened += 1
        left = space - length
        if left:
            if self.count == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.open[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.capacity - space


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int,
            keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer).encode_chunk
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column(1)):
            found = []
            for doc_id, ids in zip(batch.column(0)[row:end].to_pylist(), encode(data, offsets)):
                ids = np.append(ids, end_id).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    found.append((doc_id, piece, a, b - a, crc32(ids[a:b].tobytes()), *([ids[a:b]] * keep_ids)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(found[0])]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), types)], names)


def _place(batches: Iterator[pa.RecordBatch], capacity: int, most_open: int) -> Iterator[pa.RecordBatch]:
    sequences = OpenSequences(capacity, most_open)
    first = TaskContext.get().partitionId() << 40
    for batch in batches:
        places = [sequences.place(n) for n in batch.column("length").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([first + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())],
            [*batch.schema.names, "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   most_open: int = OPEN_SEQUENCES, keep_ids: bool = False) -> DataFrame:
    """Encode every text and place it in sequences of ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored. A document is
    its ids and then ``end_id``, so a null or empty text is one token. Only
    longer documents are cut, into pieces of ``capacity`` tokens of which the
    first may be shorter. ``tokenizer`` is the path of a tokenizers file on
    every machine.

    Returns one row per piece: doc_id, piece (from 0), start (the document's
    tokens before it), length, ids_crc32 (of its ids as little-endian 32-bit
    integers), ids (with ``keep_ids``), sequence_id and offset, its place. The
    places of a sequence leave no gap from 0 on. Rows with the same or no
    doc_id are packed as documents of their own; an empty table gives no rows.

    Each task packs about ``PIECES_PER_TASK`` pieces, longest first, so at
    most its last few sequences stay partly empty.
    """
    schema = PIECE + ", ids array<int>" * keep_ids
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = materialize(texts.mapInArrow(
        partial(_pieces, tokenizer=tokenizer, end_id=end_id, capacity=capacity, keep_ids=keep_ids), schema), "pieces")
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    dealt = pieces.repartition(tasks, "ids_crc32", "doc_id", "piece").sortWithinPartitions(
        F.desc("length"), "doc_id", "piece", "ids_crc32")
    return dealt.mapInArrow(partial(_place, capacity=capacity, most_open=most_open), schema + PLACE)
