"""Scoring texts with a probabilistic suffix tree learned from the corpus.

A text is its words in lower case, joined by single spaces, and an end mark,
read byte by byte. The tree holds contexts of up to ``DEPTH`` bytes. A context
stays if it was seen ``LEAST_COUNT`` times and if what follows it differs
clearly from what follows the context one byte shorter. Each kept context
smooths its next-byte distribution with that shorter one's. A byte is scored
by the longest kept context before it.

A unigram model of whole words, with counts over all training texts, is scored
beside it for comparison.

Both models grow with the corpus. They are tables of symbols: words, and runs
of DEPTH + 1 bytes, which are a context and the byte after it. Texts are read
in chunks of bounded size. The distinct symbols of each chunk are looked up in
the tables, dealt into buckets, and go back to the chunk's texts. Runs whose
contexts end in the same ``SHARED`` bytes share a bucket, so each bucket builds
its own branch of the tree, from the chances of the shorter contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.storage import materialize
from custlens.llm.text import LOWER, SEPARATOR, mix, text_chunks, word_hashes, word_spans

#: The longest context, and how often a context must occur in the corpus.
DEPTH, LEAST_COUNT = 6, 4

#: The last bytes of a context that deal it into a bucket. The tree of shorter
#: contexts is sent to all buckets: at most 256 ** SHARED runs, and few in text.
SHARED = 3

#: Text bytes whose symbols are looked up together.
CHUNK_TEXT = 1 << 25

#: There is one bucket of symbols more for so many characters of text.
BUCKET_TEXT = 1 << 26

END = 10  # a line break separates words, so it is free to mark the end

CODEC = pa.Codec("zstd", 1)

WORD = np.uint64(1 << 63)  # set in the symbols of words

PART = "chunk long, texts binary, bucket int, symbols binary, counts binary"


def byte_stream(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array, each with DEPTH end marks before it and one
    after; and where each text begins, after those marks."""
    keep = ~SEPARATOR[data]
    inner = np.ones(len(starts), dtype=bool)
    inner[first[:-1][first[:-1] < first[1:]]] = False
    keep[starts[inner] - 1] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    lengths = np.diff(kept)
    begins = np.cumsum(lengths + DEPTH + 1) - lengths - 1
    stream = np.full(int((lengths + DEPTH + 1).sum()), END, dtype=np.uint8)
    values = LOWER[data[keep]]
    values[SEPARATOR[values]] = 32
    stream[np.arange(len(values)) + np.repeat(begins - kept[:-1], lengths)] = values
    return stream, begins


def scored_positions(size: int, begins: np.ndarray) -> np.ndarray:
    """True for the positions of texts and their end marks."""
    scored = np.ones(size, dtype=bool)
    scored[(begins[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    return scored


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts and each text's first one; the run of bytes that
    ends at each place of their :func:`byte_stream`, and where texts begin."""
    starts, ends, first = word_spans(data, offsets)
    stream, begins = byte_stream(data, offsets, starts, first)
    grams = np.zeros(len(stream), dtype=np.uint64)
    for k in range(DEPTH + 1):
        grams[k:] |= stream[:len(stream) - k].astype(np.uint64) << np.uint64(8 * k)
    return word_hashes(data, starts, ends) | WORD, first, grams, begins


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return (keys[new], np.add.reduceat(counts, new)) if len(new) else (keys, counts)


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values: all their first bytes, all their second ones
    and so on, as neighbours share most of them."""
    return np.uint32(len(values)).tobytes() + CODEC.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    n = int(np.frombuffer(packed[:4], np.uint32)[0])
    planes = np.frombuffer(CODEC.decompress(packed[4:], 8 * n, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).ravel()


def _unpack_all(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(_unpack(p, kind) for p in column.to_pylist())])


def _pack_texts(batch: pa.RecordBatch) -> bytes:
    """Compress the ids and texts of many documents together."""
    with pa.BufferOutputStream() as out:
        with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression=CODEC)) as stream:
            stream.write_batch(batch)
        return out.getvalue().to_pybytes()


def _parts(batches: Iterator[pa.RecordBatch], buckets: int, training: bool) -> Iterator[pa.RecordBatch]:
    """Each chunk's distinct symbols by bucket: of training texts with their
    counts, of others without, but with the texts themselves."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        types = {"chunk": pa.int64(), "texts": pa.binary(), "bucket": pa.int32(), "symbols": pa.binary(), "counts": pa.binary()}
        columns["chunk"] = pa.array(np.full(n, chunk))
        return pa.RecordBatch.from_arrays([columns[k].cast(t) if k in columns else pa.nulls(n, t) for k, t in types.items()], [*types])

    def packed() -> pa.RecordBatch:
        keys, counts = _summed(*(np.concatenate(c) for c in zip(*waiting)))
        dealt = np.where(keys >= WORD, keys, keys >> np.uint64(8) & np.uint64((1 << 8 * SHARED) - 1))
        bucket = mix(dealt) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(cuts))
        pack = lambda values: pa.array([_pack(values[order[cuts[k]:cuts[k + 1]]]) for k in full], pa.binary())
        return rows(len(full), bucket=pa.array(full), symbols=pack(keys), **({"counts": pack(counts)} if training else {}))

    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column("text")):
            if not training:
                yield rows(1, texts=pa.array([_pack_texts(batch.slice(row, end - row))], pa.binary()))
            words, _, grams, begins = _symbols(data, offsets)
            waiting += [np.unique(s, return_counts=True) for s in (words, grams[scored_positions(len(grams), begins)])]
            if sum(len(keys) for keys, _ in waiting[1:]) > 2_000_000:
                waiting = [_summed(*(np.concatenate(c) for c in zip(*waiting)))]
            size += len(data)
            if size >= CHUNK_TEXT:
                yield packed()
                chunk, size, waiting = chunk + 1, 0, []
    if waiting:
        yield packed()


COUNTS = "bucket int, symbols binary, counts binary, n_words long, n_distinct long"


def _count(parts: pa.Table) -> pa.Table:
    """Sum up the counts of a bucket's symbols; those only looked up have 0."""
    symbols = [_unpack(s, np.uint64) for s in parts["symbols"].to_pylist()]
    counts = [np.zeros(len(s), np.int64) if n is None else _unpack(n, np.int64) for s, n in zip(symbols, parts["counts"].to_pylist())]
    keys, sums = _summed(np.concatenate(symbols), np.concatenate(counts))
    words = sums[keys >= WORD]
    return pa.table({"bucket": pa.array([parts["bucket"][0].as_py()], pa.int32()), "symbols": [_pack(keys)], "counts": [_pack(sums)],
                     "n_words": [int(words.sum())], "n_distinct": [int((words > 0).sum())]})


def _short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of each bucket's runs of ``SHARED`` bytes."""
    for batch in batches:
        for symbols, counts in zip(*(c.to_pylist() for c in batch.columns)):
            keys, n = _unpack(symbols, np.uint64), _unpack(counts, np.int64)
            runs = keys < WORD
            keys, n = _summed(keys[runs] & np.uint64((1 << 8 * SHARED) - 1), n[runs])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["run", "n"])


def tree_chances(runs: np.ndarray, n: np.ndarray, shorter: np.ndarray, depths: range, least_count: int) -> np.ndarray:
    """The chance of the last byte of each run, given the bytes before it.

    ``runs`` are distinct, the last byte lowest, with their counts ``n``, which
    may be 0, and their chances in contexts one byte shorter than the first of
    ``depths``. Depth by depth, a context is kept if its next bytes differ from
    the shorter one's. The test compares code lengths: the bits that the
    context's own smoothed distribution saves over all its occurrences must
    exceed the cost of stating its counts, half a logarithm of its size per
    distinct next byte.
    """
    for depth in depths:
        own, places = np.unique(runs & np.uint64((1 << 8 * depth + 8) - 1), return_inverse=True)
        count, before = np.bincount(places, n, len(own)), np.empty(len(own))
        before[places] = shorter
        contexts = np.unique(own >> np.uint64(8), return_inverse=True)[1]
        total, kinds = np.bincount(contexts, count), np.bincount(contexts, count > 0)
        size = (total + kinds)[contexts]
        smoothed = np.where(size > 0, (count + kinds[contexts] * before) / np.maximum(size, 1), before)
        saved = np.bincount(contexts, count * np.log2(smoothed / before))
        kept = (total >= least_count) & (saved > 0.5 * kinds * np.log2(total + 1)) | (depth == 0)
        shorter = np.where(kept[contexts], smoothed, before)[places]
    return shorter


def _look_up(parts: pa.Table, counted: pa.Table, short: tuple[np.ndarray, np.ndarray], whole: float, least_count: int) -> pa.Table:
    """Add the chances, as log10, of the symbols that each chunk has in a bucket."""
    if not len(parts):
        return pa.table({"chunk": pa.array([], pa.int64()), "symbols": pa.array([], pa.binary()), "chances": pa.array([], pa.binary())})
    keys, n = _unpack(counted["symbols"][0].as_py(), np.uint64), _unpack(counted["counts"][0].as_py(), np.int64)
    words = int(np.searchsorted(keys, WORD))
    runs = keys[:words]
    shorter = short[1][np.searchsorted(short[0], runs & np.uint64((1 << 8 * SHARED) - 1))]
    chances = tree_chances(runs, n[:words], shorter, range(SHARED, DEPTH + 1), least_count)
    # Runs in single precision, which packs well.
    values = np.concatenate([np.log10(chances).astype(np.float32), np.log10((n[words:] + 0.5) / whole)])
    found = [_pack(values[np.searchsorted(keys, _unpack(s, np.uint64))]) for s in parts["symbols"].to_pylist()]
    return pa.table({"chunk": parts["chunk"], "symbols": parts["symbols"], "chances": pa.array(found, pa.binary())})


def _score(packed: pa.Table, found: pa.Table, unseen: float) -> pa.Table:
    """Sum up the chances of each text of a chunk. Words are known if their
    chance is above ``unseen``."""
    keys, values = _unpack_all(found["symbols"], np.uint64), _unpack_all(found["chances"], np.float64)
    order = np.argsort(keys)
    keys, values = keys[order], values[order]

    def chances(symbols: np.ndarray) -> np.ndarray:
        distinct, places = np.unique(symbols, return_inverse=True)
        return values[np.searchsorted(keys, distinct)][places]

    columns: list[list[np.ndarray]] = [[], [], [], []]
    texts = pa.concat_tables(pa.ipc.open_stream(p).read_all() for p in packed["texts"].to_pylist())
    for _, _, data, offsets in (part for own in texts["text"].chunks for part in text_chunks(own)):
        words, first, grams, begins = _symbols(data, offsets)
        logs = np.zeros(len(grams))
        scored = scored_positions(len(grams), begins)
        logs[scored] = chances(grams[scored])
        by_word = chances(words)
        sums = [np.concatenate([[0], np.cumsum(v)])[first] for v in (by_word > unseen, by_word)]
        for column, values_of_texts in zip(columns, (np.diff(first), *map(np.diff, sums), np.add.reduceat(logs, begins - DEPTH))):
            column.append(values_of_texts)
    n_words, n_known, base, score = map(np.concatenate, columns)
    return pa.table({"doc_id": texts["doc_id"], "n_words": n_words.astype(np.int64), "n_known": n_known.astype(np.int64),
                     "base_score": base.astype(np.float64), "score": score})


def score_texts(docs: DataFrame, training: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """Score whole texts with models learned from all ``training`` texts.

    Both tables have ``text``, and ``docs`` has ``doc_id``; other columns are
    ignored. Tokens are the words of a text and one end mark; a null or empty
    text is the end mark alone.

    Returns per row of ``docs``: doc_id, n_tokens, n_known (tokens that occur
    in training), train_tokens (all tokens there), base_score (the unigram
    model, with half a count added to each word and one for all unknown) and
    score (the suffix tree), both as log10 of the text's probability. Without
    training texts all tokens are unknown and all bytes equally likely.
    """
    text = F.col("text").cast("string").alias("text")
    n_training, size = training.agg(F.count("*"), F.coalesce(F.sum(F.length(text)), F.lit(0))).first()
    buckets = 64 + size // BUCKET_TEXT
    parts = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
                        .mapInArrow(partial(_parts, buckets=buckets, training=False), PART), "text-symbols")
    wanted = parts.where("symbols is not null").select("chunk", "bucket", "symbols")
    learned = training.select(text).mapInArrow(partial(_parts, buckets=buckets, training=True), PART)
    counts = materialize(
        wanted.select("bucket", "symbols", F.lit(None).cast("binary").alias("counts")).union(learned.select("bucket", "symbols", "counts"))
        .groupBy("bucket").applyInArrow(_count, COUNTS), "corpus-counts")

    sums = counts.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum("n_distinct"), F.lit(0))).first()
    n_tokens, n_distinct = sums[0] + n_training, sums[1] + (n_training > 0)
    whole = n_tokens + 0.5 * (n_distinct + 1)
    # At most 256 ** SHARED rows, whatever the corpus.
    short = (counts.select("symbols", "counts").mapInArrow(_short_runs, "run long, n long")
             .groupBy("run").agg(F.sum("n").alias("n")).orderBy("run").toArrow())
    runs, n = short["run"].to_numpy().view(np.uint64), short["n"].to_numpy()
    chances = tree_chances(runs, n, np.full(len(runs), 1 / 257), range(SHARED), least_count)
    found = (wanted.groupBy("bucket").cogroup(counts.groupBy("bucket"))
             .applyInArrow(partial(_look_up, short=(runs, chances), whole=whole, least_count=least_count), "chunk long, symbols binary, chances binary"))
    scored = (parts.where("symbols is null").select("chunk", "texts").groupBy("chunk").cogroup(found.groupBy("chunk"))
              .applyInArrow(partial(_score, unseen=-float(np.log10(whole))),
                            "doc_id long, n_words long, n_known long, base_score double, score double"))
    end = float(np.log10((n_training + 0.5) / whole))
    return scored.select(
        "doc_id", (F.col("n_words") + 1).alias("n_tokens"), (F.col("n_known") + int(n_training > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), (F.col("base_score") + end).alias("base_score"), "score")
