"""Groups of near-duplicate documents by MinHash, odd sketches and exact sets.

A document is the set of its distinct word shingles. Every set gets ``BANDS *
ROWS`` MinHash samples. They serve twice: bands of samples form the buckets in
which candidates meet, and all samples folded into a parity bitmap (an odd
sketch) let two documents be compared by the population count of the XOR of
two short bitmaps, which is most precise for high similarities. Pairs that the
sketches allow are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.components import connected_components
from custlens.llm.storage import materialize
from custlens.llm.text import mix, shingle_hashes, text_chunks, word_hashes, word_spans

#: 32 bands of 6 samples: two sets of similarity 0.8 miss each other in all
#: bands once in 17,000 times, two of similarity 0.85 once in 4 million.
BANDS, ROWS = 32, 6
#: Bits of an odd sketch, kept as 64-bit words.
SKETCH_BITS = 512
#: Bits of the parity bitmap of a whole shingle set.
PARITY_BITS = 2048

_SAMPLES = BANDS * ROWS
_RANDOM = np.random.default_rng(11)
_SEEDS = _RANDOM.integers(0, 1 << 32, (_SAMPLES, 1), dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 32, (_SAMPLES, 1), dtype=np.uint32) | np.uint32(1)

SIGNATURE = "doc_id long, n_shingles long, set_key long, bands array<long>, sketch array<long>"
PARITY = "doc_id long, parity array<long>"


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the random orders."""
    least = np.full(_SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(least, ((values[at:at + 2048] ^ _SEEDS) * _FACTORS).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One bucket key per band for each row of samples."""
    grouped = samples.reshape(len(samples), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, k])
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row of samples into a bitmap: a bit is set if an odd number
    of the (order, smallest value) pairs hash to it."""
    n = len(samples)
    pairs = (np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32)) | samples.astype(np.uint64)
    bits = (mix(pairs) % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(n)[:, None] * SKETCH_BITS
    odd = np.bincount(bits.ravel(), minlength=n * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.int64)


def most_differing_bits(similarity: float, deviations: float = 5.0) -> int:
    """How many sketch bits of two sets of this similarity can differ, up to
    the given number of standard deviations above the expected count."""
    differing = 2 * _SAMPLES * (1 - similarity)
    shrink = exp(-2 * differing / SKETCH_BITS)
    expected = SKETCH_BITS / 2 * (1 - shrink)
    sampling = 4 * _SAMPLES * similarity * (1 - similarity) * shrink ** 2
    folding = SKETCH_BITS / 4 * (1 - shrink ** 2)
    return int(expected + deviations * sqrt(sampling + folding)) + 1


def _lists(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as an Arrow array of lists."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel().view(np.int64)))


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets, a piece of a batch at a time."""
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column(1)):
            starts, ends, first = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            yield batch.column(0)[row:end], [shingle_hashes(words[a:b], size) for a, b in zip(first, first[1:])]


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches, size):
        counts = np.array([len(s) for s in sets])
        samples = np.stack([minhash(s) for s in sets])
        with np.errstate(over="ignore"):
            keys = mix(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64) + counts.astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(counts), pa.array(keys.view(np.int64), mask=counts == 0),
             _lists(band_keys(samples)), _lists(odd_sketches(samples))],
            ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _parity_maps(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches, size):
        maps = [np.packbits((np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1).astype(np.uint8))
                for s in sets]
        yield pa.RecordBatch.from_arrays([ids, _lists(np.stack(maps).view(np.int64))], ["doc_id", "parity"])


def _similar(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of texts whose full shingle sets are similar enough."""
    for batch in batches:
        # many documents share one hub, whose text is split once per batch
        hubs = pc.fill_null(batch.column("text_b"), "").dictionary_encode()
        sets_b = [s for _, sets in _shingle_sets([pa.record_batch([hubs.dictionary] * 2, ["b", "text_b"])], size) for s in sets]
        at = hubs.indices.to_numpy()
        row, linked = 0, []
        for _, sets in _shingle_sets([batch.select(["a", "text_a"])], size):
            for own in sets:
                other = sets_b[at[row]]
                shared = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(100 * shared >= percent * (len(own) + len(other) - shared))
                row += 1
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _bits(a: str, b: str, words: int) -> str:
    """SQL for the number of bits in which two bitmaps differ."""
    return "(" + " + ".join(f"bit_count({a}[{k}] ^ {b}[{k}])" for k in range(words // 64)) + ")"


def _plausible(a: str, b: str, percent: int) -> str:
    """SQL for whether sizes and sketches of two documents allow the similarity."""
    return (f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) "
            f"and {_bits(f'{a}.sketch', f'{b}.sketch', SKETCH_BITS)} <= {most_differing_bits(percent / 100)}")


def _not_refuted(a: str, b: str, percent: int) -> str:
    """SQL for whether the parity bitmaps of two whole sets allow the
    similarity. Sets differ in at least as many shingles as the bitmaps do in
    bits, so no similar pair is ever refuted."""
    return (f"{100 + percent} * {_bits(f'{a}.parity', f'{b}.parity', PARITY_BITS)} "
            f"<= {100 - percent} * ({a}.n + {b}.n)")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough. Texts travel
    instead of sets, as they take a quarter of the space."""
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(partial(_similar, size=size, percent=percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Find the groups of documents connected by near-duplicate links.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored. Two
    documents are linked when their sets of distinct runs of ``shingle_words``
    words share at least ``percent`` hundredths of their union. A text with
    fewer words is one run; texts that are null, empty or blank are linked
    with nothing.

    Returns per input row: doc_id, n_shingles, component_id (the smallest
    doc_id of the group), kept (whether doc_id is that one). Rows that repeat a doc_id are one
    document with several texts. A row without doc_id is linked with nothing
    and kept, its component_id is null. An empty table gives no rows.

    Equal sets are merged first, so a text copied a million times enters the
    search once. In every bucket all members are compared with one hub, the
    member that meets most other documents; only members that stay outside
    the hub's group are then compared with the rest of their bucket. No link
    between groups is lost, and a group of near copies costs one comparison
    per member instead of one per pair.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = materialize(texts.mapInArrow(partial(_signatures, size=shingle_words), SIGNATURE), "signatures")
    named = signatures.where("doc_id is not null and set_key is not null")
    classes = materialize(named.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "classes")
    copies = (named.select("doc_id", "set_key").join(classes, "set_key").where("doc_id <> first_id")
              .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    distinct = named.join(classes.select(F.col("first_id").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "semi")

    buckets = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    shared = materialize(buckets.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1"), "shared-buckets")
    members = materialize(buckets.join(shared, "bucket"), "members")
    reach = materialize(members.groupBy("doc_id").agg(F.sum("met").alias("reach")), "reach")
    hubs = materialize(
        members.join(reach, "doc_id").groupBy("bucket").agg(F.max(F.struct("reach", "doc_id"))["doc_id"].alias("hub")), "hubs")
    profiles = materialize(
        distinct.join(reach, "doc_id", "semi").select("doc_id", F.struct(F.col("n_shingles").alias("n"), "sketch").alias("own")),
        "profiles")

    met = materialize(members.join(hubs, "bucket").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
                      .distinct(), "met-hubs")
    spokes = (met.join(profiles.select(F.col("doc_id").alias("a"), F.col("own").alias("x")), "a")
              .join(profiles.select(F.col("doc_id").alias("b"), F.col("own").alias("y")), "b")
              .where(_plausible("x", "y", percent)).select("a", "b").distinct())
    links = materialize(_confirmed(materialize(spokes, "spokes"), texts, shingle_words, percent), "links")
    groups = materialize(connected_components(links), "groups")

    hub_groups = (hubs.withColumnRenamed("hub", "node").join(groups, "node", "left")
                  .select("bucket", F.col("node").alias("hub"), F.coalesce("component", "node").alias("hub_group")))
    grouped = materialize(
        members.where("met > 2").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("group"))
        .join(hub_groups, "bucket").where("doc_id <> hub"), "grouped-members")
    astray = materialize(grouped.where("group <> hub_group").select("bucket").distinct(), "buckets-with-strays")
    mixed = materialize(grouped.join(astray, "bucket", "semi"), "mixed-buckets")
    maps = texts.join(materialize(mixed.select("doc_id").distinct(), "mixed-documents"), "doc_id", "semi").mapInArrow(
        partial(_parity_maps, size=shingle_words), PARITY)
    maps = materialize(
        maps.join(profiles, "doc_id").select("doc_id", F.struct("doc_id", "own.n", "own.sketch", "parity").alias("own")), "parity-maps")
    mixed = materialize(mixed.join(maps, "doc_id").select("bucket", "own", "group", "hub_group"), "mixed-profiles")
    strays = mixed.where("group <> hub_group").select("bucket", F.col("own").alias("stray"), F.col("group").alias("stray_group"))
    rest = (strays.join(mixed, "bucket")
            .where("stray_group <> group and (group = hub_group or stray.doc_id < own.doc_id)")
            .where(_plausible("stray", "own", percent)).where(_not_refuted("stray", "own", percent))
            .select(F.col("stray.doc_id").alias("a"), F.col("own.doc_id").alias("b")).distinct())
    late_links = materialize(_confirmed(materialize(rest, "rest"), texts, shingle_words, percent), "late-links")

    found = connected_components(
        copies.union(groups.select("node", "component")).union(late_links)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return (signatures.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))
