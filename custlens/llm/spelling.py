"""Grouping the spelling variants of a corpus's words.

Letters are hashed to a few symbols. Words that differ by one inserted,
deleted or replaced letter then differ by one such edit of their symbols, or
not at all. So every word's symbols are edited in all ways, the results are
joined with the symbols of all words, and the pairs found are verified on the
words themselves. A few symbols instead of a whole alphabet keep the number of
edits small for any script.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.storage import materialize
from custlens.llm.text import LOWER, mix, text_chunks, word_hashes

#: Symbols of the reduced alphabet.
SYMBOLS = 8

# An odd multiplier for hashes of symbols, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), 0xC3]] = True


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of A-Z, a-z and U+00C0 to U+00FF in
    UTF-8 bytes; the latter are the byte C3 and the one after it."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = _LETTER[data]
    inside[1:][data == 0xC3] = True
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    inside[-1] = False
    before = np.concatenate([[False], inside[:-1]])
    return np.flatnonzero(inside & (~before | cut)), np.flatnonzero(before & (~inside | cut))


def _count_words(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0), 1 << 20):
            starts, ends = letter_runs(data, offsets)
            long = ends - starts >= shortest  # in bytes, so none is left out too early
            starts, ends = starts[long], ends[long]
            _, first, n = np.unique(word_hashes(data, starts, ends), return_index=True, return_counts=True)
            lowered = LOWER[data].tobytes()
            words = [lowered[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, shortest: int = 6, least_count: int = 5) -> DataFrame:
    """Count the words of all whole texts: word and n, its occurrences.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in
    lower case, of at least ``shortest`` letters and ``least_count``
    occurrences. Reads only ``text``; null and empty texts have no words.
    """
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_count_words, shortest=shortest), "word string, n long")
    return (counted.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def reduced_edits(words: list[str], symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the words' reduced forms and their edits.

    Returns the hash of each word's reduced form; and the hashes of all
    distinct edits with the word that each belongs to. Edits are deletions and
    replacements by a later symbol: an insertion, or a replacement by an
    earlier symbol, is found from the other word of the pair.
    """
    lengths = np.array([len(w) for w in words])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    reduced = mix(letters + np.uint64(1)) % np.uint64(symbols)
    owner = np.repeat(np.arange(len(words)), lengths)
    powers = np.full(int(lengths.max(initial=0)) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)[np.arange(len(letters)) - starts[owner]]

    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum((reduced + np.uint64(1)) * powers, out=sums[1:])
    whole = sums[ends] - sums[starts]
    # Deleting any symbol of a run of equal ones gives the same, so only its last one is.
    last = np.ones(len(letters), dtype=bool)
    last[:-1] = (reduced[:-1] != reduced[1:]) | (owner[:-1] != owner[1:])
    at = np.flatnonzero(last)
    own = owner[at]
    edits, owners = [sums[at] - sums[starts[own]] + (sums[ends[own]] - sums[at + 1]) * np.uint64(_INVERSE)], [own]
    for step in range(1, symbols):
        at = np.flatnonzero(reduced + np.uint64(step) < symbols)
        edits.append(whole[owner[at]] + np.uint64(step) * powers[at])
        owners.append(owner[at])
    return mix(whole), mix(np.concatenate(edits)), np.concatenate(owners)


def _reduce(batches: Iterator[pa.RecordBatch], symbols: int, edited: bool) -> Iterator[pa.RecordBatch]:
    """Each word under the hash of its reduced form, or also under its edits'."""
    for batch in batches:
        for row, end, _, _ in text_chunks(batch.column("word"), 1 << 14):
            part = batch.slice(row, end - row)
            own, edits, owners = reduced_edits(part.column("word").to_pylist(), symbols)
            keys, rows = (np.concatenate([own, edits]), np.concatenate([np.arange(len(own)), owners])) if edited else (own, np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *part.take(pa.array(rows)).columns], ["key", "word", "n"])


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or
    replaced letter. ``words`` has distinct ``word`` and ``n``. Returns word,
    near and near_n (the n of ``near``), each pair in both directions."""
    rows = words.select("word", F.col("n").cast("long").alias("n"))
    edits, forms = (rows.mapInArrow(partial(_reduce, symbols=symbols, edited=e), "key long, word string, n long") for e in (True, False))
    forms = forms.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = edits.join(forms, "key").where(
        (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    # Words of equal reduced forms are found from both sides.
    return found.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def spelling_variants(words: DataFrame, times: float = 5, symbols: int = SYMBOLS) -> DataFrame:
    """Find the usual form of each word among the words one letter away.

    ``words`` has ``word`` and ``n``; rows without a word are left out and the
    n of repeated words add up. A word's form is its most frequent near word
    (of equals the first in code-point order), if that occurs at least
    ``times`` as often as the word. Returns one row per word: word, form (or
    null), root (the last word reached by following forms; the word itself
    without one), n, n_near (its near words) and form_n (the form's n).
    """
    words = materialize(words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= times * F.col("n")
    formed = materialize(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")), "word-forms")

    # Each step multiplies n, which bounds the steps; every round doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(1.0, log(max(most, 2)) / log(times)) if times > 1 else 64
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
