"""Passages of benchmark items inside training documents, by winnowing.

Of every ``WINDOW - GRAM + 1`` consecutive word k-grams only the one with the
smallest hash is kept, so two texts that share ``WINDOW`` words in a row keep
the same k-gram of it. Kept k-grams of documents and items are joined, and
each match is extended by comparing the words around it.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.storage import materialize

#: Words that a shared passage needs, and words of a fingerprint.
WINDOW, GRAM = 10, 5


def words_of(text: str) -> Column:
    """The words of a text: letters, digits and all characters beyond ASCII,
    with A-Z as a-z."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def fingerprints(gram: int, window: int) -> Column:
    """The (hash, position) pairs that winnowing keeps of the column ``words``:
    the smallest of every ``window`` neighbouring k-grams."""
    hashes = f"transform(sequence(1, size(words) - {gram - 1}), i -> xxhash64(slice(words, i, {gram})))"
    kept = (f"array_distinct(transform(sequence(1, size(hashes) - {window - 1}), "
            f"i -> i - 1 + array_position(slice(hashes, i, {window}), array_min(slice(hashes, i, {window})))))")
    # One-element arrays bind the hashes to a name, so they are computed once.
    return F.expr(f"if(size(words) < {gram + window - 1}, array(), flatten(transform(array({hashes}), hashes -> "
                  f"transform({kept}, p -> struct(hashes[int(p) - 1] as hash, int(p) as position)))))")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Find the words of each document that stand in a passage of an item.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. A passage is ``window``
    consecutive words of an item, or the whole item if it has fewer. Texts
    that are null, empty or without words have no passages.

    Returns one row per document row: doc_id, n_words, n_hit (words inside any
    passage), items (the distinct item_ids found, as sorted strings),
    contaminated (n_hit > 0), text_key (the text's xxhash64, by which rows can be
    matched that have no doc_id) and window (the words of the longest window
    found: less than ``window`` if only whole short items were). Items without an item_id count as hits but are
    not in ``items``. Empty tables give no rows, or documents without hits.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words")).where(
        "size(words) > 0").distinct().withColumn("item", F.xxhash64("item_id", "words"))
    items = materialize(items, "benchmark-items")
    short = [r.n for r in items.where(F.size("words") < window).select(F.size("words").alias("n")).distinct().collect()]
    normal = fingerprints(gram, window - gram + 1)
    item_prints = items.select("item", F.size("words").alias("n"), F.explode(F.when(
        F.size("words") >= window, normal).otherwise(
            F.expr("array(struct(xxhash64(words) as hash, 1 as position))"))).alias("print"))
    item_prints = materialize(item_prints.select("item", "print.*").withColumnRenamed("position", "at"), "benchmark-prints")

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    schemes = F.concat(normal, *(fingerprints(n, 1) for n in short)) if short else normal
    found = (texts.select("text_key", words_of("text").alias("words"))
             .select("text_key", F.explode(schemes).alias("print"))
             .select("text_key", "print.hash", "print.position")
             .join(item_prints, "hash")
             .select("text_key", "item", (F.col("position") - F.col("at")).alias("shift")).distinct())
    aligned = (materialize(found, "aligned-items").join(items, "item")
               .groupBy("text_key").agg(F.collect_list(F.struct("item_id", "shift", F.col("words").alias("item"))).alias("found")))
    aligned = materialize(aligned, "items-by-text")

    # Windows of an item that stand at the same shift in the document.
    size = f"least({window}, size(f.item))"
    windows = (f"transform(filter(sequence(greatest(0, -f.shift), size(f.item) - {size}), i -> "
               f"slice(words, i + f.shift + 1, {size}) = slice(f.item, i + 1, {size})), "
               f"i -> struct(i + f.shift as a, i + f.shift + {size} as b))")
    guarded = f"if(greatest(0, -f.shift) > size(f.item) - {size}, array(), {windows})"
    spans = f"transform(coalesce(found, array()), f -> struct(f.item_id as item_id, {guarded} as spans))"
    covered = ("aggregate(array_sort(flatten(hits.spans)), struct(0 as n, 0 as upto), "
               "(s, x) -> struct(s.n + greatest(0, x.b - greatest(x.a, s.upto)) as n, greatest(s.upto, x.b) as upto), s -> s.n)")
    # Merged at every size: the table of found items grows with the documents.
    return (texts.join(aligned.hint("merge"), "text_key", "left")
            .select("doc_id", "text_key", words_of("text").alias("words"), "found")
            .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                    F.expr(f"filter({spans}, f -> size(f.spans) > 0)").alias("hits"))
            .select("doc_id", "text_key", "n_words", F.expr(f"bigint({covered})").alias("n_hit"),
                    F.expr("array_sort(array_distinct(filter(hits.item_id, i -> i is not null)))").alias("items"),
                    F.expr("coalesce(array_max(transform(flatten(hits.spans), s -> s.b - s.a)), 0)").alias("window"))
            .withColumn("contaminated", F.col("n_hit") > 0))
