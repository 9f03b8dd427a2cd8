"""URL filtering by rules and a ratio of two character language models.

One model is learned from accepted URLs, one from rejected ones. Both predict
each character from the characters before it, mixing contexts of all lengths
up to ``ORDER``. A URL is judged by the difference of its log-likelihoods per
character, against a limit calibrated on URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.text import mix, text_chunks

ORDER = 5

#: URLs of each verdict that the models learn from at most.
TRAINING_URLS = 30_000


def host_and_path(url: str) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL, empty without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(part(r"://([^/?#]*)"), ascii_uppercase, ascii_lowercase), part(r"://[^/?#]*([^?#]*)")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for a host and path, or null. A rule ``host/path``
    holds for the host and its subdomains and for all paths that begin so."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own_host, _, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{own_host}") & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _contexts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each character, a hash of the 0 to ORDER characters before it in
    the same text: an array (orders, characters)."""
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    found = np.zeros((ORDER + 1, len(data)), dtype=np.uint64)
    for k in range(1, ORDER + 1):
        earlier = np.zeros(len(data), dtype=np.uint64)
        earlier[k:] = data[:-k] + np.uint64(1)
        found[k] = mix(found[k - 1] * np.uint64(0x9E3779B97F4A7C15) + np.where(place >= k, earlier, 0) + np.uint64(k))
    return found


class MarkovModel:
    """Character counts after contexts of every length, smoothed by mixing
    each context's distribution with that of the context one shorter."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.tables = []
        for context in _contexts(data, offsets):
            seen, totals = np.unique(context, return_counts=True)
            follow, counts = np.unique(mix(context + data), return_counts=True)
            kinds = np.unique(np.stack([context, data.astype(np.uint64)]), axis=1)[0]
            self.tables.append((seen, totals, np.unique(kinds, return_counts=True)[1], follow, counts))

    def log_likelihood(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The log probability of each text."""
        chance = np.full(len(data), 1 / 256)
        for context, (seen, totals, kinds, follow, counts) in zip(_contexts(data, offsets), self.tables):
            total, other = _lookup(seen, totals, context), _lookup(seen, kinds, context)
            chance = (_lookup(follow, counts, mix(context + data)) + other * chance + 1e-9 * chance) / (total + other + 1e-9)
        sums = np.concatenate([[0], np.cumsum(np.log(chance))])
        return sums[offsets[1:]] - sums[offsets[:-1]]


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _flat(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [u.encode() for u in urls]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


@dataclass
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    limit: float = 0.0

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The log-likelihood difference per character; 0 for an empty text."""
        difference = self.accepted.log_likelihood(data, offsets) - self.rejected.log_likelihood(data, offsets)
        return difference / np.maximum(1, np.diff(offsets))


def fit_urls(accepted: list[str], rejected: list[str]) -> UrlModel:
    """Learn both models from four fifths of the URLs and set the limit where
    the remaining fifth is told apart best, counting both kinds equally."""
    model = UrlModel(*(MarkovModel(*_flat([u for k, u in enumerate(urls) if k % 5])) for urls in (accepted, rejected)))
    good, bad = (np.sort(model.score(*_flat(urls[::5]))) for urls in (accepted, rejected))
    if len(good) and len(bad):
        limits = np.unique(np.concatenate([good, bad]))
        limits = np.concatenate([limits[:1] - 1, (limits[1:] + limits[:-1]) / 2, limits[-1:] + 1])
        right = np.searchsorted(bad, limits) / len(bad) - np.searchsorted(good, limits) / len(good)
        model.limit = float(np.median(limits[right >= right.max() - 1e-12]))
    return model


def _judge(batches: Iterator[pa.RecordBatch], model: UrlModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [model.score(data, offsets) for _, _, data, offsets in text_chunks(batch.column("url"), 1 << 19)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.empty(0), *parts]))],
                                         [*batch.schema.names, "score"])


def judge_urls(pages: DataFrame, rules: dict[str, str], most: int = TRAINING_URLS) -> DataFrame:
    """Allow or block every URL, by a rule or else by the language models.

    Reads ``page_id`` and ``url``; other columns are ignored. ``rules`` maps
    ``host/path`` to allow or block; the longest rule that fits wins. URLs
    judged by a rule train the models, at most ``most`` of each verdict in
    the order of their hashes.

    Returns per row: page_id, host, path, rule (null if none fits), verdict,
    score (the difference of log-likelihoods per character) and url. A URL
    without rule is allowed if its score reaches the calibrated limit; null
    and empty URLs are blocked. An empty table gives no rows.
    """
    host, path = host_and_path("url")
    judged = pages.select("page_id", F.col("url").cast("string").alias("url")).select(
        "page_id", host.alias("host"), path.alias("path"), "url").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    judged = judged.withColumn("by_rule", by_rule)
    known = judged.where("by_rule is not null").select("by_rule", "url").distinct()
    examples = {verdict: [r.url for r in known.where(F.col("by_rule") == verdict).orderBy(F.xxhash64("url"), "url")
                          .limit(most).select("url").collect()] for verdict in ("allow", "block")}  # at most ``most`` each
    model = fit_urls(examples["allow"], examples["block"])
    scored = judged.mapInArrow(partial(_judge, model=model), "page_id long, host string, path string, url string, rule string, "
                                                            "by_rule string, score double")
    own = F.when((F.col("score") >= model.limit) & (F.col("url") != ""), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("by_rule", own).alias("verdict"), "score", "url")
