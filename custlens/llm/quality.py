"""A text-quality classifier: a generalised additive model with interactions.

The model adds up one number per feature, looked up by the feature's bin, and
one per pair of features, looked up by both bins. The tables are learned by
boosting: shallow trees on a single feature, or on one pair, take turns at
correcting what the sum still gets wrong. Scoring a text needs no trees, only
its bins and additions, and each table can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.text import shingle_hashes, text_chunks, word_hashes, word_spans

FEATURES = ["log_words", "word_length", "longest_word", "upper", "digits", "punctuation", "symbols", "non_ascii",
            "line_breaks", "distinct_words", "distinct_phrases", "distinct_lines"]

#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 20_000

_KIND = np.full(256, 4)  # 0 letter, 1 capital, 2 digit, 3 punctuation, 4 symbol, 5 beyond ASCII, 6 space, 7 line break
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 5
_KIND[[ord(c) for c in ".,;:?!'\"()-"]] = 3
_KIND[[9, 11, 12, 13, 32]], _KIND[10] = 6, 7


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros."""
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    breaks = np.flatnonzero(data == 10)
    rows = np.zeros((len(offsets) - 1, len(FEATURES)))
    for row, (a, b, i, j) in enumerate(zip(offsets, offsets[1:], first, first[1:])):
        if i == j:
            continue
        kinds = np.bincount(_KIND[data[a:b]], minlength=8)
        letters, n = max(1, kinds[0] + kinds[1]), b - a
        lengths, own = ends[i:j] - starts[i:j], words[i:j]
        lines = np.add.reduceat(own, np.unique(np.searchsorted(starts[i:j], np.append(a, breaks[slice(*np.searchsorted(breaks, (a, b)))]))
                                               .clip(max=j - i - 1)))
        rows[row] = (np.log(j - i), lengths.mean(), min(lengths.max(), 200), kinds[1] / letters, kinds[2] / n, kinds[3] / n,
                     kinds[4] / n, kinds[5] / n, kinds[7] / n, len(np.unique(own)) / (j - i),
                     len(shingle_hashes(own, 3)) / max(1, j - i - 2), len(np.unique(lines)) / len(lines))
    return rows


def _halves(gain: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The best place to cut a row of bins in two, and what it gains."""
    left_g, left_w = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
    right_g, right_w = gain.sum() - left_g, weight.sum() - left_w
    gains = left_g ** 2 / (left_w + 1) + right_g ** 2 / (right_w + 1) - gain.sum() ** 2 / (weight.sum() + 1)
    return (int(gains.argmax()) + 1, float(gains.max())) if len(gains) else (0, 0.0)


def _tree(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The steps of a tree over one row of bins."""
    at, gained = _halves(gain, weight) if depth else (0, 0.0)
    if gained <= 1e-9:
        return np.full(len(gain), gain.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(gain[:at], weight[:at], depth - 1), _tree(gain[at:], weight[at:], depth - 1)])


def _pair_tree(gain: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over a grid of bins that cuts one feature, then the other."""
    best = (np.zeros_like(gain), 0.0)
    for turned in (False, True):
        g, w = (gain.T, weight.T) if turned else (gain, weight)
        at, gained = _halves(g.sum(axis=1), w.sum(axis=1))
        values = np.empty_like(g)
        for part in (slice(0, at), slice(at, None)):
            values[part] = _tree(g[part].sum(axis=0), w[part].sum(axis=0), 1)
            gained += _halves(g[part].sum(axis=0), w[part].sum(axis=0))[1] if g[part].size else 0
        if gained > best[1]:
            best = (values.T if turned else values, gained)
    return best


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per pair of features."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = self.bins(rows)
        total = self.start + sum(table[own] for table, own in zip(self.tables, bins))
        total = total + sum(table[bins[i], bins[j]] for (i, j), table in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def fit_model(rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6,
              rate: float = 0.1) -> AdditiveModel:
    """Learn the tables from features and 0/1 labels.

    All single features take ``rounds`` turns; then the ``pairs`` pairs that
    explain most of the rest do. Without rows the score is 0.5 everywhere.
    """
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, cuts)) if len(rows) else np.empty(0) for column in rows.T]
    start = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    model = AdditiveModel(edges, float(start), [np.zeros(len(e) + 1) for e in edges], {})
    own = model.bins(rows)
    total = np.full(len(labels), start)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(index, labels - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(rounds if len(labels) else 0):
        for k, table in enumerate(model.tables):
            step = rate * _tree(*sums(own[k], len(table)), depth=2)
            table += step
            total += step[own[k]]
    grids = {(i, j): (len(edges[i]) + 1, len(edges[j]) + 1) for i, j in combinations(range(len(edges)), 2)}
    index = {pair: own[pair[0]] * grid[1] + own[pair[1]] for pair, grid in grids.items()}
    fit = lambda pair: _pair_tree(*(s.reshape(grids[pair]) for s in sums(index[pair], int(np.prod(grids[pair])))))
    strongest = sorted(grids, key=lambda pair: -fit(pair)[1])[:pairs] if len(labels) else []
    model.pairs = {pair: np.zeros(grids[pair]) for pair in strongest}
    for _ in range(rounds):
        for pair, table in model.pairs.items():
            step = rate * fit(pair)[0]
            table += step
            total += step.ravel()[index[pair]]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column("text")):
            features = text_features(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("label")[row:end], pa.array(list(features), pa.list_(pa.float64()))],
                                             ["label", "features"])


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Fit the model on labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). If more than ``most`` documents are labelled,
    those with the smallest hashes of their doc_id are used. Null labels,
    labels of unknown documents and null ids are left out.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = (docs.select("doc_id", "text").join(known, "doc_id").select("doc_id", F.col("label").cast("int").alias("label"), "text")
              .withColumn("turn", F.xxhash64("doc_id")))
    turns = chosen.select("turn").orderBy("turn").limit(most).agg(F.max("turn")).first()[0]
    if turns is None:
        return fit_model(np.empty((0, len(FEATURES))), np.empty(0))
    found = chosen.where(F.col("turn") <= turns).select("label", "text").mapInArrow(_features, "label int, features array<double>").toArrow()
    rows = np.array(found.column("features").to_pylist())
    return fit_model(rows, found.column("label").to_numpy().astype(float))


def _scores(batches: Iterator[pa.RecordBatch], model: AdditiveModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [model.score(text_features(data, offsets)) for _, _, data, offsets in text_chunks(batch.column("text"))]
        score = pa.array(np.concatenate([np.empty(0), *parts]))
        yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, "quality_score"])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to documents.

    Only ``text`` is looked at; all columns stay, but a column of the same
    name is replaced. Null and empty texts get the score of a text whose
    features are all zero. An empty table stays empty.
    """
    rows = docs.drop("quality_score").withColumn("text", F.col("text").cast("string"))
    names = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "quality_score double"])
    return rows.mapInArrow(partial(_scores, model=model), names)
