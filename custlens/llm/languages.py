"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass finds; expectation maximisation learns the piece probabilities
from texts of known language.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.text import text_chunks

#: About how many documents of each language the model learns from at most.
TRAINING_DOCUMENTS = 1_500

#: Longer runs of letters are scored in parts of this length.
LONGEST_WORD = 40
#: Words whose scores a task remembers.
REMEMBERED = 500_000

# Word characters that are numbers but no digits, such as raised or circled ones.
_NUMBERS = "".join(c for c in map(chr, range(0x80, 0x1F200)) if unicodedata.category(c) in ("No", "Nl"))
_RUN = re.compile(r"[^\W\d_]+")
_WORD = re.compile(r"[^\W\d_%s]{1,%d}" % (_NUMBERS, LONGEST_WORD))

#: Chances are multiplied by this for every character while those of a word are
#: summed up, so that the product over a long rare word doesn't vanish.
SCALE = 1e6


def words_of(text: str | None) -> list[str]:
    """The runs of letters in lower case, each marked as the start of a word."""
    found = []
    for run in _RUN.findall((text or "").lower()):
        # The exact pattern is slow, and only needed where a run isn't one short word.
        found += [run] if len(run) <= LONGEST_WORD and run.isalpha() else _WORD.findall(run)
    return ["▁" + w for w in found]


class Segmenter:
    """Finds the vocabulary's pieces inside words."""

    def __init__(self, pieces: list[str]):
        self.ids = {p: k for k, p in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        #: Stands for a character that is no piece; the id after it never fits.
        self.unknown = len(pieces)

    def ends(self, words: list[str]) -> np.ndarray:
        """For words of one length: the piece that ends at each position (1 on)
        with each length (1 on), as an array (words, positions, lengths)."""
        size = len(words[0])
        found = np.full((len(words), size, min(size, self.longest)), self.unknown + 1, dtype=np.int32)
        get = self.ids.get
        for row, word in zip(found, words):
            for start in range(size):
                row[start, 0] = get(word[start], self.unknown)
                for end in range(start + 2, min(size, start + self.longest) + 1):
                    piece = get(word[start:end])
                    if piece is not None:
                        row[end - 1, end - start - 1] = piece
        return found


def forward(ends: np.ndarray, chances: np.ndarray, scale: float = 1.0) -> np.ndarray:
    """The probability of every prefix of the words, summed over all its
    segmentations and multiplied by ``scale`` for each of its characters:
    (words, positions from 0, languages)."""
    n, size, longest = ends.shape
    prefix = np.zeros((n, size + 1, chances.shape[1]))
    prefix[:, 0] = 1
    for end in range(1, size + 1):
        for length in range(1, min(end, longest) + 1):
            prefix[:, end] += prefix[:, end - length] * (chances[ends[:, end - 1, length - 1]] * scale ** length)
    return prefix


@dataclass
class LanguageModel:
    """Piece probabilities of each language; the last row, zero, never fits."""

    languages: list[str]
    segmenter: Segmenter
    chances: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "scores": None}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probabilities (words, languages), each distinct word found once."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if self.scores is None or len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(dict.fromkeys(words))
            self.scores = np.empty((0, len(self.languages)))
        if new:
            new.sort(key=len)
            found = [np.log(forward(self.segmenter.ends(part), self.chances, SCALE)[:, -1]) - len(part[0]) * np.log(SCALE) for part in by_length(new)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, *found])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability."""
        words = [words_of(text) for text in texts]
        flat = self.word_scores(list(chain.from_iterable(words))) if self.languages else np.empty((0, 0))
        found, start = [], 0
        for own in words:
            if not own or not self.languages:
                found.append(("und", 0.0))
                continue
            total = flat[start:start + len(own)].sum(axis=0)
            start += len(own)
            chances = np.exp(total - total.max())
            best = int(chances.argmax())
            found.append((self.languages[best], float(chances[best] / chances.sum())))
        return found


def by_length(words: list[str], most: int = 5_000) -> Iterator[list[str]]:
    """Parts of a list sorted by length that hold words of one length."""
    start = 0
    while start < len(words):
        end = start + 1
        while end < len(words) and end - start < most and len(words[end]) == len(words[start]):
            end += 1
        yield words[start:end]
        start = end


def fit_pieces(counts: list[dict[str, int]], segmenter: Segmenter, rounds: int = 3, prior: float = 0.05) -> np.ndarray:
    """Learn each language's piece probabilities from its word counts."""
    size = segmenter.unknown + 1
    chances = np.full((size + 1, len(counts)), 1 / size)
    chances[-1] = 0
    parts = [[(segmenter.ends(part), np.array([own[w] for w in part], float)) for part in by_length(sorted(own, key=len))]
             for own in counts]
    for _ in range(rounds):
        expected = np.full((size + 1, len(counts)), prior)
        for language, own in enumerate(parts):
            now = chances[:, [language]]
            for ends, weight in own:
                before = forward(ends, now, SCALE)[..., 0]
                n, length, longest = ends.shape
                after = np.zeros((n, length + 1))
                after[:, -1] = weight / before[:, -1]
                for end in range(length, 0, -1):
                    for k in range(1, min(end, longest) + 1):
                        pieces = ends[:, end - 1, k - 1]
                        flow = now[pieces, 0] * SCALE ** k * after[:, end]
                        after[:, end - k] += flow
                        expected[:, language] += np.bincount(pieces, flow * before[:, end - k], size + 1)
        expected[-1] = 0
        chances = expected / expected.sum(axis=0)
    # A character that is no piece says nothing about the language.
    chances[segmenter.unknown] = chances[segmenter.unknown].min(initial=1)
    return chances


def vocabulary(path: str) -> list[str]:
    """The pieces of a sentencepiece model, without its control symbols."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(k) for k in range(model.get_piece_size())
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [(lang, word) for lang, text in zip(*(c.to_pylist() for c in batch.columns)) for word in words_of(text)]
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], ["lang", "word"])


def train_languages(docs: DataFrame, pieces: list[str], most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of documents; nulls are left out.

    Of languages with more than ``most`` documents, about that many are used,
    chosen by the hash of their text.
    """
    known = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string").alias("lang"), "text")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # one row per language
    share = F.coalesce(*(F.when(F.col("lang") == lang, most / n) for lang, n in sizes.items())) if sizes else F.lit(0)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    words = sample.mapInArrow(_count_words, "lang string, word string").groupBy("lang", "word").agg(F.count("*").alias("n"))
    languages, counts = sorted(sizes), {lang: {} for lang in sizes}
    for batch in words.toArrow().to_batches():
        for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            counts[lang][word] = n
    languages = [lang for lang in languages if counts[lang]]
    segmenter = Segmenter(pieces)
    return LanguageModel(languages, segmenter, fit_pieces([counts[lang] for lang in languages], segmenter))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        found = [p for row, end, _, _ in text_chunks(texts) for p in model.predict(texts[row:end].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            [*batch.schema.names, "lang_pred", "lang_score"])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (its probability) to documents.

    Only ``text`` is looked at. The language is ``und`` with score 0 if the
    text is null or has no letter, or if no language was learned. An empty
    table stays empty. Columns of the same names are replaced.
    """
    rows = docs.drop("lang_pred", "lang_score").withColumn("text", F.col("text").cast("string"))
    names = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "lang_pred string, lang_score double"])
    return rows.mapInArrow(partial(_predict, model=model), names)
