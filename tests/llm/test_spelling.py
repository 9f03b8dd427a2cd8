"""Word counts and spelling variants against plain loops over all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from custlens.llm.spelling import count_words, letter_runs, near_words, reduced_edits, spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def lower(word: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(words: dict[str, int], times: int = 5) -> set[tuple]:
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] for w, v in near.items() if v and words[v[0]] >= times * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def test_words_are_counted_over_whole_texts(spark):
    rng = random.Random(1)
    letters = "abAB éÉÿ×÷.ĀÃ字-\n"
    texts = [None, "", "É", "Ünder ünder UNDER", "a" * 50_000, *("".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(400))]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    counts = Counter(lower(w) for t in texts for w in RUN.findall(t or ""))
    found = {r.word: r.n for r in count_words(docs, 2, 3).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 2 and n >= 3}


def test_runs_end_at_text_borders():
    data = np.frombuffer("abÃéb".encode(), np.uint8)
    starts, ends = letter_runs(data, np.array([0, 1, 1, 4, len(data)]))
    assert list(zip(starts.tolist(), ends.tolist())) == [(0, 1), (1, 4), (4, 7)]


@pytest.mark.parametrize("symbols", [2, 8])
def test_variants_equal_brute_force(spark, symbols):
    rng = random.Random(4)
    words = {"".join(rng.choices("abcéz", k=rng.randrange(1, 7))): rng.choice([1, 5, 6, 30, 30, 160, 900]) for _ in range(700)}
    words |= {"x" * 300: 9, "x" * 299: 60, "x" * 150 + "y" + "x" * 149: 2}
    rows = spark.createDataFrame([(w, n, 1) for w, n in words.items()] + [(None, 3, 1)], "word string, n int, key int").repartition(3)
    found = [tuple(r) for r in spelling_variants(rows, symbols=symbols).collect()]
    assert len(found) == len(words) and set(found) == expected(words)


def test_repeated_words_add_up_and_empty_tables_stay_empty(spark):
    rows = spark.createDataFrame([("colour", 20), ("colour", 20), ("color", 8), ("colr", 1)], "word string, n long")
    assert sorted(map(tuple, spelling_variants(rows).collect())) == [
        ("color", "colour", "colour", 8, 2, 40), ("colour", None, "colour", 40, 1, None), ("colr", "color", "colour", 1, 1, 8)]
    assert spelling_variants(rows.limit(0)).collect() == []


def test_every_near_pair_shares_one_key():
    """One of two near words has an edit, or its own form, equal to the other's form."""
    rng = random.Random(9)
    words = sorted({"".join(rng.choices("abcdefg", k=rng.randrange(2, 6))) for _ in range(300)})
    own, edits, owners = reduced_edits(words)
    keys = [set() for _ in words]
    for key, word in zip(edits.tolist(), owners.tolist()):
        assert key not in keys[word]  # edits are distinct
        keys[word].add(key)
    for i, a in enumerate(words):
        for j, b in enumerate(words[:i]):
            if one_edit(a, b):
                assert own[i] == own[j] or int(own[j]) in keys[i] or int(own[i]) in keys[j]
