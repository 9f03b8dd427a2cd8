"""Passages found by winnowing against a search for every window."""

from __future__ import annotations

import random
import re

from custlens.llm.decontamination import find_passages


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[str]]:
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_hits_match_brute_force(spark):
    """Few different words, so that texts share runs of many lengths."""
    rng = random.Random(2)
    vocabulary = ["a", "B", "c", "é", "É", "日本"]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n- "]) for w in rng.choices(vocabulary, k=n))
    items = [(k, text(rng.choice([12, 15, 40]))) for k in range(20)]
    items += [(20, "only three words"), (21, ""), (22, None), (23, "a a a a a a a a a a a a"), (24, "..."), (25, items[0][1]),
              (26, "exactly ten words stand in this item so here end")]
    docs = [(k, text(rng.choice([0, 5, 30, 300]))) for k in range(60)]
    for k in range(60, 120):
        item = words_of(rng.choice(items)[1])
        cut = rng.randrange(len(item) + 1)
        docs.append((k, " ".join([text(9), *item[cut:cut + rng.choice([9, 10, 25])], "end", *item[:cut]]).upper()))
    docs += [(200, None), (201, ""), (202, "here: Only three -- WORDS."), (203, "a " * 3000), (204, "exactly ten words stand in this item so here end")]
    table = spark.createDataFrame([(t, i, "x", 5) for i, t in docs], "text string, doc_id long, words string, item int")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_passages(table, benchmark).collect()}
    assert found == {i: brute_force(t, items) for i, t in docs}


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two three"), (1, "one two three"), (1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "two three"), (None, None)], "item_id long, text string")
    assert [(r.n_hit, r["items"], r.contaminated) for r in find_passages(docs, items).collect()] == [(2, [], True)] * 3
    assert [r.contaminated for r in find_passages(docs, items.limit(0)).collect()] == [False] * 3
    assert find_passages(docs.limit(0), items).collect() == []
