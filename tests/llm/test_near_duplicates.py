"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import pytest

from custlens.llm.components import connected_components
from custlens.llm.near_duplicates import near_duplicates


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(rows, size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingle_set(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_rows() -> list[tuple[int, str | None]]:
    """Invented word lists: copies, chains of small edits, and odd texts."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    rows: list[tuple[int, str | None]] = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([5, 20, 60, 200]))
        for _ in range(rng.choice([1, 3, 12])):
            rows.append((0, " ".join(base)))
            edited = list(base)
            edited[rng.randrange(len(base))] = "edit"
            rows.append((0, "\n".join(edited).upper()))
            base = edited if rng.random() < 0.5 else base
    rows += [(0, None), (0, ""), (0, " \t\n"), (0, "one"), (0, "ONE"), (0, "two words"), (0, "Ärger ärger"),
             (0, " ".join(rng.choices(words, k=30_000))), (0, "same " * 50), (0, "same " * 51)]
    rng.shuffle(rows)
    return [(5 * k + 3, text) for k, (_, text) in enumerate(rows)]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, size, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, bucket string, a int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()}
    assert found == brute_force(rows, size, percent)


def test_edited_copies_around_one_original_stay_one_group(spark):
    """Copies with one edit each are near the original but not each other."""
    words = [f"w{k}" for k in range(60)]
    rows = [(500, " ".join(words))]
    for k in range(40):
        edited = list(words)
        edited[1 + k] = f"edit{k}"
        rows.append((k, " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 3, 90).collect()}
    assert found == brute_force(rows, 3, 90)
    assert {c for _, c in found.values()} == {0}


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (9, "a b c d"), (7, "other words here")]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (4, 4, True), (4, 4, True), (7, 7, True), (9, 4, False)]
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_components_of_chains_stars_and_rings(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(k, 999) for k in range(200, 240)]
    ring = [(300 + k, 300 + (k + 1) % 7) for k in range(7)]
    links = spark.createDataFrame([*chain, *star, *ring, (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == ({k: 100 for k in range(100, 161)} | {k: 200 for k in [*range(200, 240), 999]}
                     | {k: 300 for k in range(300, 307)})
