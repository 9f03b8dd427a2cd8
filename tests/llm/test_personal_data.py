"""Personal data against plain pattern searches, and the learned spans.

All names, numbers and addresses here are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from custlens.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def exact_spans(text: str | None) -> list[tuple]:
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_exact_spans_equal_plain_searches(spark):
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "-", " ", "  ", "+", "(", ")", "1", "22", "255", "256", "4111 1111-11111111", "5500000000000004",
             "+1 (212) 555-0187", "x@y.org", "@z.de", "10.0.0.1", "é", "👩‍👩‍👧", "\n", "_", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(1500)]
    texts += [None, "", "a@b.com_x@c.org.", "a" * 2_000, "1" * 2_000, "+1" + " " * 2_000, "a.b@" * 400, "x@y.org " * 3_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x@y.org", 1), (0, texts[0], 2)],
                                 "doc_id long, text string, start int").repartition(4)
    found = find_personal_data(docs).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = "x@y.org" if row.doc_id is None else texts[row.doc_id]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.exact] == exact_spans(text)
        assert all(text[s.start:s.end] == s.value for s in row.spans)


@pytest.fixture(scope="module")
def learned(spark):
    """Contact details and lookalikes in running text."""
    rng = random.Random(2)
    first, last = ["Anna", "Peter", "Maria", "Carlos"], ["Keller", "Morris", "Duran", "Petit", "Lang", "Stone"]
    texts, wanted = [], []
    for i in range(400):
        name = f"{rng.choice(first)} {rng.choice(last)}{rng.choice(['a', 'o', 'e', 'ing'])}"
        local = f"(0{rng.randrange(20, 99)}) {rng.randrange(100, 999)} {rng.randrange(1000, 9999)}"
        texts.append(f"Please contact {name}, phone {local} or u{i}@mail.example.com for the keys.")
        wanted.append({("name", name), ("phone", local)})
        texts.append(f"Built {rng.randrange(1900, 2020)}-{rng.randrange(10, 12)}-{rng.randrange(10, 28)} under the Apache License of the "
                     f"State University, article {rng.randrange(10, 99)} {rng.randrange(100, 999)} {rng.randrange(100, 999)}.")
        wanted.append(set())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [({(s.kind, s.value) for s in r.spans if not s.exact}, wanted[r.doc_id]) for r in find_personal_data(docs).collect()]


def test_contact_details_are_learned_from_votes(learned):
    total = sum(len(wanted) for _, wanted in learned)
    assert sum(len(found & wanted) for found, wanted in learned) >= 0.95 * total


def test_lookalikes_stay_out(learned):
    assert sum(len(found - wanted) for found, wanted in learned) <= 0.02 * len(learned)


def test_very_long_texts(spark):
    texts = ["a" * 300_000, "1" * 300_000, "+1" + " " * 300_000 + "2", "x@y.org " * 30_000]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, len(r.spans)) for r in found) == [(0, 0), (1, 0), (2, 0), (3, 30_000)]


def test_empty_tables_and_texts_without_matches(spark):
    docs = spark.createDataFrame([(1, "nothing here"), (2, None)], "doc_id long, text string")
    assert [r.spans for r in find_personal_data(docs).collect()] == [[], []]
    assert find_personal_data(docs.limit(0)).collect() == []
