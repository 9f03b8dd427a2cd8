"""Learned models: held-out accuracy, brute-force versions and odd rows.

All texts, names and keys are made up here."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import product
from math import log2, log10

import numpy as np
import pytest

from custlens.llm.languages import Segmenter, forward, predict_languages, train_languages, vocabulary, words_of
from custlens.llm.quality import FEATURES, fit_model, score_quality, train_quality
from custlens.llm.secrets import find_candidates, find_secrets, redact_secrets
from custlens.llm.suffix_tree import DEPTH, END, score_texts
from custlens.llm.urls import judge_urls

WORDS = {"en": "the of and house river under green walking never light", "de": "der und nicht straße grün über haus gehen immer licht",
         "fr": "le et les maison rivière sous déjà marcher jamais lumière"}


def sentences(lang: str, rng: random.Random, n: int = 12) -> str:
    return " ".join(rng.choices(WORDS[lang].split(), k=n)).capitalize() + "."


def test_quality_model_tells_junk_from_prose(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for k in range(400):
        good = k % 3 > 0
        text = "\n".join(sentences("en", rng) for _ in range(rng.randrange(1, 6)))
        rows.append((k, text if good else text.upper().replace(" ", "$$ "), 0.5))
        labels.append((k, int(good)))
    rows += [(1000, None, 1.0), (1001, "", 1.0), (None, "x" * 100_000, 1.0)]
    labels += [(1000, None), (None, 1), (5555, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    model = train_quality(docs.where("doc_id % 4 <> 0"), spark.createDataFrame(labels, "doc_id long, quality int"))
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= r.quality_score <= 1 and r.score for r in scored)
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 0]
    assert all((r.quality_score > 0.5) == (r.doc_id % 3 > 0) for r in held_out)
    assert score_quality(docs.limit(0), model).collect() == []
    untrained = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.quality_score for r in score_quality(docs, untrained).collect()} == {0.5}


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(4000, len(FEATURES)))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0)).astype(float)
    right = lambda model: ((model.score(rows) > 0.5) == labels).mean()
    assert right(fit_model(rows[:3000], labels[:3000], pairs=0)) < 0.65
    assert right(fit_model(rows[:3000], labels[:3000], pairs=2)) > 0.95


def test_forward_sums_all_segmentations():
    segmenter = Segmenter(["▁", "a", "b", "ab", "▁a", "ba", "aba"])
    chances = np.vstack([np.random.default_rng(1).random((8, 2)), np.zeros(2)])
    for word in ("▁abab", "▁xaba", "▁bbba"):
        total = np.zeros(2)
        for cuts in product([0, 1], repeat=len(word) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
            pieces = [word[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in segmenter.ids or len(p) == 1 for p in pieces):
                total += np.prod([chances[segmenter.ids.get(p, segmenter.unknown)] for p in pieces], axis=0)
        assert np.allclose(forward(segmenter.ends([word]), chances)[0, -1], total)


def test_languages_of_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(k, sentences(lang, rng, 6), lang) for k, lang in enumerate(list(WORDS) * 40)]
    odd = [(900, None, "en"), (901, "", "en"), (902, "123 !?", "en"), (903, "Straße", None), (904, "licht" * 3000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id % 4 <> 0"), vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    found = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows)
    assert [found[k].lang_pred for k in range(900, 905)] == ["und", "und", "und", "de", "de"]
    assert all(0 <= r.lang_score <= 1 for r in found.values())
    nothing = train_languages(docs.limit(0), ["a"])
    assert {r.lang_pred for r in predict_languages(docs, nothing).collect()} == {"und"}
    assert predict_languages(docs.limit(0), model).collect() == []


def test_long_foreign_words_do_not_decide_the_language(spark):
    """One language has far more text, so its rare pieces are far less likely."""
    rng = random.Random(4)
    rows = [(lang, " ".join(sentences(lang, rng) for _ in range(n))) for lang, n in (("en", 20_000), ("de", 20), ("fr", 20)) for _ in range(3)]
    model = train_languages(spark.createDataFrame(rows, "lang string, text string"), vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    asked = [sentences("en", rng) + " " + "龘" * 40, "²½①", "龘" * 5_000]
    found = model.predict(asked)
    assert found[0][0] == "en" and found[1] == ("und", 0.0) and all(0 <= score <= 1 for _, score in found)


def test_url_rules_and_model(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/": "block"}
    rng = random.Random(3)
    rows = [(k, f"https://{rng.choice('abc')}.{'com/news' if k % 2 else 'net/casino'}/{rng.randrange(99)}", "x") for k in range(400)]
    odd = [(1000, "HTTP://A.Example.COM/en/x?y"), (1001, "http://www.example.com/en/"), (1002, "http://example.com/enx"),
           (1003, "http://notexample.com/en/"), (1004, "http://b.com"), (1005, "http://b.com?x/"), (1006, None), (1007, ""),
           (1008, "no scheme"), (1009, "https://a.org/news/5"), (1010, "https://b.org/casino/7"), (1011, "https://a.org/x#/://b.com/")]
    pages = spark.createDataFrame(rows + [(k, u, "x") for k, u in odd], "page_id long, url string, score string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found[1000] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert found[1001] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[1002][2] == found[1003][2] == "com/"
    assert found[1004] == ("b.com", "", None, "allow") and found[1005][:3] == ("b.com", "", None)
    assert found[1006] == found[1007] == ("", "", None, "block") and found[1008][:3] == ("", "", None)
    assert found[1009][2:] == (None, "allow") and found[1010][2:] == (None, "block") and found[1011][:2] == ("a.org", "/x")
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_secrets_are_told_from_numbers_and_identifiers(spark):
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = []
    for k in range(300):
        secret = f'token = "{key()}"' if k % 2 else f"number {rng.randrange(10 ** 15, 10 ** 16)} page_view_count_{k}_total"
        rows.append((k, f"{sentences('en', rng)} {secret} {sentences('en', rng)}", "a.txt", 1.0))
    last = key()
    rows += [(900, None, None, 1.0), (901, "", None, 1.0), (None, f"secret: {last}", None, 1.0), (902, f'say {last} or "{last}"', "x", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    found = find_secrets(docs)
    results = found.collect()
    assert all(r.secret == (len(r.value) == 40) for r in results) and len({r.doc_id for r in results if r.secret}) == 152
    clean = {r.doc_id: r.text for r in redact_secrets(docs, found).collect()}
    assert clean[902] == 'say [secret] or "[secret]"' and clean[0] == rows[0][1] and clean[900] is None and len(clean) == len(rows)
    assert find_secrets(docs.limit(0)).collect() == []
    assert [r.secret for r in find_secrets(docs.where("doc_id = 1")).collect()] == [True]


def test_assigned_values_of_any_shape_are_candidates(spark):
    """The credentials are made up for this test."""
    texts = {'password = "p@ss w0rd!"': "p@ss w0rd!", "db_password=a.b#c$1 next": "a.b#c$1", "{'api_key': 'xy'}": "xy",
             "Authorization: Bearer ab.cd": "ab.cd", "say QwErTyUiOpAsDfGhJk now": "QwErTyUiOpAsDfGhJk", "author: Smith": None}
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.value for r in find_candidates(docs).select("doc_id", "value").collect()}
    assert [found.get(k) for k in range(len(texts))] == list(texts.values())


def test_keys_standing_alone_are_secrets_and_placeholders_are_not(spark):
    """The keys are made up for this test."""
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(k, f'token = "{key()}"' if k < 50 else f'token = "example_token_value_{k}"' if k < 100 else key(), None) for k in range(400)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 400 and all(r.secret == (not 50 <= r.doc_id < 100) for r in found)


def test_hashes_after_open_names_are_no_secrets(spark):
    """Tokens, commits and checksums of equal shape, made up for this test."""
    rng = random.Random(10)
    texts = [f"{before}{''.join(rng.choices('0123456789abcdef', k=40))} as said." for _ in range(100)
             for before in ("Use token = ", "See commit ", "The file's checksum: ")]
    docs = spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(texts)], "doc_id long, text string, source string, text_key string")
    found = find_secrets(docs).collect()
    for kind in range(3):
        right = [r.secret == (kind == 0) for r in found if r.doc_id % 3 == kind]
        assert len(right) == 100 and sum(right) >= 95
    clean = redact_secrets(docs.withColumn("found_secrets", docs.doc_id), find_secrets(docs))
    assert clean.columns == [*docs.columns, "found_secrets"]
    assert clean.where("text like '%[secret]%'").count() >= 95


def test_suffix_tree_follows_the_longest_kept_context(spark):
    """Compare the scores with a search for the longest context."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["abra", "cad", "é", "bra bra", "ab"], k=rng.randrange(30))) for _ in range(80)]
    seen: dict[bytes, Counter] = {}
    for text in texts:
        data = bytes([END]) * DEPTH + text.encode() + bytes([END])
        for i in range(DEPTH, len(data)):
            for d in range(DEPTH + 1):
                seen.setdefault(data[i - d:i], Counter())[data[i]] += 1
    kept = {}

    def chance(context: bytes, byte: int) -> float:
        while context not in kept:
            context = context[1:]
        follow = kept[context]
        shorter = chance(context[1:], byte) if context else 1 / 257
        return (follow[byte] + len(follow) * shorter) / (follow.total() + len(follow))

    kept[b""] = seen[b""]
    for context in sorted(seen, key=len)[1:]:
        follow, before = seen[context], {s: chance(context[1:], s) for s in seen[context]}
        if follow.total() >= 3:
            kept[context] = follow
            saved = sum(n * log2(chance(context, s) / before[s]) for s, n in follow.items())
            if saved <= 0.5 * len(follow) * log2(follow.total() + 1):
                del kept[context]
    assert 10 < len(kept) < len(seen)
    asked = ["", *texts, "new abra", "abrx cadabra"]
    schema = "doc_id long, text string"
    docs = spark.createDataFrame(list(enumerate([*asked[:-2], "  New\n ABRA  ", asked[-1]])), schema)
    found = {r.doc_id: r.score for r in score_texts(docs, spark.createDataFrame(list(enumerate(texts)), schema), least_count=3).collect()}
    for k, text in enumerate(asked):
        data = bytes([END]) * DEPTH + text.encode() + bytes([END])
        assert found[k] == pytest.approx(sum(log10(chance(data[i - DEPTH:i], data[i])) for i in range(DEPTH, len(data))), abs=1e-3)


def test_contexts_stay_however_large_the_corpus(spark):
    """A word seen ten times is learned among three million other bytes."""
    schema = "doc_id long, text string"
    rare = [(k, "zyxwvut") for k in range(10)]
    filler = [(100 + k, "walking under light " * 5000) for k in range(30)]
    docs = spark.createDataFrame(rare[:1], schema)
    score = score_texts(docs, spark.createDataFrame(rare + filler, schema)).first().score
    assert score > -8  # without its contexts each of the seven letters costs about five


def test_corpus_scores_match_counts(spark):
    rng = random.Random(6)
    texts = [sentences("en", rng, 30) for _ in range(60)] + [None, "", " \n", "unheard words", "The THE the"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(None, "no id", 1), (3, "again", 1)],
                                 "doc_id long, text string, score int")
    training = docs.where("doc_id % 5 <> 1")
    tokens = lambda t: ["".join(c.lower() if c < "\x80" else c for c in w) for w in (t or "").split()] + [""]
    counts = Counter(w for r in training.collect() for w in tokens(r.text))
    whole = sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = sorted(((r.doc_id or -1), len(tokens(r.text)), sum(counts[w] > 0 for w in tokens(r.text)),
                       round(sum(log10((counts[w] + 0.5) / whole) for w in tokens(r.text)), 6)) for r in docs.collect())
    found = score_texts(docs, training).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert {r.train_tokens for r in found} == {sum(counts.values())}
    held_out = [r for r in found if r.doc_id and r.doc_id % 5 == 1 and r.doc_id < 60]
    assert sum(r.score for r in held_out) > 1.3 * sum(r.base_score for r in held_out)
    assert score_texts(docs.limit(0), training).collect() == []
    assert len(score_texts(docs, training.limit(0)).collect()) == len(texts) + 2
