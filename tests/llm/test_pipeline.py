"""All pipeline stages over a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from custlens.llm.storage import materialize


def test_every_decision_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choices("river house under walking light never green with the and of for".split(), k=n)) + "."
    junk = lambda: text(60).upper().replace(" ", "$$ ")
    item, copied = text(30), text(80)
    copied_row = text(70)
    key = "".join(rng.choices("0123456789abcdef", k=40))
    texts = [text(60) if k % 2 else junk() for k in range(200)]
    special = {500: copied, 501: copied, 502: copied + " More.", 600: f"{text(40)} {item} {text(40)}",
               700: f'{text(40)} token = "{key}" {text(40)}', 800: None, 801: ""}
    rows = [*((k, t, None, "s", 1) for k, t in enumerate(texts)), *((k, t, "en", None, None) for k, t in special.items()),
            (None, text(70), None, None, None), (901, copied_row, None, None, 5), (901, copied_row, None, None, 5),
            (950, text(70), None, None, 5), (950, text(70), None, None, 5)]  # two documents under one id
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "house")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        after[name] = docs.collect()
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = {name: sorted(r.doc_id or -1 for r in found) for name, found in after.items()}
    assert [i for i in ids["quality"] if 0 <= i < 200] == list(range(1, 200, 2))
    assert {500, 600, 700, -1} <= set(ids["near_duplicates"]) and not {501, 502} & set(ids["near_duplicates"])
    assert ids["near_duplicates"].count(901) == 1 and ids["near_duplicates"].count(950) == 2
    assert set(ids["near_duplicates"]) - set(ids["decontamination"]) == {600}
    assert ids["secrets"] == ids["decontamination"]
    redacted = next(r for r in after["secrets"] if r.doc_id == 700)
    assert key not in redacted.text and "[secret]" in redacted.text and redacted.n_chars == len(redacted.text)
    assert set(ids["packing"]) == set(ids["secrets"])

    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).collect() == []
