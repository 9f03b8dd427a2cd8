"""Encoding, packing and token files against direct use of the tokenizers."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from custlens.llm.packing import OpenSequences, pack_documents
from custlens.llm.token_files import open_sequences, read_documents, write_token_files
from custlens.llm.tokens import TextEncoder

ODD = [None, "", " ", "\n\n", "a", "  a  b \n c", "tab\tand  \t spaces", "nbsp x \x1c y", "it's  we'll", "Ünï çødé é é ́",
       "<|endoftext|> as text", "日本語 テキスト", "emoji 👩‍👩‍👧 done ", "x" * 5000, "ΑΣ ΑΣ.", "été. où, ×a ÷b naïve\u0301. x\u00d7y.", "it's<|endoftext|>x", "em\u2003space \u3000 wide \u201cq\u201d", "1234 5.67, (8)"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def direct(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def some_texts() -> list[str | None]:
    """Random strings of letters, signs and white space, made up here."""
    rng = random.Random(5)
    letters = "abcdeABÉß '.,!\n\n  \t \r12"
    return ODD + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(300)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_encode_as_whole_texts(name):
    texts = some_texts()
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = True
    whole = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = TextEncoder(path(name))
    for _ in range(2):  # the second time from memory
        assert [ids.tolist() for ids in encoder.encode(texts)] == whole


def test_best_fit_takes_the_fullest_and_closes_the_fullest():
    sequences = OpenSequences(10, most=2)
    assert sequences.place(6) == (0, 0)
    assert sequences.place(7) == (1, 0)
    assert sequences.place(3) == (1, 7)  # fits both, fills the second
    assert sequences.place(8) == (2, 0)
    assert sequences.place(5) == (3, 0)  # a third one: sequence 2 is fullest and closes
    assert sequences.place(2) == (0, 6)


def test_packing_keeps_every_token_once(spark):
    texts = [*ODD, "word " * 9000, "word " * 2047, "word " * 2048, "dup", "dup"]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "again", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    name = "byte_bpe_50k.json"
    found = pack_documents(docs, path(name), keep_ids=True).collect()
    placed, by_doc = defaultdict(list), defaultdict(list)
    for r in found:
        assert crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        placed[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for parts in placed.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    for doc_id, text, _ in rows:
        if doc_id != 3:
            pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
            assert [i for r in pieces for i in r.ids] == [*direct(name, text), 0]
            assert [r.length for r in pieces[1:]] == [2048] * (len(pieces) - 1)
            assert [r.start for r in pieces] == [sum(x.length for x in pieces[:k]) for k in range(len(pieces))]
    total = sum(r.length for r in found)
    assert len(placed) == -(-total // 2048)
    assert pack_documents(docs.limit(0), path(name)).collect() == []


def test_token_files_round_trip(spark, tmp_path):
    texts = [*some_texts(), "word " * 9000]
    rows = [(7 * k - 20, t, "x") for k, t in enumerate(texts)] + [(None, "no id", "x"), (1, "again", "x"), (1, "again", "x")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    shards = write_token_files(docs, str(tmp_path), path("word_bpe_49k.json"), length=64)
    found = read_documents(spark, str(tmp_path), shards).collect()
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*direct("word_bpe_49k.json", text), 1]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected
    views = open_sequences(str(tmp_path / shards.first().ids_file))
    ids = np.concatenate([view[np.array(mask.to_pylist())] for view, mask in views])
    first = [*direct("word_bpe_49k.json", "no id"), 1]
    assert ids[:len(first)].tolist() == first and not views[0][0].flags.owndata


def test_token_files_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    shards = write_token_files(docs, str(tmp_path), path("word_bpe_49k.json"))
    assert read_documents(spark, str(tmp_path), shards).collect() == []
