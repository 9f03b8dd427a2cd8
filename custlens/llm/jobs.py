"""Every corpus operator applied to its table below one folder.

Each job is ``job(spark, base_dir) -> DataFrame`` over ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.decontamination import find_passages
from custlens.llm.languages import predict_languages, train_languages, vocabulary
from custlens.llm.near_duplicates import near_duplicates
from custlens.llm.packing import pack_documents
from custlens.llm.personal_data import EXACT, find_personal_data
from custlens.llm.quality import score_quality, train_quality
from custlens.llm.secrets import find_secrets
from custlens.llm.storage import read, work_dir
from custlens.llm.suffix_tree import score_texts
from custlens.llm.token_files import read_documents, write_token_files
from custlens.llm.urls import judge_urls
from custlens.llm.vectors import near_duplicate_vectors

#: Hosts and paths that are allowed or blocked without asking the URL model.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

#: Documents at or above this quality score are good enough to train on.
GOOD_QUALITY = 0.3


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, by the checksum of the document's id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles."""
    return near_duplicates(read(spark, base_dir, "documents"), shingle_words=3, percent=85)


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token-id files and read their index back."""
    folder = work_dir(spark, "token-files")
    shards = write_token_files(read(spark, base_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return read_documents(spark, folder, shards)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack_documents(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a quality model learned on four of five folds."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    model = train_quality(docs.where(fold() != 0), labels)
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group embeddings whose cosine is 0.95 or more."""
    return near_duplicate_vectors(read(spark, base_dir, "embeddings"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of all documents, learned on four of five folds."""
    docs = read(spark, base_dir, "documents")
    model = train_languages(docs.where(fold() != 0), vocabulary(tokenizer_file("piece_bpe_32k.model")))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold() == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block the URLs of all pages."""
    return judge_urls(read(spark, base_dir, "pages"), URL_RULES)


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find benchmark passages of ten or more words in all documents."""
    found = find_passages(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every secret-like string in all documents."""
    return find_secrets(read(spark, base_dir, "documents"))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with language models learned on four of five folds."""
    docs = read(spark, base_dir, "documents")
    scores = score_texts(docs, docs.where(fold() != 1))
    return scores.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the personal data in all documents, with a fingerprint of the exact spans."""
    found = find_personal_data(read(spark, base_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    exact = F.filter("spans", lambda s: s["exact"])
    counts = [F.size(F.filter("spans", lambda s: s["exact"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}") for kind in EXACT]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
