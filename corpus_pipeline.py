"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir): ``docs`` are the documents
that the stage before it kept, ``sf_dir`` is the folder with the tables
``labels`` and ``benchmark``. The result of each stage is written to the
cluster's shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.decontamination import WINDOW, find_passages
from custlens.llm.jobs import GOOD_QUALITY, tokenizer_file
from custlens.llm.near_duplicates import near_duplicates
from custlens.llm.packing import pack_documents
from custlens.llm.quality import score_quality, train_quality
from custlens.llm.secrets import find_secrets, redact_secrets
from custlens.llm.storage import materialize, read


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Empty and null texts are scored like others; without labels all stay."""
    scored = score_quality(docs, train_quality(docs, read(spark, sf_dir, "labels")))
    return scored.where(F.col("quality_score") >= GOOD_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near
    duplicates; documents without doc_id all stay, of repeated rows one does.
    Different texts under one id are different documents."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    unnamed = docs.where("doc_id is null")
    named = docs.join(materialize(kept, "kept-documents"), "doc_id", "semi").select(*docs.columns)
    return named.dropDuplicates(["doc_id", "text"]).union(unnamed)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten words in a row of a benchmark item. A
    shorter item counts only where it makes up at least half of the text."""
    passages = find_passages(docs, read(spark, sf_dir, "benchmark"))
    found = passages.where((F.col("window") >= WINDOW) | (F.col("contaminated") & (2 * F.col("n_hit") >= F.col("n_words")))).select("text_key").distinct()
    found = materialize(found, "contaminated-texts")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "anti")


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    clean = redact_secrets(docs, find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and place them in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
