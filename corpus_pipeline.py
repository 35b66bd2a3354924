"""Prepare a corpus for language-model training in five stages, each written before the next reads it.

Low-quality documents go first, then lines that sites repeat, near duplicates, and documents that
hold benchmark passages; what is left is encoded by a public tokeniser.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.llm.byte_bpe import encode_texts
from gamemart.llm.decontamination import with_leaks
from gamemart.llm.jaccard_join import similar_groups
from gamemart.llm.line_dedup import drop_boilerplate
from gamemart.llm.site_quality import score_quality, train_quality_model
from gamemart.llm.tables import free_name, read_corpus_table, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality_model(docs, read_corpus_table(spark, folder, "labels"))
    return score_quality(docs, model).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove each source's boilerplate lines; `n_chars` follows the text."""
    cleaned = drop_boilerplate(docs, dropped_col=free_name(docs, "n_dropped_lines"))
    return cleaned.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text").cast("bigint"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows that share that id all stay, and so do rows without an id.
    """
    extra = similar_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    leaks = free_name(docs, "leaks")
    return with_leaks(docs, read_corpus_table(spark, folder, "benchmark"), leaks_col=leaks).where(F.size(leaks) == 0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, by the rank file in the folder TOKENIZER_DIR names."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "source", "lang", F.col("bpe_n_tokens").alias("n_tokens"), F.col("bpe_ids").alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("byte-level BPE encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`; each stage's result is written to shared storage."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"corpus_{name.replace(' ', '_')}")
    return docs
