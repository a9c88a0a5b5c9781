"""Corpus jobs over the tables of a folder: each takes a session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import (
    byte_pairs,
    minhash_forest,
    packing,
    personal,
    piecewise,
    quality,
    ranked_search,
    repeats,
    simhash,
    toxicity,
    wavelet,
)
from tickwright.llm.word_tokens import read_text
from tickwright.session import new_work_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def word_tokenizer(spark: SparkSession) -> str:
    """The tokenizer of the folder that TOKENIZER_DIR names."""
    return read_text(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written as wavelet-matrix shards and read back from them."""
    path = new_work_path(spark, "token-shards")
    wavelet.write_shards(_documents(spark, folder), word_tokenizer(spark), path)
    return wavelet.read_documents(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every 100-byte string that occurred earlier leaves of each document."""
    cut = repeats.remove_repeats(_documents(spark, folder), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(_documents(spark, folder), words=4, distance=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    return packing.packed_documents(_documents(spark, folder), word_tokenizer(spark), capacity=4096)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Piecewise fingerprint of every document, and how alike it is to an edited copy and to the next document."""
    prints = piecewise.edit_fingerprints(_documents(spark, folder))
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        piecewise.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        piecewise.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality-rule statistics of every document and whether it is worth keeping."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.judge_quality(_documents(spark, folder), labels)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "anomaly")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out and gives no labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scores = toxicity.score_toxicity(_documents(spark, folder), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind the rules find, and all spans with the model's."""
    docs = _documents(spark, folder)
    found = personal.personal_data(docs, personal.train_on_rules(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    kinds = F.col("rule_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("rule_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    ranks = byte_pairs.read_ranks(read_text(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    return byte_pairs.encode(_documents(spark, folder), ranks)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for the text of each benchmark item."""
    path = new_work_path(spark, "search-index")
    ranked_search.write_index(_documents(spark, folder), path)
    return ranked_search.search(spark, path, spark.read.parquet(f"{folder}/benchmark.parquet"), top=50)


def overlap_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 85% of their five-word shingles, by group; the first of each is kept."""
    return minhash_forest.near_duplicates(_documents(spark, folder), words=5, percent=85)
