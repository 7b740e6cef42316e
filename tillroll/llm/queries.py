"""The operators applied to a folder of tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame over all of
``documents``.  Vocabulary files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignment,
    byte_pairs,
    exact_duplicates,
    infilling,
    licences,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    quality_scores,
    repeated_lines,
    token_counts,
)
from tillroll.plans.tables import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents sharing four fifths of their two-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), width=2, percent=80)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict for every document, by rules learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.judge(docs, rules).select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_duplicates.find_copies(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when lines shared by five or more stay only in the last of them."""
    left = repeated_lines.without_repeated_lines(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again."""
    return byte_pairs.encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


def quality_scores_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality_scores.score(docs, quality_scores.learn(docs, read_table(spark, data_dir, "labels")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def documents_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document with its middle moved to the end, and of the text put back together."""
    moved = infilling.move_middles(read_table(spark, data_dir, "documents"))
    back = infilling.restored(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"),
    )


def aligned_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    aligned = alignment.align_vocabularies(
        read_table(spark, data_dir, "documents"),
        tokenizer_path("byte_bpe_50k.json"),
        tokenizer_path("piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", *alignment.FIGURES, digest.alias("groups_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.taken_per_document(mixing.mix_sources(read_table(spark, data_dir, "documents")))
