"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (backoff_scores, decontamination, html_text, importance, jaccard_join,
                           mixing, packing, repeated_windows, simhash, suffix_dedup, token_counts)
from tidewater.llm.workers import ship_package


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in 10-word passages of benchmark items, and the items."""
    return decontamination.contamination_report(_table(spark, tables_dir, "documents"),
                                                _table(spark, tables_dir, "benchmark"))


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents importance resampling draws, given the labelled ones as a target."""
    return importance.importance_report(_table(spark, tables_dir, "documents"),
                                        _table(spark, tables_dir, "labels"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and an edited copy, and their likeness."""
    return simhash.edit_report(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy class and number of links of each document, at a similarity of 0.8."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus drawn anew with flatter source shares: one row for each pass over a document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(documents).drop("text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat 13-word windows of earlier documents, and what is left."""
    return repeated_windows.repeat_report(_table(spark, tables_dir, "documents"))


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document in 200-byte strings that start elsewhere too, and what is left."""
    return suffix_dedup.span_report(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_json: str = "") -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1,024.

    The tokenizer is ``byte_bpe_50k.json`` of the folder TOKENIZER_DIR unless a file is named.
    """
    path = tokenizer_json or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), path)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stupid-backoff score of each document under the word counts of all the others."""
    return backoff_scores.backoff_scores(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_json: str = "",
                     end_id: int = 2) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens.

    The tokenizer is ``word_bpe_49k.json`` of the folder TOKENIZER_DIR unless a file is named.
    """
    path = tokenizer_json or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, tables_dir, "documents"), path, end_id)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
