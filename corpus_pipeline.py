"""From raw documents to a training mixture, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept; ``run``
writes every stage's result as Parquet below the session's checkpoint folder and reads it again, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, importance, jaccard_join, mixing, suffix_dedup
from tidewater.llm.workers import ship_package
from tidewater.session import new_run_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that importance resampling does not draw."""
    return importance.resample(docs, _table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    ship_package(spark)
    return jaccard_join.drop_near_copies(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 200-byte strings that start elsewhere too; documents left empty by it go."""
    ship_package(spark)
    cut = suffix_dedup.cut_texts(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, _table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the training mixture with flatter source shares."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", select_quality),
    ("near copies", drop_near_copies),
    ("repeated spans", cut_repeated_spans),
    ("contamination", drop_contaminated),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of the folder; returns the mixture as written."""
    docs = _table(spark, sf_dir, "documents")
    place = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
