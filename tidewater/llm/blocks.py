"""Blocks of documents that exchange packed hash statistics.

To learn how often each of billions of windows or n-grams occurs, documents are laid out in blocks
(ranges of ``doc_id`` with a few MB of text each).  A block sends its distinct hashes, sorted and
packed, to hash buckets; a bucket sees every occurrence of its hashes and answers each block with
one value per hash, in the order they were sent.  A hash that occurs everywhere costs one entry
per block, so no key is hot, and both sides stay a few MB per group at any size of corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 6 << 20
RANGES = 1024
ROW_BYTES = 64  # what a row counts besides its text


def with_block(documents: DataFrame, block_bytes: int = BLOCK_BYTES,
               *carry: str) -> tuple[DataFrame, int]:
    """(doc_id, text, *carry, block), and the number of blocks.

    Every id of a block is below every id of the next.  At most ``RANGES`` quantiles of the ids reach
    the driver; each range between them is cut into as many equal steps of ids as its text needs.
    Rows without an id come first, dealt by their text.  The last block is never empty.
    """
    rows = documents.select("doc_id", "text", *carry)
    value = F.col("doc_id").cast("double")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    total, at = rows.agg(F.sum(size), F.percentile_approx(
        value, [k / RANGES for k in range(1, RANGES)], 20 * RANGES)).first()
    n = -(-(total or 0) // block_bytes)
    if n <= 1:
        return rows.withColumn("block", F.lit(0)), 1
    step = max(1, RANGES // n)
    limits = sorted(set((at or [0.0])[step - 1::step])) or [0.0]
    placed = Bucketizer(splits=[float("-inf"), *limits, float("inf")], inputCol="id_value",
                        outputCol="id_range").transform(rows.withColumn(
                            "id_value", F.coalesce(value, F.lit(float("-inf"))))).withColumn(
        "id_range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("id_range").cast("int")))
    found = sorted(placed.groupBy("id_range").agg(
        F.coalesce(F.min(value), F.lit(0.0)), F.coalesce(F.max(value), F.lit(0.0)), F.sum(size)).collect())
    plan, blocks = [], 0
    for which, low, high, held in found:
        parts = -(-held // block_bytes) if high > low or which < 0 else 1
        plan.append((which, low, high - low or 1.0, parts, blocks))
        blocks += parts
    ranges = documents.sparkSession.createDataFrame(
        plan, "id_range int, low double, width double, parts long, first_block long")
    by_id = F.floor((F.col("id_value") - F.col("low")) / F.col("width") * F.col("parts"))
    part = F.when(F.col("id_range") < 0, F.pmod(F.xxhash64("text"), F.col("parts"))).otherwise(
        F.least(by_id, F.col("parts") - 1))
    return placed.join(F.broadcast(ranges), "id_range").select(
        "doc_id", "text", *carry, (F.col("first_block") + part).cast("int").alias("block")), blocks


def in_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES,
              *carry: str) -> tuple[DataFrame, int]:
    """As ``with_block``, shuffled so that a block's rows lie together."""
    rows, n = with_block(documents, block_bytes, *carry)
    return rows.repartition("block"), n


def bucket_limits(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted hashes begins, and the end."""
    step = (1 << 64) // buckets
    cuts = np.array([k * step for k in range(buckets)], np.uint64)
    return np.append(np.searchsorted(hashes, cuts), len(hashes))
