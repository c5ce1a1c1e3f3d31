"""Quality selection by importance resampling.

Two generative models over hashed n-grams, one of target text (documents labelled good) and one of
the raw corpus, give each document a log weight: the log ratio of its probabilities.  Documents are
then drawn without replacement in proportion to their weights by Gumbel top-k.

A word's probability is its continuation count, the number of different words it follows: copies
of a page repeat the same contexts and so add nothing, while abuse or markup debris turns up in
new ones.  Words are runs of letters and digits or runs of other signs; a word said four times
in a row counts as one common sign of repetition.  Each bucket estimates its different contexts
from ``REGISTERS`` HyperLogLog registers, which tasks merge by their maximum: the models have a
fixed size, cover all text and count on however large the corpus grows.  Ratios within a factor of
e**2 are taken as even: summed over a long text their noise would outweigh clear signs.

Labels are needed for the target model alone, which uses all of them.  ``k`` is the number of
documents above ``CUT``, unless a number is given.

Defined results: a null or empty text has log weight 0 and is kept like clean text; rows with a null
or contradictory label serve as raw text only; without good labels nothing is known and every
document is kept; repeated rows are judged alike; other columns pass through the selection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import (Words, chunks, letters_and_digits, lower_ascii, mix,
                                   not_whitespace, text_bytes)
from tidewater.session import checkpoint_root

BUCKETS = 1 << 20
REGISTERS = 64
BROADCAST_IDS = 2_000_000  # more good documents than this are joined by a shuffle
EVEN = 2.0
CUT = -5.0
SHARPNESS = 16.0  # weights are raised to this power before the draw
_SLICES = 64
_REPETITION = np.uint64(0x5265706561746564)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, context, text) of every word."""
    data, offsets = text_bytes(texts)
    kinds = np.where(letters_and_digits(), 1, np.where(not_whitespace(), 2, 0)).astype(np.uint8)
    w = Words(lower_ascii(data), offsets, kinds)
    word, text = w.hash, w.text_index()
    before = np.ones(len(word), np.uint64)
    before[1:] = np.where(text[1:] == text[:-1], word[:-1], np.uint64(1))
    repeated = np.zeros(len(word), bool)
    repeated[3:] = ((word[3:] == word[2:-1]) & (word[3:] == word[1:-2]) & (word[3:] == word[:-3])
                    & (text[3:] == text[:-3]))
    feature = np.where(repeated, _REPETITION, word)
    return ((feature % np.uint64(BUCKETS)).astype(np.int64),
            mix(np.where(repeated, word, before)), text)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The registers a task fills, from all its text and from its target text.

    ``filled`` has a bit for each register of a slice, ``ranks`` the values of those that are set.
    """
    seen = np.zeros((2, BUCKETS * REGISTERS), np.uint8)
    for batch in batches:
        for part in chunks(batch):
            bucket, context, text = _features(part["text"])
            target = part["target"].to_numpy(zero_copy_only=False).astype(bool)[text]
            at = bucket * REGISTERS + (context % np.uint64(REGISTERS)).astype(np.int64)
            _, width = np.frexp((context >> np.uint64(12)).astype(float))
            rank = (53 - width).astype(np.uint8)  # the first set bit of 52, counted from 1
            np.maximum.at(seen[0], at, rank)
            np.maximum.at(seen[1], at[target], rank[target])
    for k, own in enumerate(seen.reshape(2 * _SLICES, -1)):
        filled = own > 0
        if filled.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), pa.array([np.packbits(filled).tobytes()], pa.binary()),
                 pa.array([own[filled].tobytes()], pa.binary())], ["slice", "filled", "ranks"])


def distinct_contexts(registers: np.ndarray) -> np.ndarray:
    """The HyperLogLog estimate of each row of registers."""
    m = registers.shape[1]
    empty = (registers == 0).sum(axis=1)
    few = m * np.log(m / np.maximum(empty, 1))
    many = 0.7213 / (1 + 1.079 / m) * m * m / np.exp2(-registers.astype(np.float32)).sum(axis=1)
    return np.where((many <= 2.5 * m) & (empty > 0), few, many)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slice of a partition: the estimates from the registers of all its rows."""
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, bits, ranks in zip(batch["slice"].to_pylist(), batch["filled"], batch["ranks"],
                                  strict=True):
            own = merged.setdefault(k, np.zeros(BUCKETS * REGISTERS // _SLICES, np.uint8))
            at = np.flatnonzero(np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8)))
            own[at] = np.maximum(own[at], np.frombuffer(ranks.as_buffer(), np.uint8))
    counts = [distinct_contexts(x.reshape(-1, REGISTERS)).astype(np.float32).tobytes()
              for x in merged.values()]
    yield pa.RecordBatch.from_arrays([pa.array(merged, pa.int32()), pa.array(counts, pa.binary())],
                                     ["slice", "counts"])


def fit(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """The log ratio of target to raw probability for every bucket (0 where it is even)."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    rows = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(F.coalesce(good, F.lit(False))).alias("target")).where("target")
    if rows.count() <= BROADCAST_IDS:
        rows = F.broadcast(rows)
    texts = documents.select("doc_id", "text").join(rows, "doc_id", "left")
    found = texts.select("text", F.coalesce("target", F.lit(False)).alias("target")) \
        .mapInArrow(_contexts, "slice int, filled binary, ranks binary").repartition("slice") \
        .mapInArrow(_merge, "slice int, counts binary").collect()
    contexts = np.zeros((2 * _SLICES, BUCKETS // _SLICES))
    for k, counts in found:
        contexts[k] = np.frombuffer(counts, np.float32)
    raw, target = contexts.reshape(2, -1)
    if not target.any():
        return np.zeros(BUCKETS)
    ratio = np.log((target + 1) / (raw * (target.sum() / raw.sum()) + 1))
    return np.where(np.abs(ratio) > EVEN, np.minimum(ratio, 0), 0)


def _weigher(model, finish: Callable) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                bucket, _, text = _features(part["text"])
                weight = np.bincount(text, model.value[bucket], part.num_rows).astype(float)
                ids = part["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()
                u = (mix(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) \
                    .astype(float) / (1 << 53)
                noise = -np.log(-np.log(np.clip(u, 1e-300, 1 - 1e-16)))
                yield finish(part, weight, SHARPNESS * weight + noise)
    return weigh


def _kth_largest(keys: DataFrame, k: int, rounds: int = 5, bins: int = 1024) -> float:
    """A limit that ``k`` of the keys reach, found by counting in ever finer bins."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    if low is None or k <= 0:
        return float("inf")
    above = 0
    for _ in range(rounds):
        width = (high - low) / bins
        if width <= 0:
            break
        at = F.least(F.floor((F.col("key") - low) / width), F.lit(bins - 1)).alias("bin")
        counts = dict(keys.where(F.col("key").between(low, high)).groupBy(at).count().collect())
        for b in range(bins - 1, -1, -1):
            if above + counts.get(b, 0) >= k:
                break
            above += counts.get(b, 0)
        low, high = low + b * width, low + (b + 1) * width
    return low


def _draw(documents: DataFrame, labels: DataFrame, k: int | None):
    """(shared model, weights and keys of all documents, the least key drawn)"""
    spark = documents.sparkSession
    checkpoint_root(spark)
    model = spark.sparkContext.broadcast(fit(documents, labels))
    names = ["doc_id", "log_weight", "key"]
    keys = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigher(model, lambda part, weight, key: pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(weight), pa.array(key)], names)),
        "doc_id long, log_weight double, key double").checkpoint()
    k = keys.where(F.col("log_weight") > CUT).count() if k is None else k
    return model, keys, _kth_largest(keys, k)


def importance_report(documents: DataFrame, labels: DataFrame, k: int | None = None) -> DataFrame:
    """(doc_id, log_weight, accepted) of every document; ``accepted`` marks those drawn."""
    _, keys, limit = _draw(documents, labels, k)
    return keys.select("doc_id", "log_weight", (F.col("key") >= limit).alias("accepted"))


def resample(documents: DataFrame, labels: DataFrame, k: int | None = None) -> DataFrame:
    """The documents drawn, columns as they came.

    Texts are weighed again in place, which gives the same keys, so none has to be shuffled.
    """
    model, _, limit = _draw(documents, labels, k)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.struct(*documents.columns).alias("row"))
    drawn = rows.mapInArrow(_weigher(model, lambda part, _, key: part.filter(
        pa.array(key >= limit))), rows.schema)
    return drawn.select("row.*")
