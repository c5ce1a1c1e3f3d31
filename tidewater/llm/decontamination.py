"""Benchmark decontamination: find the words of documents that repeat passages of test items.

Winnowing: of every ``WINDOW - GRAM + 1`` consecutive k-gram hashes the least is kept as a
fingerprint, in items and documents alike, so any shared span of ``WINDOW`` words shares one.
Documents join the items on fingerprints; each hit is extended to the whole windows around it,
which are then compared.  An item shorter than the window is one window of its own length and is
looked up at every place of a document.

The items are the small side: they are indexed on the driver and sent to the tasks in parts of at
most ``part_words`` words.  A benchmark beyond one part is matched part by part over the whole
corpus, with the hits so far written between two passes, so memory stays bounded at any size.

Defined results: null and empty texts have no words; an item without words matches nothing;
repeated items are all reported, a null item_id as an empty string; repeated documents each get
their own row; columns other than those named are ignored by the report and kept by the filter.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import (Words, chunks, cover, letters_and_digits, lower_ascii,
                                   text_bytes)
from tidewater.session import checkpoint_root

WINDOW = 10
GRAM = 5
PART_WORDS = 2_000_000


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return Words(lower_ascii(data), offsets, letters_and_digits())


def fingerprints(w: Words, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the least k-gram of every window; texts shorter than it have none."""
    start, h = w.ngrams(gram)
    size = window - gram + 1
    if len(h) < size:
        return start[:0], h[:0]
    view = np.lib.stride_tricks.sliding_window_view(h, size)
    inside = start[size - 1:] - start[:len(view)] == size - 1
    text = w.text_index()
    inside &= text[start[size - 1:]] == text[start[:len(view)]]
    at = np.unique((np.arange(len(view)) + view.argmin(axis=1))[inside])
    return start[at], h[at]


@dataclass
class Index:
    """Windows of benchmark items: sorted hashes by length, and the items that hold each."""

    window: int
    fingerprints: np.ndarray
    hashes: dict[int, np.ndarray]
    holders: dict[int, tuple[np.ndarray, np.ndarray]]  # for each window: offsets, item numbers
    items: list[str]


def build_index(items: list[str], texts: pa.Array, window: int = WINDOW) -> Index:
    w = _words(texts)
    counts, of_item = w.counts(), w.text_index()
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size in sorted({min(window, int(n)) for n in counts if n}):
        start, h = w.ngrams(size)
        fits = np.ones(len(start), bool) if size == window else counts[of_item[start]] == size
        found[size] = h[fits], of_item[start[fits]]
    hashes, holders = {}, {}
    for size, (h, item) in found.items():
        pairs = np.unique(np.rec.fromarrays([h, item], names="h,item"))
        hashes[size], first = np.unique(pairs["h"], return_index=True)
        holders[size] = np.append(first, len(pairs)), pairs["item"].copy()
    return Index(window, np.unique(fingerprints(w, window)[1]), hashes, holders, items)


def _find(sorted_hashes: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted ones, or -1."""
    if not len(sorted_hashes):
        return np.full(len(h), -1)
    at = np.minimum(np.searchsorted(sorted_hashes, h), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[at] == h, at, -1)


def _matches(w: Words, index: Index) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, first words, places in the index) of the windows that items hold."""
    for size, hashes in index.hashes.items():
        start, h = w.ngrams(size)
        if size == index.window:
            first, prints = fingerprints(w, index.window)
            first = first[_find(index.fingerprints, prints) >= 0]
            near = np.unique(first[:, None] - np.arange(index.window - GRAM + 1))
            at = _find(start, near)
            start, h = start[at[at >= 0]], h[at[at >= 0]]
        at = _find(hashes, h)
        yield size, start[at >= 0], at[at >= 0]


def _mark(part: pa.RecordBatch, index: Index) -> tuple[np.ndarray, list[set[str]], Words]:
    """(hit words, item ids of each text, words)"""
    w = _words(part["text"])
    hit = np.zeros(len(w.hash), bool)
    items: list[set[str]] = [set() for _ in range(part.num_rows)]
    for size, start, at in _matches(w, index):
        hit |= cover(start, start + size, len(hit))
        text = np.searchsorted(w.of_text, start, side="right") - 1
        offsets, numbers = index.holders[size]
        for t, k in set(zip(text.tolist(), at.tolist(), strict=True)):
            items[t].update(index.items[i] for i in numbers[offsets[k]:offsets[k + 1]])
    return hit, items, w


def _parts(benchmark: DataFrame, window: int, part_words: int) -> Iterator[Index]:
    """Indexes of the items, each over about ``part_words`` words."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    words = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(words / 2 / part_words))  # a word and its gap have two bytes at least
    for k in range(n):
        rows = items if n == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        table = rows.toArrow()
        yield build_index(table["item"].to_pylist(), table["text"], window)


def find_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
              part_words: int = PART_WORDS) -> DataFrame:
    """The documents with ``hits``, a packed bit for each word, and ``items``, the ids found."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    out = documents.withColumns({"hits": F.lit(None).cast("binary"),
                                 "items": F.lit(None).cast("array<string>")})
    for k, index in enumerate(_parts(benchmark, window, part_words)):
        shared = spark.sparkContext.broadcast(index)
        out = (out.checkpoint() if k else out).mapInArrow(_hit_marker(shared), out.schema)
    return out


def _hit_marker(shared) -> Callable:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                hit, items, w = _mark(part, shared.value)
                bits, ids = [], []
                for t, (a, b) in enumerate(zip(w.of_text[:-1], w.of_text[1:], strict=True)):
                    before = part["hits"][t].as_py()
                    own = hit[a:b]
                    if before is not None:
                        own = own | np.unpackbits(np.frombuffer(before, np.uint8),
                                                  count=b - a).astype(bool)
                        items[t].update(part["items"][t].as_py())
                    bits.append(np.packbits(own).tobytes())
                    ids.append(sorted(items[t]))
                names = part.schema.names
                columns = [part[c] for c in names[:-2]]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(bits, pa.binary()),
                     pa.array(ids, pa.list_(pa.string()))], names)
    return mark


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         part_words: int = PART_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) of every document.

    ``items_sha256`` digests the sorted ids of the items found, joined by commas.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                n_hit = [int(np.bitwise_count(np.frombuffer(x, np.uint8)).sum())
                         for x in part["hits"].to_pylist()]
                items = part["items"].to_pylist()
                digests = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(_words(part["text"]).counts(), pa.int64()),
                     pa.array(n_hit, pa.int64()), pa.array(map(len, items), pa.int64()),
                     pa.array(digests, pa.string()), pa.array([n > 0 for n in n_hit], pa.bool_())],
                    ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    hits = find_hits(documents.select("doc_id", "text"), benchmark, window, part_words)
    return hits.mapInArrow(report, "doc_id long, n_words long, n_hit long, n_items long, "
                                   "items_sha256 string, contaminated boolean")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      part_words: int = PART_WORDS) -> DataFrame:
    """The documents that hold no window of any item, columns as they came."""
    rows = documents.select(F.col("text"), F.struct(*documents.columns).alias("row"))
    clean = find_hits(rows, benchmark, window, part_words).where(F.size("items") == 0)
    return clean.select("row.*")
