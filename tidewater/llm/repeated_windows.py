"""Removal of passages that an earlier document already holds.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  Blocks of documents send their
distinct window hashes to hash buckets, where the blocks that hold each hash are counted; the
answer tells a block which of its windows an earlier block holds.  Marked windows merge into
maximal removal intervals.  Hashes have 64 bits: among n windows of a corpus, a window that occurs
once is taken for a repeat with a chance of n / 2**64.

Defined results: a null or empty text has no words and nothing to remove; a text shorter than the
window is kept; rows with equal ids do not make each other's words repeats; a null id is neither
smaller nor larger than another, so such a row is kept whole and marks nothing; columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.blocks import BLOCK_BYTES, bucket_limits, in_blocks
from tidewater.llm.hashing import Words, chunks, cover, not_whitespace, text_bytes

WIDTH = 13


def _windows(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window hash, document id, first word counted over the block) of the block's windows."""
    hashes, ids, words, seen = [], [], [], 0
    for part in chunks(docs):
        w = Words(*text_bytes(part["text"]), not_whitespace())
        start, h = w.ngrams(width)
        doc = part["doc_id"].to_numpy()[w.text_index()[start]]
        hashes.append(h)
        ids.append(doc)
        words.append(start + seen)
        seen += len(w.hash)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(ids), np.concatenate(words)


def _known(docs: pa.Table) -> pa.Table:
    """Rows with an id."""
    return docs.filter(docs["doc_id"].is_valid())


def _send(buckets: int, width: int) -> Callable:
    def send(docs: pa.Table) -> pa.Table:
        docs = _known(docs)
        h = np.unique(_windows(docs, width)[0])
        at = bucket_limits(h, buckets)
        full = np.flatnonzero(np.diff(at))
        block = docs["block"][0].as_py() if docs.num_rows else 0
        return pa.table({"bucket": pa.array(full, pa.int32()),
                         "block": pa.array(np.full(len(full), block), pa.int32()),
                         "packed": pa.array([h[at[k]:at[k + 1]].tobytes() for k in full],
                                            pa.binary())})
    return send


def _answer(sent: pa.Table) -> pa.Table:
    """For each block's hashes, one bit: an earlier block holds it too."""
    sent = sent.sort_by("block")
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in sent["packed"]]
    h = np.concatenate(parts)
    order = np.argsort(h, kind="stable")
    later = np.zeros(len(h), bool)
    later[order[1:]] = h[order[1:]] == h[order[:-1]]
    bits = np.split(later, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({"block": sent["block"], "bucket": sent["bucket"],
                     "packed": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})


def _mark(buckets: int, width: int, finish: Callable) -> Callable:
    def mark(docs: pa.Table, answers: pa.Table) -> pa.Table:
        known = _known(docs)
        h, ids, first = _windows(known, width)
        distinct, which = np.unique(h, return_inverse=True)
        earlier = np.zeros(len(distinct), bool)
        at = bucket_limits(distinct, buckets)
        for bucket, packed in zip(answers["bucket"].to_pylist(), answers["packed"], strict=True):
            size = at[bucket + 1] - at[bucket]
            bits = np.unpackbits(np.frombuffer(packed.as_buffer(), np.uint8), count=size)
            earlier[at[bucket]:at[bucket + 1]] = bits
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, which, ids)
        repeat = first[earlier[which] | (least[which] < ids)]
        del h, ids, first, distinct, which
        out, seen = [], 0
        for part in chunks(known):
            data, offsets = text_bytes(part["text"])
            w = Words(data, offsets, not_whitespace())
            own = repeat[(repeat >= seen) & (repeat < seen + len(w.hash))] - seen
            seen += len(w.hash)
            out.append(finish(part, data, offsets, w, cover(own, own + width, len(w.hash))))
        for part in chunks(docs.filter(docs["doc_id"].is_null())):
            data, offsets = text_bytes(part["text"])
            w = Words(data, offsets, not_whitespace())
            out.append(finish(part, data, offsets, w, np.zeros(len(w.hash), bool)))
        return pa.concat_tables(out)
    return mark


def kept_words(data: np.ndarray, offsets: np.ndarray, w: Words, removed: np.ndarray) -> list[bytes]:
    """Each text's kept words joined by one space."""
    spaced = np.where(not_whitespace()[data], data, np.uint8(0x20))
    gap = np.minimum(w.end + 1, np.repeat(offsets[1:], w.counts()))
    keep = cover(w.start[~removed], gap[~removed], len(data))
    out = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        out.append(spaced[a:b][keep[a:b]].tobytes().rstrip(b" "))
    return out


def _texts(part, data, offsets, w, removed) -> pa.Table:
    kept = pa.array(kept_words(data, offsets, w, removed), pa.binary()).cast(pa.string())
    return pa.table({"doc_id": part["doc_id"], "text": kept,
                     "n_words": pa.array(w.counts(), pa.int64()),
                     "n_removed": pa.array(_per_text(removed, w), pa.int64())})


def _digests(part, data, offsets, w, removed) -> pa.Table:
    kept = [hashlib.sha256(t).hexdigest() for t in kept_words(data, offsets, w, removed)]
    return pa.table({"doc_id": part["doc_id"], "n_words": pa.array(w.counts(), pa.int64()),
                     "n_removed": pa.array(_per_text(removed, w), pa.int64()),
                     "kept_sha256": pa.array(kept, pa.string())})


def _per_text(marked: np.ndarray, w: Words) -> np.ndarray:
    total = np.append(0, np.cumsum(marked))
    return total[w.of_text[1:]] - total[w.of_text[:-1]]


def _run(documents: DataFrame, width: int, block_bytes: int, finish: Callable,
         schema: str) -> DataFrame:
    docs, n = in_blocks(documents, block_bytes)
    packed = "bucket int, block int, packed binary"
    sent = docs.groupBy("block").applyInArrow(_send(n, width), packed)
    answers = sent.groupBy("bucket").applyInArrow(_answer, "block int, bucket int, packed binary")
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _mark(n, width, finish), schema)


def remove_repeats(documents: DataFrame, width: int = WIDTH,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, text, n_words, n_removed): words of windows that a smaller id holds are cut.

    Kept words are joined by one space.
    """
    return _run(documents, width, block_bytes, _texts,
                "doc_id long, text string, n_words long, n_removed long")


def repeat_report(documents: DataFrame, width: int = WIDTH,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """As ``remove_repeats``, with the SHA-256 of the kept text in its place."""
    return _run(documents, width, block_bytes, _digests,
                "doc_id long, n_words long, n_removed long, kept_sha256 string")
