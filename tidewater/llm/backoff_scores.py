"""Stupid-backoff language-model scores of every document, under the counts of all the others.

The score of word w after the context c is count(c w) / count(c).  When no other document has "c w",
the context loses its first word and the score is multiplied by ``BACKOFF``; without any context it is
count(w) / all words, and a word that no other document has counts once.  Counts of n-grams up to
``ORDER`` words are taken over the whole corpus less the document scored: otherwise each of its n-grams
would be known and nothing would back off.  The count tables are partitioned by n-gram hash.  Blocks
of documents join them on (hash bucket, block), with their distinct n-grams packed into arrays, and
the word scores are summed per document.  Hashes have 56 bits: among n different n-grams, one that no
other document has is taken for known with a chance of n / 2**56.

Words are runs of ASCII letters and digits and of anything beyond ASCII, lower-cased in ASCII.
Defined results: a null or empty text has no words, log_score 0 and a null mean; repeated rows
know each other's words; a null id is scored like any other; columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.blocks import BLOCK_BYTES, bucket_limits, in_blocks
from tidewater.llm.hashing import Words, chunks, letters_and_digits, lower_ascii, text_bytes

BACKOFF = 0.4
ORDER = 3
HASH_BITS = ~np.uint64(0xFF)  # the upper 56 bits of an n-gram's hash are kept
PACKED = pa.list_(pa.binary())
ALL_WORDS = np.zeros(1, np.uint64)  # the entry that carries the number of words


def _grams(texts: pa.Table, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """(words per text, hashes of the n-grams for each n, last word of each)."""
    data, offsets = text_bytes(texts["text"])
    w = Words(lower_ascii(data), offsets, letters_and_digits())
    grams = [w.ngrams(n + 1) for n in range(order)]
    return w.counts(), [h & HASH_BITS for _, h in grams], [start + n for n, (start, _) in enumerate(grams)]


def _all_hashes(docs: pa.Table, order: int) -> tuple[int, np.ndarray]:
    """(number of words, hashes of all n-grams) of a block."""
    words, hashes = 0, [np.zeros(0, np.uint64)]
    for part in chunks(docs):
        per_text, found, _ = _grams(part, order)
        words += int(per_text.sum())
        hashes += found
    return words, np.concatenate(hashes)


def _planes(values: np.ndarray) -> list[bytes]:
    """First bytes of all values, all second bytes and so on, each compressed by its own statistics.

    Bytes that are 0 in all values take no room.
    """
    planes = values.view(np.uint8).reshape(len(values), -1).T
    return [pa.compress(p.tobytes(), codec="zstd", asbytes=True) if p.any() else b"" for p in planes]


def _values(packed: list[bytes], size: int) -> np.ndarray:
    planes = np.zeros((size, len(packed)), np.uint8)
    for k, plane in enumerate(packed):
        if plane:
            planes[:, k] = np.frombuffer(pa.decompress(plane, size, codec="zstd"), np.uint8)
    return planes.view(f"u{len(packed)}").ravel()


def _send(buckets: int, order: int) -> Callable:
    def send(docs: pa.Table) -> pa.Table:
        words, hashes = _all_hashes(docs, order)
        h, n = np.unique(hashes, return_counts=True)
        h, n = np.append(ALL_WORDS, h), np.append(words, n).astype(np.uint32)
        at = bucket_limits(h, buckets)
        full = np.flatnonzero(np.diff(at))
        return pa.table({"bucket": pa.array(full, pa.int32()),
                         "block": pa.array(np.full(len(full), docs["block"][0].as_py()),
                                           pa.int32()),
                         "size": pa.array(np.diff(at)[full], pa.int32()),
                         "steps": pa.array([_planes(np.diff(h[at[k]:at[k + 1]], prepend=np.uint64(0)))
                                            for k in full], PACKED),
                         "counts": pa.array([_planes(n[at[k]:at[k + 1]]) for k in full], PACKED)})
    return send


def _totals(sent: pa.Table) -> pa.Table:
    """The corpus count of each block's n-grams, in the order they were sent."""
    sizes = sent["size"].to_pylist()
    parts = [np.cumsum(_values(x.as_py(), size), dtype=np.uint64)
             for x, size in zip(sent["steps"], sizes, strict=True)]
    n = np.concatenate([_values(x.as_py(), size) for x, size in zip(sent["counts"], sizes, strict=True)])
    distinct, which = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(which, weights=n, minlength=len(distinct))
    total = total.astype(np.uint32 if total.max() < 1 << 32 else np.uint64)[which]
    totals = np.split(total, np.cumsum(sizes)[:-1])
    return pa.table({"block": sent["block"], "bucket": sent["bucket"],
                     "counts": pa.array([_planes(t) for t in totals], PACKED)})


def _score(buckets: int, order: int) -> Callable:
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.sort(np.append(ALL_WORDS, _all_hashes(docs, order)[1]))
        known = known[np.append(True, known[1:] != known[:-1])]
        at = bucket_limits(known, buckets)
        total = np.zeros(len(known))
        for bucket, packed in zip(answers["bucket"].to_pylist(), answers["counts"], strict=True):
            first, end = at[bucket:bucket + 2]
            total[first:end] = _values(packed.as_py(), end - first)
        # Few texts at a time, as the work on an n-gram takes many times the room of its hash.
        return pa.concat_tables([_score_texts(part, order, known, total) for part in chunks(docs)] or
                                [_score_texts(docs, order, known, total)])
    return score


def _score_texts(docs: pa.Table, order: int, known: np.ndarray, total: np.ndarray) -> pa.Table:
    """Scores of texts, given the corpus counts of all their n-grams' hashes (sorted)."""
    per_text, hashes, last = _grams(docs, order)
    distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
    text = np.repeat(np.arange(len(per_text)), per_text)
    own = text[np.concatenate(last)] + which * np.int64(max(1, len(per_text)))
    _, same, times = np.unique(own, return_inverse=True, return_counts=True)
    # Occurrences in other documents.
    others = total[np.searchsorted(known, distinct)][which] - times[same]
    shorter, *longer = np.split(others, np.cumsum([len(h) for h in hashes])[:-1])
    rest = np.maximum(total[np.searchsorted(known, ALL_WORDS)] - per_text, 1)[text]
    p = np.log(np.maximum(shorter, 1) / rest)
    missing = np.zeros(len(text), np.int64)  # words that the context had to lose
    for ends, found in zip(last[1:], longer, strict=True):
        seen = found > 0
        missing[ends] += 1
        missing[ends[seen]] = 0
        p[ends[seen]] = np.log(found[seen] / shorter[ends[seen] - 1])
        shorter = np.zeros(len(text))
        shorter[ends] = found
    sums = np.bincount(text, p + missing * np.log(BACKOFF), len(per_text)).astype(float)
    n_backed_off = np.bincount(text[missing > 0], minlength=len(per_text))
    mean = np.divide(sums, per_text, out=np.zeros(len(sums)), where=per_text > 0)
    return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(per_text, pa.int64()),
                     "n_backed_off": pa.array(n_backed_off.astype(np.int64)),
                     "log_score": pa.array(sums),
                     "mean_log_score": pa.array(mean, mask=per_text == 0)})


def backoff_scores(documents: DataFrame, block_bytes: int = BLOCK_BYTES,
                   order: int = ORDER) -> DataFrame:
    """(doc_id, n_words, n_backed_off, log_score, mean_log_score), natural logarithms.

    ``order`` is the length of the longest n-grams; ``n_backed_off`` counts words scored with less than
    the context they have.
    """
    docs, n = in_blocks(documents, block_bytes)
    sent = docs.groupBy("block").applyInArrow(
        _send(n, order), "bucket int, block int, size int, steps array<binary>, counts array<binary>")
    totals = sent.groupBy("bucket").applyInArrow(_totals, "block int, bucket int, counts array<binary>")
    return docs.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score(n, order), "doc_id long, n_words long, n_backed_off long, log_score double, "
                          "mean_log_score double")
