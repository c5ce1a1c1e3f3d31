"""Removal of byte strings of 200 bytes or more that also start elsewhere in the corpus.

Suffixes are compared as in bucket-pointer refinement: buckets of equal q-grams are refined by the
bucket identifiers found at later offsets, and each refinement reuses the identifiers of the last,
so the compared length doubles (50, 100, 200 bytes).  Only equality counts, so buckets need not be
in alphabetical order.

Comparing all suffixes of a large corpus would move each byte many times.  So the starts of all
200-byte strings are first cut into runs that share their least 50-gram: equal strings have the
same least 50-gram, hence can only meet under its hash.

1. Blocks of documents send (least 50-gram, hash of the run's whole text) for each distinct run.
   Runs found twice are repeated in full, and runs alone under their 50-gram are unique.
2. For the rest, one copy of each distinct run goes to the bucket of its 50-gram, where refinement
   finds the strings that it shares with others.  Under a very common 50-gram, hashes of the single
   strings are dealt out over all buckets instead, so no bucket takes an unbounded group.
3. Repeated strings merge into maximal removed spans.

Defined results: a null or empty text has no bytes; texts below 200 bytes are kept; repeated rows
lose everything that is long enough; columns other than ``doc_id`` and ``text`` are ignored by the
report and ``cut_texts``, which also drops characters cut in half.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.blocks import BLOCK_BYTES, bucket_limits, in_blocks
from tidewater.llm.hashing import cover, mix, prefix_sums, range_hash, text_bytes

LENGTH = 200
GRAM = 50
COMMON = 4096  # distinct runs under one 50-gram beyond which its strings are dealt out by hash
_SEGMENT = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
REPEATED, COMPARE, DEAL = np.uint8(1), np.uint8(2), np.uint8(4)


def _sliding_least(h: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    rest = width - span
    return np.minimum(h[:-rest], h[rest:]) if rest else h


def _segments(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of whole texts, or of one long text from its start on.

    So a text gives the same runs wherever it stands in its block: shuffled rows come in any order.
    """
    text = 0
    while text < len(offsets) - 1:
        limit = np.searchsorted(offsets, offsets[text] + _SEGMENT, side="right") - 1
        after = max(text + 1, int(limit))
        for at in range(offsets[text], offsets[after], _SEGMENT):
            yield at, min(at + _SEGMENT, int(offsets[after]))
        text = after


class Runs:
    """A block's runs of string starts that share their least 50-gram."""

    def __init__(self, docs: pa.Table):
        self.data, self.offsets = text_bytes(docs["text"])
        size = np.diff(self.offsets)
        long = size >= LENGTH
        begins = cover(self.offsets[:-1][long], self.offsets[1:][long] - LENGTH + 1,
                       len(self.data))
        found = [self._segment(at, begins[at:end]) for at, end in _segments(self.offsets)]
        found = [x for x in found if x] or [(np.zeros(0, np.int64),) * 2 +
                                            (np.zeros(0, np.uint64),) * 2]
        self.first, self.last, gram, text = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((text, gram))
        new = np.ones(len(order), bool)
        new[1:] = ((gram[order[1:]] != gram[order[:-1]]) | (text[order[1:]] != text[order[:-1]]))
        self.which = np.empty(len(order), np.int64)  # of each run, its place among distinct ones
        self.which[order] = np.cumsum(new) - 1
        one = order[new]
        self.gram, self.text = gram[one], text[one]
        self.one = one  # an occurrence of each distinct run
        self.times = np.bincount(self.which, minlength=len(one))

    def _segment(self, at: int, begins: np.ndarray) -> tuple | None:
        if not begins.any():
            return None
        data = self.data[at:at + len(begins) + LENGTH - 1]
        p = prefix_sums(data)
        place = np.arange(len(data) - GRAM + 1)
        gram = mix(range_hash(p, place, place + GRAM))
        # the place in the low bits makes the first of equal 50-grams the least one
        least = _sliding_least(gram & ~_PLACE | place.astype(np.uint64), LENGTH - GRAM + 1)
        begins = begins[:len(least)]
        first, last = begins.copy(), begins.copy()
        first[1:] &= (least[1:] != least[:-1]) | ~begins[:-1]
        last[:-1] &= first[1:] | ~begins[1:]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        # mixed again, since least values are small and buckets are ranges of values
        return (first + at, last + at, mix(gram[least[first] & _PLACE] + np.uint64(1)),
                mix(range_hash(p, first, last + LENGTH)))

    def strings(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first byte, hash) of every string of the given runs."""
        sizes = self.last[runs] - self.first[runs] + 1
        nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start = np.repeat(self.first[runs], sizes) + nth
        h = np.zeros(len(start), np.uint64)
        for at in range(0, len(self.data), _SEGMENT):
            own = (start >= at) & (start < at + _SEGMENT)
            if own.any():
                p = prefix_sums(self.data[at:at + _SEGMENT + LENGTH])
                h[own] = mix(range_hash(p, start[own] - at, start[own] - at + LENGTH))
        return start, h


def _pack(block: int, at: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for each bucket that gets something: its slice of every column."""
    full = np.flatnonzero(np.diff(at))
    return pa.table({"bucket": pa.array(full, pa.int32()),
                     "block": pa.array(np.full(len(full), block), pa.int32())} |
                    {name: pa.array([x[at[k]:at[k + 1]].tobytes() for k in full], pa.binary())
                     for name, x in columns.items()})


def _unpack(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _send_runs(buckets: int) -> Callable:
    def send(docs: pa.Table) -> pa.Table:
        r = Runs(docs)
        return _pack(docs["block"][0].as_py(), bucket_limits(r.gram, buckets), grams=r.gram,
                     texts=r.text, twice=(r.times > 1).astype(np.uint8))
    return send


def _judge_runs(sent: pa.Table, common: int) -> pa.Table:
    """For each distinct run of each block: is it repeated, and must its strings be compared?

    The first block that holds a run compares it.  Shuffled rows come in any order and may be judged
    more than once, so they are sorted first: every evaluation must choose the same block.
    """
    sent = sent.sort_by("block")
    grams = _unpack(sent["grams"], np.uint64)
    gram, text = np.concatenate(grams), np.concatenate(_unpack(sent["texts"], np.uint64))
    twice = np.concatenate(_unpack(sent["twice"], np.uint8))
    order = np.lexsort((text, gram))
    gram, text = gram[order], text[order]
    new_gram, new = np.ones(len(gram), bool), np.ones(len(gram), bool)
    new_gram[1:] = gram[1:] != gram[:-1]
    new[1:] = new_gram[1:] | (text[1:] != text[:-1])
    group, run = np.cumsum(new_gram) - 1, np.cumsum(new) - 1
    others = np.bincount(group, new)[group]
    times = np.bincount(run, 1 + twice[order])[run]
    verdict = np.empty(len(gram), np.uint8)
    verdict[order] = ((times > 1) * REPEATED | (new & (others > 1)) * COMPARE |
                      (others > common) * DEAL)
    parts = np.split(verdict, np.cumsum([len(g) for g in grams])[:-1])
    return pa.table({"block": sent["block"], "bucket": sent["bucket"],
                     "verdicts": pa.array([v.tobytes() for v in parts], pa.binary())})


def _verdicts(r: Runs, answers: pa.Table, buckets: int) -> np.ndarray:
    at, out = bucket_limits(r.gram, buckets), np.zeros(len(r.gram), np.uint8)
    for bucket, v in zip(answers["bucket"].to_pylist(), _unpack(answers["verdicts"], np.uint8),
                         strict=True):
        out[at[bucket]:at[bucket + 1]] = v
    return out


def _to_compare(r: Runs, verdict: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places among the distinct runs: those to refine, and those whose strings are dealt out."""
    compare = verdict & COMPARE > 0
    return (np.flatnonzero(compare & (verdict & DEAL == 0)),
            np.flatnonzero(compare & (verdict & DEAL > 0)))


def _send_texts(buckets: int) -> Callable:
    def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _pack(0, np.zeros(1, int)).append_column(
                "dealt", pa.array([], pa.bool_())).select(["bucket", "block", "dealt"]) \
                .append_column("sizes", pa.array([], pa.binary())) \
                .append_column("data", pa.array([], pa.binary()))
        r = Runs(docs)
        block = docs["block"][0].as_py()
        refine, deal = _to_compare(r, _verdicts(r, answers, buckets))
        runs = r.one[refine]
        sizes = (r.last[runs] - r.first[runs] + LENGTH).astype(np.uint32)
        text = [r.data[a:b + LENGTH] for a, b in zip(r.first[runs], r.last[runs], strict=True)]
        text = np.concatenate(text) if text else r.data[:0]
        at = bucket_limits(r.gram[refine], buckets)
        begin = np.append(0, np.cumsum(sizes, dtype=np.int64))[at]
        full = np.flatnonzero(np.diff(at))
        texts = pa.table({"bucket": pa.array(full, pa.int32()),
                          "block": pa.array(np.full(len(full), block), pa.int32()),
                          "dealt": pa.array(np.zeros(len(full), bool)),
                          "sizes": pa.array([sizes[at[k]:at[k + 1]].tobytes() for k in full],
                                            pa.binary()),
                          "data": pa.array([text[begin[k]:begin[k + 1]].tobytes() for k in full],
                                           pa.binary())})
        h, times = np.unique(r.strings(r.one[deal])[1], return_counts=True)
        dealt = _pack(block, bucket_limits(h, buckets), sizes=(times > 1).astype(np.uint8), data=h)
        dealt = dealt.add_column(2, "dealt", pa.array(np.ones(dealt.num_rows, bool)))
        return pa.concat_tables([texts, dealt])
    return send


def refine(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each 200-byte string of the texts, in order: does an equal one start elsewhere?"""
    ends = np.cumsum(sizes, dtype=np.int64)
    left = np.repeat(ends, sizes) - np.arange(len(data))
    begins = np.flatnonzero(left >= LENGTH)
    p = prefix_sums(data)
    at = np.flatnonzero(left >= GRAM)
    bucket = np.zeros(len(data), np.int64)
    bucket[at] = np.unique(range_hash(p, at, at + GRAM), return_inverse=True)[1]
    reach = GRAM
    while reach < LENGTH:
        at = np.flatnonzero(left >= 2 * reach)
        pointer = bucket[at] * np.int64(len(data)) + bucket[at + reach]
        bucket[at] = np.unique(pointer, return_inverse=True)[1]
        reach *= 2
    bucket = bucket[begins]
    return np.bincount(bucket)[bucket] > 1 if len(bucket) else np.zeros(0, bool)


def _judge_texts(sent: pa.Table) -> pa.Table:
    """One bit for each string sent: an equal one starts elsewhere."""
    out = []
    for dealt in (False, True):
        rows = sent.filter(pa.compute.equal(sent["dealt"], dealt))
        if not rows.num_rows:
            continue
        if dealt:
            parts = _unpack(rows["data"], np.uint64)
            which = np.unique(np.concatenate(parts), return_inverse=True)[1]
            times = 1 + np.concatenate(_unpack(rows["sizes"], np.uint8))
            repeated = np.bincount(which, times)[which] > 1
            counts = [len(x) for x in parts]
        else:
            sizes = _unpack(rows["sizes"], np.uint32)
            repeated = refine(np.concatenate(_unpack(rows["data"], np.uint8)),
                              np.concatenate(sizes))
            counts = [int(x.sum()) - (LENGTH - 1) * len(x) for x in sizes]
        bits = [np.packbits(b).tobytes() for b in np.split(repeated, np.cumsum(counts)[:-1])]
        out.append(pa.table({"block": rows["block"], "bucket": rows["bucket"],
                             "dealt": rows["dealt"], "verdicts": pa.array(bits, pa.binary())}))
    return pa.concat_tables(out)


def _repeated_starts(r: Runs, answers: pa.Table, buckets: int) -> Iterator[np.ndarray]:
    """First bytes of the block's strings that start elsewhere too, outside repeated runs."""
    first = answers.filter(answers["dealt"].is_null())
    refined, deal = _to_compare(r, _verdicts(r, first, buckets))
    for dealt in (False, True):
        rows = answers.filter(pa.compute.equal(answers["dealt"], dealt))
        if dealt:
            start, h = r.strings(r.one[deal])
            distinct, which = np.unique(h, return_inverse=True)
            at = bucket_limits(distinct, buckets)
        else:
            runs = r.one[refined]
            sizes = r.last[runs] - r.first[runs] + 1
            before = np.append(0, np.cumsum(sizes))
            at = before[bucket_limits(r.gram[refined], buckets)]
            start = (np.arange(before[-1]) - np.repeat(before[:-1], sizes)
                     + np.repeat(r.first[runs], sizes))
            which = slice(None)
        repeated = np.zeros(at[-1], bool)
        for bucket, packed in zip(rows["bucket"].to_pylist(), _unpack(rows["verdicts"], np.uint8),
                                  strict=True):
            repeated[at[bucket]:at[bucket + 1]] = np.unpackbits(
                packed, count=at[bucket + 1] - at[bucket])
        yield start[repeated[which]]


def _cut(buckets: int, finish: Callable) -> Callable:
    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        r = Runs(docs)
        verdict = _verdicts(r, answers.filter(answers["dealt"].is_null()), buckets)
        whole = (verdict & REPEATED > 0)[r.which]
        single = np.concatenate([*_repeated_starts(r, answers, buckets)])
        removed = cover(np.append(r.first[whole], single),
                        np.append(r.last[whole] + LENGTH, single + LENGTH), len(r.data))
        return finish(docs, r, removed)
    return cut


def _kept(r: Runs, removed: np.ndarray) -> list[bytes]:
    return [r.data[a:b][~removed[a:b]].tobytes()
            for a, b in zip(r.offsets[:-1], r.offsets[1:], strict=True)]


def _digests(docs: pa.Table, r: Runs, removed: np.ndarray) -> pa.Table:
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    edge = r.offsets[:-1][np.diff(r.offsets) > 0]
    opens[edge] = removed[edge]
    per_text = lambda x: np.diff(np.append(0, np.cumsum(x))[r.offsets])
    kept = [hashlib.sha256(x).hexdigest() for x in _kept(r, removed)]
    return pa.table({"doc_id": docs["doc_id"], "n_bytes": pa.array(np.diff(r.offsets)),
                     "n_removed": pa.array(per_text(removed), pa.int64()),
                     "n_spans": pa.array(per_text(opens), pa.int64()),
                     "kept_sha256": pa.array(kept, pa.string())})


def _texts(docs: pa.Table, r: Runs, removed: np.ndarray) -> pa.Table:
    kept = [x.decode("utf-8", "ignore") for x in _kept(r, removed)]
    n = np.diff(np.append(0, np.cumsum(removed))[r.offsets])
    return pa.table({"row": docs["row"], "text": pa.array(kept, pa.string()),
                     "n_removed": pa.array(n, pa.int64())})


def _run(documents: DataFrame, block_bytes: int, common: int, finish: Callable, schema: str,
         *carry: str) -> DataFrame:
    docs, n = in_blocks(documents, block_bytes, *carry)
    sent = docs.groupBy("block").applyInArrow(
        _send_runs(n), "bucket int, block int, grams binary, texts binary, twice binary")
    verdicts = sent.groupBy("bucket").applyInArrow(
        lambda x: _judge_runs(x, common), "block int, bucket int, verdicts binary")
    texts = docs.groupBy("block").cogroup(verdicts.groupBy("block")).applyInArrow(
        _send_texts(n), "bucket int, block int, dealt boolean, sizes binary, data binary")
    compared = texts.groupBy("bucket").applyInArrow(
        _judge_texts, "block int, bucket int, dealt boolean, verdicts binary")
    answers = verdicts.selectExpr("block", "bucket", "cast(null as boolean) dealt", "verdicts")
    return docs.groupBy("block").cogroup(answers.unionByName(compared).groupBy("block")) \
        .applyInArrow(_cut(n, finish), schema)


def span_report(documents: DataFrame, block_bytes: int = BLOCK_BYTES,
                common: int = COMMON) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every text."""
    return _run(documents, block_bytes, common, _digests,
                "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_texts(documents: DataFrame, block_bytes: int = BLOCK_BYTES,
              common: int = COMMON) -> DataFrame:
    """The documents with repeated strings cut from ``text``, and ``n_removed``, the bytes cut."""
    others = [c for c in documents.columns if c not in ("text", "n_removed")]
    rows = documents.select("doc_id", "text", F.struct(*others).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    cut = _run(rows, block_bytes, common, _texts,
               f"row {kind}, text string, n_removed long", "row")
    return cut.select(*[F.col("text" if c == "text" else f"row.`{c}`") for c in documents.columns
                        if c != "n_removed"], "n_removed")
