"""Join of documents whose word 5-shingles have a Jaccard similarity of 0.8 or more.

1. Documents with equal shingle sets form a class of copies, of which one member goes on.
2. Members that share a band of MinHash values are candidates.  Links can only lie inside the
   connected components of candidates, so each text travels to one component, not to every band.
3. Inside a component, pairs are pruned by Bayesian inference: MinHash values are compared a few at
   a time, and a pair is dropped once the posterior probability that it reaches the threshold falls
   below ``TOLERANCE``.  The rest are verified on their shingle sets.  A component beyond ``BLOCK``
   members is cut into blocks, and each pair of blocks is a task of its own.  Links are counted
   where they are found; no row is made for a pair.

A pair at the threshold shares no band with a probability of 2e-5, and less above it.  Words are
lower-cased runs of letters and digits; a text of fewer than five words is one shingle.

Defined results: a null or empty text is its own class without links; repeated rows are copies of
each other; different texts under one id are documents of their own; a null id takes part and gets
the class of its text, which has a number from 2**62 up if none of its documents has an id; extra
columns pass through ``drop_near_copies``, which keeps exactly one row of each class: one with the
least id, or without an id if no document of the class has one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import (Words, chunks, letters_and_digits, lower_ascii, mix,
                                   text_bytes)
from tidewater.operators.review_graph import component_labels

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 36, 6
BLOCK = 1024
TOLERANCE = 1e-6
STEP = 24

_rng = np.random.default_rng(5)
MULTIPLIERS = _rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the sorted distinct shingles of each text."""
    data, offsets = text_bytes(texts)
    w = Words(lower_ascii(data), offsets, letters_and_digits())
    start, h = w.ngrams(SHINGLE)
    text, counts = w.text_index()[start], w.counts()
    for n in range(1, SHINGLE):
        if (counts == n).any():
            start, short = w.ngrams(n)
            own = w.text_index()[start]
            h = np.append(h, short[counts[own] == n])
            text = np.append(text, own[counts[own] == n])
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    h, text = h[new], text[new]
    return h, np.searchsorted(text, np.arange(len(counts) + 1))


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values, a row for each text; no text may be empty."""
    h = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, len(OFFSETS)), np.uint32)
    for k, (a, b) in enumerate(zip(MULTIPLIERS, OFFSETS, strict=True)):
        out[:, k] = np.minimum.reduceat((h ^ b) * a, offsets[:-1])
    return out


def _key() -> Column:
    """A number that rows share only if they repeat both id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _order(doc_id: str = "doc_id", key: str = "key") -> Column:
    """Sorts documents by id, those without one last."""
    return F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("doc_id"),
                    F.col(key).alias("key"))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, key, copies: hash of the shingle set, bands: a hash for each band)"""
    for batch in batches:
        for part in chunks(batch):
            h, offsets = shingle_sets(part["text"])
            full = np.flatnonzero(np.diff(offsets))
            values = signatures(h, np.append(offsets[full], len(h))) if len(full) else \
                np.zeros((0, len(OFFSETS)), np.uint32)
            banded = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(full), 0)
            for k in range(ROWS):
                banded = mix(banded * np.uint64(0x9E3779B97F4A7C15) + values[:, k::ROWS])
            copies = np.zeros(part.num_rows, np.uint64)
            if len(full):
                copies[full] = mix(np.add.reduceat(mix(h), offsets[full]) + np.diff(offsets)[full]
                                   .astype(np.uint64))
            sizes = np.where(np.diff(offsets) > 0, BANDS, 0)
            bands = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                             pa.array(banded.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["key"], pa.array(copies.view(np.int64), mask=sizes == 0),
                 bands], ["doc_id", "key", "copies", "bands"])


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among those compared that leave the threshold likely enough.

    With a uniform prior, P(similarity >= t | m of n equal) is P(Binomial(n + 1, t) <= m).
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared + 1


def _verifier(threshold: float) -> Callable:
    needed = {n: least_matches(n, threshold, TOLERANCE)
              for n in range(STEP, BANDS * ROWS + 1, STEP)}

    def verify(key: tuple, rows: pa.Table) -> pa.Table:
        """For each member of two blocks: links found here, and the least member it hangs with."""
        rows = rows.sort_by("member")
        member, slot = rows["member"].to_numpy(), rows["slot"].to_numpy()
        weight = rows["n_copies"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]]
        size = np.array([len(s) for s in sets])
        offsets = np.append(0, np.cumsum(size))
        every = np.concatenate(sets)
        values = signatures(every, offsets)
        distinct, code = np.unique(every, return_inverse=True)
        held = np.zeros(len(distinct), bool)
        links, group = np.zeros(len(member), np.int64), np.arange(len(member))
        across = key[1].as_py() != key[2].as_py()
        for i in range(len(member) - 1):
            fits = np.minimum(size[i], size[i + 1:]) >= threshold * np.maximum(size[i], size[i + 1:])
            if across:
                fits &= slot[i + 1:] != slot[i]
            left = np.flatnonzero(fits) + i + 1
            equal = np.zeros(len(left), np.int64)
            for n, least in needed.items():
                equal += (values[left, n - STEP:n] == values[i, n - STEP:n]).sum(axis=1)
                left, equal = left[equal >= least], equal[equal >= least]
            if not len(left):
                continue
            held[code[offsets[i]:offsets[i + 1]]] = True
            if len(left) > 32:
                common = np.add.reduceat(held[code], offsets[:-1], dtype=np.int64)[left]
            else:
                common = np.array([held[code[offsets[j]:offsets[j + 1]]].sum() for j in left])
            held[code[offsets[i]:offsets[i + 1]]] = False
            left = left[common >= threshold * (size[i] + size[left] - common) - 1e-9]
            links[i] += weight[left].sum()
            links[left] += weight[i]
            joined = np.unique(group[np.append(left, i)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
        return pa.table({"member": member, "links": links, "low": member[group]})
    return verify


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            h, offsets = shingle_sets(part["text"])
            packed = [h[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            names = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*[part[c] for c in names],
                                              pa.array(packed, pa.binary())], [*names, "shingles"])


def _classify(documents: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """(doc_id, key, copies, class_id, n_links, kept) of every document.

    ``kept`` is the key of the one document that stands for the class; null without words.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _key().alias("key"),
                             "text")
    found = texts.mapInArrow(_describe, "doc_id long, key long, copies long, bands array<long>")
    classes = found.where("copies is not null").groupBy("copies").agg(
        F.min(F.struct(_order().alias("least"), "bands")).alias("first"),
        F.count("*").alias("n_copies")).select(
        "copies", F.col("first.least.key").alias("member"), "n_copies", "first.least",
        "first.bands").checkpoint()

    banded = classes.select("member", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("member").alias("low"), F.max("member").alias("high")) \
        .where("low < high").select("band", "low")
    edges = banded.join(shared, "band").where("member > low").select(
        F.col("member").alias("a"), F.col("low").alias("b")).distinct()
    parts = component_labels(edges).withColumnsRenamed({"n": "member", "label": "part"}).checkpoint()
    blocks = parts.groupBy("part").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))

    slot = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    placed = parts.join(blocks, "part").join(classes.select("member", "n_copies"), "member").select(
        "member", "n_copies", "part", slot.alias("slot"), "blocks")
    sets = texts.join(placed, texts.key == placed.member).dropDuplicates(["member"]) \
        .select("member", "n_copies", "part", "slot", "blocks", "text").mapInArrow(
        _shingle_rows, "member long, n_copies long, part long, slot int, blocks int, "
                       "shingles binary")
    dealt = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"i": F.least("slot", "other"), "j": F.greatest("slot", "other")})
    links = dealt.select("part", "i", "j", "member", "slot", "n_copies", "shingles") \
        .groupBy("part", "i", "j").applyInArrow(
        _verifier(threshold), "member long, links long, low long").checkpoint()

    joined = links.where("low < member").select(F.col("member").alias("a"), F.col("low").alias("b"))
    labels = component_labels(joined.distinct()).withColumnsRenamed({"n": "member"})
    counted = links.groupBy("member").agg(F.sum("links").alias("links"))
    linked = classes.select("member", "least").join(labels, "member")
    firsts = linked.groupBy("label").agg(F.min("least").alias("head"))
    heads = linked.join(firsts, "label").select("member", "head")
    head = F.coalesce("head", "least")
    result = classes.join(counted, "member", "left").join(heads, "member", "left").select(
        "copies", F.coalesce(head["doc_id"], head["key"].bitwiseAND(F.lit((1 << 62) - 1))
                             .bitwiseOR(F.lit(1 << 62))).alias("class_id"),
        head["key"].alias("kept"),
        (F.col("n_copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")).checkpoint()
    return found.select("doc_id", "key", "copies").join(result, "copies", "left").select(
        "doc_id", "key", "copies", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "kept")


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD,
                      block: int = BLOCK) -> DataFrame:
    """(doc_id, class_id, n_links) of every document.

    ``class_id`` is the least doc_id among documents connected by links, ``n_links`` the number of
    other documents with at least the threshold's similarity.  The bands fit thresholds from 0.8.
    """
    return _classify(documents, threshold, block).select("doc_id", "class_id", "n_links")


def drop_near_copies(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of each class of similar documents, and every row without words."""
    rows = _classify(documents, threshold).where("kept is not null").groupBy("key").agg(
        F.first("kept").alias("kept"), F.count("*").alias("n")).where("key != kept or n > 1") \
        .select(F.col("key").alias("listed"), (F.col("key") == F.col("kept")).alias("stays")) \
        .checkpoint()
    repeated = rows.where("stays").drop("stays")
    once = documents.join(rows, _key() == rows["listed"], "left_anti")
    of_many = documents.join(repeated, _key() == repeated["listed"], "left_semi")
    slot = _free_name(documents)
    return once.unionByName(of_many.withColumn(slot, _key()).dropDuplicates([slot]).drop(slot))


def _free_name(documents: DataFrame) -> str:
    """A column name that the documents don't have."""
    return "row_key" + "_" * max(map(len, documents.columns))
