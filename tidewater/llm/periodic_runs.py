"""Runs of words that repeat periodically: boilerplate stutter, counters, looping generated text.

A run is a stretch of consecutive words with smallest period q (words q apart are identical), of at
least ``MIN_LENGTH`` words and two periods, that no neighbouring word extends.

* Periods below ``DIRECT`` are read off by comparing the text with itself, shifted.
* Longer ones are found at dyadic scales t, each for periods from 3t to 6t.  A string synchronising
  set (Kempa and Kociumaka, "String Synchronizing Sets", STOC 2019) takes the places where the least
  hash among t + 1 neighbouring windows of t words stands first or last.  The choice depends on the
  next 2t words alone, so a repeated stretch has the same places in each copy, and two places with
  equal contexts propose their distance as a period.  It is then extended both ways.
* The set leaves out windows with a period of t/3 or less, so it says nothing about a run whose
  period is itself highly periodic.  Such a run lies across two runs of one small period that touch;
  these pairs propose the periods that align them.

Windows are compared by 64-bit hashes, many texts at a time; the work grows as n log n of a text.

Defined results: a null or empty text has no words and no runs; rows without an id and repeated rows
are treated like any other; columns not named as carried are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import (BASE, INVERSE, Words, chunks, cover, mix, not_whitespace,
                                   text_bytes)
from tidewater.llm.repeated_windows import kept_words

MIN_LENGTH = 12
DIRECT = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


class Windows:
    """Hashes of any stretch of a sequence of words."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.up = np.cumprod(np.append(np.uint64(1), np.full(len(words), BASE)), dtype=np.uint64)
        self.down = np.cumprod(np.append(np.uint64(1), np.full(len(words), INVERSE)),
                               dtype=np.uint64)
        self.sums = np.append(np.uint64(0), np.cumsum(words * self.up[:-1], dtype=np.uint64))

    def hash(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.down[start]

    def _alike(self, a: np.ndarray, b: np.ndarray, sign: int) -> np.ndarray:
        """How many words from a and b on (or before them, if sign is -1) are identical."""
        n, length = len(self.words), np.zeros(len(a), np.int64)
        most = n - b if sign > 0 else a
        step = 1 << int(most.max(initial=1)).bit_length()
        while step:
            size = np.minimum(length + step, most)
            shift = size if sign < 0 else 0
            same = self.hash(a - shift, size) == self.hash(b - shift, size)
            length = np.where(same, size, length)
            step >>= 1
        return length

    def extend(self, a: np.ndarray, period: np.ndarray) -> np.ndarray:
        """The longest stretches with these periods about the pairs (a, a + period), as rows
        (start, end, period)."""
        ahead, back = self._alike(a, a + period, 1), self._alike(a, a + period, -1)
        return np.stack([a - back, a + period + ahead, period], axis=1)


def _direct(words: np.ndarray) -> np.ndarray:
    """Stretches of periods below ``DIRECT``, also short ones of at least four words and two
    periods, as rows (start, end, period)."""
    found = []
    for q in range(1, min(DIRECT, len(words))):
        same = np.zeros(len(words) - q + 2, np.int8)
        same[1:-1] = words[q:] == words[:-q]
        turns = np.flatnonzero(same[1:] != same[:-1])
        start, end = turns[::2], turns[1::2] + q
        long = end - start >= max(2 * q, 4)
        found.append(np.stack([start[long], end[long], np.full(long.sum(), q)], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def synchronising_set(windows: Windows, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Places chosen by their next 2 * scale words; ``periodic`` marks windows to leave out."""
    n = len(windows.words)
    if n < 2 * scale:
        return np.zeros(0, np.int64)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    name = mix(windows.hash(np.arange(n - scale + 1), scale))
    name[periodic[:len(name)]] = none
    least = _least(name, scale + 1)
    return np.flatnonzero((least != none) & ((name[:len(least)] == least)
                                             | (name[scale:scale + len(least)] == least)))


def _by_contexts(windows: Windows, scale: int, known: np.ndarray) -> np.ndarray:
    """Stretches with periods from 3 to 6 scales that places of equal context propose."""
    small = known[(3 * known[:, 2] <= scale) & (known[:, 1] - known[:, 0] >= scale)]
    periodic = cover(small[:, 0], small[:, 1] - scale + 1, len(windows.words))
    place = synchronising_set(windows, scale, periodic)
    context = windows.hash(place, 2 * scale)
    order = np.argsort(context, kind="stable")
    place, context = place[order], context[order]
    starts, periods = [], []
    for step in range(1, len(place)):
        near = ((context[step:] == context[:-step])
                & (place[step:] - place[:-step] < 6 * scale))
        if not near.any():
            break
        a, q = place[:-step][near], (place[step:] - place[:-step])[near]
        starts.append(a[q >= 3 * scale])
        periods.append(q[q >= 3 * scale])
    if not starts:
        return np.zeros((0, 3), np.int64)
    return windows.extend(np.concatenate(starts), np.concatenate(periods))


def _across(windows: Windows, known: np.ndarray) -> np.ndarray:
    """Stretches that lie across two touching runs of one small period."""
    runs = known[np.lexsort((known[:, 0], known[:, 2]))]
    left, right = runs[:-1], runs[1:]
    touching = (left[:, 2] == right[:, 2]) & (right[:, 0] <= left[:, 1]) & (left[:, 2] > 1)
    starts, periods = [], []
    for (a, m, p), (_, b, _) in zip(left[touching], right[touching], strict=True):
        shift = np.arange(p, 2 * p)  # one of these aligns the first run with the second
        shift = shift[(windows.hash(m - shift, p) == windows.hash(np.array([m]), p))]
        for first in shift[:1]:
            q = np.arange(first, min(m - a, b - m + p) + 1, p)
            q = q[q >= DIRECT]
            starts.append(m - q)
            periods.append(q)
    if not starts:
        return np.zeros((0, 3), np.int64)
    return windows.extend(np.concatenate(starts), np.concatenate(periods))


def _runs_only(found: np.ndarray) -> np.ndarray:
    """Each long enough stretch once, with its smallest period, by start and period."""
    length = found[:, 1] - found[:, 0]
    found = found[length >= np.maximum(2 * found[:, 2], MIN_LENGTH)]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs as rows (start, end, period), by start and period.

    ``longest`` is the length of the longest text if the words are those of several texts, each
    ended by a word that occurs nowhere else.
    """
    short = _direct(words)
    runs = _runs_only(short)
    windows = Windows(words)
    scale = DIRECT // 3
    while 6 * scale <= (longest or len(words)):
        runs = _runs_only(np.concatenate([runs, _by_contexts(
            windows, scale, np.concatenate([runs, short]))]))
        scale *= 2
    return _runs_only(np.concatenate([runs, _across(windows, runs)]))


def _describe(carried: list[str]):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                data, offsets = text_bytes(part["text"])
                w = Words(data, offsets, not_whitespace())
                counts = w.counts()
                ends = mix(np.arange(1, len(counts) + 1, dtype=np.uint64) * BASE)
                words = np.insert(w.hash, w.of_text[1:], ends)
                runs = find_runs(words, int(counts.max()))
                text = np.searchsorted(w.of_text[1:] + np.arange(len(counts)), runs[:, 0])
                begin = runs[:, 0] - text  # without the ends in between
                size = runs[:, 1] - runs[:, 0]
                dropped = cover(begin + runs[:, 2], begin + size, len(w.hash))
                rows = pa.StructArray.from_arrays(
                    [pa.array(begin - w.of_text[text]), pa.array(size), pa.array(runs[:, 2])],
                    ["start", "length", "period"])
                at = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
                kept = pa.array(kept_words(data, offsets, w, dropped), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*[part[c] for c in carried], pa.ListArray.from_arrays(pa.array(at), rows),
                     kept.cast(pa.string())], [*carried, "runs", "collapsed"])
    return describe


def collapse_runs(documents: DataFrame, *carried: str) -> DataFrame:
    """(doc_id, carried columns, runs, collapsed) of every document.

    ``runs`` lists (start, length, period) in words, counted from 0, by start and period;
    ``collapsed`` joins by one space the words that no run holds after its first period.
    """
    rows = documents.select("doc_id", *carried, "text")
    names = ["doc_id", *carried]
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
    return rows.mapInArrow(_describe(names), f"{schema}, runs {RUNS}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and SHA-256 digests of all runs and of the
    collapsed text.

    Among equally long runs the one that starts first counts, then the one of smaller period; its
    columns are null without runs.  The runs' digest is that of a line ``start,length,period`` each.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(documents).withColumn("run", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("run.start")).alias("start"),
        "run.length", (-F.col("run.period")).alias("period"),
        F.expr("1000 * run.length div -run.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))), 256)
        .alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
