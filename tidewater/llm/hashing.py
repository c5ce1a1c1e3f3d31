"""Vectorised word and n-gram hashing over Arrow string columns.

Texts are hashed as UTF-8 bytes, many texts at a time, with polynomial (Rabin-Karp) prefix sums in
64-bit arithmetic: the hash of any byte range is a difference of two prefix sums, so no Python
object is made per word.  Working memory is about 50 bytes per byte of text in a chunk; a chunk
holds ``CHUNK_BYTES`` or one longer text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    """The first n powers of the base (or of its inverse)."""
    have = _powers[which]
    if len(have) < n:
        step = np.full(max(n, CHUNK_BYTES + 1), BASE if which == "up" else INVERSE)
        step[0] = 1
        _powers[which] = have = np.cumprod(step, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order and high bits look random."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def chunks(table: pa.Table | pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES):
    """Slices of consecutive rows whose texts have about ``limit`` bytes together (or one row)."""
    if not table.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(table[column]), 0).to_numpy(zero_copy_only=False)
                     if isinstance(table, pa.RecordBatch) else
                     pc.fill_null(pc.binary_length(table[column]), 0).to_numpy())
    start = 0
    while start < table.num_rows:
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + limit, side="right")))
        yield table.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, offsets) of a string column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], "string")
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums p with hash(a, b) = (p[b] - p[a]) * inverse power a."""
    p = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power("up", len(data)), out=p[1:])
    return p


def range_hash(p: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes start..end of each range."""
    return (p[end] - p[start]) * _power("down", len(p))[start]


class Words:
    """The words of many texts: byte range and hash of each, and where each text's words begin.

    ``kinds`` gives each byte value's kind; a word is a run of one kind, and kind 0 (or False)
    parts words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray):
        kind = kinds[data]
        inside = kind > 0
        first, last = inside.copy(), inside.copy()
        turns = kind[1:] != kind[:-1]
        first[1:] &= turns
        last[:-1] &= turns
        filled = offsets[:-1] < offsets[1:]
        edge = offsets[:-1][filled]
        first[edge] = inside[edge]
        edge = offsets[1:][filled] - 1
        last[edge] = inside[edge]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.of_text = np.searchsorted(self.start, offsets)
        self.hash = mix(range_hash(prefix_sums(data), self.start, self.end))

    def counts(self) -> np.ndarray:
        return np.diff(self.of_text)

    def text_index(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.of_text) - 1), self.counts())

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of n words inside one text."""
        if len(self.hash) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        size = len(self.hash) - n + 1
        h = self.hash[:size].copy()
        for k in range(1, n):
            h *= BASE
            h += self.hash[k:k + size]
        left = np.repeat(self.of_text[1:], self.counts())[:size] - np.arange(size)
        start = np.flatnonzero(left >= n)
        return start, mix(h[start])


def not_whitespace() -> np.ndarray:
    """Word bytes when words are parted by ASCII white space (space and \\t to \\r)."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Word bytes when words are ASCII letters and digits and everything beyond ASCII."""
    table = np.zeros(256, bool)
    for low, high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        table[low:high + 1] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return data + ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) * np.uint8(0x20)


def cover(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one range start..end."""
    step = np.bincount(starts, minlength=size + 1).astype(np.int64)
    step -= np.bincount(ends, minlength=size + 1)[:size + 1]
    return np.cumsum(step[:size]) > 0
