"""Packing of tokenised examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many examples (segments of its attention mask) and so many
tokens that bear loss.  That is vector bin packing, solved by the dot-product heuristic (Panigrahy
et al., "Heuristics for Vector Bin Packing", 2011): of the examples at hand that fit, the one whose
needs have the greatest dot product with the room left goes next, so an example rich in a resource
goes where that resource is plentiful.  When none fits, the longest is cut to fill the gap, unless
the gap is below ``LEAST_PIECE`` tokens.

Every task packs the rows of its own partition as they stream in, with ``AT_HAND`` examples to choose
from, so texts are never shuffled and only the last sequence of a partition stays part full.

A tokenizer that drops white space encodes each word by itself, so every different word is encoded
once and texts are put together from the ids of their words.

Defined results: a null or empty text is the end token alone; repeated rows and rows without an id
are packed like any other; an empty table gives no rows; columns not named are ignored.  Sequence
numbers identify sequences within one evaluation of the result: write it before using it twice if
its input can change its order.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import Words, chunks, not_whitespace, text_bytes
from tidewater.llm.token_counts import load

MAX_TOKENS = 4096
MAX_SEGMENTS = 1024
AT_HAND = 1024
LEAST_PIECE = 16
REMEMBERED = 1_500_000  # words whose ids a task keeps at hand
_BATCH_TOKENS = 1 << 20
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long, ids binary")


@dataclass
class Piece:
    """Consecutive tokens of an example; the example's first ``prompt`` tokens bear no loss."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    doc_tokens: int
    prompt: int

    def loss(self) -> int:
        return len(self.ids) - min(max(self.prompt - self.start, 0), len(self.ids))

    def cut(self, tokens: int, loss: int) -> tuple[Piece, Piece]:
        """The longest beginning within both limits, and what is left."""
        n = min(tokens, max(self.prompt - self.start, 0) + loss)
        return replace(self, ids=self.ids[:n]), replace(self, ids=self.ids[n:],
                                                        start=self.start + n)


class WordTable:
    """The token ids of words met so far, laid end to end."""

    def __init__(self, tokenizer, mark: int):
        self.tokenizer, self.mark = tokenizer, mark
        self.forget()

    def forget(self) -> None:
        self.row: dict[int, int] = {}
        self.ends, self.ids = array("q", [0]), array("I")

    def find(self, w: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, where each word's ids begin, and the end)"""
        distinct, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
        if len(self.row) > REMEMBERED:
            self.forget()
        keys, row = distinct.tolist(), self.row
        new = [k for k, h in enumerate(keys) if h not in row]
        if new:
            ranges = zip(w.start[first[new]].tolist(), w.end[first[new]].tolist(), strict=True)
            text = data.tobytes()
            ids, ends = self._encode([text[a:b].decode() for a, b in ranges])
            row.update(zip([keys[k] for k in new], range(len(self.ends) - 1, len(self.ends) - 1
                                                         + len(new)), strict=True))
            self.ends.frombytes((ends + len(self.ids)).tobytes())
            self.ids.frombytes(ids.tobytes())
        ends = np.frombuffer(self.ends, np.int64)
        at = np.fromiter(map(row.__getitem__, keys), np.int64, len(keys))[which]
        size = ends[at + 1] - ends[at]
        out = np.append(0, np.cumsum(size))
        shift = np.repeat(ends[at] - out[:-1], size)
        return np.frombuffer(self.ids, np.uint32)[shift + np.arange(out[-1])], out


    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, where each word's ids end)

        The words are encoded as one text, parted by an added token, which no merge crosses.
        """
        mark = self.tokenizer.id_to_token(self.mark)
        text = mark.join([*words, ""])
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                       np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) == len(words):
            return np.delete(ids, marks), marks - np.arange(len(words))
        apart = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(apart), np.uint32),
                np.cumsum([len(i) for i in apart]))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to (ids of all texts, offsets), without special tokens.

    A worker keeps it, with the words met so far, for its next task.
    """
    tokenizer = load(definition)
    split = tokenizer.pre_tokenizer and tokenizer.pre_tokenizer.pre_tokenize_str("a \t b")
    drops_white_space = split and [piece for piece, _ in split] == ["a", "b"]
    # A mark must be found before the text is normalised and take nothing from its neighbours.
    marks = [i for i, t in tokenizer.get_added_tokens_decoder().items()
             if not (t.normalized or t.lstrip or t.rstrip or t.single_word)]

    def by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(texts.to_pylist(),
                                                          add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(ids), np.uint32),
                np.append(0, np.cumsum([len(i) for i in ids])))

    def by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        w = Words(data, offsets, not_whitespace())
        if not len(w.hash):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ids, ends = table.find(w, data)
        return ids, ends[w.of_text]

    if not (drops_white_space and marks):
        return by_text
    table = WordTable(tokenizer, marks[0])
    return by_word


def sequences(examples: Iterator[Piece], max_tokens: int = MAX_TOKENS,
              max_segments: int = MAX_SEGMENTS, max_loss: int = MAX_TOKENS,
              at_hand: int = AT_HAND, least_piece: int = LEAST_PIECE) -> Iterator[list[Piece]]:
    """Sequences of pieces; every token of the examples lies in exactly one."""
    limits = np.array([max_tokens, max_segments, max_loss])
    pool: list[Piece] = []
    needs = np.zeros((at_hand + 1, 3), np.int64)

    def put(piece: Piece) -> None:
        needs[len(pool)] = len(piece.ids), 1, piece.loss()
        pool.append(piece)

    def take(k: int) -> Piece:
        piece, last = pool[k], pool.pop()
        if k < len(pool):
            pool[k], needs[k] = last, needs[len(pool)]
        return piece

    while True:
        while len(pool) < at_hand and (example := next(examples, None)):
            put(example)
        if not pool:
            return
        room, sequence = limits.copy(), []
        while pool and room.min() >= 0:
            now = needs[:len(pool)]
            fits = (now <= room).all(axis=1)
            oversized = not sequence and (now > limits).any()
            if fits.any() and not oversized:
                score = now @ (room / limits ** 2)
                piece = take(int(np.where(fits, score, -1).argmax()))
            else:
                if room[0] < min(least_piece, max_tokens) or room[1] < 1:
                    break
                k = int((now / limits).max(axis=1).argmax())
                if pool[k].cut(room[0], room[2])[0].ids.size == 0:
                    break
                piece, rest = take(k).cut(int(room[0]), int(room[2]))
                if rest.ids.size:
                    put(rest)
            sequence.append(piece)
            room -= (len(piece.ids), 1, piece.loss())
        yield sequence


def _examples(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[Piece]:
    encode = word_encoder(definition)
    end = np.array([end_id], np.uint32)
    for batch in batches:
        for part in chunks(batch):
            ids, at = encode(pc.fill_null(part["text"], ""))
            prompts, prompt_at = encode(pc.fill_null(part["prompt"], ""))
            for k, doc_id in enumerate(part["doc_id"].to_pylist()):
                prompt = prompts[prompt_at[k]:prompt_at[k + 1]]
                own = np.concatenate([prompt, ids[at[k]:at[k + 1]], end])
                yield Piece(doc_id, own, 0, len(own), len(prompt))


def _rows(pieces: list[tuple[Piece, int, int]]) -> pa.RecordBatch:
    columns = [[p.doc_id for p, _, _ in pieces], [p.start for p, _, _ in pieces],
               [len(p.ids) for p, _, _ in pieces], [p.doc_tokens for p, _, _ in pieces],
               [p.loss() for p, _, _ in pieces], [s for _, s, _ in pieces],
               [o for _, _, o in pieces]]
    ids = pa.array([p.ids.astype("<u4").tobytes() for p, _, _ in pieces], pa.binary())
    return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns], ids],
                                      [c.split()[0] for c in SCHEMA.split(", ")])


def pack(documents: DataFrame, tokenizer_json: str, end_id: int, prompt: str | None = None,
         max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS,
         max_loss: int = MAX_TOKENS) -> DataFrame:
    """One row for each piece of an example in a sequence, with its token ids.

    An example is the text of the column ``prompt`` (if named), which bears no loss, the text and
    ``end_id``.  ``start`` counts the example's tokens before the piece, ``offset`` those of the
    sequence; ``ids`` are little-endian unsigned 32-bit numbers.  ``tokenizer_json`` is a file that
    the driver reads; its text travels with the tasks.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        ready, tokens = [], 0
        packed = sequences(_examples(batches, definition.value, end_id), max_tokens, max_segments,
                           max_loss)
        for number, sequence in enumerate(packed, first):
            offset = 0
            for piece in sequence:
                ready.append((piece, number, offset))
                offset += len(piece.ids)
            tokens += offset
            if tokens >= _BATCH_TOKENS:
                yield _rows(ready)
                ready, tokens = [], 0
        if ready:
            yield _rows(ready)

    before = F.lit("") if prompt is None else F.col(prompt)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            before.alias("prompt")).mapInArrow(run, SCHEMA)
