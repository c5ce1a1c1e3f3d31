"""Token counts of whole texts without merging the words that are single tokens.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges each by itself.  Before
the scan, every vocabulary string is encoded once; those that the tokenizer's own pre-tokenizer
keeps in one piece and that encode to one id are proven single tokens.  In the scan, a pre-token in
that set counts 1; only the others go through the merges, and a task remembers those it has met.
A text holding an added token's string is encoded whole, since such strings split it in their own
way.  Counts are those of ``tokenizers`` without begin, end or padding tokens.

Defined results: a null or empty text has 0 bytes and 0 tokens; ids, nulls and repeated rows pass
through; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewater.llm.hashing import chunks

LIMIT = 1024
REMEMBERED = 300_000  # merged pre-tokens that a task keeps at hand
#: The pre-token pattern of byte-level BPE with its standard split.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load(definition: str):
    """The tokenizer of a JSON definition, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_by_pattern(definition: dict) -> bool:
    """Whether texts are cut by ``PRE_TOKEN`` alone, so that pre-tokens can be counted apart."""
    split = definition.get("pre_tokenizer") or {}
    return (definition.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space"))


def whole_tokens(tokenizer) -> frozenset[str]:
    """Vocabulary strings that, as a pre-token, encode to exactly one id."""
    from tokenizers.decoders import ByteLevel

    decoder = ByteLevel()
    texts = sorted({t for t in map(decoder.decode, ([v] for v in tokenizer.get_vocab()))
                    if t and "�" not in t})
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, found, strict=True) if len(e.ids) == 1
                     and len(tokenizer.pre_tokenizer.pre_tokenize_str(t)) == 1)


def _counter(definition: str) -> Callable[[list[str]], list[int]]:
    import regex

    parsed = json.loads(definition)
    tokenizer = load(definition)
    merged = lambda texts: [len(e.ids) for e in
                            tokenizer.encode_batch(texts, add_special_tokens=False)]
    if not _splits_by_pattern(parsed):
        return merged
    added = [t["content"] for t in parsed.get("added_tokens", [])]
    single = whole_tokens(tokenizer)
    cut = regex.compile(PRE_TOKEN).findall
    size: dict[str, int] = {}  # tokens of pre-tokens merged so far

    def count(texts: list[str]) -> list[int]:
        out, left = [], []
        for text in texts:
            if any(a in text for a in added):
                out.append(merged([text])[0])
                left.append(())
                continue
            pieces = cut(text)
            rest = [p for p in pieces if p not in single]
            out.append(len(pieces) - len(rest))
            left.append(rest)
        if len(size) > REMEMBERED:
            size.clear()
        new = list({p for rest in left for p in rest if p not in size})
        size.update(zip(new, merged(new), strict=True))
        return [n + sum(map(size.__getitem__, rest)) for n, rest in zip(out, left, strict=True)]
    return count


def token_counts(documents: DataFrame, tokenizer_json: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every text; ``tokenizer_json`` is a file's path.

    The file is read on the driver and its text travels with the tasks.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            for part in chunks(batch):
                counter = counter or _counter(definition.value)
                texts = pc.fill_null(part["text"], "")
                n = pa.array(counter(texts.to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pc.binary_length(texts).cast(pa.int64()), n,
                     pc.greater(n, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
