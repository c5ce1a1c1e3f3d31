import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ROWS
from tidewater.llm import packing

WORDS = "word_bpe_49k.json"
# Made up for the test: signs that a tokenizer could treat in its own way.
ODD = [(20, "it's 'SAM'S, don't\x0b<|endoftext|>x ,'s  é ὈΔΥΣΣΕΎΣ  　 12½ ≠"),
       (None, "no id"), (21, "a <|startoftext|>")]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sequences(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append(r)
    for pieces in found.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:k])
                                              for k in range(len(pieces))]
    return found


@pytest.mark.parametrize("tokenizer", [WORDS, "byte_bpe_50k.json"])
def test_pieces_hold_every_token_once(spark, docs, tokenizer):
    more = spark.createDataFrame(ODD, "doc_id long, text string")
    got = packing.pack(docs.unionByName(more, allowMissingColumns=True), _path(tokenizer), 2,
                       max_tokens=512).collect()
    encode = Tokenizer.from_file(_path(tokenizer)).encode
    pieces = defaultdict(list)
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == sum(map(len, pieces[r.doc_id])) and r.length * 4 == len(r.ids)
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4"))
    for i, text, *_ in [*ROWS, *ODD]:
        want = [*encode(text or "", add_special_tokens=False).ids, 2]
        assert np.concatenate(pieces[i]).tolist() == want
    assert all(sum(r.length for r in s) <= 512 for s in _sequences(got).values())


def test_limits_hold_together(spark):
    """Invented examples: long prompts with short answers, short prompts with long answers."""
    rows = [(k, "ask " * (180 if k % 2 else 5), "say " * (4 if k % 2 else 100)) for k in range(300)]
    examples = spark.createDataFrame(rows, "doc_id long, question string, text string").coalesce(1)
    got = packing.pack(examples, _path(WORDS), 2, "question", max_tokens=600, max_segments=5,
                       max_loss=320).collect()
    sequences = _sequences(got)
    for s in sequences.values():
        assert sum(r.length for r in s) <= 600 and len(s) <= 5
        assert sum(r.loss_tokens for r in s) <= 320
    assert sum(r.loss_tokens for r in got) == 150 * 5 + 150 * 101
    needed = max(sum(r.length for r in got) / 600, sum(r.loss_tokens for r in got) / 320)
    assert len(sequences) <= 1.1 * needed


def test_little_padding(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = packing.pack(documents, _path(WORDS), 2).collect()
    used = [sum(r.length for r in s) for s in _sequences(got).values()]
    assert sum(used) > 0.99 * packing.MAX_TOKENS * len(used)
    assert len(got) < 2 * documents.count()


def test_no_examples(empty):
    assert packing.pack(empty, _path(WORDS), 2).count() == 0
