import os

import pytest

from tests.llm.conftest import ROWS
from tidewater.llm import token_counts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_tokenizer(docs, spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as f:
        tokenizer = token_counts.load(f.read())
    odd = [(90, "a<|endoftext|> b's  \n\n 'll x\x1cy \x85z ٣٤ Ⅷ", None)]
    rows = docs.select("doc_id", "text", "source").union(
        spark.createDataFrame(odd, "doc_id long, text string, source string"))
    texts = {i: t or "" for i, t, _ in ROWS + odd}
    for r in token_counts.token_counts(rows, path, limit=50).collect():
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 50)
