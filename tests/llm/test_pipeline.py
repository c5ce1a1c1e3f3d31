"""The corpus pipeline over made-up documents: repeated rows, null and empty texts, no rows."""

from collections import Counter

import corpus_pipeline
from tests.llm.conftest import BASE

LONG = " ".join(f"item{k}" for k in range(70))
LEAKED = " ".join(f"question{k}" for k in range(12))


def _folder(spark, place, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(7, 1, 0)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{place}/labels.parquet")
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string") \
        .write.parquet(f"{place}/benchmark.parquet")
    return str(place)


def test_documents_delivered_twice_stay_once(spark, tmp_path):
    texts = [(1, BASE), (1, BASE), (None, LONG), (None, LONG), (7, "a short clean text"),
             (8, f"see {LEAKED}"), (9, None), (10, "")]
    place = _folder(spark, tmp_path, [(i, t, "en", "web", len(t or "")) for i, t in texts])
    docs = spark.read.parquet(f"{place}/documents.parquet")
    columns = docs.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, place).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
        assert docs.columns == columns
    kept = Counter((r.doc_id, r.text) for r in docs.collect() if r.text)
    assert kept == Counter([(1, BASE), (None, LONG), (7, "a short clean text")])


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [])).count() == 0
