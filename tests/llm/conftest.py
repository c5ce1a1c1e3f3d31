import pytest

from tidewater.llm.workers import ship_package

# Invented for the tests: copies, near copies, a shared passage, short, empty and odd texts.
BASE = " ".join(f"word{k}" for k in range(60))
PASSAGE = " ".join(f"shared{k}" for k in range(30))
ROWS = [
    (1, BASE, "a"), (2, BASE, "a"), (3, BASE + " tail", None), (4, None, "b"), (5, "", "b"),
    (6, f"x {PASSAGE} y", "b"), (7, f"p q {PASSAGE}\n\tr", "b"), (8, "two words", "c"),
    (9, "two words", "c"), (10, "é漢   Ünï 😀 " * 9, "c"), (11, "go " * 300, "c"),
    (12, " \t\n ", None), (13, " ".join(f"long{k % 977}x{k}" for k in range(9000)), "a"),
]


@pytest.fixture()
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame([(*r, 0, "kept") for r in ROWS],
                                 "doc_id long, text string, source string, block int, row string")


@pytest.fixture()
def empty(docs):
    return docs.limit(0)
