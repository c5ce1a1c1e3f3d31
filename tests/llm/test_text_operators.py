"""Each operator against a plain in-memory version, on few rows that include odd ones."""

import hashlib
import math
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import BASE, PASSAGE, ROWS
from tidewater.llm import (backoff_scores, decontamination, html_text, importance, jaccard_join,
                           mixing, repeated_windows, simhash, suffix_dedup)

TEXTS = {i: t or "" for i, t, _ in ROWS}
sha = lambda x: hashlib.sha256(x if isinstance(x, bytes) else x.encode()).hexdigest()


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("per_block", [6 << 20, 600])
def test_repeated_windows(docs, per_block):
    words = {i: re.findall("[^\x20\x09-\x0D]+", t) for i, t in TEXTS.items()}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    for r in repeated_windows.repeat_report(docs, block_bytes=per_block).collect():
        w, cut = words[r.doc_id], set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < r.doc_id:
                cut.update(range(k, k + 13))
        kept = " ".join(x for k, x in enumerate(w) if k not in cut)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(cut), sha(kept))


@pytest.mark.parametrize("per_block, common", [(6 << 20, 4096), (600, 1)])
def test_repeated_spans(docs, per_block, common):
    seen = Counter()
    for t in TEXTS.values():
        b = t.encode()
        seen.update(b[k:k + 200] for k in range(len(b) - 199))
    for r in suffix_dedup.span_report(docs, per_block, common).collect():
        b = TEXTS[r.doc_id].encode()
        cut = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                cut[k:k + 200] = b"\1" * 200
        kept = bytes(x for x, gone in zip(b, cut, strict=True) if not gone)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(b), sum(cut), sha(kept))
        assert r.n_spans == len(re.findall(b"\1+", bytes(cut)))


def test_verdicts_do_not_depend_on_the_order_of_rows():
    packed = lambda kind, *x: np.array(x, kind).tobytes()
    rows = [{"bucket": 0, "block": b, "grams": packed(np.uint64, 5, 5, 9),
             "texts": packed(np.uint64, 1, 2 + b % 2, 3), "twice": packed(np.uint8, 0, 0, 0)}
            for b in range(4)]
    judged = [{r["block"]: r["verdicts"] for r in suffix_dedup._judge_runs(
        pa.Table.from_pylist(order), 4096).to_pylist()} for order in (rows, rows[::-1])]
    assert judged[0] == judged[1]


def test_span_removal_keeps_columns(docs):
    cut = suffix_dedup.cut_texts(docs)
    assert cut.columns == [*docs.columns, "n_removed"]
    assert {r.row for r in cut.collect()} == {"kept"} and cut.count() == len(ROWS)


@pytest.mark.parametrize("part_words", [2_000_000, 20])
def test_decontamination(spark, docs, part_words):
    items = [(1, PASSAGE), (2, "Two  WORDS"), (3, None), (4, "..."), (None, "go go go")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for i, t in items:
        w = terms(t or "")
        for k in range(max(0, len(w) - 9) or bool(w)):
            windows[tuple(w[k:k + 10])].add("" if i is None else str(i))
    got = decontamination.contamination_report(docs, benchmark, part_words=part_words).collect()
    for r in got:
        w, hit, found = terms(TEXTS[r.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(found))
        assert r.items_sha256 == sha(",".join(sorted(found)))
    clean = decontamination.drop_contaminated(docs, benchmark, part_words=part_words)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in got if not r.contaminated}


@pytest.mark.parametrize("block", [1024, 2])
def test_near_copies(docs, block):
    got = {r.doc_id: (r.class_id, r.n_links)
           for r in jaccard_join.similar_documents(docs, block=block).collect()}
    linked = {1: (1, 2), 2: (1, 2), 3: (1, 2), 6: (6, 1), 7: (6, 1), 8: (8, 1), 9: (8, 1)}
    assert got == {i: linked.get(i, (i, 0)) for i in TEXTS}
    assert jaccard_join.drop_near_copies(docs).count() == len(ROWS) - 4


def test_near_copies_without_ids(spark):
    rows = [(None, BASE), (4, BASE), (7, BASE + " tail"), (None, PASSAGE), (None, PASSAGE + " x"),
            (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard_join.similar_documents(docs).collect()
    groups = Counter((r.class_id, r.n_links) for r in got)
    assert groups.pop((4, 2)) == 3 and groups.pop((None, 0)) == 1
    assert [(links, n) for (_, links), n in groups.items()] == [(1, 2)]
    kept = jaccard_join.drop_near_copies(docs).collect()
    assert len(kept) == 3 and (4, BASE) in kept and (None, None) in kept


def test_one_row_of_each_class_stays(spark):
    """Also when rows repeat an id, a text or both, and with a column named like a helper."""
    rows = [(1, BASE, 0), (1, BASE, 0), (1, BASE, 0), (1, PASSAGE, 0), (2, PASSAGE + " x", 0),
            (None, "lone words " * 9, 0), (None, "lone words " * 9, 0), (3, None, 0), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, listed int")
    kept = Counter((r.doc_id, r.text) for r in jaccard_join.drop_near_copies(docs).collect())
    assert kept == Counter([(1, BASE), (1, PASSAGE), (None, "lone words " * 9), (3, None),
                            (3, "")])
    got = {(r.doc_id, r.class_id, r.n_links) for r in jaccard_join.similar_documents(docs).collect()
           if r.doc_id}
    assert got == {(1, 1, 2), (1, 1, 1), (2, 1, 1), (3, 3, 0)}


@pytest.mark.parametrize("per_block, order", [(6 << 20, 3), (600, 3), (600, 2), (6 << 20, 1)])
def test_backoff_scores(docs, per_block, order):
    words = {i: terms(t) for i, t in TEXTS.items()}
    own = {i: Counter(tuple(w[k:k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1))
           for i, w in words.items()}
    every = sum(own.values(), Counter())
    total = sum(map(len, words.values()))

    def score(gram, n, rest):
        if len(gram) == 1:
            return max(n[gram], 1) / rest
        return n[gram] / n[gram[:-1]] if n[gram] else 0.4 * score(gram[1:], n, rest)

    for r in backoff_scores.backoff_scores(docs, per_block, order).collect():
        w, n = words[r.doc_id], every - own[r.doc_id]
        grams = [tuple(w[max(0, k + 1 - order):k + 1]) for k in range(len(w))]
        want = sum(math.log(score(g, n, max(total - len(w), 1))) for g in grams)
        assert r.n_words == len(w) and r.log_score == pytest.approx(want)
        assert r.n_backed_off == sum(len(g) > 1 and not n[g] for g in grams)


def test_scoring_a_block_takes_little_memory():
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(20000)}" for _ in range(1000)) for _ in range(700)]  # 4 MB
    block = pa.table({"doc_id": range(700), "text": texts, "block": pa.array([0] * 700, pa.int32())})
    answers = backoff_scores._totals(backoff_scores._send(1, 3)(block))
    tracemalloc.start()
    try:
        scores = backoff_scores._score(1, 3)(block, answers)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scores.num_rows == 700
    assert peak < 25 * sum(map(len, texts))


@pytest.mark.parametrize("per_block", [6 << 20, 600])
def test_edit_report(docs, per_block):
    ids = sorted(TEXTS)
    got = {r.doc_id: r for r in simhash.edit_report(docs, per_block).collect()}
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, quarter = TEXTS[i], len(TEXTS[i]) // 4
        edited = text[:len(text) - quarter] + TEXTS[after][:quarter]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(edited))
    assert got[1].fingerprint == got[2].fingerprint and got[1].near_next == 1
    prints = {int(r.fingerprint, 16) for r in got.values()}
    for r in got.values():
        apart = [(int(r.fingerprint, 16) ^ p).bit_count() for p in prints]
        assert r.n_near == sum(0 < x <= 3 for x in apart)


def test_near_fingerprints_finds_every_pair(spark):
    base = 0x0123456789ABCDEF
    prints = [base ^ sum(1 << b for b in flips) for flips in
              ((), (0,), (0, 21), (0, 21, 42), (5, 6, 7, 8), (62,), (1, 2, 3, 60))]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {(r.a, r.b) for r in simhash.near_fingerprints(df).collect()}
    assert got == {(a, b) for a in prints for b in prints
                   if a < b and (a ^ b).bit_count() <= 3}
    for per_slot in (4096, 2):
        counts = {r.fingerprint: r.n_near for r in simhash.near_counts(df, per_slot=per_slot).collect()}
        assert counts == {a: sum(a in pair for pair in got) for a in prints}


def test_blocks_follow_ids_and_bytes(spark):
    """Made-up rows: one id range with long texts, rows without an id, and an id that repeats."""
    from tidewater.llm.blocks import with_block
    rows = [(k * k, "x" * (2000 if k < 20 else 50)) for k in range(300)]
    rows += [(None, f"nameless {k}") for k in range(200)] + [(4, "again")]
    placed, n = with_block(spark.createDataFrame(rows, "doc_id long, text string"), 5000)
    got = placed.collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t) for i, t in rows)
    named = sorted((r.doc_id, r.block) for r in got if r.doc_id is not None)
    assert [b for _, b in named] == sorted(b for _, b in named) and named[-1][1] == n - 1
    nameless = {r.block for r in got if r.doc_id is None}
    assert len(nameless) > 2 and not nameless & {b for _, b in named}
    sizes = Counter()
    for r in got:
        sizes[r.block] += len(r.text) + 64
    assert max(sizes.values()) < 3 * 5000


def test_quality_selection_on_held_out_labels(spark, data_dir):
    from pyspark.sql import functions as F
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    judged = importance.importance_report(documents, labels.where(half == 0)).join(
        labels.where(half == 1), "doc_id")
    kept = {r[0]: r[1] for r in judged.groupBy((F.col("quality") == 1) & (F.col("toxic") == 0))
            .agg(F.avg(F.col("accepted").cast("int"))).collect()}
    assert kept[True] > 0.97 and kept[False] < 0.25


def test_few_labels_in_a_growing_corpus(spark):
    """Invented texts: random words, and in every fifth text "spam" after each of them."""
    draw = random.Random(7)
    rows = []
    for k in range(6000):
        words = [f"w{draw.randrange(4000)}" for _ in range(50)]
        rows.append((k, " ".join(f"{w} spam" if k % 5 == 0 else w for w in words)))
    labels = spark.createDataFrame([(k, 1, 0) for k in range(60) if k % 5],
                                   "doc_id long, quality int, toxic int")
    for size in (1500, 6000):
        corpus = spark.createDataFrame(rows[:size], "doc_id long, text string")
        kept = {r.doc_id for r in importance.resample(corpus, labels).collect()}
        assert kept == {k for k in range(size) if k % 5}


def test_distinct_contexts_has_no_ceiling():
    draw = np.random.default_rng(3)
    for n in (10, 300, 100_000):
        registers = np.zeros((200, 64), np.uint8)
        at = (np.repeat(np.arange(200), n), draw.integers(0, 64, 200 * n))
        np.maximum.at(registers, at, draw.geometric(0.5, 200 * n).astype(np.uint8))
        assert importance.distinct_contexts(registers).mean() == pytest.approx(n, rel=0.06)


def test_mixing_meets_its_limits(spark, docs):
    rows = [(k, "w " * 10, "big" if k < 900 else "small" if k < 990 else None)
            for k in range(1000)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(corpus, target_entropy=0.9, max_repeats=3.0, block_tokens=500)
    counts = Counter(r.source for r in mixed.collect())
    assert abs(sum(counts.values()) - 1000) < 30
    assert counts["big"] < 850 and counts["small"] > 120 and counts[None] <= 33
    assert mixing.mix_sources(docs).where("text is null or trim(text) = ''").count() == 0


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav><p>menu, menu</p></nav>"
            "<div id=main><h1>Head</h1><div><p>One,&amp; two<br>three<p>Four</div>"
            "<h2>Sub</h2><div><p>Five, six, and seven</p></div></div>"
            "<div class='comments'><p>reader, says, much, more, than, all</p></div><script>x</p>")
    assert html_text.main_text(page) == "Head\nOne,& two three\nFour\nSub\nFive, six, and seven"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


@pytest.mark.parametrize("wrapper", [
    "div class='site has-sidebar'", "div class='no-comments'", "form action='/'", "div id=widget"])
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_main_text_inside_a_wrapper(wrapper, article):
    page = (f"<body><{wrapper}><nav><a href=/>Home</a></nav><{article}><h1>Head</h1>"
            f"<p>One, two, three and four.</p><p class=share-price>Five, six.</p></{article}>"
            "<div class=sidebar-left><p>Also read</p></div><div id=comments><article><p>Reader, says, "
            "much, more, than, all, of, the, page, does.</p></article></div>"
            f"</{wrapper.split()[0]}><div class=site-footer><p>Owner</p></div>")
    assert html_text.main_text(page) == "Head\nOne, two, three and four.\nFive, six."


def test_broken_pages_take_linear_time():
    deep = "<div>" * 50_000 + "<p>end, of it" + "</section>" * 50_000 + "<ul><li><b>x" * 50_000
    start = time.process_time()
    assert html_text.main_text(deep).startswith("end, of it")
    assert time.process_time() - start < 20


def test_words_stay_whole():
    page = "<article><p>super<wbr>cali, x<img src=a>y</p><p>one<br>two</p></article>"
    assert html_text.main_text(page) == "supercali, xy\none two"


def test_long_footer_beside_a_short_article():
    page = "<{0}><p>Short.</p></{0}><footer><p>Owner, address, terms and more.</p></footer>"
    assert [html_text.main_text(page.format(x)) for x in ("article", "main")] == ["Short."] * 2


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (repeated_windows.repeat_report(empty), suffix_dedup.span_report(empty),
                   decontamination.contamination_report(empty, benchmark),
                   jaccard_join.similar_documents(empty), backoff_scores.backoff_scores(empty),
                   simhash.edit_report(empty), importance.importance_report(empty, labels),
                   mixing.mix_sources(empty)):
        assert result.count() == 0
