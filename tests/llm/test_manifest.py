import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest

sha = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, at int"


def _tree(nodes, arity):
    """(root, the siblings of every leaf from the bottom up)"""
    groups, proofs = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        above, merged = [], []
        for k in range(0, len(nodes), arity):
            family = nodes[k:k + arity]
            for slot, members in enumerate(groups[k:k + arity]):
                for leaf in members:
                    proofs[leaf] += family[:slot] + family[slot + 1:]
            above.append(sha(*family))
            merged.append(sum(groups[k:k + arity], []))
        nodes, groups = above, merged
    return nodes[0], proofs


def _leaf(*values):
    texts = [None if v is None else str(v) for v in values]
    return sha(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


@pytest.mark.parametrize("arity, run", [(2, 256), (3, 256), (2, 4), (3, 2)])
def test_roots_and_proofs(spark, monkeypatch, arity, run):
    monkeypatch.setattr(manifest, "RUN", run)
    rows = [(k * 7 % 50, f"text é {k}", ("en", "de", "fr")[k % 7 % 3], "web", k, "x", k)
            for k in range(41)]
    rows += [(60, None, None, None, None, "x", 1), (61, "", "one", "-", 0, None, 2),
             (62, "twice", "Z", None, 5, "x", 3), (62, "twice", "Z", None, 5, "x", 3),
             (None, "no id", "en", "web", 5, "x", 4), (None, "no id", None, "web", 5, "x", 5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    want, roots = {}, {}
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    for lang in languages:
        own = sorted([r for r in rows if r[2] == lang],
                     key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[0], r[3], r[2], r[4], r[1])))
        leaves = [_leaf(r[0], r[3], r[2], r[4], r[1]) for r in own]
        roots[lang], proofs = _tree(leaves, arity)
        for r, leaf, proof in zip(own, leaves, proofs, strict=True):
            want.setdefault((r[0], leaf), []).append((lang, proof))
    root, upper = _tree([roots[x] for x in languages], arity)
    upper = dict(zip(languages, upper, strict=True))

    found = manifest.manifest(docs, "lang", "at", arity=arity).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows)
    for r in found:
        places = want[r.doc_id, r.leaf.hex()]
        siblings = "".join((s.before + s.after).hex() for s in r.proof)
        assert (r.lang, siblings) in [(x, "".join(p + upper[x])) for x, p in places]
        assert (r.subroot.hex(), r.root.hex(), r.folded.hex()) == (roots[r.lang], root, root)
        assert r["at"] in {x[6] for x in rows if x[0] == r.doc_id}


def test_changed_rows_fail(spark):
    rows = [(k, "t", "en", "web", k, None, 0) for k in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.col("n_chars")).otherwise(F.col("n_chars") + 1)
    now = docs.withColumn("now", manifest.leaf(*[changed if c == "n_chars" else F.col(c)
                                                 for c in manifest.FIELDS]))
    for r in manifest.check_rows(now, "now").collect():
        assert r.verified == (r.folded_root == r.root) == (r.doc_id % 2 == 0)


def test_no_documents(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    one = manifest.manifest(spark.createDataFrame([(1, "t", "en", "web", 1, None, 0)], SCHEMA))
    assert [(r.leaf == r.subroot == r.root, r.proof) for r in one.collect()] == [(True, [])]


def test_jobs_do_not_follow_the_levels_of_the_tree(spark):
    def jobs(rows):
        docs = spark.range(rows).selectExpr("id as doc_id", "'t' as text", "'en' as lang",
                                            "'web' as source", "1L as n_chars")
        spark.sparkContext.setJobGroup(f"manifest of {rows}", "")
        try:
            assert manifest.manifest(docs).count() == rows
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"manifest of {rows}"))
    assert jobs(2000) <= jobs(3) + 12  # nine levels more
