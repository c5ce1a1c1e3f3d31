"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per language, in the order of their ids; the trees' roots are the
leaves of a last tree.  Neighbours meet in runs of up to ``RUN`` nodes, which build several levels at
once and hand on one node each, so even billions of rows need few passes.  Proofs are then put together
from the top down.  A row can later be checked against the root with its proof alone.

Digests are SHA-256 and hashed as lowercase hex text.  A node without siblings has a parent of its
own until one node is left; a single leaf is its own root.

Defined results: null values and a null id are hashed as ``-`` and come first; rows with equal ids
are ordered by their digests; repeated rows have leaves of their own; an empty text differs from a
null one; an empty table gives no rows; columns not named as carried are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 2
RUN = 256  # the carried columns of so many rows lie together
STEP = "struct<before: binary, after: binary>"


def digest(*parts: Column) -> Column:
    """The digest of several digests (or of one binary that holds them end to end)."""
    return F.unhex(F.sha2(F.concat(*[F.lower(F.hex(p)) for p in parts]), 256))


def leaf(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
             for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def fold(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, start, lambda node, step: digest(step["before"], node, step["after"]))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their place in their tree, counted from 0, and the tree's width.

    Rows are sorted in ranges and counted per range, so no tree has to fit in one task.
    """
    # The upper bits of the id number the range, the lower 33 the row in it.
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).checkpoint()
    counts = ranges.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("least"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0))
                                            - F.col("least")).alias("shift"),
                           F.sum("n").over(tree).alias("width"))
    return ranges.join(starts, ["tree", "part"]).withColumn(
        "place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _parents(level: Column, arity: int) -> Column:
    others = lambda k: [F.coalesce(F.get(level, k * arity + n), F.lit(b"")) for n in range(1, arity)]
    firsts = F.filter(level, lambda _, k: k % arity == 0)
    return F.transform(firsts, lambda node, k: digest(node, *others(k)))


def _siblings(levels: Column, place: Column, arity: int) -> Column:
    """For each level but the last, the other children of the parent on the way up from a place."""
    def step(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(arity), height)).cast("int")
        child = lambda n: F.coalesce(F.get(level, at - at % arity + n), F.lit(b""))
        pick = lambda wanted, n: F.when(wanted, child(n)).otherwise(F.lit(b""))
        return F.struct(F.concat(*[pick(at % arity > n, n) for n in range(arity - 1)]).alias("before"),
                        F.concat(*[pick(at % arity < n, n) for n in range(1, arity)]).alias("after"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of neighbours on the way up, and (tree, place, node) of all roots.

    A run has the ``levels`` of the tree over its members, which end with one node.  Those nodes are
    the members of the next runs.
    """
    height = 1
    while arity ** (height + 1) <= RUN:
        height += 1
    size = arity ** height
    # A tree that is narrower than a run ends with its root.
    steps = sum((F.col("width") > arity ** k).cast("int") for k in range(height))
    runs, left = [], None
    while left is None or left > 1:
        members = F.array_sort(F.collect_list(F.struct("place", "node", "carried")),
                               lambda a, b: (a["place"] - b["place"]).cast("int"))
        run = nodes.groupBy("tree", "width", F.expr(f"place div {size}").alias("run")).agg(
            members.alias("members")).select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("width") / size).alias("width"), "members",
            F.aggregate(F.array_repeat(F.lit(0), steps), F.array("members.node"),
                        lambda levels, _: F.concat(levels, F.array(_parents(
                            F.element_at(levels, -1), arity)))).alias("levels")).checkpoint()
        runs.append(run)
        nodes = run.select("tree", "place", "width", F.element_at("levels", -1)[0].alias("node"),
                           F.lit(None).alias("carried"))
        left = -(-left // size) if left else run.agg(F.max("width")).first()[0] or 0
    return runs, nodes.select("tree", "place", "node")


def _descend(runs: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """(tree, place, node, carried, top, proof) of the lowest runs' members.

    ``roots`` has (tree, place, top, proof), where the proof leads on from the root of the tree.
    """
    above = roots
    for run in reversed(runs):
        proven = F.transform("members", lambda member, k: F.struct(
            member["place"].alias("place"), member["node"].alias("node"),
            member["carried"].alias("carried"),
            F.concat(_siblings(F.col("levels"), k, arity), F.col("proof")).alias("proof")))
        above = run.join(above.select("tree", "place", "top", "proof"), ["tree", "place"]).select(
            "tree", "top", F.inline(proven))
    return above


def manifest(documents: DataFrame, *carried: str, arity: int = ARITY) -> DataFrame:
    """(doc_id, carried columns, leaf, subroot, root, proof) of every row.

    ``subroot`` is the root of the row's language; ``proof`` lists for each level the digests before
    and after the node on the way from the leaf to the root: ``fold(leaf, proof) == root``.
    """
    checkpoint_root(documents.sparkSession)
    # The tree of null comes before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))
    rows = documents.select(tree.alias("tree"), "doc_id", leaf(*map(F.col, FIELDS)).alias("node"),
                            F.struct("doc_id", *carried).alias("carried")).checkpoint()
    leaves, subroots = _climb(_placed(rows, "doc_id", "node"), arity)
    languages, root = _climb(_placed(subroots.select(
        F.lit("all").alias("tree"), F.col("tree").alias("carried"), "node"), "carried"), arity)
    none = F.array().cast(f"array<{STEP}>")
    upper = _descend(languages, root.select("tree", "place", F.col("node").alias("top"),
                                            none.alias("proof")), arity)
    rows = _descend(leaves, upper.select(
        F.col("carried").alias("tree"), F.lit(0).cast("long").alias("place"),
        F.struct(F.col("node").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof"), arity)
    return rows.select("carried.*", F.col("node").alias("leaf"), "top.*", "proof")


def check_rows(documents: DataFrame, seen: str, arity: int = ARITY) -> DataFrame:
    """Check every row as it is seen now against the manifest of the rows as they were.

    ``seen`` names a column with the row's present digest (see ``leaf``).  Returns (doc_id, leaf,
    subroot, root, proof_sha256, folded_root, verified), digests as lowercase hex text.
    """
    text = lambda c: F.lower(F.hex(c))
    siblings = F.transform("proof", lambda step: text(F.concat(step["before"], step["after"])))
    folded = manifest(documents, seen, arity=arity).withColumn("folded", fold(F.col(seen),
                                                                              F.col("proof")))
    return folded.select("doc_id", *[text(c).alias(c) for c in ("leaf", "subroot", "root")],
                         F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
                         text("folded").alias("folded_root"),
                         (F.col("folded") == F.col("root")).alias("verified"))
