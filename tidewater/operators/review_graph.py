"""Connected components of the review graph (reviewers and businesses linked by reviews).

Large-star / small-star contraction (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014) on DataFrames: each round is a group-by on node (a map-side-combined minimum)
and a join, so a business with a large share of all reviews never has to fit in one task.  The
minima are written before the join: both sides are then plain shuffles, of which adaptive execution
splits the partition of a hub.  It converges in O(log^2 n) rounds; the edge set is checkpointed to the
session's checkpoint folder every round, which cuts the lineage and lets a lost executor recompute
only one round.

Nodes are encoded ``b:<business_id>`` and ``u:<user_id>`` so the kinds stay apart; since ``b``
sorts before ``u`` and every component holds a business, the least node of a component is its
least business (binary order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, new_run_dir


def review_edges(review: DataFrame) -> DataFrame:
    """Distinct undirected edges (a, b) with a > b between encoded nodes."""
    u = F.concat(F.lit("u:"), F.col("user_id"))
    b = F.concat(F.lit("b:"), F.col("business_id"))
    return (review.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .select(u.alias("a"), b.alias("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("n"), F.col("b").alias("m")).unionByName(
        edges.select(F.col("b").alias("n"), F.col("a").alias("m")))


def _written(rows: DataFrame) -> DataFrame:
    """The rows as a table of their own: without the order of a checkpoint, and of known size."""
    path = new_run_dir(rows.sparkSession, "star")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    low = _written(adj.groupBy("n").agg(F.least(F.min("m"), F.col("n")).alias("low")))
    out = (adj.where(F.col("m") > F.col("n")).join(low, "n")
           .select(F.col("m").alias("a"), F.col("low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges).where(F.col("m") < F.col("n"))
    low = _written(adj.groupBy("n").agg(F.min("m").alias("low")))
    spokes = adj.join(low, "n").select(F.col("m").alias("a"), F.col("low").alias("b"))
    centre = low.select(F.col("n").alias("a"), F.col("low").alias("b"))
    out = spokes.unionByName(centre)
    return out.where(F.col("a") != F.col("b")).distinct()


def _changed(old: DataFrame, new: DataFrame) -> bool:
    """True when the two edge sets differ (one distributed join, one row fetched at most)."""
    o = old.select("a", "b", F.lit(1).alias("__old"))
    n = new.select("a", "b", F.lit(1).alias("__new"))
    diff = o.join(n, ["a", "b"], "full_outer")
    return not diff.where(F.col("__old").isNull() | F.col("__new").isNull()).isEmpty()


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Row count and sum of row hashes: equal sets give equal fingerprints."""
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, label): label is the least node of the node's component.

    A round that leaves the edge set unchanged ends the loop.  Each round compares a
    fingerprint (a cheap scan of the checkpointed edges); only when fingerprints match is the
    exact comparison (a join of the two edge sets) run.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select("a", "b").checkpoint()
    current_print = _fingerprint(current)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        nxt_print = _fingerprint(nxt)
        if nxt_print == current_print and not _changed(current, nxt):
            current = nxt
            break
        current, current_print = nxt, nxt_print
    else:
        raise RuntimeError("connected components did not converge")
    adj = _both_ways(current)
    return adj.groupBy("n").agg(F.least(F.min("m"), F.col("n")).alias("label"))


def review_graph_components(review: DataFrame) -> DataFrame:
    """One row per node: kind, id, component (least business_id) and component size."""
    edges = review_edges(review)
    labels = component_labels(edges)
    nodes = (edges.select(F.col("a").alias("n")).unionByName(edges.select(F.col("b").alias("n")))
             .distinct())
    labelled = nodes.join(labels, "n", "left").select(
        "n", F.coalesce("label", "n").alias("label"))
    # checkpointed, so that both sides of the join are shuffled and a giant component can be split
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    out = labelled.join(sizes, "label")
    kind = F.when(F.col("n").startswith("b:"), F.lit("business")).otherwise(F.lit("user"))
    return out.select(kind.alias("node_kind"), F.expr("substring(n, 3)").alias("node_id"),
                      F.expr("substring(label, 3)").alias("component"), "component_size")
