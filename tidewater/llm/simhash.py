"""SimHash fingerprints of documents, and the search for fingerprints that differ in few bits.

Every distinct term of a text votes with its length on each bit of its 64-bit hash; the sign of the
vote gives the fingerprint's bit.  Long terms tell texts apart, short ones occur everywhere.  Two
votes travel in each 64-bit sum, which holds for any text below 2**31 characters.

All of it runs on built-in DataFrame functions.  Defined results: a null or empty text has
fingerprint 0; equal texts have equal fingerprints; a document without an id is followed by any other
such document or by none; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.blocks import BLOCK_BYTES, with_block
from tidewater.operators.sequence import ordered_scan
from tidewater.session import checkpoint_root

BITS = 64
RADIUS = 3
BROADCAST_BLOCKS = 1_000_000  # block starts, 12 bytes each; beyond it they are joined by a shuffle
_PAIR = (1 << 32) + 1  # picks bits j and j + 32 of a hash shifted right by j


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_texts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, fingerprint as long) of the ``text`` of each key; keys must tell texts apart."""
    terms = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    votes = texts.select(*keys, F.explode(terms).alias("term")).select(
        *keys, F.xxhash64("term").alias("h"), F.char_length("term").cast("long").alias("w"))
    summed = votes.groupBy(*keys).agg(
        F.sum("w").alias("total"),
        *[F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(_PAIR)) * F.col("w")).alias(f"v{j}")
          for j in range(32)])
    low = lambda j: F.col(f"v{j}").bitwiseAND(F.lit((1 << 32) - 1))
    high = lambda j: F.shiftrightunsigned(f"v{j}", 32)
    bits = F.lit(0).cast("long")
    for j in range(32):
        for at, vote in ((j, low(j)), (j + 32, high(j))):
            bits = bits.bitwiseOR(F.when(vote * 2 > F.col("total"), F.lit(_signed(1 << at)))
                                  .otherwise(F.lit(0)).cast("long"))
    return summed.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated cosine of two texts' weighted terms, from 0 (unrelated) to 1 (equal)."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    apart = F.bit_count(a.bitwiseXOR(b))
    return F.when(apart == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.cos(
        apart * F.lit(3.141592653589793 / BITS))))


def _block_tables(fingerprints: DataFrame, radius: int, chosen: int) -> tuple[DataFrame, Callable]:
    """(fingerprint, t, key) for each table t, and the first table in which a pair meets.

    The bits are cut into ``radius + chosen`` blocks.  Two fingerprints within the radius agree in
    at least ``chosen`` of them, so they meet in the table of that choice, whose key is those
    blocks alone.
    """
    parts = radius + chosen
    edges = [BITS * k // parts for k in range(parts + 1)]
    block = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [_signed(sum(x)) for x in combinations(block, chosen)]
    f = F.col("fingerprint")
    tables = fingerprints.select("fingerprint").where(f.isNotNull()).distinct().select(
        "fingerprint", F.posexplode(F.array(*[f.bitwiseAND(F.lit(m)) for m in masks]))
        .alias("t", "key"))
    return tables, lambda apart: F.coalesce(*[F.when(apart.bitwiseAND(F.lit(m)) == 0, F.lit(i))
                                              for i, m in enumerate(masks)])


def near_fingerprints(fingerprints: DataFrame, radius: int = RADIUS, chosen: int = 3) -> DataFrame:
    """Pairs (a, b) with a < b of distinct ``fingerprint`` values at most ``radius`` bits apart.

    Every pair is reported by the first table in which it meets.
    """
    tables, first = _block_tables(fingerprints, radius, chosen)
    a, b = (tables.withColumnRenamed("fingerprint", name) for name in ("a", "b"))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    return a.join(b, ["t", "key"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(apart) <= radius) & (F.col("t") == first(apart))) \
        .select("a", "b")


def near_counts(fingerprints: DataFrame, radius: int = RADIUS, chosen: int = 3,
                per_slot: int = 4096) -> DataFrame:
    """(fingerprint, n_near): how many other distinct fingerprints are at most ``radius`` bits apart.

    The members of a table's key are packed into arrays, dealt by hash so that none grows beyond
    about ``per_slot``; every fingerprint is compared with the arrays of its keys, and no row is made
    for a pair.
    """
    checkpoint_root(fingerprints.sparkSession)
    distinct = fingerprints.select("fingerprint").distinct().checkpoint()
    slots = -(-distinct.count() // per_slot) or 1
    tables, first = _block_tables(distinct, radius, chosen)
    held = tables.groupBy("t", "key", F.pmod(F.xxhash64("fingerprint"), F.lit(slots)).alias("slot")) \
        .agg(F.collect_list("fingerprint").alias("others"))

    def near(other: Column) -> Column:
        apart = other.bitwiseXOR(F.col("fingerprint"))
        return (apart != 0) & (F.bit_count(apart) <= radius) & (first(apart) == F.col("t"))

    return tables.join(held, ["t", "key"]).select(
        "fingerprint", F.size(F.filter("others", near)).alias("near")).groupBy("fingerprint").agg(
        F.sum("near").alias("n_near"))


def _with_next(documents: DataFrame, block_bytes: int) -> DataFrame:
    """(block, extra, doc_id, text, next_text): each document with the text after it by doc_id.

    Blocks of ids are ordered on their own.  The first document of a block also goes to the block
    before it, as an extra row behind the others; the very first goes to the last block.
    """
    checkpoint_root(documents.sparkSession)
    rows, n = with_block(documents, block_bytes)
    rows = rows.withColumn("text", F.coalesce("text", F.lit("")))
    firsts = rows.where(F.col("doc_id").isNotNull()).groupBy("block").agg(
        F.min("doc_id").alias("first_id")).checkpoint()
    before = ordered_scan(firsts, [], ["block"], F.floor(F.col("block") / 4096),
                          lag={"block": "to_block"}).select(
        "first_id", F.coalesce("to_block", F.lit(n - 1)).alias("to_block"))
    if n <= BROADCAST_BLOCKS:
        before = F.broadcast(before)
    places = F.array_compact(F.array(
        F.struct("block", F.lit(False).alias("extra")),
        F.when(F.col("to_block").isNotNull(),
               F.struct(F.col("to_block").alias("block"), F.lit(True).alias("extra")))))
    laid = rows.join(before, rows.doc_id == before.first_id, "left").select(
        "doc_id", "text", F.inline(places)).repartition("block")
    order = Window.partitionBy("block").orderBy("extra", "doc_id")
    return laid.withColumn("next_text", F.lead("text").over(order))


def edit_report(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How well fingerprints tell an edited text from another text, for every document.

    The edited text has its last quarter replaced by as much of the start of the next document by
    doc_id (after the last comes the first).  Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (16 hex digits), near_edited and near_next (likeness to the edited text and
    to the next document), n_near (other fingerprints of the corpus within ``RADIUS`` bits).
    """
    rows = _with_next(documents, block_bytes)
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - quarter),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    rows = rows.select("block", "extra", "doc_id", "text", edited.alias("edited"))
    pair = F.xxhash64("text", "edited").alias("pair")
    texts = rows.select("block", pair, F.posexplode(F.array("text", "edited"))
                        .alias("which", "text"))
    prints = fingerprint_texts(texts, ["block", "pair", "which"]).groupBy("block", "pair").agg(
        F.max(F.when(F.col("which") == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("which") == 1, F.col("fingerprint"))).alias("changed"))
    facts = rows.select("block", "extra", "doc_id", pair,
                        F.char_length("text").cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"))
    order = Window.partitionBy("block").orderBy("extra", "doc_id")
    both = facts.join(prints, ["block", "pair"]).withColumn("next", F.lead("own").over(order))
    hexed = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    report = both.where(~F.col("extra")).select(
        "doc_id", "n_chars", "edited_sha256", F.col("own").alias("fingerprint"), "changed",
        likeness("own", "changed").alias("near_edited"),
        likeness("own", F.coalesce("next", "own")).alias("near_next")).checkpoint()
    return report.join(near_counts(report), "fingerprint").select(
        "doc_id", "n_chars", "edited_sha256", hexed("fingerprint").alias("fingerprint"),
        hexed("changed").alias("edited_fingerprint"), "near_edited", "near_next", "n_near")
