"""Mixing sources to target weights by temperature.

A source with share p of all tokens gets weight p**a / sum(p**a).  The exponent a is found by
bisection: the greatest one whose mixture reaches a target entropy, raised if need be until no
source is repeated more than a limit.  (1 keeps the corpus as it is, 0 makes sources equal.)

A weight is realised as a budget of tokens.  A source is cut into blocks of documents by hash; each
block repeats its documents in a fresh order for every full pass that the budget holds, and the
last pass stops where the block's part of the budget ends.  So no source is ordered as a whole,
however large its share.

All of it runs on built-in DataFrame functions; the driver sees only entropies and limits, never a
list of sources.  Tokens are words parted by white space.  Defined results: a null source is a
source of its own; documents without tokens have no share and are left out; an empty table gives an
empty mixture; repeated rows are separate documents; the columns ``mix_pass``, ``mix_block`` and
``mix_order`` replace any of the same name.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import new_run_dir

TARGET_ENTROPY = 0.95  # as a part of the greatest possible
MAX_REPEATS = 4.0
BLOCK_TOKENS = 1_000_000


def _tokens():
    text = F.trim(F.translate(F.coalesce("text", F.lit("")), "\t\n\v\f\r", "     "))
    return F.when(text == "", 0).otherwise(F.size(F.split(text, " +"))).cast("long")


def _mixtures(totals: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """(entropy, most passes over a source) of the mixture of each exponent."""
    sums = []
    for a in exponents:
        power = F.pow("share", F.lit(a))
        sums += [F.sum(power), F.sum(power * F.log("share")), F.max(power / F.col("share"))]
    row = totals.agg(*[x.alias(f"x{k}") for k, x in enumerate(sums)]).first()
    return [(math.log(z) - a * zlog / z, most / z)
            for a, z, zlog, most in zip(exponents, row[::3], row[1::3], row[2::3], strict=True)]


def solve_exponent(totals: DataFrame, target_entropy: float = TARGET_ENTROPY,
                   max_repeats: float = MAX_REPEATS, rounds: int = 4, cuts: int = 8) -> float:
    """The exponent for ``totals(share)``; ``max_repeats`` holds first where both can't be met.

    Each round of the bisection cuts the interval in ``cuts`` parts, so that one pass over the
    totals does the work of three halvings.
    """
    n = totals.count()
    if n < 2:
        return 1.0

    def bisect(below) -> tuple[float, float]:
        """The narrowest interval found with ``below`` true at its start and false at its end."""
        low, high = 0.0, 1.0
        for _ in range(rounds):
            at = [low + (high - low) * k / cuts for k in range(cuts + 1)]
            true = [k for k, m in enumerate(_mixtures(totals, at)) if below(*m)]
            if not true:
                return low, low
            if true[-1] == cuts:
                return high, high
            low, high = at[true[-1]], at[true[-1] + 1]
        return low, high

    flat = bisect(lambda entropy, _: entropy >= target_entropy * math.log(n))[0]
    return max(flat, bisect(lambda _, most: most > max_repeats)[1])


def mix_sources(documents: DataFrame, target_entropy: float = TARGET_ENTROPY,
                max_repeats: float = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS,
                seed: int = 17) -> DataFrame:
    """The mixture, as large as the corpus: one row for each pass over each document drawn.

    ``mix_pass`` counts the passes from 0, ``mix_block`` names the block, and ``mix_order`` orders a
    block's documents within a pass.
    """
    spark = documents.sparkSession
    own = [c for c in documents.columns if c not in ("mix_pass", "mix_block", "mix_order")]
    place = new_run_dir(spark, "source-tokens")
    documents.select("source", _tokens().alias("n")).groupBy("source").agg(
        F.sum("n").alias("tokens")).where("tokens > 0").write.parquet(place)
    sources = spark.read.parquet(place)
    corpus = sources.agg(F.sum("tokens")).first()[0] or 1
    sources = sources.withColumn("share", F.col("tokens") / F.lit(corpus))
    exponent = solve_exponent(sources, target_entropy, max_repeats)
    z = sources.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    passes = (F.pow("share", F.lit(exponent)) / F.lit(z) / F.col("share")).alias("passes")
    blocks = F.ceil(F.col("tokens") / F.lit(block_tokens)).alias("blocks")
    plan = sources.select(F.struct("source").alias("from"), passes, blocks)

    rows = documents.select(
        F.struct(*own).alias("row"), F.struct("source").alias("from"), _tokens().alias("n"),
        F.xxhash64(F.lit(seed), "doc_id").alias("h"))
    rows = rows.join(plan, "from").withColumn(
        "mix_block", F.concat_ws("/", F.coalesce(F.col("from.source").cast("string"), F.lit("")),
                                 F.pmod("h", "blocks").cast("string")))
    last = F.floor("passes")
    order = F.xxhash64("h", last)
    block = Window.partitionBy("from", "mix_block")
    before = F.sum("n").over(block.orderBy(order, "h", "n").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("n") / 2
    drawn = before < (F.col("passes") - last) * F.sum("n").over(block)
    times = F.when(F.col("n") > 0, last + drawn.cast("long")).otherwise(0).cast("int")
    return rows.withColumn("times", times).where("times > 0").select(
        "row", "h", "mix_block", F.explode(F.sequence(F.lit(0), F.col("times") - 1))
        .alias("mix_pass")).select("row.*", "mix_pass", "mix_block",
                                   F.xxhash64("h", F.col("mix_pass").cast("long"))
                                   .alias("mix_order"))
