"""Ordered scans (previous row, next row, running totals) without one task per group.

A plain window ``partitionBy(key).orderBy(t)`` sorts every row of a key in a single task, which
does not scale when one key (a table's loads, a topic partition's messages) holds most rows.
``ordered_scan`` splits each key into buckets that are monotone in the order (an hour of landing
time, a block of offsets), scans every bucket in its own task, and stitches buckets together with
a small per-bucket summary (one row per bucket) that is itself scanned with a window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols])
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"__r_{c}" for c in cols])


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, *,
                 row_number: str | None = None,
                 lag: dict[str, str] | None = None,
                 lead: dict[str, str] | None = None,
                 running_sum: dict[str, str] | None = None,
                 max_before: dict[str, str] | None = None) -> DataFrame:
    """Add scan columns over rows ordered by ``order`` within each ``keys`` group.

    ``bucket`` must not decrease along ``order`` within a group.  Each mapping goes from an input
    column to the name of the output column:

    * ``row_number``: 1-based position in the group;
    * ``lag`` / ``lead``: value of the column on the previous / next row (NULL at the ends);
    * ``running_sum``: sum of the column up to and including this row;
    * ``max_before``: greatest value of the column on strictly earlier rows (NULL when none).
    """
    lag, lead = lag or {}, lead or {}
    running_sum, max_before = running_sum or {}, max_before or {}
    keys, order = list(keys), list(order)
    data = df.withColumn(_B, bucket)
    order_key = F.struct(*order)

    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.max_by(F.col(c), order_key).alias(f"__last_{c}") for c in lag]
    aggs += [F.min_by(F.col(c), order_key).alias(f"__first_{c}") for c in lead]
    aggs += [F.sum(c).alias(f"__sum_{c}") for c in running_sum]
    aggs += [F.max(c).alias(f"__max_{c}") for c in max_before]
    buckets = data.groupBy(*keys, _B).agg(*aggs)

    wb = Window.partitionBy(*keys).orderBy(_B)
    wb_before = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = [F.col(k) for k in keys] + [F.col(_B), F.col("__n")]
    summary.append(F.coalesce(F.sum("__n").over(wb_before), F.lit(0)).alias("__n_before"))
    summary += [F.lag(f"__last_{c}").over(wb).alias(f"__pb_{c}") for c in lag]
    summary += [F.lead(f"__first_{c}").over(wb).alias(f"__nb_{c}") for c in lead]
    summary += [F.sum(f"__sum_{c}").over(wb_before).alias(f"__sb_{c}") for c in running_sum]
    summary += [F.max(f"__max_{c}").over(wb_before).alias(f"__mb_{c}") for c in max_before]
    summary_df = buckets.select(*summary)

    joined = _null_safe_join(data, summary_df, keys + [_B])
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    rn = F.row_number().over(w)
    out = joined.withColumn("__rn", rn)
    if row_number:
        out = out.withColumn(row_number, (F.col("__n_before") + F.col("__rn")).cast("bigint"))
    for c, name in lag.items():
        out = out.withColumn(name, F.when(F.col("__rn") == 1, F.col(f"__pb_{c}"))
                             .otherwise(F.lag(c).over(w)))
    for c, name in lead.items():
        out = out.withColumn(name, F.when(F.col("__rn") == F.col("__n"), F.col(f"__nb_{c}"))
                             .otherwise(F.lead(c).over(w)))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    for c, name in running_sum.items():
        out = out.withColumn(name, F.coalesce(F.col(f"__sb_{c}"), F.lit(0))
                             + F.sum(c).over(upto))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    for c, name in max_before.items():
        out = out.withColumn(name, F.greatest(F.col(f"__mb_{c}"), F.max(c).over(before)))
    helper = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helper)
