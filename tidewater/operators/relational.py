"""Small relational building blocks used by the pipelines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def sql_over_views(spark, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register frames as temporary views (a later name replaces an earlier one) and run SQL.

    Catalyst plans the SQL exactly as it would the equivalent DataFrame calls.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals a literal exactly (pushed to the scan as an equality filter)."""
    return df.where(F.col(column) == F.lit(value))


def observe_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when the frame is next computed (no extra job)."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def order_rows(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort; ties keep no particular order."""
    return df.orderBy(*columns)


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows (or all when fewer); which ones is left open."""
    return df.limit(n)
