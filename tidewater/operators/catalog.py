"""Queries over metastore extracts: databases, tables, storage descriptors and columns.

The extracts are the metastore's own tables as DataFrames (``meta_dbs``, ``meta_tbls``,
``meta_sds``, ``meta_columns``).  Database names are matched exactly: ``Default`` is not
``default``.  Views have no storage descriptor and so no location or columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.relational import filter_equals, order_rows

VIEW_TYPE = "VIRTUAL_VIEW"


def catalog_tables(dbs: DataFrame, tbls: DataFrame, database: str = "default") -> DataFrame:
    """The meta_tbls rows of the database with exactly this name."""
    wanted = filter_equals(dbs, "name", database).select("db_id")
    return tbls.join(wanted, "db_id", "left_semi").select(*tbls.columns)


def catalog_locations(dbs: DataFrame, tbls: DataFrame, sds: DataFrame,
                      database: str = "default") -> DataFrame:
    """Storage descriptors (with locations) of the database's tables."""
    tables = catalog_tables(dbs, tbls, database).select("sd_id")
    return sds.join(tables, "sd_id", "inner").select(*sds.columns)


def catalog_columns(dbs: DataFrame, tbls: DataFrame, sds: DataFrame, columns: DataFrame,
                    database: str = "default") -> DataFrame:
    """Columns of the database's tables, ordered by position."""
    descriptors = catalog_locations(dbs, tbls, sds, database).select("cd_id")
    return order_rows(columns.join(descriptors, "cd_id", "inner").select(*columns.columns),
                      ["integer_idx"])


def catalog_database_summary(dbs: DataFrame, tbls: DataFrame, sds: DataFrame,
                             columns: DataFrame) -> DataFrame:
    """Per database: tables, views and the columns reached through its tables."""
    per_db = tbls.groupBy("db_id").agg(
        F.count(F.when(F.coalesce(F.col("tbl_type") != VIEW_TYPE, F.lit(True)), F.lit(1)))
        .alias("table_count"),
        F.count(F.when(F.col("tbl_type") == VIEW_TYPE, F.lit(1))).alias("view_count"))
    cols_per_cd = columns.groupBy("cd_id").agg(F.count(F.lit(1)).alias("n"))
    reached = (tbls.select("db_id", "sd_id").join(sds.select("sd_id", "cd_id"), "sd_id")
               .join(cols_per_cd, "cd_id").groupBy("db_id")
               .agg(F.sum("n").alias("column_count")))
    out = dbs.select("db_id", "name").join(per_db, "db_id", "left").join(reached, "db_id", "left")
    return out.select("db_id", "name",
                      F.coalesce("table_count", F.lit(0)).cast("bigint").alias("table_count"),
                      F.coalesce("view_count", F.lit(0)).cast("bigint").alias("view_count"),
                      F.coalesce("column_count", F.lit(0)).cast("bigint").alias("column_count"))


# ------------------------------------------------------------- reference SQL (DuckDB dialect)

CATALOG_TABLES_SQL = """
SELECT t.* FROM meta_tbls t JOIN meta_dbs d ON t.db_id = d.db_id WHERE d.name = 'default'"""

CATALOG_LOCATIONS_SQL = f"""
SELECT s.* FROM ({CATALOG_TABLES_SQL}) t JOIN meta_sds s ON t.sd_id = s.sd_id"""

CATALOG_COLUMNS_SQL = f"""
SELECT c.* FROM ({CATALOG_LOCATIONS_SQL}) s JOIN meta_columns c ON s.cd_id = c.cd_id
ORDER BY c.integer_idx"""

CATALOG_DATABASE_SUMMARY_SQL = """
SELECT d.db_id, d.name,
       CAST((SELECT count(*) FROM meta_tbls t WHERE t.db_id = d.db_id
               AND t.tbl_type IS DISTINCT FROM 'VIRTUAL_VIEW') AS BIGINT) AS table_count,
       CAST((SELECT count(*) FROM meta_tbls t WHERE t.db_id = d.db_id
               AND t.tbl_type = 'VIRTUAL_VIEW') AS BIGINT) AS view_count,
       CAST((SELECT count(*) FROM meta_tbls t JOIN meta_sds s ON t.sd_id = s.sd_id
               JOIN meta_columns c ON c.cd_id = s.cd_id WHERE t.db_id = d.db_id) AS BIGINT)
           AS column_count
FROM meta_dbs d"""
