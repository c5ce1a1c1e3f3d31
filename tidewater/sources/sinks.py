"""Table sinks and scans: path tables and session-catalog tables.

Formats are parameters (Parquet by default; a table format such as Delta can be passed when its
package is on the classpath).  A Parquet overwrite is not atomic: keep one writer per table and
never overwrite a path that the same plan reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def overwrite_sink(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``."""
    df.write.format(fmt).mode("overwrite").save(path)


def partitioned_sink(df: DataFrame, path: str, partition_by: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``, laid out by ``partition_by``.

    Static overwrite mode: partitions absent from ``df`` disappear too.
    """
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_by).save(path))


def path_table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of a table by location."""
    return spark.read.format(fmt).load(path)


def catalog_table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A session-catalog table by qualified name."""
    return spark.table(name)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_namespace(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 fmt: str = "parquet", partitioned_by: str | None = None) -> None:
    """Create a typed table if absent; an existing table and its rows are left as they are."""
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING {fmt}{part}")


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match ``df`` to a declared schema by column name.

    A missing declared column is an error (``DataFrame.to`` would silently fill it with NULL);
    extra columns are dropped; values are cast to the declared types, and a value that does not
    fit raises at run time.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {', '.join(missing)}")
    return df.select(*[f.name for f in schema.fields]).to(schema)


def append_sink(df: DataFrame, table: str, schema: T.StructType) -> None:
    """Append rows by column name to a catalog table; a rerun adds the rows again."""
    conform_schema(df, schema).write.mode("append").saveAsTable(table)
