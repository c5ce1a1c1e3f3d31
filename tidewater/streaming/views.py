"""Tables that a stream keeps current by rewriting only what changes.

A view is split into buckets of keys.  A batch writes each bucket it touches anew, as a version of its
own number; the other buckets stay.  A batch that runs again starts from the versions before its own
and replaces its first attempt, so its result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.streaming.tables import is_complete, list_subdirs, remove_path


class BucketedView:
    """The view at ``root``: finished folders ``v=<version>/bucket=<number>``.

    A view belongs to one checkpoint and keeps its number of buckets.  The two newest versions of a
    bucket stay, for readers and for a batch that runs again; older ones that this object wrote are
    removed.
    """

    def __init__(self, root: str, schema: T.StructType, buckets: int = 64):
        self.root, self.schema, self.buckets = root, schema, buckets
        self._written: dict[int, list[str]] = {}

    def bucket(self, *key: str) -> F.Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The newest finished folder of each bucket, of versions below ``before``."""
        newest = {}
        for v in list_subdirs(spark, self.root):
            if v.startswith("v=") and (before is None or int(v[2:]) < before) and is_complete(
                    spark, f"{self.root}/{v}"):
                newest |= {int(b.removeprefix("bucket=")): f"{self.root}/{v}/{b}"
                           for b in list_subdirs(spark, f"{self.root}/{v}")}
        return newest

    def read(self, spark: SparkSession, only: set[int] | None = None,
             before: int | None = None) -> DataFrame:
        """The rows of all buckets, or of those named, as versions below ``before`` left them."""
        found = [f for b, f in sorted(self.folders(spark, before).items())
                 if only is None or b in only]
        if not found:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*found)

    def write(self, rows: DataFrame, version: int, touched: set[int]) -> None:
        """Replace the touched buckets by ``rows``, which have a column ``bucket``."""
        target = f"{self.root}/v={version:012d}"
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        for b in touched:
            own = self._written.setdefault(b, [])
            own.append(target)
            if len(own) > 2:
                self._drop(rows.sparkSession, own.pop(0), b)

    def _drop(self, spark: SparkSession, version: str, bucket: int) -> None:
        """Remove a bucket of a version, and the version's folder with its last bucket."""
        last = not any(version in versions for versions in self._written.values())
        remove_path(spark, version if last else f"{version}/bucket={bucket}")
