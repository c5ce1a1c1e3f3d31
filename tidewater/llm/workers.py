"""Make the package importable in Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import tidewater

_ARCHIVE = "tidewater_workers.zip"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's executors, once per session.

    Operators run functions of the package inside tasks, so a cluster on which it isn't
    installed needs a copy.
    """
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(tidewater.__file__)))
    name = os.path.join(tempfile.mkdtemp(prefix="tidewater-"), _ARCHIVE.removesuffix(".zip"))
    sc.addPyFile(shutil.make_archive(name, "zip", root, "tidewater"))
