"""Every report with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from tidewater import jobs
from tidewater.oracles import oracle_queries
from tidewater.testing import compare

REPORTS = sorted(oracle_queries())
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    only_spark, only_sql = compare(getattr(jobs, name)(spark, tables), oracle_queries()[name],
                                   tables)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
