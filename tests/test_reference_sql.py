"""Every query that has reference SQL returns the same rows as DuckDB running it.

Both the sf0.01 tables and the small odd tables (nulls, repeated rows and
repeated keys) are checked.
"""

from __future__ import annotations

import os

import pytest

from sheetwright import jobs
from sheetwright.reference_sql import reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

SQL = reference_sql()
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, data_dir, connections, folder, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, folder))
    got = rows_of_spark(df)
    want = rows_of_duck(connections[folder], SQL[name], df.columns)
    assert got == want, diff(got, want)
