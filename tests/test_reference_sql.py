"""Each query that has reference SQL returns exactly the rows DuckDB computes from the flat JSON."""

from __future__ import annotations

import os

import pytest

from creasebook import oracle_sql
from creasebook import queries as q
from tests.reference import differences

FOLDERS = ["sf0.01", "odd"]
# Queries whose input is laid out as a folder or a stream first are compared in the entry checks.
NAMES = sorted(n for n in oracle_sql.BY_QUERY if hasattr(q, n))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(root, "match_files.parquet")):
        pytest.skip(f"{folder} is not present")
    diff = differences(getattr(q, name)(spark, root), root, oracle_sql.BY_QUERY[name])
    assert diff is None, diff
