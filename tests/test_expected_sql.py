"""Every query with expected-result SQL gives exactly the SQL's rows (DuckDB over
the same Parquet tables), on the smallest table set and on the copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tradelens.checking import differences
from tradelens.plans import jobs
from tradelens.sql import oracle_queries

QUERIES = sorted(oracle_queries())


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_small(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert differences(df, oracle_queries()[name], small_dir) == []


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_odd(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd table set beside the scale folders")
    df = getattr(jobs, name)(spark, base)
    assert differences(df, oracle_queries()[name], base) == []
