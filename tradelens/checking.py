"""Comparing a query's Spark result with expected-result SQL run by DuckDB."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

from tradelens.schema import TABLES


def duckdb_result(sql: str, base: str, tables=tuple(TABLES)) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the Parquet tables under ``base`` registered as views."""
    import os

    import duckdb

    con = duckdb.connect()
    for name in tables:
        path = f"{base}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def differences(df: DataFrame, sql: str, base: str, limit: int = 5) -> list[str]:
    """Row multiset differences between ``df`` and ``sql`` on the shared
    columns (an empty list when they agree)."""
    cols, rows = duckdb_result(sql, base)
    ours = df.columns
    problems = []
    if [c for c in cols] != ours:
        problems.append(f"columns differ: spark {ours} vs sql {cols}")
    shared = [c for c in ours if c in cols]
    si = [ours.index(c) for c in shared]
    di = [cols.index(c) for c in shared]
    mine = Counter(tuple(_norm(r[i]) for i in si) for r in df.collect())
    theirs = Counter(tuple(_norm(r[i]) for i in di) for r in rows)
    only_mine, only_theirs = mine - theirs, theirs - mine
    if only_mine or only_theirs:
        problems.append(
            f"{sum(only_mine.values())} rows only in spark, e.g. {list(only_mine)[:limit]}; "
            f"{sum(only_theirs.values())} rows only in sql, e.g. {list(only_theirs)[:limit]}"
        )
    return problems
