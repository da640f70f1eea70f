"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("labelled_rows", "blind_rows", "concept_lines", "log_lines", "model_registry",
          "model_layers", "run_configs", "epoch_metrics", "seed_requests", "search_spaces")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Both sides have the same columns and the same multiset of rows (6 decimals)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalized(spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:5]
    return len(got)
