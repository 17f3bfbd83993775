"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["title_basics", "name_basics", "title_ratings", "title_crew", "title_episode",
          "title_principals", "title_akas", "language_lookups", "article_links", "page_texts",
          "change_messages", "feed_lines"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, str)) and pd.isna(x)) else x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str) -> int:
    """Both sides give the same multiset of rows (floats to 6 places); returns the row count."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    assert list(want.columns) == columns, (list(want.columns), columns)
    g, w = rows(got, columns), rows(want, columns)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
    return len(g)
