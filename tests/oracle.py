"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["video_watched", "app_events", "rec_impressions", "rec_clicks", "class_catalog", "members",
          "member_updates"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    def key(r):
        return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0))
                     for x in r)
    return sorted(rows, key=key)


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    a, b = _rows(got, list(got.columns)), _rows(want, list(got.columns))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                if type(x) is dt.date and isinstance(y, dt.datetime):
                    y = y.date()
                assert x == y, (ra, rb)
