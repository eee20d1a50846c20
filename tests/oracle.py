"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["post_messages", "posts_current", "posts_archive", "archive_lines",
          "sentiment_lexicon", "sentiment_classes", "post_labels", "post_times"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, show: int = 5):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}")
