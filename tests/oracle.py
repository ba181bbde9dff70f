"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from pyspark.sql import Row

TABLES = ("text_lines", "tag_files", "descriptor_lines", "exif_dumps", "documents", "embeddings", "part", "benchmark")


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NA or (isinstance(v, float) and v != v):
        return "<null>"
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return repr(sorted(v.items()))
    if isinstance(v, float):
        return repr(float(round(float(v), 9)))
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return str(v.date()) if v == v.normalize() else str(v)
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return str(v)
    if isinstance(v, (dt.date, str, int, bool)):
        return str(v)
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        return _cell(v.item())
    try:
        items = list(v)
    except TypeError:
        return str(v)
    if items and type(items[0]) is tuple and len(items[0]) == 2:
        return repr(sorted(items))
    return repr([_cell(x) if not isinstance(x, str) else x for x in items])


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(_cell).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same(spark_df, root: str, sql: str) -> None:
    got = normalized(spark_df.toPandas())
    want = normalized(duckdb_frame(root, sql))
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    if not got.equals(want):
        diff = got.merge(want, how="outer", indicator=True)
        raise AssertionError(diff[diff["_merge"] != "both"].head(20).to_string())
