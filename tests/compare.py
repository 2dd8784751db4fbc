"""Comparing a Spark result with the same rows computed by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` with every ``<table>.parquet`` of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if hasattr(v, "tolist") and not isinstance(v, (float, int)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Same columns (in order) and the same multiset of rows, floats within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns),
                                                         list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    order = key or cols
    for frame in (got, expected):
        for c in cols:
            if frame[c].dtype == object:
                frame[c] = frame[c].map(_norm)
    got = got.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    exp = expected.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, (c, i, a, b, got.iloc[i].to_dict())
            elif isinstance(a, tuple) or isinstance(b, tuple):
                assert len(a) == len(b), (c, i, a, b)
                for x, y in zip(a, b):
                    assert (x is None and y is None) or math.isclose(
                        float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, i, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol) or (
                    math.isinf(float(a)) and a == b), (c, i, a, b, got.iloc[i].to_dict())
            else:
                assert a == b, (c, i, a, b, got.iloc[i].to_dict())
