"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every ``<table>.parquet`` of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
        return tuple(value) if isinstance(value, list) else value
    if isinstance(value, list):
        return tuple(value)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6, ordered=False):
    """Compare two result sets as multisets (or in order), with a relative
    tolerance on floats."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, f"columns differ: {list(actual.columns)} vs {cols}"
    a, e = rows(actual, cols), rows(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, f"row {i} col {c}: {va} vs {ve}"
                else:
                    assert math.isclose(va, ve, rel_tol=tol, abs_tol=tol), f"row {i} col {c}: {va} vs {ve}"
            else:
                assert va == ve, f"row {i} col {c}: {va!r} vs {ve!r}\n{ra}\n{re_}"


def spark_pandas(df) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas, timestamps as naive UTC."""
    pdf = df.toPandas()
    return pdf
