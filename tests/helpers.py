"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[list(cols)].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, cols) -> list[tuple]:
    rows = [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, e)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (a, e)
            elif isinstance(x, dt.datetime) and isinstance(y, dt.date) and not isinstance(y, dt.datetime):
                assert x.date() == y, (a, e)
            else:
                assert x == y, (a, e)


def compare_with_sql(sdf, root: str, sql: str, rel: float = 1e-9):
    from pyspark.sql.types import DateType
    cols = sdf.columns
    expected = duck(root, sql)
    for f in sdf.schema.fields:
        if isinstance(f.dataType, DateType):
            expected[f.name] = pd.to_datetime(expected[f.name]).dt.date
    assert_same(spark_rows(sdf, cols), rows_of(expected, cols), rel=rel)
