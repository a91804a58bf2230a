"""Shared test helpers: data folders, DuckDB reference runs and frame comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("buildings", "meters", "readings", "detector_scores")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def run_sql(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), digits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalize(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = [tuple(_norm_value(v, digits) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = normalize(actual, digits), normalize(expected, digits)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        diffs = [(c, p, r) for c, p, r in zip(actual.columns, x, y) if not _same(p, r, digits)]
        if diffs:
            raise AssertionError(f"row {i} differs: {diffs}\nactual {x}\nexpected {y}")


def _same(p, r, digits: int) -> bool:
    """Equal, or floats within one unit of the last compared digit.

    Two sums of the same numbers in different orders can land on either side
    of a rounding boundary; their rounded values then differ by one unit.
    """
    if isinstance(p, float) and isinstance(r, float):
        return abs(p - r) <= 1.000001 * 10.0 ** -digits
    if isinstance(p, tuple) and isinstance(r, tuple) and len(p) == len(r):
        return all(_same(u, v, digits) for u, v in zip(p, r))
    return p == r


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
