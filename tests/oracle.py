"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns]
    out = []
    for rec in frame.itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT:
                row.append(None)
                continue
            try:
                if pd.isna(v):
                    row.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            row.append(_norm_value(v))
        out.append(tuple(row))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        a = a.replace(tzinfo=None)
        b = b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-6):
    """Same columns, same multiset of rows (or same sequence when ``ordered``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = _rows(actual, cols), _rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"


def final_order(sql: str) -> list[str]:
    """Columns that the statement as a whole is sorted by."""
    found = re.search(r"ORDER BY ([^()]+?)(?: LIMIT \d+)?$", sql.strip())
    return [part.split()[0] for part in found[1].split(",")] if found else []


def check_against_sql(df, sql: str, data_dir: str, rel: float = 1e-6):
    """Compare a Spark result with the DuckDB answer of ``sql``.

    If the statement sorts its rows, the columns it sorts by must also come in
    the same sequence.
    """
    actual = spark_frame(df)
    expected = duckdb_frame(sql, data_dir)
    assert_same_rows(actual, expected, rel=rel)
    if order := [c for c in final_order(sql) if c in actual]:
        assert_same_rows(actual[order], expected[order], ordered=True, rel=rel)
    return actual, expected
