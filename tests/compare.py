"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per Parquet table of `base_dir`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object and len(s) and any(isinstance(v, dt.date) for v in s if v is not None):
            s = s.map(lambda v: None if _missing(v) else int(pd.Timestamp(v).value // 1000))
        elif s.dtype == object and len(s) and any(isinstance(v, (bytes, bytearray, memoryview)) for v in s if v is not None):
            s = s.map(lambda v: None if v is None or v is pd.NA else bytes(v).hex())
        elif s.dtype == object and len(s) and any(isinstance(v, (list, np.ndarray)) for v in s if v is not None):
            s = s.map(lambda v: None if v is None else tuple(float(x) for x in v))
        elif hasattr(s, "dt") and s.dtype == object:
            pass
        out[c] = s
    return out


def _missing(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, (float, np.floating)) and np.isnan(v))


def _key(v):
    if _missing(v):
        return (0, 0)
    if isinstance(v, (int, float, np.integer, np.floating)):
        return (1, float(v))
    return (2, str(v))


def _equal(a, b, rtol: float, atol: float) -> bool:
    na, nb = _missing(a), _missing(b)
    if na or nb:
        return na and nb
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return bool(np.isclose(float(a), float(b), rtol=rtol, atol=atol))
    if isinstance(a, (np.integer, int)) and isinstance(b, (np.integer, int)):
        return int(a) == int(b)
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return str(pd.Timestamp(a).date() if hasattr(a, "year") and not hasattr(a, "hour") else a) == str(b) or pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare_frames(spark_pdf: pd.DataFrame, expected_pdf: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-9) -> list[str]:
    """Differences between two results compared as multisets of rows (empty when equal)."""
    problems = []
    if list(spark_pdf.columns) != list(expected_pdf.columns):
        expected_pdf = expected_pdf[[c for c in spark_pdf.columns if c in expected_pdf.columns]]
        if list(spark_pdf.columns) != list(expected_pdf.columns):
            return [f"columns differ: {list(spark_pdf.columns)} vs {list(expected_pdf.columns)}"]
    if len(spark_pdf) != len(expected_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(expected_pdf)}")
    a = _normalise(spark_pdf)
    b = _normalise(expected_pdf)
    ra = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    rb = sorted((tuple(r) for r in b.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    bad = 0
    for x, y in zip(ra, rb):
        if not all(_equal(p, q, rtol, atol) for p, q in zip(x, y)):
            bad += 1
            if bad <= 5:
                problems.append(f"row differs: {x} vs {y}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
