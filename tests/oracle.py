"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_bool_dtype(s) or (s.dtype == object and s.dropna().map(
                lambda v: isinstance(v, (bool, np.bool_))).all() and s.notna().any()):
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                           else bool(v)).astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else str(pd.Timestamp(v).date())
                           if pd.Timestamp(v) == pd.Timestamp(v).normalize() else
                           str(pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else v))
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                           else str(v))
    return out


def _sort(df: pd.DataFrame) -> pd.DataFrame:
    keys = []
    for c in df.columns:
        if df[c].dtype == "float64":
            keys.append(df[c].round(4).fillna(-1e308))
        else:
            keys.append(df[c].map(lambda v: "\x00" if v is None else "\x01" + str(v)))
    order = pd.DataFrame({f"k{i}": k for i, k in enumerate(keys)})
    idx = order.sort_values(list(order.columns), kind="mergesort").index
    return df.loc[idx].reset_index(drop=True)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rtol: float = 1e-7,
                     atol: float = 1e-6) -> None:
    """Assert two results hold the same multiset of rows (floats compared with tolerance)."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    a, b = _sort(_normalise(left)), _sort(_normalise(right))
    for c in a.columns:
        if a[c].dtype == "float64" and b[c].dtype == "float64":
            x, y = a[c].to_numpy(), b[c].to_numpy()
            both_nan = np.isnan(x) & np.isnan(y)
            close = np.isclose(x, y, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c} differs at rows {bad[:5]}: {x[bad[:5]]} vs {y[bad[:5]]}"
        else:
            bad = [i for i, (x, y) in enumerate(zip(a[c], b[c])) if x != y]
            assert not bad, f"column {c} differs at rows {bad[:5]}: " \
                            f"{[a[c][i] for i in bad[:5]]} vs {[b[c][i] for i in bad[:5]]}"


def check_against_sql(spark_df, sql: str, data_dir: str, **tol) -> None:
    """Run ``sql`` in DuckDB over ``data_dir`` and compare with ``spark_df``."""
    expected = duck_connection(data_dir).execute(sql).df()
    actual = spark_df.toPandas()
    assert_same_rows(actual, expected, **tol)
