"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["observations", "stations", "cities", "aqi_bands", "predictions", "selection_runs", "encoded_samples"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(records, columns, digits):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return out


def _key(t):
    return tuple((0, "") if x is None else (1, str(x)) for x in t)


def assert_same(spark_df, con, sql: str, digits: int = 6, columns=None):
    """Rows of the Spark result equal the SQL rows as multisets, doubles rounded."""
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.select(*columns).collect()], columns, digits)
    exp_df = con.execute(sql).df()
    exp = rows_of(exp_df.to_dict("records"), columns, digits)
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"first difference: spark {g} != sql {e}"
