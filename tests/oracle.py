"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from airlens.sources.schemas import INPUT_TABLES


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        return _norm(v.item())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        row = []
        for v in rec:
            try:
                if pd.isna(v) if not hasattr(v, "__len__") or isinstance(v, str) else False:
                    row.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple(
        ("0", "") if v is None else ("1", f"{round(v, 6):.6f}") if isinstance(v, float)
        else ("1", str(v))
        for v in row
    )


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a and b.time() == dt.time(0)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, base_dir: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, base_dir)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        common = [c for c in got.columns if c in want.columns]
    else:
        common = list(got.columns)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    a = sorted(_rows(got, common), key=_key)
    b = sorted(_rows(want, common), key=_key)
    bad = 0
    for x, y in zip(a, b):
        if not all(_close(u, v) for u, v in zip(x, y)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {x} vs {y}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
