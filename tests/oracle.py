"""Compare a Spark result with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["readings", "rul_truth", "raw_lines", "detectors", "detector_weights", "events"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(None if (x is pd.NA or x is pd.NaT) else _norm(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, sql: str, folder: str) -> tuple[bool, str]:
    """(equal, message). Columns are matched by name; rows as multisets."""
    got = spark_df.toPandas()
    exp = duck(sql, folder)
    if list(got.columns) != list(exp.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(exp.columns)}"
    g, e = sorted(rows_of(got), key=_key), sorted(rows_of(exp), key=_key)
    if len(g) != len(e):
        return False, f"row count {len(g)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not close(x, y)]
    if bad:
        return False, f"{len(bad)} rows differ, e.g. {bad[0][0]} vs {bad[0][1]}"
    return True, f"{len(g)} rows equal"
