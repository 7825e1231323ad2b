"""Helpers for checking Spark jobs against plain SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["papers", "abstracts", "paper_vectors", "model_scores", "submission_template",
          "holdout_key", "past_submissions"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, columns) -> list:
    recs = [tuple(_norm(getattr(r, c)) for c in columns) for r in sdf.select(*columns).collect()]
    return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, sql: str, data_dir: str, tol: float = 1e-6):
    """Return a list of mismatch descriptions (empty when equal)."""
    cols = spark_df.columns
    cur = duck(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    recs = cur.fetchall()
    idx = [names.index(c) for c in cols]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in recs),
                 key=lambda r: tuple((x is None, str(x)) for x in r))
    got = spark_rows(spark_df, cols)
    problems = []
    if len(exp) != len(got):
        problems.append(f"row count {len(got)} != expected {len(exp)}")
    for e, g in zip(exp, got):
        for c, x, y in zip(cols, e, g):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(x)):
                    problems.append(f"{c}: {y} != {x} in {g} vs {e}")
            elif x != y:
                problems.append(f"{c}: {y!r} != {x!r} in {g} vs {e}")
        if len(problems) > 5:
            break
    return problems
