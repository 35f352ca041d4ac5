"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "invoice_lines",
    "ad_spend",
    "ad_visits",
    "claims",
    "salary_survey",
    "house_sales",
    "staff",
    "departments",
    "score_requests",
    "model_scores",
    "model_artifacts",
    "threshold_policies",
]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x) if isinstance(x, float) else str(x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, keys=None, rel=1e-9, abs_=1e-9):
    cols = spark_df.columns
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    got_pdf = spark_df.toPandas()
    got = rows_of(got_pdf, cols)
    exp = rows_of(expected, cols)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    if keys:
        idx = [cols.index(k) for k in keys]

        def kf(r):
            return tuple((r[i] is None, str(r[i])) for i in idx)

        got.sort(key=kf)
        exp.sort(key=kf)
    else:
        got.sort(key=_key)
        exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_), f"row differs:\n spark {g}\n sql   {e}"
