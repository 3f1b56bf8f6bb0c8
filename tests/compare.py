"""Compare a Spark result with a DuckDB result row by row, within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDING_TABLES = ["txn_raw", "alias_map", "catalog", "city_geo", "festival_calendar"]


def duckdb_connection(folder: str):
    """DuckDB connection with the landing tables of ``folder`` as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in LANDING_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, bool):
        f = float(v)
        return None if math.isnan(f) else f
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else str(v)))
                 for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, con, sql, rel=1e-9, abs_=1e-6, max_report=5):
    """Return a list of differences (empty when the results agree)."""
    cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel_ = con.sql(sql)
    d_cols = rel_.columns
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        return [f"columns differ: spark {cols} duckdb {d_cols}"]
    d_rows = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    if len(s_rows) != len(d_rows):
        problems.append(f"row count spark {len(s_rows)} duckdb {len(d_rows)}")
    s_rows.sort(key=_sort_key)
    d_rows.sort(key=_sort_key)
    for a, b in zip(s_rows, d_rows):
        if len(problems) >= max_report:
            break
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
    return problems
