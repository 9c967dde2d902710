"""Helpers comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

TABLES = ["grade_measures", "survey_rows", "roster_pages", "roster_lines", "fetch_responses",
          "landing_files", "site_links", "search_terms"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=repr)
