"""Compare a Spark job's rows with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ["wiki_page", "wiki_pagelinks", "dump_lines", "staged_lines", "page_views",
               "edit_feed", "path_requests", "title_prefixes"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def normalized(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: repr(r))


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def compare(spark_rows, duck_rows_, digits: int = 6):
    """Return a short description of the differences, or '' when equal."""
    a = normalized([tuple(r) for r in spark_rows], digits)
    b = normalized(duck_rows_, digits)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (f"spark {len(a)} rows, sql {len(b)} rows; only spark: {sorted(sa - sb, key=repr)[:5]}; "
            f"only sql: {sorted(sb - sa, key=repr)[:5]}")
