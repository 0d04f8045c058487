"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("order_feed", "tracking_events", "stock_snapshots", "master_records", "carrier_extract",
                 "warehouse_list")


def duck_connect(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, con, sql: str, columns: list[str] | None = None, limit: int = 5) -> list[str]:
    """Differences between the Spark frame and the SQL result; empty when equal."""
    cols, rows = duck_rows(con, sql)
    cols = columns or cols
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return [f"columns missing in Spark result: {missing}"]
    s_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    idx = [[d for d in duck_rows(con, sql)[0]].index(c) for c in cols]
    d_rows = [tuple(_norm(r[i]) for i in idx) for r in rows]
    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return []
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return [f"rows spark={len(s_rows)} sql={len(d_rows)}", f"only in spark: {only_s}", f"only in sql: {only_d}"]
