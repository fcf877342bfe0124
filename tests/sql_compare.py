"""Compare a Spark DataFrame with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = [
    "circuits", "races", "status_codes", "drivers", "constructors", "race_results", "qualifying",
    "sprint_results", "driver_standings", "constructor_standings", "pit_stops", "lap_times",
]


def duckdb_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    """One comparable form per value: intervals as microseconds, floats rounded."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.timedelta):
        return ("us", v.days * 86_400_000_000 + v.seconds * 1_000_000 + v.microseconds)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, raw_dir: str, sql: str, max_show: int = 5) -> list[str]:
    """Problems found (empty when equal): column names, row counts and row multisets."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(raw_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    s = Counter(tuple(canon(v) for v in r) for r in s_rows)
    d = Counter(tuple(canon(v) for v in r) for r in d_rows)
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} duckdb={len(d_rows)}")
    if s != d:
        only_s = list((s - d).elements())[:max_show]
        only_d = list((d - s).elements())[:max_show]
        problems.append(f"rows differ; spark only: {only_s}; duckdb only: {only_d}")
    return problems
