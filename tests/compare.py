"""Compare a Spark result with a DuckDB result as multisets of rows.

Rows are compared through Python values, so NULL and NaN stay distinct.
Floats are compared with a small relative tolerance, because sums depend on
the order in which each engine adds.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["daily_bars", "feed_files", "bar_lines", "gold_changes", "bar_corrections", "events"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("5bool", v)
    if isinstance(v, float):
        return ("1nan",) if math.isnan(v) else ("2num", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("3ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("3ts", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return ("4list", tuple(str(x) for x in v))
    return ("6str", str(v))


def _key(row: tuple) -> tuple:
    return tuple((x[0], round(x[1], 4)) if x[0] == "2num" else x for x in row)


def _close(a: tuple, b: tuple, rel: float) -> bool:
    for x, y in zip(a, b):
        if x[0] != y[0]:
            return False
        if x[0] == "2num":
            if not math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def same_rows(got_cols: list[str], got: list[tuple], exp_cols: list[str], exp: list[tuple], rel: float = 1e-7):
    """(True, detail) when both results hold the same rows, order free."""
    if [c.lower() for c in got_cols] != [c.lower() for c in exp_cols]:
        return False, f"columns differ: {got_cols} vs {exp_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in exp), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[0]}"
    return True, f"{len(a)} rows"


def matches_sql(df, sql: str, tables_dir: str, rel: float = 1e-7):
    """Compare a Spark DataFrame with DuckDB SQL over the tables in ``tables_dir``."""
    exp_cols, exp = duckdb_rows(sql, tables_dir)
    return same_rows(df.columns, [tuple(r) for r in df.collect()], exp_cols, exp, rel)
