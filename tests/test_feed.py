"""Feed parsing and the malformed-line report against a plain-Python parse.

The feed is the shared ``bar_lines`` table written out as one file per feed
file; Python's csv module and the feed's rules, written out by hand, give
the expected rows.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re
from pathlib import Path

import duckdb
import numpy as np
import pytest

from barlake.operators.quality import malformed_lines

NUMBER = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
FIELDS = ["date", "open", "high", "low", "close", "volume"]


def lines_of(tables: str) -> list[tuple]:
    con = duckdb.connect()
    return con.execute(f"SELECT line_id, file_no, text FROM '{tables}/bar_lines.parquet' ORDER BY line_id").fetchall()


def parse_number(s):
    if s is None:
        return None
    if re.match(r"^ *NaN *$", s):
        return float("nan")
    if NUMBER.match(s):
        return float(np.float32(float(s)))
    return None


def parse_date(s):
    if s is None or not DATE.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def fields(text: str) -> list[str]:
    return next(csv.reader([text]))


def expected_bar(file_no: int, text: str):
    f = fields(text) + [None] * 7
    f = [None if v == "" else v for v in f[:7]]
    return (file_no, parse_date(f[0]), *[parse_number(v) for v in f[1:6]], f[6])


def key(row):
    return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else (v is None, str(v)) for v in row)


@pytest.fixture(scope="module")
def feed(spark, sf001):
    from barlake.session import workspace

    path = workspace(spark, "feed").removeprefix("file:")
    os.makedirs(path)
    by_file: dict[int, list[str]] = {}
    for _, file_no, text in lines_of(sf001):
        by_file.setdefault(file_no, []).append(text)
    for k, texts in by_file.items():
        with open(f"{path}/bars_{k:06d}.csv", "w") as fh:
            fh.write("".join(t + "\n" for t in texts))
    return path


def test_malformed_lines_like_the_rules(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/bar_lines.parquet")
    got = {r["line_id"]: (r["n_fields"], list(r["bad_fields"])) for r in malformed_lines(lines).collect()}
    want = {}
    for line_id, _, text in lines_of(sf001):
        if text == "":
            continue
        f = fields(text)
        bad = []
        for i, name in enumerate(FIELDS):
            v = f[i] if i < len(f) else None
            if v is None or v in ("", "NA", "NULL"):
                continue
            ok = parse_date(v) is not None if name == "date" else parse_number(v) is not None
            if not ok:
                bad.append(name)
        if len(f) != 7 or bad:
            want[line_id] = (len(f), bad)
    assert got == want
