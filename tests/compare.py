"""Helpers to compare a Spark result with rows from DuckDB or from a brute-force computation."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["vehicle_frames", "track_lines", "stored_averages", "summary_messages", "risk_messages",
          "stored_alerts"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _canon(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        if abs(value) < 1e-14:  # addends that cancel out leave rounding noise, in any order of addition
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, list):
        return tuple(_canon(v, digits) for v in value)
    return value


def canonical(rows, digits: int = 12) -> Counter:
    """Multiset of rows with floats rounded to ``digits`` significant digits and NaN as a token."""
    return Counter(tuple(_canon(v, digits) for v in row) for row in rows)


def assert_same_rows(actual, expected, digits: int = 12) -> None:
    a, e = canonical(actual, digits), canonical(expected, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
