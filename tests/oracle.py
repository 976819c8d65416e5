"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb

TABLES = (
    "circuits", "drivers", "teams", "sessions", "results", "weather", "laps", "telemetry",
    "result_feed", "weather_feed", "lap_feed", "telemetry_feed", "track_markers", "live_feed",
)


def duck(root: str, tables: Iterable[str] = TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row) -> tuple:
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    def ordered(rows):
        return sorted((tuple(r) for r in rows), key=lambda r: _key(tuple(_norm(v) for v in r)))

    a, b = ordered(spark_rows), ordered(duck_rows)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (int, float)) and not (math.isnan(u) or math.isnan(v)):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                    return False, f"{x} != {y}"
            elif _norm(u) != _norm(v):
                return False, f"{x} != {y}"
    return True, ""


def assert_matches(df, sql: str, root: str) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(root)
    duck_rows = con.execute(sql).fetchall()
    ok, why = rows_equal(spark_rows, duck_rows)
    assert ok, why
