"""Row-multiset comparison of Spark results with reference results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("telemetry_messages", "technician_log_uploads", "schedule_uploads", "fleet_units", "service_intervals", "hour_meter_readings")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.10g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def reference_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return x == y


def _coarse(row):
    return tuple((float(f"{v:.6g}") if isinstance(v, float) else ("" if v is None else v)) for v in row)


def assert_same_rows(actual, expected, limit: int = 5):
    a, e = rows_of(actual), rows_of(expected)
    if a != e:
        left = sorted(a.elements(), key=lambda r: repr(_coarse(r)))
        right = sorted(e.elements(), key=lambda r: repr(_coarse(r)))
        if len(left) == len(right) and all(
                len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
                for x, y in zip(left, right)):
            return
        extra = list((a - e).elements())[:limit]
        missing = list((e - a).elements())[:limit]
        raise AssertionError(f"{sum(a.values())} rows vs {sum(e.values())} expected;\n"
                             f"unexpected: {extra}\nmissing: {missing}")
