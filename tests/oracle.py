"""Run reference SQL on DuckDB and compare it with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

ABS_TOLERANCE = 1e-9

TABLES = [
    "facility_reports", "sheet_rows", "release_files", "code_registry", "operators", "locations",
    "contract_files", "prior_index", "correction_rules",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Differences of values that cancel to ~1e-15 are summation-order
        # noise between engines, so magnitudes below 1e-9 compare as zero.
        if abs(v) < ABS_TOLERANCE:
            return 0.0
        return float(f"{v:.9g}")
    if hasattr(v, "as_tuple") and not isinstance(v, tuple):  # Decimal
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(data_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return False, f"columns differ: {cols} vs {spark_df.columns}"
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(expected)
    if got == want:
        return True, f"{sum(want.values())} rows match"
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return False, (
        f"rows {sum(got.values())} vs expected {sum(want.values())}; "
        f"missing {missing}; unexpected {extra}"
    )
