"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

# Relative tolerance for doubles: index products differ from DuckDB in the last bits.
REL_TOL = 1e-9


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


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
        if v == 0:
            return 0.0
        digits = 10 - int(math.floor(math.log10(abs(v))))
        return round(v, digits)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    if hasattr(v, "as_tuple"):  # Decimal
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    rel = con.sql(sql)
    problems = []
    if list(spark_df.columns) != list(rel.columns):
        problems.append(f"columns {spark_df.columns} != {rel.columns}")
        return problems
    left = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    right = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    if sum(left.values()) != sum(right.values()):
        problems.append(f"row count {sum(left.values())} != {sum(right.values())}")
    only_l = left - right
    only_r = right - left
    if only_l or only_r:
        # Pair up rows that differ only by float rounding.
        rest_r = list(only_r.elements())
        unmatched = []
        for row in only_l.elements():
            for i, other in enumerate(rest_r):
                if len(row) == len(other) and all(_close(a, b) for a, b in zip(row, other)):
                    del rest_r[i]
                    break
            else:
                unmatched.append(row)
        if unmatched or rest_r:
            problems.append(f"{len(unmatched)} rows only in Spark, e.g. {unmatched[:3]}")
            problems.append(f"{len(rest_r)} rows only in SQL, e.g. {rest_r[:3]}")
    return problems
