"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb

from riskframe.session import scratch_root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x, digits) for x in v], sort_keys=True, default=str)
    if isinstance(v, dict):
        return json.dumps({k: _norm(x, digits) for k, x in v.items()}, sort_keys=True, default=str)
    if isinstance(v, bytes | bytearray):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, digits):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, digits):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6):
    con = duck(data_dir)
    left = sorted(rows_of_spark(spark_df, digits), key=_key)
    right = sorted(rows_of_duck(con, sql, digits), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b), f"width differs: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float | int):
                assert abs(x - y) <= 10 ** -(digits - 1) * max(1.0, abs(y)), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"


def checkpoints(spark) -> set[str]:
    """The names of all data sets that the session has checkpointed."""
    folder = scratch_root(spark).removeprefix("file:")
    return {name for name in os.listdir(folder) if name.startswith("rdd-")} if os.path.isdir(folder) else set()
