"""Compare a Spark result with DuckDB running the job's reference SQL over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(value):
    if isinstance(value, (decimal.Decimal, float)):
        text = format(decimal.Decimal(str(round(value, 6) if isinstance(value, float) else value)), "f")
        return ("n", text.rstrip("0").rstrip(".") if "." in text else text)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", str(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_key(v) for v in value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("t", value.isoformat())
    if value is None:
        return ("z", "")
    return ("s", str(value))


def assert_same_rows(spark_df, sql: str, folder: str, *, ordered: bool = False):
    """Same columns, same rows (as a multiset, or in order when ``ordered``)."""
    con = duck(folder)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    spark_rows = [tuple(r) for r in spark_df.collect()]
    left = [tuple(_key(v) for v in r) for r in spark_rows]
    right = [tuple(_key(v) for v in r) for r in duck_rows]
    if not ordered:
        left, right = sorted(left, key=repr), sorted(right, key=repr)
    assert len(left) == len(right), (len(left), len(right))
    mismatches = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatches, mismatches[:5]
