"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
from pyspark.sql import Row

TABLES = ("user_events", "erasure_requests", "account_closures", "field_rules", "event_lines", "event_documents")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=lambda kv: repr(kv[0])))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return float(f"{v:.12g}") if math.isfinite(v) else v
    return v


def duck_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return [dict(zip(names, r)) for r in rel.fetchall()]


def normalized(rows) -> list:
    out = [_norm(r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, duck: list) -> None:
    srows = [r.asDict(recursive=False) for r in spark_df.collect()]
    assert [c for c in spark_df.columns] == (list(duck[0].keys()) if duck else spark_df.columns)
    left, right = normalized(srows), normalized(duck)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"\n{a}\n!=\n{b}"
