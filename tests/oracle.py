"""Compare a Spark result with the same question asked of DuckDB.

Rows are compared as multisets.  Text, integers and dates must match
exactly; decimals and floating-point values must agree to a relative 1e-9 or
an absolute 1e-6, since sums of doubles depend on the order in which
partitions are combined, and one side may compute a column as DECIMAL where
the other uses DOUBLE.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("stores", "products", "shoppers", "shop_orders", "order_updates", "store_txns",
          "app_logs", "etl_specs", "till_sales")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _part(v, exact: bool):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, v if exact else round(v, 2))
    return (2, repr(v))


def _key(row):
    """Lines rows up: non-float fields exactly, floats coarsened first."""
    return (tuple(_part(v, False) for v in row), tuple(_part(v, True) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in duck_cols], (df.columns, duck_cols)
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
