"""Helpers to compare a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = [
    "sales_export", "order_export", "foods", "basket_terms", "price_pages", "commodity_lines",
    "price_products", "mail_messages", "play_log", "storefront_export",
    "price_store_export",
]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of a value; floats stay floats (compared with tolerance)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _exact_part(row):
    """The row with every float replaced by a marker, for exact bucketing."""
    if isinstance(row, float):
        return "<float>"
    if isinstance(row, tuple):
        return tuple(_exact_part(x) for x in row)
    return row


def _floats(row, out=None):
    out = [] if out is None else out
    if isinstance(row, float):
        out.append(row)
    elif isinstance(row, tuple):
        for x in row:
            _floats(x, out)
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) for x, y in zip(a, b))


class Rows:
    """A multiset of rows compared exactly except for floats, which match within 1e-9 (relative)."""

    def __init__(self, rows):
        self.rows = [tuple(norm(x) for x in r) for r in rows]

    def __len__(self):
        return len(self.rows)

    def unmatched(self, other):
        buckets = {}
        for r in other.rows:
            buckets.setdefault(_exact_part(r), []).append(_floats(r))
        left = []
        for r in self.rows:
            candidates = buckets.get(_exact_part(r), [])
            floats = _floats(r)
            for i, c in enumerate(candidates):
                if _close(floats, c):
                    candidates.pop(i)
                    break
            else:
                left.append(r)
        return left

    def __eq__(self, other):
        return len(self) == len(other) and not self.unmatched(other)


def rows_of_spark(df):
    return df.columns, Rows(df.collect())


def rows_of_duck(con, sql: str):
    rel = con.sql(sql)
    return list(rel.columns), Rows(rel.fetchall())


def diff(spark_rows: Rows, duck_rows: Rows, limit: int = 5) -> str:
    return (
        f"spark={len(spark_rows)} duck={len(duck_rows)}\n"
        f"only in spark: {spark_rows.unmatched(duck_rows)[:limit]}\n"
        f"only in duck: {duck_rows.unmatched(spark_rows)[:limit]}"
    )
