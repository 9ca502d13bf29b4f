"""Repeatable previews of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_preview(df: DataFrame, n: int = 20, order_by: str = "sale_id") -> DataFrame:
    """The ``n`` rows with the lowest ``order_by`` value, all columns (planned as a top-k)."""
    tie_break = [F.col(c).asc_nulls_last() for c in df.columns if c != order_by]
    return df.orderBy(F.col(order_by).asc_nulls_last(), *tie_break).limit(n)


def schema_report(df: DataFrame) -> str:
    """The schema as the indented tree ``printSchema`` shows."""
    return df.schema.treeString()
