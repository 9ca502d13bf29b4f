"""File writers used by the jobs.

Writers never collect rows; every write is a distributed Spark write. Paths
are always given by the caller, and no writer deletes anything: each fails
if its target already exists, so jobs write every run into a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.functions.text import escape_line_breaks


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None, options: dict | None = None) -> None:
    """Write a DataFrame as a table in any Spark data source format."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_demand_csv(demand: DataFrame, path: str) -> None:
    """Product and total quantity as headerless, unquoted CSV.

    Lines are built as text, so names are written exactly as they are, commas
    included; a missing name or quantity is empty. Each run writes a new folder, which supersedes the files of earlier runs.
    """
    (
        demand.select(F.concat(F.coalesce("product", F.lit("")), F.lit(","),
                               F.coalesce(F.col("sum_qty").cast("string"), F.lit(""))).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_basket_csv(members: DataFrame, path: str, flatten_commas: bool = False) -> None:
    """One CSV with a header per basket (``basket=<name>`` folders); nulls as 'null'.

    Rows of a basket are gathered by a rebalance on the basket, so each
    basket is written as one file; only a basket too large for one task is
    split by adaptive execution into several files in its folder, instead of
    funnelling it through a single writer. With ``flatten_commas`` commas
    inside text values become spaces, as older readers that split on commas
    expect.
    """
    out = members
    if flatten_commas:
        out = out.select(*[
            F.translate(F.col(c), ",", " ").alias(c) if t == "string" and c != "basket" else F.col(c)
            for c, t in members.dtypes
        ])
    (
        out.hint("rebalance", "basket")
        .write.mode("errorifexists")
        .partitionBy("basket")
        .option("header", True)
        .option("nullValue", "null")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_text_batches(records: DataFrame, path: str, partition_by: list[str],
                       record_col: str = "record") -> None:
    """One text file per batch folder, one record per line, line breaks escaped."""
    (
        records.select(*partition_by, escape_line_breaks(F.col(record_col)).alias("value"))
        .repartition(*partition_by)
        .write.mode("errorifexists")
        .partitionBy(*partition_by)
        .text(path)
    )


LOSSLESS_CSV = {
    "header": "false",
    "escape": '"',
    "lineSep": "\n",  # else a reader takes the first line break of a file for all of them
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_lossless_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """A headerless CSV dataset that reads back to identical values.

    Values with commas, quotes or line breaks are quoted with doubled inner
    quotes; white space is kept; a null is an empty field and an empty string
    is written as two quotes. Read back with :func:`read_lossless_csv`.
    ``single_file`` writes one part file through one task, which suits only
    small exports; by default every task writes its own part.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**LOSSLESS_CSV).csv(path)


def read_lossless_csv(spark, path: str, schema) -> DataFrame:
    """Read a file written by :func:`write_lossless_csv` with its schema.

    Only unquoted empty fields are null: the null marker is set to a NUL
    character so that a quoted empty field reads as an empty string.
    """
    return (
        spark.read.schema(schema)
        .options(**LOSSLESS_CSV)
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .csv(path)
    )
