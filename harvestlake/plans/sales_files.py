"""Load the daily sales files into a store that holds every sale once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.session import checkpoint_root
from harvestlake.sinks.stores import commit_parts, current_parts, read_parts
from harvestlake.sources.files import csv_scan
from harvestlake.sources.tables import SCHEMAS, schema_of
from harvestlake.streaming.sales import SALES_CSV_OPTIONS

_SIDE_PARTS = {"report", "files", "rejected"}
_REPORT = "source_file string, file_rows bigint, new_sales bigint, repeats bigint, undated bigint, subtotal double"


def stored_sales(spark: SparkSession, store: str) -> DataFrame:
    """Every sale of a store, once."""
    months = current_parts(spark, store).keys() - _SIDE_PARTS
    sales = read_parts(spark, store, sorted(months)) if months else None
    return spark.createDataFrame([], schema_of("sales_export")) if sales is None else sales


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines of the loaded files that don't fit the table, as (path, line)."""
    rejected = read_parts(spark, store, ["rejected"])
    return spark.createDataFrame([], "path string, line string") if rejected is None else rejected


def sales_file_report(sales: DataFrame) -> DataFrame:
    """What each sales file brought; ``sales`` has one row a sale with its number of ``copies``."""
    return sales.groupBy("source_file").agg(
        F.sum("copies").alias("file_rows"), F.count(F.lit(1)).alias("new_sales"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        F.count_if(F.col("order_date").isNull()).alias("undated"), F.sum("order_subtotal").alias("subtotal"))


def load_sales_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Load the sales CSV files of ``folder`` that ``store`` doesn't hold yet; return its report of all files.

    Lines that don't fit the table's types, or name no sale or file, are kept
    apart as rejected. A path that was loaded is not read again, and a sales file
    that comes again under another path is left out, so repeating a load changes
    nothing. Rows with the same sale_id are taken for copies. Only the months in
    which new sales arrived are written; report, sales and rejected lines change
    together, so a load that failed half-way can simply be repeated.
    """
    checkpoint_root(spark)
    columns = schema_of("sales_export").names
    lines = csv_scan(spark, folder, f"{SCHEMAS['sales_export']}, line string", **{
        **SALES_CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "columnNameOfCorruptRecord": "line",
        "enforceSchema": "false", "recursiveFileLookup": "true", "pathGlobFilter": "*.csv"})
    path = F.col("_metadata.file_path")
    seen = read_parts(spark, store, ["files"])
    if seen is not None:  # one path a daily file; Spark leaves these files out of the scan
        lines = lines.where(~path.isin([r.path for r in seen.collect()]))
    read = lines.select("*", path.alias("path")).checkpoint()
    report = read_parts(spark, store, ["report"])
    files = read.select("path").distinct()
    if files.isEmpty():
        return spark.createDataFrame([], _REPORT) if report is None else report

    fits = F.col("line").isNull() & F.col("sale_id").isNotNull() & F.col("source_file").isNotNull()
    rejected = read.where(~fits).select("path", F.coalesce("line", F.to_json(F.struct(*columns))).alias("line"))
    good = read.where(fits)
    if report is not None:
        good = good.join(report.select("source_file"), "source_file", "left_anti")
    others = [c for c in columns if c != "sale_id"]
    sales = good.groupBy("sale_id").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*others)).alias("r")).select(
        "sale_id", "r.*", "copies").checkpoint()

    month = F.coalesce(F.date_format("received_at", "yyyy-MM"), F.lit("undated"))
    months = [r.month for r in sales.select(month.alias("month")).distinct().collect()]
    held = read_parts(spark, store, months)
    new = sales.select(columns)
    if held is not None:
        new = held.select(columns).unionByName(new.join(held.select("sale_id"), "sale_id", "left_anti"))
    together = lambda old, added: added if old is None else old.unionByName(added)
    commit_parts(store, new, month, report=together(report, sales_file_report(sales)).coalesce(1),
                 files=together(seen, files).coalesce(1), rejected=together(read_parts(spark, store, ["rejected"]), rejected))
    return read_parts(spark, store, ["report"])
