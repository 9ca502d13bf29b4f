"""Web store export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.operators.storefront import storefront_orders
from harvestlake.session import run_dir
from harvestlake.sinks.files import write_table
from harvestlake.sources.storefront import read_storefront_csv, storefront_columns
from harvestlake.sources.tables import read_table


def storefront_export_load_job(spark: SparkSession, data_dir: str, csv_path: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Load the export as text and write it as a table.

    Reads the CSV export when ``csv_path`` is given, else the export table of
    the data folder; either way every column stays text, exactly as exported.
    """
    export = read_storefront_csv(spark, csv_path) if csv_path else read_table(spark, data_dir, "storefront_export")
    out = run_dir(spark, "storefront_export", out_dir)
    write_table(storefront_columns(export), f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def storefront_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web store's orders, one a row, with their items and the fields on which their lines disagree."""
    return storefront_orders(read_table(spark, data_dir, "storefront_export"))
