"""Product demand jobs over the order export and the web store export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from harvestlake.operators import demand
from harvestlake.session import run_dir
from harvestlake.sinks.files import write_demand_csv, write_table
from harvestlake.sources.tables import read_table

log = logging.getLogger(__name__)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_export")


def product_demand_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Demand per product and unit; writes the demand table and the demand CSV.

    The CSV holds product and total quantity only, headerless and unquoted,
    replacing earlier output, with padded names kept intact.
    """
    out = run_dir(spark, "product_demand", out_dir)
    write_table(demand.product_demand(_orders(spark, data_dir)), f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    write_demand_csv(result, f"{out}/csv")
    log.info("product demand written to %s", out)
    return result


def product_demand_legacy_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Demand under the legacy label rule; writes the table and the legacy CSV."""
    out = run_dir(spark, "product_demand_legacy", out_dir)
    write_table(demand.product_demand_legacy(_orders(spark, data_dir)), f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    write_demand_csv(result, f"{out}/csv")
    return result


def order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines with missing counts and prices set to 0."""
    return demand.order_lines(_orders(spark, data_dir))


def pack_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line: product, pack amount, unit and ordered quantity read from the label."""
    return demand.pack_quantity(_orders(spark, data_dir))


def pack_quantity_legacy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line: product and pack size under the legacy label rule."""
    return demand.pack_quantity_legacy(_orders(spark, data_dir))


def line_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line: quantity, price, line amount and unit cost."""
    return demand.line_amounts(_orders(spark, data_dir))


def unparsed_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels whose pack size cannot be read, with line and item counts."""
    return demand.unparsed_labels(_orders(spark, data_dir))


def storefront_product_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product demand from the web store's export, read from item names."""
    return demand.storefront_product_demand(read_table(spark, data_dir, "storefront_export"))


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are ordered together more often than chance would have it."""
    return demand.bought_together(read_table(spark, data_dir, "order_export"))
