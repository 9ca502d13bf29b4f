"""Commodity catalogue jobs: parse, validate, look up and build price requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.functions.labels import parse_pack
from harvestlake.operators import catalog
from harvestlake.session import run_dir
from harvestlake.sinks.files import write_table
from harvestlake.sources.files import read_catalog_file, read_product_list
from harvestlake.sources.tables import read_table

log = logging.getLogger(__name__)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_entries(read_table(spark, data_dir, "commodity_lines"))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_products")


def catalog_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's name=code lines as typed (line_no, name, code) rows."""
    return _entries(spark, data_dir)


def catalog_key_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys claimed by several usable entries, with the code each resolves to."""
    return catalog.catalog_key_conflicts(_entries(spark, data_dir))


def commodity_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested product with the commodity and code its first word resolves to."""
    return catalog.commodity_lookup(_products(spark, data_dir), _entries(spark, data_dir))


def unmatched_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested products without a commodity code."""
    return catalog.unmatched_products(_products(spark, data_dir), _entries(spark, data_dir))


def price_requests_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params: str) -> DataFrame:
    """Request URLs for products with a code; unmatched products are written apart.

    Nothing is fetched: the URLs are the job's output.
    """
    out = run_dir(spark, "price_requests", out_dir)
    entries = _entries(spark, data_dir)
    products = _products(spark, data_dir)
    write_table(catalog.unmatched_products(products, entries), f"{out}/unmatched")
    return catalog.price_requests(catalog.commodity_lookup(products, entries), **params)


def price_requests_from_files(spark: SparkSession, catalog_path: str, products_path: str,
                              out_dir: str | None = None, **params: str) -> DataFrame:
    """Request URLs from a ``name=code`` catalogue file and a product-list file.

    Unmatched products are written apart, as in :func:`price_requests_job`.
    """
    out = run_dir(spark, "price_requests", out_dir)
    entries = catalog.catalog_entries(read_catalog_file(spark, catalog_path))
    products = read_product_list(spark, products_path)
    write_table(catalog.unmatched_products(products, entries), f"{out}/unmatched")
    return catalog.price_requests(catalog.commodity_lookup(products, entries), **params)


def catalog_suggestions_job(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Catalogue entries with nearly the name of an ordered or requested product that has no commodity code."""
    ordered = read_table(spark, data_dir, "order_export").select(parse_pack(F.col("label")).product.alias("product"))
    return catalog.catalog_suggestions(ordered.unionByName(_products(spark, data_dir).select("product")), _entries(spark, data_dir), max_distance)
