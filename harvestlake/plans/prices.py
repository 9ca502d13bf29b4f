"""Market price jobs: extract, quarantine, merge and summarise saved price pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.functions.dates import utc_date
from harvestlake.operators import catalog, demand, prices
from harvestlake.operators.common import bounded_broadcast
from harvestlake.session import checkpoint_root, new_work_dir
from harvestlake.sinks.stores import append_counted, commit_parts, read_parts, try_read
from harvestlake.sources.files import read_saved_pages
from harvestlake.sources.tables import read_table

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_pages")


def html_table_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table row of every saved page as cleaned cell texts."""
    return prices.html_table_rows(_pages(spark, data_dir))


def market_prices_job(spark: SparkSession, data_dir: str, store: str | None = None,
                      fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Extract price records and append them to the price store, without deduplication.

    The store's format and options are the caller's (Parquet by default; any
    Spark data source, such as a document-database connector, works). The
    records of this run are counted and returned.
    """
    return _extract_and_append(spark, _pages(spark, data_dir), store, fmt, options)


def _extract_and_append(spark: SparkSession, pages: DataFrame, store: str | None, fmt: str,
                        options: dict | None) -> DataFrame:
    """Append a run's price records to the store, count them and return them.

    They are written once. A new store holds only this run's records, so they are
    read back from it; a given one holds others too, so there the pages are read
    again if the result is used.
    """
    records = prices.market_prices(pages)
    target = store or f"{new_work_dir(spark, 'market_prices')}/store"
    written = append_counted(records, target, fmt=fmt, options=options)
    log.info("market prices: %d records appended to %s", written, target)
    return spark.read.format(fmt).options(**(options or {})).load(target) if store is None and fmt == "parquet" else records


def market_prices_from_folder(spark: SparkSession, folder: str, store: str | None = None, fmt: str = "parquet",
                              options: dict | None = None, glob: str = "*.htm*") -> DataFrame:
    """Price records from a folder of saved market-report pages (one HTML file per page).

    The records are written once and appended to the store, as in
    :func:`market_prices_job`.
    """
    pages = read_saved_pages(spark, folder, glob, feed=prices.MARKET_FEED)
    return _extract_and_append(spark, pages, store, fmt, options)


def market_prices_line_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price records found by the legacy line-block reading, for reconciliation."""
    return prices.market_prices_line_blocks(_pages(spark, data_dir))


def line_block_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line groups the legacy line-block reading collects per page."""
    return prices.line_block_records(_pages(spark, data_dir))


def price_row_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market table rows that give no complete record, with the reason."""
    return prices.price_row_rejects(_pages(spark, data_dir))


def merge_into_price_store(spark: SparkSession, pages: DataFrame, store: str) -> DataFrame:
    """Upsert the records of ``pages`` into a price store and return all of its rows.

    Only the months of the new records are read from the store and merged with
    them. Of these months, those whose rows changed are written as the store's
    next version; the files of all others stay as they are, and merging the same
    pages again writes nothing.
    """
    checkpoint_root(spark)
    fresh = prices.reduce_price_records_with_row(prices.dated_records(pages)).checkpoint()
    month = prices.price_month()
    months = [r.month for r in fresh.select(month.alias("month")).distinct().collect()]  # at most one a calendar month
    stored = read_parts(spark, store, months)
    if stored is None:
        if months:
            commit_parts(store, fresh, month)
    else:
        merged = prices.upsert_price_records(fresh, stored).checkpoint()
        changed = [r.month for r in merged.where("is_new").select(month.alias("month")).distinct().collect()]
        if changed:
            commit_parts(store, merged.where(month.isin(changed)).select(fresh.columns), month)
            log.info("price store: months %s written to %s", changed, store)
    rows = read_parts(spark, store)
    return fresh if rows is None else rows


def price_history_merge_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge every saved page into the price store and return the store's rows."""
    target = store or f"{new_work_dir(spark, 'price_history')}/store"
    merged = merge_into_price_store(spark, _pages(spark, data_dir), target)
    return merged.select(*prices.PRICE_STORE_COLUMNS)


def _merged(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The merged price records: those of ``store`` if it has any, else merged from all pages."""
    current = None if store is None else read_parts(spark, store)
    if current is not None:
        return current.select(*prices.PRICE_STORE_COLUMNS)
    return prices.price_history_merge(_pages(spark, data_dir))


def commodity_daily_prices_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per commodity and date: markets, records and price range across markets."""
    return prices.commodity_daily_prices(_merged(spark, data_dir, store))


def modal_price_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the modal price per commodity."""
    return prices.modal_price_quantiles_approx(prices.market_prices(_pages(spark, data_dir)))


def price_movers_job(spark: SparkSession, data_dir: str, top_n: int = 5, store: str | None = None) -> DataFrame:
    """Per date, the largest rises and falls of the modal price per market series."""
    return prices.price_movers(_merged(spark, data_dir, store), top_n)


def product_market_prices_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Latest market figures for each requested product's commodity."""
    entries = catalog.catalog_entries(read_table(spark, data_dir, "commodity_lines"))
    lookup = catalog.commodity_lookup(read_table(spark, data_dir, "price_products"), entries)
    return prices.product_market_prices(lookup, _merged(spark, data_dir, store))


def store_page_snapshots(spark: SparkSession, pages: DataFrame, store: str) -> int:
    """Append pages not yet stored, partitioned by feed and capture date.

    Pages already in the store (by page id) are skipped, so appending the same
    pages twice adds no rows. Returns the number of pages added.
    """
    snap = pages.select("page_id", "feed", "captured_at", utc_date(F.col("captured_at")).alias("capture_date"), "html")
    existing = try_read(spark, store)
    if existing is not None:  # only the days that the new pages come from are read
        days = bounded_broadcast(snap.select("capture_date").distinct())
        stored = existing.join(days, "capture_date", "left_semi")
        snap = snap.join(stored.select("page_id"), "page_id", "left_anti")
    # Gather each (feed, day) into few files; adaptive execution splits a day
    # that is too large for one task instead of funnelling it through one.
    # Folder names lose types (feed 007 would return as 7), so the feed stays a column too.
    snap = snap.withColumn("feed_folder", F.col("feed")).hint("rebalance", "feed_folder", "capture_date")
    return append_counted(snap, store, partition_by=["feed_folder", "capture_date"])


def page_snapshot_store_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store every saved page under its feed and full capture time."""
    target = store or f"{new_work_dir(spark, 'page_snapshots')}/store"
    added = store_page_snapshots(spark, _pages(spark, data_dir), target)
    log.info("page snapshots: %d pages added", added)
    return spark.read.parquet(target).select("page_id", "feed", "captured_at", "capture_date", "html")


def exchange_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed quote per exchange feed, day and symbol from the saved gainer and loser pages."""
    return prices.exchange_quotes(_pages(spark, data_dir))


def purchase_plan_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """What the ordered produce would cost at the latest market prices, and the margin left."""
    orders = read_table(spark, data_dir, "order_export")
    products = demand.product_demand(orders).where(F.col("unit") == "kg").select("product")
    entries = catalog.catalog_entries(read_table(spark, data_dir, "commodity_lines"))
    # The lookup trims names; the number leads back to the product as it is written.
    numbered = products.withColumn("line_no", F.xxhash64("product"))
    found = prices.product_market_prices(catalog.commodity_lookup(numbered, entries), _merged(spark, data_dir, store))
    priced = numbered.join(found.drop("product"), "line_no")
    return demand.purchase_plan(orders, priced)
