"""Jobs over the price store's export: forecasts, the daily change report and prices at the time of sale."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.functions.dates import utc_date
from harvestlake.operators import catalog, mail, price_series
from harvestlake.operators.prices import price_month
from harvestlake.session import checkpoint_root, new_work_dir
from harvestlake.sinks.stores import commit_parts, read_parts
from harvestlake.sources.tables import read_table

log = logging.getLogger(__name__)


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_store_export")


def price_forecast_job(spark: SparkSession, data_dir: str, as_of: str | None = None, horizon: int = 7) -> DataFrame:
    """The modal price of every market series expected for each day of the week after ``as_of`` (2019-03-18, say)."""
    return price_series.price_forecast(_captures(spark, data_dir), as_of and dt.date.fromisoformat(as_of), horizon)


def price_unit_errors_job(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Market prices entered per kg instead of per quintal, with the corrected price."""
    return price_series.price_unit_errors(_captures(spark, data_dir), days)


def load_price_captures(spark: SparkSession, captures: DataFrame, store: str) -> DataFrame:
    """Bring a price store up to date with all capture days that it doesn't hold yet; return its report of all days.

    Only the months that the new captures date from are read and written. The
    report lies in the store and changes together with it, so a load that failed
    half-way can simply be repeated, and days that were loaded before are left out.
    """
    checkpoint_root(spark)
    report = read_parts(spark, store, ["report"])
    loaded, keys = (None, 0) if report is None else report.agg(F.max("capture_date"), F.sum("added")).first()
    new = captures if loaded is None else captures.where(utc_date(F.col("captured_at")) > F.lit(loaded))
    month = price_month()
    months = [r.month for r in new.where("price_date is not null").select(month.alias("month")).distinct().collect()]
    steps = price_series.capture_steps(new, read_parts(spark, store, months)).checkpoint()
    days = price_series.capture_report(new, steps, keys or 0).checkpoint()
    added = days.count()
    log.info("price store: %d new capture days", added)
    if not added:
        return days if report is None else report
    commit_parts(store, steps.where("is_last").select(captures.columns), month,
                 report=(days if report is None else report.unionByName(days)).coalesce(1))
    return read_parts(spark, store, ["report"])


def price_store_updates_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """What each day's captures added to the price store and corrected in it; ``store`` is kept between runs."""
    target = store or f"{new_work_dir(spark, 'price_store_updates')}/store"
    return load_price_captures(spark, _captures(spark, data_dir), target)


def order_item_market_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item of the shop's order mails with the market price of its commodity on the day it was sold."""
    items = mail.order_mail_items(read_table(spark, data_dir, "mail_messages"))
    entries = catalog.catalog_entries(read_table(spark, data_dir, "commodity_lines"))
    named = catalog.with_commodity(items, entries)
    priced = price_series.market_price_of_day(named, _captures(spark, data_dir), utc_date(F.col("sent_at")))
    return priced.select("message_id", "item_no", "sent_at", "product", "price", "commodity", "market_date", "market_price")
