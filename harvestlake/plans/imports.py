"""Jobs that turn exported files into the tables that all other jobs read.

Write their result to ``<data folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.sources.files import csv_scan, read_saved_pages
from harvestlake.sources.mail_archive import read_mail_archive
from harvestlake.sources.mailbox import SPLIT_BYTES, read_mailboxes
from harvestlake.sources.tables import conform, schema_of
from harvestlake.streaming.sales import SALES_CSV_OPTIONS


def import_csv_job(spark: SparkSession, path: str, table: str, **options: str) -> DataFrame:
    """A table from its CSV export: a file or a folder of files, each with a header.

    Columns are read with the table's declared types. Values may hold line breaks;
    only unquoted empty fields are null. ``options`` are further options of Spark's CSV source.
    """
    return csv_scan(spark, path, schema_of(table), **{
        **SALES_CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "enforceSchema": "false", **options})


def import_saved_pages_job(spark: SparkSession, folder: str, feed: str = "market_report") -> DataFrame:
    """The table ``price_pages`` from a folder of saved web pages of one feed."""
    return conform(read_saved_pages(spark, folder, feed=feed), "price_pages")


def _messages(mail: DataFrame) -> DataFrame:
    return conform(mail.where("error is null").drop("error", "path"), "mail_messages")


def import_mail_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``mail_messages`` from a folder of ``.eml`` files, without those that can't be decoded."""
    return _messages(read_mail_archive(spark, folder))


def import_mailboxes_job(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The table ``mail_messages`` from a folder of ``.mbox`` files, without mails that can't be decoded."""
    return _messages(read_mailboxes(spark, folder, split_bytes))
