"""Readers for file exports: CSV files, saved pages, the catalogue file and written batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestlake.functions.text import unescape_line_breaks
from harvestlake.sources.tables import schema_of


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, **options: str) -> DataFrame:
    """Read CSV with a header. Give ``schema`` in production; without one types are inferred.

    Inference costs an extra pass over the data and can change a column's type
    when a file changes, so jobs pass the declared schemas of
    :mod:`harvestlake.sources.tables`.
    """
    reader = spark.read.option("header", header).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_saved_pages(spark: SparkSession, folder: str, glob: str = "*.htm*", feed: str | None = None) -> DataFrame:
    """Saved pages, one whole page per row: (page_id, feed, url, captured_at, html).

    Each file is read whole (``wholetext``), so a page is never split across
    rows. The page id is a hash of the file path, the url is the path, and
    the capture time is the file's modification time.
    """
    pages = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("url"),
            F.col("_metadata.file_modification_time").alias("captured_at"),
            F.col("value").alias("html"),
        )
    )
    return pages.select(
        F.xxhash64("url").alias("page_id"),
        F.lit(feed).cast("string").alias("feed"),
        "url",
        "captured_at",
        "html",
    )


def read_numbered_lines(spark: SparkSession, path: str, value_col: str = "line") -> DataFrame:
    """A small text file as numbered lines (line_no from 1, ``value_col``).

    Line numbers must come from the file's own order, so the file is read
    whole and split into lines inside its row; this suits small lists such as
    a catalogue or a product list, not fact data.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", value_col))
    numbered = lines.select((F.col("pos") + 1).cast("bigint").alias("line_no"), value_col)
    # A trailing line break leaves one empty last line, which a text editor would not show.
    last = numbered.agg(F.max("line_no")).scalar()
    return numbered.where(~((F.col("line_no") == last) & (F.col(value_col) == "")))


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """A ``name=code`` catalogue file as numbered lines (line_no, line)."""
    return read_numbered_lines(spark, path, "line")


def read_product_list(spark: SparkSession, path: str) -> DataFrame:
    """A product list, one product per line, as (line_no, product)."""
    return read_numbered_lines(spark, path, "product")


def read_order_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All written order-mail batch files in one scan, duplicates kept.

    Returns (mailbox, batch_id, record, subject, sent_text, body) with line
    breaks unescaped; the record splits on the first two '!#' separators.
    """
    raw = spark.read.schema("value string, mailbox string, batch_id bigint").option("basePath", folder).text(folder)
    record = unescape_line_breaks(F.col("value"))
    parts = F.split(record, "!#", 3)
    return raw.select(
        F.col("mailbox").cast("string").alias("mailbox"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        record.alias("record"),
        F.get(parts, 0).alias("subject"),
        F.get(parts, 1).alias("sent_text"),
        F.get(parts, 2).alias("body"),
    )


def read_play_log_tsv(spark: SparkSession, path: str,
                      timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ssXXX") -> DataFrame:
    """A tab-separated listening log without a header: user, time, artist id and name, track id and name."""
    return (
        spark.read.schema(schema_of("play_log"))
        .option("sep", "\t")
        .option("header", False)
        .option("quote", "")
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )
