"""Order mail jobs over an exported mail archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.functions.labels import parse_pack
from harvestlake.operators import mail
from harvestlake.operators.common import bounded_broadcast
from harvestlake.session import checkpoint_root, new_work_dir, run_dir
from harvestlake.sinks.files import write_lossless_csv, write_table, write_text_batches
from harvestlake.sinks.stores import commit_parts, current_parts, read_parts
from harvestlake.sources.files import read_order_batches
from harvestlake.sources.mail_archive import read_mail_archive
from harvestlake.sources.tables import conform, read_table

log = logging.getLogger(__name__)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_messages")


def order_mail_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   marker: str = mail.ORDER_MARKER, size: int = mail.BATCH_SIZE,
                   seq_range: tuple[int, int] | None = None, newest_first: bool = True) -> DataFrame:
    """Order records of every mailbox batch; batch 0 is the newest, or the oldest if so asked.

    Writes the order rows as a table, each batch's records as one text file
    (``mailbox=<m>/batch_id=<n>``, line breaks escaped) and the batch summary.
    Batches without orders are simply empty; every message in range lands in
    exactly one batch.
    """
    out = run_dir(spark, "order_mail", out_dir)
    return _write_order_mail(spark, _messages(spark, data_dir), out, marker, size, seq_range, newest_first)


def _write_order_mail(spark: SparkSession, messages: DataFrame, out: str, marker: str = mail.ORDER_MARKER,
                      size: int = mail.BATCH_SIZE, seq_range: tuple[int, int] | None = None,
                      newest_first: bool = True) -> DataFrame:
    """Write the order rows, batch files and summary into ``out`` (a new run folder)."""
    write_table(mail.order_messages(messages, marker, size, seq_range, newest_first), f"{out}/orders")
    orders = spark.read.parquet(f"{out}/orders")
    write_text_batches(orders, f"{out}/batches", ["mailbox", "batch_id"])
    write_table(mail.mail_batch_summary(messages, marker, size, seq_range, newest_first), f"{out}/summary")
    totals = spark.read.parquet(f"{out}/summary").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("messages").alias("messages"), F.sum("orders").alias("orders")
    ).first()
    log.info("order mail: %s batches, %s messages, %s orders; batch files in %s/batches, summary in %s/summary",
             totals["batches"], totals["messages"], totals["orders"], out, out)
    return orders


def order_mail_from_archive_job(spark: SparkSession, archive_root: str, out_dir: str | None = None,
                                marker: str = mail.ORDER_MARKER, size: int = mail.BATCH_SIZE,
                                seq_range: tuple[int, int] | None = None,
                                number_by_arrival: bool = False) -> DataFrame:
    """The order-mail job over a raw ``.eml`` archive instead of an exported table.

    Messages are decoded once and written as a table (cutting the Python
    decoding out of the lineage), then batched, filtered and written exactly
    as :func:`order_mail_job` does. The message number comes from the archive
    header named in :mod:`harvestlake.sources.mail_archive`, or, with
    ``number_by_arrival``, from each message's rank by sent time and path
    within its mailbox.
    """
    out = run_dir(spark, "order_mail_archive", out_dir)
    decoded = read_mail_archive(spark, archive_root).where(F.col("error").isNull())
    if number_by_arrival:
        decoded = mail.number_by_arrival(decoded)
    write_table(conform(decoded.drop("path", "error"), "mail_messages"), f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    return _write_order_mail(spark, messages, out, marker, size, seq_range)


def order_batch_records_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the order-mail job and read every written batch file back in one scan.

    The rows equal the order rows' records, which checks that the text
    batches lost nothing and that their line-break escaping reverses.
    """
    out = run_dir(spark, "order_batch_records", out_dir)
    _write_order_mail(spark, _messages(spark, data_dir), out)
    return read_order_batches(spark, f"{out}/batches")


def order_mail_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          marker: str = mail.ORDER_MARKER, single_file: bool = False) -> DataFrame:
    """All order messages as a headerless CSV that reads back losslessly.

    The CSV is written by every task in parallel; ``single_file`` gathers it
    into one file for small archives.
    """
    out = run_dir(spark, "order_mail_export", out_dir)
    rows = mail.order_rows(_messages(spark, data_dir), marker).drop("record")
    write_table(rows, f"{out}/table")
    exported = spark.read.parquet(f"{out}/table")
    write_lossless_csv(exported, f"{out}/csv", single_file)
    return exported


def mail_batch_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mailbox batch: sent-date span, message and order counts, running orders."""
    return mail.mail_batch_summary(_messages(spark, data_dir))


def mail_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels in use and how many messages carry each."""
    return mail.mail_labels(_messages(spark, data_dir))


def label_filtered_messages_job(spark: SparkSession, data_dir: str, wanted=("Orders",),
                                sender: str | None = None) -> DataFrame:
    """Messages carrying every wanted label, optionally from one sender."""
    return mail.label_filtered_messages(_messages(spark, data_dir), wanted, sender)


def latest_messages_job(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The newest ``n`` messages of each mailbox."""
    return mail.latest_messages(_messages(spark, data_dir), n)


def duplicate_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids held by several rows: copies, folders and exact repeats."""
    return mail.duplicate_messages(_messages(spark, data_dir))


def order_mail_items_job(spark: SparkSession, data_dir: str, marker: str = mail.ORDER_MARKER,
                         out_dir: str | None = None) -> DataFrame:
    """The ordered items of all order mails; table rows that are no items are written as a report."""
    messages = _messages(spark, data_dir)
    out = run_dir(spark, "order_mail_items", out_dir)
    write_table(mail.order_mail_item_rejects(messages, marker), f"{out}/rejects")
    log.info("order mail items: rows that are no items are in %s/rejects", out)
    return mail.order_mail_items(messages, marker)


def load_messages(spark: SparkSession, messages: DataFrame, store: str, size: int = mail.BATCH_SIZE, batches: int = 10_000,
                  steps: int | None = None) -> DataFrame:
    """Load an archive into a message store, each mailbox from its oldest message; return one row per message.

    A step takes the next ``batches`` batches of every mailbox that hold messages.
    What it loaded and how far it got are stored together, so a load that was
    stopped goes on after its last whole step, and a later load takes only what
    arrived since. ``steps`` ends a load early.
    """
    checkpoint_root(spark)
    done = read_parts(spark, store, ["progress"])
    if done is None:
        done = spark.createDataFrame([], "mailbox string, first_seq bigint, loaded_to bigint")
    lowest = messages.groupBy("mailbox").agg(F.min("seq").alias("low")).join(done, "mailbox", "left").select(
        "mailbox", F.coalesce("first_seq", "low").alias("first_seq"), "loaded_to")
    ahead = messages.select("mailbox", "seq").join(bounded_broadcast(lowest), "mailbox").where("loaded_to is null or seq > loaded_to")
    numbered = ahead.groupBy("mailbox", "first_seq", F.expr(f"(seq - first_seq) div {int(size)}").alias("batch")).agg(
        F.min("seq").alias("begin"), F.max("seq").alias("end"))
    step = F.expr(f"(row_number() over (partition by mailbox order by batch) - 1) div {int(batches)}")  # one row a batch
    ranges = numbered.withColumn("step", step).groupBy("mailbox", "first_seq", "step").agg(
        F.min("begin").alias("begin"), F.max("end").alias("loaded_to")).checkpoint()
    last = ranges.agg(F.max("step")).first()[0]
    before = sum(name.startswith("step-") for name in current_parts(spark, store))
    for i in range(0 if last is None else min(last + 1, steps or last + 1)):
        part = messages.join(bounded_broadcast(ranges.where(F.col("step") == i), stored=True), "mailbox").where("seq between begin and loaded_to")
        progress = done.unionByName(ranges.where(F.col("step") <= i).select(done.columns)).groupBy("mailbox").agg(
            F.min("first_seq").alias("first_seq"), F.max("loaded_to").alias("loaded_to"))
        commit_parts(store, mail.copies_by_message(part), F.lit(f"step-{before + i}"), progress=progress.coalesce(1))
        log.info("message store: step %d loaded into %s", before + i, store)
    loaded = [name for name in current_parts(spark, store) if name.startswith("step-")]
    if not loaded:  # an empty archive
        return mail.merged_copies(mail.copies_by_message(messages), lowest.checkpoint(), size)
    return mail.merged_copies(read_parts(spark, store, loaded), read_parts(spark, store, ["progress"]), size)


def message_store_job(spark: SparkSession, data_dir: str, store: str | None = None, size: int = mail.BATCH_SIZE,
                      batches: int = 10_000) -> DataFrame:
    """The archive as one row per message, labelled by its folders too; a ``store`` is kept and resumed."""
    return load_messages(spark, _messages(spark, data_dir), store or f"{new_work_dir(spark, 'message_store')}/store", size, batches)


def order_sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales from the shop's order mails by category and month, with subtotals and a grand total."""
    orders = read_table(spark, data_dir, "order_export")
    products = orders.select(parse_pack(F.col("label")).product.alias("product"), "category")
    return mail.order_sales_report(mail.order_mail_items(_messages(spark, data_dir)), products)
