"""Order mail: find the shop's order messages in an exported mail archive.

Messages carry their folder (``mailbox``) and message number (``seq``) as
columns, so batching, ranges and "newest first" are plain expressions and
joins rather than a cursor over a live mailbox.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.dates import java_date_text, utc_date
from harvestlake.functions.html import price_value
from harvestlake.functions.text import null_as_text, trim_ws
from harvestlake.operators.common import bounded_broadcast, dense_index
from harvestlake.operators.prices import html_table_rows
from harvestlake.session import checkpoint_root

ORDER_MARKER = "greencrate.example"
BATCH_SIZE = 500
RECORD_SEPARATOR = "!#"


def number_by_arrival(messages: DataFrame, order: tuple[str, ...] = ("sent_at", "path")) -> DataFrame:
    """Replace ``seq`` with each message's 1-based arrival rank within its mailbox.

    For archives whose files carry no message number. Rows are ranked over
    the whole archive with :func:`dense_index` (no task holds a whole
    mailbox), then each mailbox's first index is subtracted.
    """
    keys = [F.col("mailbox").asc(), *[F.col(c).asc_nulls_last() for c in order]]
    indexed = dense_index(messages.drop("seq"), keys, "_ix")
    first = indexed.groupBy("mailbox").agg(F.min("_ix").alias("_first"))
    return (
        indexed.join(bounded_broadcast(first), "mailbox")
        .withColumn("seq", (F.col("_ix") - F.col("_first") + 1).cast("bigint"))
        .drop("_ix", "_first")
    )


def in_seq_range(messages: DataFrame, seq_range: tuple[int, int] | None) -> DataFrame:
    """Messages whose number lies in an inclusive range (all when no range)."""
    if seq_range is None:
        return messages
    lo, hi = seq_range
    return messages.where(F.col("seq").between(lo, hi))


def is_order(marker: str = ORDER_MARKER) -> Column:
    """A non-empty subject that contains the marker, case-sensitively."""
    subject = F.col("subject")
    return subject.isNotNull() & (subject != "") & subject.contains(marker)


def with_batches(messages: DataFrame, size: int = BATCH_SIZE, newest_first: bool = True) -> DataFrame:
    """Add ``batch_id``: fixed-size runs of message numbers per mailbox.

    Newest first (the default), batch 0 holds each mailbox's newest ``size``
    message numbers; otherwise batch 0 holds the oldest. The bound per
    mailbox comes from a small aggregate joined back, not from a window, so a
    large mailbox is never sorted in one task.
    """
    bound = F.max("seq") if newest_first else F.min("seq")
    bounds = messages.groupBy("mailbox").agg(bound.alias("_bound"))
    joined = messages.join(bounded_broadcast(bounds), "mailbox")
    offset = (F.col("_bound") - F.col("seq")) if newest_first else (F.col("seq") - F.col("_bound"))
    # Exact integer division: offsets are never negative, so this is the floor.
    batch = joined.withColumn("_offset", offset).withColumn("batch_id", F.expr(f"_offset div {int(size)}"))
    return batch.drop("_bound", "_offset")


def message_record(subject: Column, sent_at: Column, body: Column) -> Column:
    """'subject!#sent date!#body' with nulls written as 'null'; bodies unchanged."""
    return F.concat_ws(
        RECORD_SEPARATOR, null_as_text(subject), null_as_text(java_date_text(sent_at)), null_as_text(body)
    )


def order_messages(messages: DataFrame, marker: str = ORDER_MARKER, size: int = BATCH_SIZE,
                   seq_range: tuple[int, int] | None = None, newest_first: bool = True) -> DataFrame:
    """Order rows of every mailbox batch, with their text record."""
    batched = with_batches(in_seq_range(messages, seq_range), size, newest_first)
    return batched.where(is_order(marker)).select(
        "mailbox", "seq", "subject", "sent_at", "body", "batch_id",
        message_record(F.col("subject"), F.col("sent_at"), F.col("body")).alias("record"),
    )


def order_rows(messages: DataFrame, marker: str = ORDER_MARKER) -> DataFrame:
    """Order rows with their record, without batching (for streams and exports)."""
    return messages.where(is_order(marker)).select(
        "mailbox", "seq", "subject", "sent_at", "body",
        message_record(F.col("subject"), F.col("sent_at"), F.col("body")).alias("record"),
    )


def mail_batch_summary(messages: DataFrame, marker: str = ORDER_MARKER, size: int = BATCH_SIZE,
                       seq_range: tuple[int, int] | None = None, newest_first: bool = True) -> DataFrame:
    """Per mailbox batch: sent-date span, message and order counts, running orders.

    The running total is a prefix sum over batches. It is computed in two
    levels so that no task holds all batches of a large mailbox: batch counts
    are grouped into blocks of 1,024 batches, block totals are prefix-summed
    (one row per block), and each batch adds its block's offset to a running
    sum within its block.
    """
    batched = with_batches(in_seq_range(messages, seq_range), size, newest_first)
    summary = batched.groupBy("mailbox", "batch_id").agg(
        F.min_by("sent_at", "seq").alias("first_sent"),
        F.max_by("sent_at", "seq").alias("last_sent"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(is_order(marker)).alias("orders"),
    )
    # The running total reads the summary twice (block totals, then rows);
    # the summary is one row per batch, so it is written once to the shared
    # checkpoint folder instead of scanning the archive twice.
    checkpoint_root(messages.sparkSession)
    return with_running_sum(summary.checkpoint(eager=True), "mailbox", "batch_id", "orders", "running_orders")


def with_running_sum(df: DataFrame, key: str, order: str, value: str, out: str,
                     block: int = 1024) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order`` (a non-negative integer column).

    Two-level prefix sum: windows run per (key, block of ``block`` orders) and
    over block totals, so the largest window holds ``block`` rows or one row
    per block, never a whole key.
    """
    blocked = df.withColumn("_block", F.expr(f"`{order}` div {int(block)}"))
    totals = blocked.groupBy(key, "_block").agg(F.sum(value).alias("_block_total"))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_block", F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocked.join(offsets, [key, "_block"])
        .withColumn(out, (F.col("_offset") + F.sum(value).over(within)).cast("bigint"))
        .drop("_block", "_offset")
    )


def mail_labels(messages: DataFrame) -> DataFrame:
    """Labels in use with the number of messages carrying each (once per message)."""
    return (
        messages.select(F.explode(F.array_distinct("labels")).alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def label_filtered_messages(messages: DataFrame, wanted: list[str] | tuple[str, ...] = ("Orders",),
                            sender: str | None = None) -> DataFrame:
    """Messages whose labels include every wanted label, optionally from one sender."""
    wanted = list(wanted)
    if wanted:
        cond = F.forall(F.array(*[F.lit(w) for w in wanted]),
                        lambda w: F.coalesce(F.array_contains(F.col("labels"), w), F.lit(False)))
    else:
        cond = F.lit(True)
    if sender is not None:
        cond = cond & (F.col("sender") == F.lit(sender))
    return messages.where(cond).select("mailbox", "seq", "subject", "sender", "sent_at")


def latest_messages(messages: DataFrame, n: int = 1000, slack: int = 2) -> DataFrame:
    """The ``n`` highest-numbered messages of each mailbox.

    Message numbers grow with arrival, so the newest ``n`` usually lie above
    ``max_seq - slack * n``. Two small aggregates per mailbox find that
    threshold and check that at least ``n`` rows lie above it (or that no row
    lies below it); only those rows reach the final per-mailbox top-n. A
    mailbox whose numbers are too sparse for the check keeps all its rows, so
    the result is exact either way. ``row_number() <= n`` also lets Spark cut
    each partition to ``n`` rows per mailbox before the shuffle.
    """
    cols = messages.select("mailbox", "seq", "subject", "sent_at")
    bounds = cols.groupBy("mailbox").agg(
        F.max("seq").alias("_max"), F.min("seq").alias("_min")
    ).withColumn("_cut", F.col("_max") - F.lit(slack * n))
    bounds = bounded_broadcast(bounds)
    marked = cols.join(bounds, "mailbox")
    above = marked.groupBy("mailbox").agg(F.count_if(F.col("seq") > F.col("_cut")).alias("_above"))
    settled = bounds.join(above, "mailbox").select(
        "mailbox", "_cut", ((F.col("_above") >= n) | (F.col("_min") > F.col("_cut"))).alias("_settled")
    )
    candidates = cols.join(bounded_broadcast(settled), "mailbox").where(
        ~F.col("_settled") | (F.col("seq") > F.col("_cut"))
    )
    newest_first = Window.partitionBy("mailbox").orderBy(F.desc("seq"))
    return (
        candidates.withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") <= n)
        .select("mailbox", "seq", "subject", "sent_at")
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Message ids held by two or more rows: copies, folders and exact repeats.

    Each row is reduced to its id, mailbox and a digest of all its columns
    before anything is shuffled, so bodies never leave their task.
    """
    values = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in messages.dtypes]
    digest = F.sha2(F.to_json(F.struct(*values)), 256)
    per_row = messages.groupBy("message_id", "mailbox", digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("message_id")
        .agg(
            F.sum("_n").alias("copies"),
            F.sort_array(F.collect_set("mailbox")).alias("mailboxes"),
            F.sum(F.col("_n") - 1).alias("exact_repeats"),
        )
        .where(F.col("copies") >= 2)
    )


def _order_table_rows(messages: DataFrame, marker: str) -> DataFrame:
    """Table rows in the bodies of order messages, each message taken once from its first folder."""
    first = F.min_by(F.struct("subject", "sent_at", "body"), F.struct("mailbox", "seq"))
    once = messages.where(is_order(marker)).groupBy("message_id").agg(first.alias("m")).select("message_id", "m.*")
    pages = once.select(F.col("message_id").alias("page_id"), "subject", "sent_at", F.col("body").alias("html"))
    cell = [F.get("cells", F.lit(i)) for i in range(3)]
    rows = html_table_rows(pages, keep=("subject", "sent_at"))
    return rows.select(
        F.col("page_id").alias("message_id"), F.col("row_no").alias("item_no"),
        F.regexp_extract("subject", r"(?i)order\s*#?([0-9]+)", 1).try_cast("bigint").alias("order_number"), "sent_at", "cells",
        cell[0].alias("product"), F.when(cell[1].rlike(r"^[0-9]+\z"), cell[1].try_cast("bigint")).alias("quantity"),
        price_value(cell[2]).alias("price"))


def _is_item() -> Column:
    return (F.size("cells") == 3) & F.col("product").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()


def order_mail_items(messages: DataFrame, marker: str = ORDER_MARKER) -> DataFrame:
    """The ordered items in the shop's order mails: table rows of a product, a whole quantity and a price."""
    items = _order_table_rows(messages, marker).where(_is_item())
    return items.select("message_id", "item_no", "order_number", "sent_at", "product", "quantity", "price")


def order_mail_item_rejects(messages: DataFrame, marker: str = ORDER_MARKER) -> DataFrame:
    """Table rows of order mails that are no items, such as headings and totals."""
    return _order_table_rows(messages, marker).where(~_is_item()).select("message_id", "item_no", "cells")


def copies_by_message(messages: DataFrame) -> DataFrame:
    """One row per message id: its first copy by mailbox and number, and the labels and folders of all copies."""
    first = F.min_by(F.struct("mailbox", "seq", "subject", "sender", "sent_at", "body"), F.struct("mailbox", "seq"))
    tags = F.concat(F.coalesce("labels", F.array().cast("array<string>")), F.array("mailbox"))
    return messages.groupBy("message_id").agg(first.alias("first"), F.collect_set(tags).alias("tags"))


def merged_copies(parts: DataFrame, first_seqs: DataFrame, size: int = BATCH_SIZE, marker: str = ORDER_MARKER) -> DataFrame:
    """One row per message from the results of :func:`copies_by_message` over parts of an archive.

    ``labels`` holds the distinct labels and folders of all copies in order.
    ``first_seqs`` gives each mailbox's ``first_seq``, from which batches of
    ``size`` numbers are counted, the oldest being 0.
    """
    merged = parts.groupBy("message_id").agg(
        F.min_by("first", F.struct("first.mailbox", "first.seq")).alias("first"), F.flatten(F.collect_set("tags")).alias("tags"))
    labels = F.array_sort(F.array_distinct(F.filter(F.flatten("tags"), lambda x: x.isNotNull())))
    rows = merged.select("message_id", "first.*", labels.alias("labels")).join(
        bounded_broadcast(first_seqs.select("mailbox", "first_seq"), stored=True), "mailbox")
    return rows.withColumn("is_order", F.coalesce(is_order(marker), F.lit(False))).select(
        "message_id", "mailbox", "seq", "subject", "sender", "sent_at", "body", "labels", "is_order",
        F.expr(f"(seq - first_seq) div {int(size)}").alias("batch_id"))


def order_sales_report(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, orders and amounts by category and month, by each of them, and in total.

    ``products`` lists order lines as (product, category); a product's category is
    its most frequent one. ``level`` tells a subtotal from the group of unknown
    categories or months, whose column is null as well.
    """
    named = products.select(F.lower("product").alias("_product"), F.lower(trim_ws(F.col("category"))).alias("category")).where(
        "_product is not null and category <> ''")
    counts = named.groupBy("_product", "category").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("_product").agg(F.min(F.struct(-F.col("n"), "category")).getField("category").alias("category"))
    rows = items.withColumn("_product", F.lower("product")).join(usual, "_product", "left").select(
        "category", F.trunc(utc_date(F.col("sent_at")), "month").alias("month"), "message_id", (F.col("quantity") * F.col("price")).alias("amount"))
    by = [F.col("category"), F.col("month")]
    levels = F.when(F.grouping_id() == 0, "category_month").when(F.grouping_id() == 1, "category").when(F.grouping_id() == 2, "month").otherwise("total")
    report = rows.groupingSets([by, by[:1], by[1:], []], *by).agg(
        levels.alias("level"), F.count(F.lit(1)).alias("items"), F.count_distinct("message_id").alias("orders"), F.sum("amount").alias("amount"))
    return report.select("level", "category", "month", "items", "orders", "amount")
