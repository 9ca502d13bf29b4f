"""Market prices: read price tables out of saved report pages.

``html_table_rows`` is the primary reader: every page is one row holding the
whole text, rows and cells are pulled out with regular expressions and
exploded, so extraction is a narrow, shuffle-free projection that scales with
the number of pages. The line-block reader reproduces the older line-oriented
extraction for reconciliation; it needs a per-page ordered window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.dates import utc_date
from harvestlake.functions.html import (
    PRICE_DATE_FORMAT,
    clean_cell,
    is_header_row,
    price_date,
    price_value,
    row_cells,
    table_rows,
)

MARKET_FEED = "market_report"
RECORD_CELLS = 10
PRICE_FIELDS = ["district", "market", "commodity", "variety", "grade"]


def html_table_rows(pages: DataFrame, keep: tuple[str, ...] = (), row_tags: tuple[str, ...] = ("tr",),
                    cell_tags: tuple[str, ...] = ("td", "th"), partitions: int | None = None) -> DataFrame:
    """Every table row of every page: (page_id, row_no, header, cells), plus ``keep`` page columns.

    Rows and cells are ``<tr>`` and ``<td>``/``<th>`` elements by default;
    other tags (list items, say) can be named instead. Cells are parsed
    inside the generator's input, so each row's cells are computed once and
    later filters and field reads refer to them instead of re-running the
    cell expressions. Pages that lie in a few large files can be dealt over
    more ``partitions`` first.
    """
    pages = pages.repartition(partitions) if partitions else pages
    parsed = F.transform(
        table_rows(F.col("html"), row_tags),
        lambda r: F.struct(is_header_row(r).alias("header"), row_cells(r, cell_tags).alias("cells")),
    )
    rows = pages.select("page_id", *keep, F.posexplode(parsed).alias("pos", "row"))
    return rows.select(
        "page_id",
        *keep,
        (F.col("pos") + 1).cast("int").alias("row_no"),
        F.col("row.header").alias("header"),
        F.col("row.cells").alias("cells"),
    )


def market_rows(pages: DataFrame, feed: str = MARKET_FEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-header table rows of the market-report pages."""
    market = pages.where(F.col("feed") == feed).select("page_id", *keep, "html")
    return html_table_rows(market, keep).where(~F.col("header"))


def _record_fields(cells: Column, offset: int = 1, date_format: str = PRICE_DATE_FORMAT) -> list:
    """The nine typed fields from the cells after the first ``offset`` ones (a serial number by default)."""
    def cell(i: int) -> Column:
        return F.get(cells, offset + i - 1)

    return [
        *[cell(1 + i).alias(name) for i, name in enumerate(PRICE_FIELDS)],
        price_value(cell(6)).alias("min_price"),
        price_value(cell(7)).alias("max_price"),
        price_value(cell(8)).alias("modal_price"),
        price_date(cell(9), date_format).alias("price_date"),
    ]


def market_prices(pages: DataFrame, feed: str = MARKET_FEED, keep: tuple[str, ...] = (), offset: int = 1,
                  date_format: str = PRICE_DATE_FORMAT) -> DataFrame:
    """Typed price records, one per table row with all its cells.

    By default a record row has a serial number and nine fields (ten
    cells), dates read like '18 Mar 2019'; ``offset`` and ``date_format``
    describe other layouts. Bad prices and dates become null; nothing is
    deduplicated, so a page saved twice yields its records twice (under two
    page ids). ``keep`` names page columns to carry along (such as
    ``captured_at``).
    """
    rows = market_rows(pages, feed, keep).where(F.size("cells") >= offset + len(PRICE_FIELDS) + 4)
    return rows.select("page_id", "row_no", *_record_fields(F.col("cells"), offset, date_format), *keep)


def price_row_rejects(pages: DataFrame, feed: str = MARKET_FEED) -> DataFrame:
    """Table rows that give no complete record, with the first reason that applies."""
    rows = market_rows(pages, feed)
    cells = F.col("cells")
    bad_price = F.exists(
        F.array(*[F.get(cells, i) for i in (6, 7, 8)]),
        lambda c: price_value(c).isNull(),
    )
    reason = (
        F.when(F.size(cells) < RECORD_CELLS, F.lit("short_row"))
        .when(bad_price, F.lit("bad_price"))
        .when(price_date(F.get(cells, 9)).isNull(), F.lit("bad_date"))
    )
    return rows.select("page_id", "row_no", reason.alias("reason"), "cells").where(
        F.col("reason").isNotNull()
    )


def page_lines(pages: DataFrame) -> DataFrame:
    """One row per line of each page (split at LF, trailing CR dropped), numbered from 1.

    Pages are hash-partitioned by page id before they are split, so the
    per-page windows and groupings downstream reuse that partitioning: whole
    pages are shuffled once instead of their many line rows.
    """
    by_page = pages.repartition("page_id")
    exploded = by_page.select("page_id", F.posexplode(F.split(F.col("html"), "\n")).alias("pos", "line"))
    return exploded.select(
        "page_id",
        (F.col("pos") + 1).alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    )


def line_blocks(pages: DataFrame, open_tag: str = "<tr>", close_tag: str = "</tr>",
                block_marker: str = "<tr>") -> DataFrame:
    """Kept lines of the line-block reading, each with its block number.

    A flag per page turns on at a line holding ``open_tag`` (any case) and
    off at a line holding ``close_tag`` (any case, tested after the opening
    tag). Kept lines are those with the flag on after the line. Blocks count
    kept lines that hold ``block_marker`` exactly as written, so with the
    defaults an upper-case '<TR>' row joins the previous block. The running
    state is a window per page ordered by line number.
    """
    lines = page_lines(pages)
    upper = F.upper(F.col("line"))
    event = (
        F.when(upper.contains(close_tag.upper()), F.lit(False))
        .when(upper.contains(open_tag.upper()), F.lit(True))
    )
    per_page = Window.partitionBy("page_id").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = lines.withColumn("_on", F.last(event, ignorenulls=True).over(per_page))
    kept = flagged.where(F.col("_on"))
    opens = F.col("line").contains(block_marker).cast("int")
    return kept.select(
        "page_id", "line_no", "line", F.sum(opens).over(per_page).cast("bigint").alias("block")
    )


def line_block_records(pages: DataFrame, **markers: str) -> DataFrame:
    """The kept lines of each (page, block), in page order (markers as in :func:`line_blocks`)."""
    grouped = line_blocks(pages, **markers).groupBy("page_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines")
    )
    return grouped.select("page_id", "block", F.col("_lines.line").alias("lines"))


def market_prices_line_blocks(pages: DataFrame, feed: str = MARKET_FEED) -> DataFrame:
    """Price records found by the line-block reading of the market pages."""
    blocks = line_block_records(pages.where(F.col("feed") == feed))
    has_header = F.exists(F.col("lines"), lambda line: line.rlike("(?i)<th"))
    # Every kept line after the first is one cell, so the count needs no parsing.
    kept = blocks.where(~has_header & (F.size("lines") - 1 >= RECORD_CELLS))
    cells = F.transform(F.slice(F.col("lines"), 2, 1 << 30), clean_cell)
    return kept.select("page_id", "block", cells.alias("cells")).select(
        "page_id", "block", *_record_fields(F.col("cells"))
    )


def dated_records(pages: DataFrame, feed: str = MARKET_FEED) -> DataFrame:
    """Price records with a date, carrying their page's capture time (no join needed)."""
    return market_prices(pages, feed, keep=("captured_at",)).where(F.col("price_date").isNotNull())


def price_history_merge(pages: DataFrame, feed: str = MARKET_FEED) -> DataFrame:
    """One current record per (district, market, commodity, variety, grade, price_date).

    The record from the latest capture wins; ties go to the higher page id,
    then the higher row number. The reduction is associative and idempotent,
    so merging in any order or any number of runs gives the same store.
    """
    return reduce_price_records(dated_records(pages, feed))


PRICE_KEY = ["district", "market", "commodity", "variety", "grade", "price_date"]
PRICE_STORE_COLUMNS = [*PRICE_KEY, "min_price", "max_price", "modal_price", "page_id", "captured_at"]


def reduce_price_records_with_row(dated: DataFrame) -> DataFrame:
    """Keep the latest record per price key, with its row number.

    The input needs the store columns plus ``row_no``. ``max_by`` is a
    partial aggregate, so repeated keys are folded before the shuffle.
    """
    order = F.struct("captured_at", "page_id", "row_no")
    latest = F.max_by(
        F.struct("min_price", "max_price", "modal_price", "page_id", "captured_at", "row_no"), order
    )
    return dated.groupBy(*PRICE_KEY).agg(latest.alias("r")).select(
        *PRICE_KEY,
        "r.min_price", "r.max_price", "r.modal_price", "r.page_id", "r.captured_at", "r.row_no",
    )


def price_month(date: str = "price_date") -> Column:
    """The month of a price date, as 2019-03; the parts that price stores are divided into."""
    return F.date_format(date, "yyyy-MM")


def upsert_price_records(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The latest record per price key of both frames; ``is_new`` tells whether it replaces or adds to the stored ones."""
    both = fresh.withColumn("is_new", F.lit(True)).unionByName(stored.select(fresh.columns).withColumn("is_new", F.lit(False)))
    order = F.struct("captured_at", "page_id", "row_no", ~F.col("is_new"))  # a record merged again changes nothing
    values = [c for c in both.columns if c not in PRICE_KEY]
    return both.groupBy(*PRICE_KEY).agg(F.max_by(F.struct(*values), order).alias("r")).select(*PRICE_KEY, "r.*")


def reduce_price_records(dated: DataFrame) -> DataFrame:
    """Keep the latest record per price key (input needs captured_at, page_id, row_no)."""
    return reduce_price_records_with_row(dated).select(*PRICE_STORE_COLUMNS)


def commodity_daily_prices(store: DataFrame) -> DataFrame:
    """Per commodity and date: markets, records and price range across markets."""
    return (
        store.where(F.col("commodity").isNotNull())
        .groupBy("commodity", "price_date")
        .agg(
            F.count_distinct("market").alias("markets"),
            F.count(F.lit(1)).alias("records"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.avg(F.col("modal_price")).alias("avg_modal"),
        )
        .select("commodity", "price_date", "markets", "records", "min_price", "max_price", "avg_modal")
    )


def modal_price_quantiles_approx(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the modal price per commodity."""
    q = F.percentile_approx("modal_price", [0.5, 0.9], accuracy)
    return (
        records.where(F.col("commodity").isNotNull() & F.col("modal_price").isNotNull())
        .groupBy("commodity")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("commodity", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def product_market_prices(lookup: DataFrame, store: DataFrame) -> DataFrame:
    """Latest market figures for each looked-up product's commodity.

    Daily figures are aggregated per commodity first, the latest date is kept
    with ``max_by`` (partial aggregation, no window), and the result, one row
    per commodity, is joined to the product list.
    """
    daily = commodity_daily_prices(store)
    latest = daily.groupBy("commodity").agg(
        F.max_by(F.struct("price_date", "markets", "avg_modal", "min_price", "max_price"),
                 F.col("price_date")).alias("d")
    )
    figures = latest.select(
        "commodity",
        F.col("d.price_date").alias("latest_date"),
        F.col("d.markets").alias("markets"),
        F.col("d.avg_modal").alias("avg_modal"),
        F.col("d.min_price").alias("min_price"),
        F.col("d.max_price").alias("max_price"),
    )
    return lookup.join(figures, "commodity", "left").select(
        "line_no", "product", "commodity", "latest_date",
        F.coalesce("markets", F.lit(0)).cast("bigint").alias("markets"),
        "avg_modal", "min_price", "max_price",
    )


SERIES_KEY = ["district", "market", "commodity", "variety", "grade"]


def price_movers(store: DataFrame, top_n: int = 5) -> DataFrame:
    """Per date, the ``top_n`` largest rises and falls of the modal price.

    A series is one market's commodity, variety and grade. Each record is
    compared with the series' previous dated record; the change is relative
    to that earlier modal price. Ties are broken by the series key so the
    report repeats. The per-series window holds one series' dates, and the
    per-date ranking keeps only ``top_n`` rows per date and task before its
    shuffle.
    """
    series = Window.partitionBy(*SERIES_KEY).orderBy("price_date")
    changes = (
        store.where(F.col("modal_price").isNotNull())
        .select(*SERIES_KEY, "price_date", "modal_price",
                F.lag("price_date").over(series).alias("prev_date"),
                F.lag("modal_price").over(series).alias("prev_modal"))
        .where(F.col("prev_modal").isNotNull() & (F.col("prev_modal") != 0))
        .withColumn("pct_change", (F.col("modal_price") - F.col("prev_modal")) / F.col("prev_modal"))
    )
    tie = [F.col(c).asc_nulls_first() for c in SERIES_KEY]
    ranked = []
    change = F.col("pct_change")
    for direction, moved, order in (("gain", change > 0, change.desc()), ("loss", change < 0, change.asc())):
        w = Window.partitionBy("price_date").orderBy(order, *tie)
        picked = changes.where(moved).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
        ranked.append(picked.withColumn("direction", F.lit(direction)))
    return ranked[0].unionByName(ranked[1]).select(
        "price_date", "direction", F.col("rank").cast("int").alias("rank"), *SERIES_KEY,
        "prev_date", "prev_modal", "modal_price", "pct_change",
    )


def exchange_quotes(pages: DataFrame, market_feed: str = MARKET_FEED) -> DataFrame:
    """One quote per exchange feed, day and symbol, from the page saved last that day.

    Rows give symbol, last price, change in percent and volume; a value that
    doesn't read as one is null. Pages saved again never add a second quote.
    """
    rows = html_table_rows(pages.where(F.col("feed") != market_feed), keep=("feed", "captured_at"))
    cell = [F.get("cells", F.lit(i)) for i in range(4)]
    size = price_value(F.regexp_replace(cell[2], "^[+-]", ""))
    quotes = rows.where(~F.col("header") & (F.size("cells") >= 4) & cell[0].isNotNull()).select(
        "feed", utc_date(F.col("captured_at")).alias("capture_date"), cell[0].alias("symbol"), "page_id", "row_no",
        F.struct(price_value(cell[1]).alias("last_price"),
                 F.when(cell[2].startswith("-"), -size).otherwise(size).alias("change_pct"),
                 F.when(cell[3].rlike(r"^[0-9]+\z"), cell[3].try_cast("bigint")).alias("volume"),
                 "captured_at").alias("quote"))
    order = F.struct("quote.captured_at", "page_id", "row_no")
    latest = quotes.groupBy("feed", "capture_date", "symbol").agg(F.max_by("quote", order).alias("quote"))
    return latest.select("feed", "capture_date", "symbol", "quote.*")
