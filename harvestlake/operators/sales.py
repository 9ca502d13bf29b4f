"""Daily spend and sales features from the sales feed.

The sales feed has one row per exported sales line with an event time
(``order_date``). Daily spend sums subtotals per buyer and UTC day; the
feature rows feed the order clustering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.dates import DAY_MICROS, utc_date, utc_day_start, weekday_name


def daily_spend(sales: DataFrame, keys: tuple[str, ...] = ("first_name",),
                ts_col: str = "order_date", amount_col: str = "order_subtotal",
                with_count: bool = False, offset_minutes: int = 0) -> DataFrame:
    """Sum of the order subtotal per key and one-day tumbling UTC window.

    With ``offset_minutes`` days start at midnight of a local time so far ahead
    of UTC (330 for India).

    Windows are aligned to midnight UTC exactly as ``window(ts, '1 day')``;
    rows without a timestamp are kept as one group per key with a null window.
    Keys are a parameter: the feed's first name merges namesakes, the
    customer id keeps them apart.
    """
    start = utc_day_start(F.col(ts_col), offset_minutes)
    rows = sales.select(*keys, start.alias("window_start"), F.col(amount_col).alias("_amount"))
    aggs = [F.sum(F.col("_amount")).alias("spend")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("sales"))
    out = rows.groupBy(*keys, "window_start").agg(*aggs)
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(DAY_MICROS))
    cols = [*keys, "window_start", end.alias("window_end"), "spend"]
    if with_count:
        cols.append("sales")
    return out.select(*cols)


def daily_distinct_buyers_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per UTC day (HyperLogLog++), with exact row counts."""
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(utc_date(F.col("order_date")).alias("sale_date"))
        .agg(
            F.approx_count_distinct("customer_id", rsd).alias("buyers"),
            F.count(F.lit(1)).alias("sale_rows"),
        )
    )


def _fill_zero(name: str):
    c = F.col(name).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def with_weekday(sales: DataFrame) -> DataFrame:
    """Rows with an order date, numeric nulls and NaN set to 0, plus the weekday name."""
    return sales.where(F.col("order_date").isNotNull()).select(
        "sale_id",
        _fill_zero("unit_price").alias("unit_price"),
        _fill_zero("quantity").alias("quantity"),
        weekday_name(F.col("order_date")).alias("weekday"),
    )


def weekday_index(sales: DataFrame) -> DataFrame:
    """Weekdays by descending row count (ties alphabetical), numbered from 0.

    The ranking window runs over at most seven aggregated rows.
    """
    counts = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(weekday_name(F.col("order_date")).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("sale_rows"))
    )
    rank = Window.orderBy(F.desc("sale_rows"), F.asc("weekday"))
    return counts.select(
        "weekday", "sale_rows", (F.row_number().over(rank) - 1).cast("int").alias("weekday_index")
    )


def late_sales_report(sales: DataFrame) -> DataFrame:
    """Rows and source files per whole days between order time and arrival.

    Shows how late sales rows arrive, which is what the watermark delay of
    the streaming daily spend has to cover. Rows missing either time are left
    out.
    """
    diff = F.unix_micros("received_at") - F.unix_micros("order_date")
    # Exact floor division, also for rows received before their order time.
    lag = (diff - F.pmod(diff, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return (
        sales.where(F.col("order_date").isNotNull() & F.col("received_at").isNotNull())
        .groupBy(lag.cast("bigint").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("sale_rows"), F.count_distinct("source_file").alias("source_files"))
    )


def sales_copies(sales: DataFrame) -> DataFrame:
    """Sales rows exported more than once: copies per sale id and the files they came in.

    Daily spend counts every copy, as the feed delivers it; this report shows
    how much of a total comes from repeated exports.
    """
    return (
        sales.groupBy("sale_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("source_file")).alias("source_files"))
        .where(F.col("copies") >= 2)
    )


LOCAL_OFFSET_MINUTES = 330  # local time of the shop, +05:30


def customer_retention(sales: DataFrame, offset_minutes: int = LOCAL_OFFSET_MINUTES, guest: str = "Guest") -> DataFrame:
    """Per first-purchase month and months since then: how many customers buy again, and what they spend.

    Months are calendar months of local time. Guests share one id and are left
    out, as are rows without a customer or an order date; copies of a sale
    (same sale_id) count once. Sales are summed per customer and month before
    the first month is joined on, so frequent buyers don't weigh on one task.
    """
    known = sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
                        & ~F.col("first_name").eqNullSafe(guest)).dropDuplicates(["sale_id"])
    month = F.trunc(utc_date(F.col("order_date"), offset_minutes), "month")
    monthly = known.groupBy("customer_id", month.alias("month")).agg(F.sum("order_subtotal").alias("spend"))
    cohorts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    number = F.months_between("month", "cohort_month").cast("int")
    report = monthly.join(cohorts, "customer_id").groupBy("cohort_month", number.alias("month_no")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("spend"))
    return report.join(sizes, "cohort_month").select(
        "cohort_month", "month_no", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("share"), "spend")


def refund_matches(sales: DataFrame, days: int = 30, guest: str = "Guest") -> DataFrame:
    """Each refund with the sale it most likely pays back.

    That is the customer's last sale of at least the refunded amount in the
    ``days`` before it. Sales and refunds meet in periods of that length, a
    refund in its own and the one before, so a busy customer's rows are spread
    over as many tasks as there are periods.
    """
    once = sales.select("sale_id", "first_name", "customer_id", "order_date", "order_subtotal").dropDuplicates(["sale_id"])
    refunds = once.where("order_subtotal < 0").select("sale_id", "first_name", "customer_id", "order_date", (-F.col("order_subtotal")).alias("refund"))
    known = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & ~F.col("first_name").eqNullSafe(guest)
    span = days * DAY_MICROS
    period = F.floor(F.unix_micros("order_date") / F.lit(span))
    paid = once.where(known & (F.col("order_subtotal") > 0) & ~F.isnan("order_subtotal")).select(
        "customer_id", period.alias("_period"), F.struct(F.col("order_date").alias("matched_date"), F.col("sale_id").alias("matched_sale_id"),
                                                         F.col("order_subtotal").alias("matched_subtotal")).alias("sale"))
    asked = refunds.where(known).select("sale_id", "customer_id", F.unix_micros("order_date").alias("_at"), "refund",
                                        F.explode(F.array(period, period - 1)).alias("_period"))
    before = F.col("_at") - F.unix_micros("sale.matched_date")
    matches = asked.join(paid, ["customer_id", "_period"]).where(
        (before > 0) & (before <= span) & (F.col("sale.matched_subtotal") >= F.col("refund"))).groupBy("sale_id").agg(F.max("sale").alias("sale"))
    return refunds.join(matches, "sale_id", "left").select(
        "sale_id", "customer_id", "order_date", "refund", "sale.matched_sale_id", "sale.matched_date", "sale.matched_subtotal")


def buyer_summaries(sales: DataFrame) -> DataFrame:
    """A sketch of each UTC day's customers, from which the number of different ones over any days can be estimated."""
    return sales.where(F.col("order_date").isNotNull()).groupBy(utc_date(F.col("order_date")).alias("sale_date")).agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"))


SKETCH_SIZE = 14  # 2^14 registers estimate to about 1%


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One sketch per day from several; a customer who is in more than one counts once."""
    return summaries.groupBy("sale_date").agg(F.hll_union_agg("buyers").alias("buyers"))


def distinct_buyers(summaries: DataFrame, days: dict[str, int]) -> DataFrame:
    """For each day the customers of the days up to it: one column per name in ``days``, with its number of days."""
    dates = summaries.select("sale_date").distinct()
    spread = summaries.select("buyers", F.col("sale_date").alias("_day"), F.explode(
        F.sequence("sale_date", F.date_add("sale_date", max(days.values()) - 1))).alias("sale_date"))
    age = F.datediff("sale_date", "_day")
    counts = spread.groupBy("sale_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("buyers")))).alias(name) for name, n in days.items()])
    return dates.join(counts, "sale_date")
