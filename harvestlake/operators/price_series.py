"""Market price series: current records, forecasts, and what each day's captures changed.

The price store's export has one row per captured record. A series is one
market's commodity, variety and grade; of all captures of a series and date, the
last one is the current record. So a series never has more records than days,
which bounds every window over one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.dates import utc_date
from harvestlake.operators.prices import PRICE_KEY, SERIES_KEY

_PRICES = ["min_price", "max_price", "modal_price"]


def current_records(captures: DataFrame) -> DataFrame:
    """The record captured last for each series and price date, ties to the higher record id; undated ones are left out."""
    values = [c for c in captures.columns if c not in PRICE_KEY]
    order = ["captured_at", "record_id"]
    latest = F.max(F.struct(*order, *[c for c in values if c not in order]))
    return captures.where(F.col("price_date").isNotNull()).groupBy(*PRICE_KEY).agg(latest.alias("r")).select(
        *PRICE_KEY, *[f"r.{c}" for c in values])


def priced_records(captures: DataFrame) -> DataFrame:
    """The current records that have a modal price, with their record id, capture time and that price."""
    needed = captures.select("record_id", *PRICE_KEY, "modal_price", "captured_at")
    return current_records(needed).where(F.col("modal_price").isNotNull() & ~F.isnan("modal_price"))


def price_unit_errors(captures: DataFrame, days: int = 30) -> DataFrame:
    """Prices that were entered per kg instead of per quintal (100 kg), with the corrected price.

    A record's ``usual_price`` is the median of the series' other records at most
    ``days`` days from it. It is reported if a hundred times its price lies between
    half and twice that. Records without others nearby are never reported, and wrong
    ones count in the medians of others like any record.

    A series has one record a day, so a window holds at most ``2 * days + 1`` of them.
    """
    # The window takes plain columns only: Spark would shuffle computed ones as further columns.
    near = F.expr(f"collect_list(modal_price) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY price_date "
                  f"RANGE BETWEEN {days} PRECEDING AND {days} FOLLOWING)")
    prices, own = F.sort_array("near"), F.array_position(F.sort_array("near"), F.col("modal_price"))
    others = F.concat(F.slice(prices, 1, own - 1), F.slice(prices, own + 1, F.size(prices)))
    n = F.size("others")
    middle = (F.get("others", F.floor((n - 1) / 2).cast("int")) + F.get("others", F.floor(n / 2).cast("int"))) / 2
    corrected = F.col("modal_price") * 100
    return (
        priced_records(captures).withColumn("near", near)
        .where(corrected <= F.array_max("near") * 2)  # no median is higher than that; most records need none
        .withColumn("others", others).withColumns({"usual_price": F.when(n > 0, middle), "corrected_price": corrected})
        .where(F.col("corrected_price").between(F.col("usual_price") / 2, F.col("usual_price") * 2))
        .select("record_id", *PRICE_KEY, "modal_price", "usual_price", "corrected_price")
    )


#: A price counts half as much for a forecast as one so many days later.
HALF_LIFE_DAYS = 1.0
#: Prices that differ from the series' middle price by more than this factor are taken for errors, such as prices per kg.
MOST_FACTOR = 5.0


def price_forecast(captures: DataFrame, as_of: dt.date | None = None, horizon: int = 7,
                   half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """The modal price expected for each series on each of the ``horizon`` days after ``as_of``.

    ``as_of`` is by default seven days before the last price date. A series'
    forecast is the mean of the logarithms of its prices up to that day, recent
    ones weighing most, so that one odd day doesn't decide the coming week. Zero
    prices and far outliers are left out. Nothing dated later takes part;
    ``actual`` shows what the price then was. A series that has only zero prices
    gets the middle price of all series.

    All sums are taken per series at once; no model is fitted in the driver.
    """
    records = priced_records(captures).select(*SERIES_KEY, "price_date", "modal_price")
    if as_of is None:
        last = records.agg(F.max("price_date")).first()[0]
        as_of = last and last - dt.timedelta(days=7)
    day = F.lit(as_of).cast("date")
    known, price = F.col("price_date") <= day, F.col("modal_price")
    series = Window.partitionBy(*SERIES_KEY)
    usual = F.percentile_approx(F.when(known & (price > 0), price), 0.5).over(series)
    good = known & (price > 0) & price.between(F.col("usual") / MOST_FACTOR, F.col("usual") * MOST_FACTOR)
    weight = F.when(good, F.pow(F.lit(0.5), F.datediff(day, "price_date") / half_life))
    later = F.when(F.col("price_date") > day, F.struct("price_date", "modal_price"))
    fitted = records.where(F.col("price_date") <= F.date_add(day, horizon)).withColumn("usual", usual).groupBy(*SERIES_KEY).agg(
        (F.sum(weight * F.ln(F.when(good, price))) / F.sum(weight)).alias("level"),
        F.max_by(F.when(known, price), F.when(known, F.col("price_date"))).alias("last_price"),
        F.map_from_entries(F.collect_list(later)).alias("later")).where(F.col("last_price").isNotNull())
    middle = records.where(known & (price > 0)).agg(F.percentile_approx("modal_price", 0.5)).first()[0] or 1.0
    dates = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda i: F.date_add(day, i))
    return fitted.withColumn("forecast_date", F.explode(dates)).select(
        *SERIES_KEY, "forecast_date", F.coalesce(F.exp("level"), F.lit(middle)).alias("forecast"), "last_price",
        F.try_element_at("later", F.col("forecast_date")).alias("actual"))


def capture_steps(captures: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """What each capture day did to each price key, as ``change``: added, corrected or unchanged.

    A day counts with its last capture of a key. It is compared with the key's day
    before, or with the ``stored`` record from earlier loads, whose rows have no
    ``change``. ``is_last`` marks the rows that the store holds from now on.
    """
    values = [c for c in captures.columns if c not in PRICE_KEY]
    latest = F.max_by(F.struct(*values), F.struct("captured_at", "record_id"))
    by_day = captures.where(F.col("price_date").isNotNull()).groupBy(*PRICE_KEY, utc_date(F.col("captured_at")).alias("capture_date")).agg(
        latest.alias("r")).select(*PRICE_KEY, "capture_date", "r.*", F.lit(True).alias("is_new"))
    if stored is not None:
        by_day = by_day.unionByName(stored.select(*captures.columns, utc_date(F.col("captured_at")).alias("capture_date"),
                                                  F.lit(False).alias("is_new")))
    key = Window.partitionBy(*PRICE_KEY).orderBy("capture_date")
    before = F.lag(F.struct(*_PRICES)).over(key)
    same = F.struct(*_PRICES).eqNullSafe(F.col("before"))
    change = F.when(F.col("before").isNull(), "added").when(same, "unchanged").otherwise("corrected")
    return by_day.withColumns({"before": before, "is_last": F.lead("capture_date").over(key).isNull()}).withColumn(
        "change", F.when(F.col("is_new"), change)).drop("before", "is_new")


def capture_report(captures: DataFrame, steps: DataFrame, stored_keys: int = 0) -> DataFrame:
    """Per capture day: captures, rejected ones, keys added, corrected and unchanged, and the keys then in the store."""
    per_day = captures.groupBy(utc_date(F.col("captured_at")).alias("capture_date")).agg(
        F.count(F.lit(1)).alias("captures"), F.count_if(F.col("price_date").isNull()).alias("rejected"))
    changes = steps.where("change is not null").groupBy("capture_date").agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in ("added", "corrected", "unchanged")])
    none = F.lit(0).cast("bigint")
    days = per_day.join(changes, "capture_date", "left").select("capture_date", "captures", "rejected", *[
        F.coalesce(c, none).alias(c) for c in ("added", "corrected", "unchanged")])
    so_far = Window.orderBy("capture_date").rowsBetween(Window.unboundedPreceding, 0)  # one row a calendar day
    return days.withColumn("store_rows", F.sum("added").over(so_far) + stored_keys)


def market_price_of_day(items: DataFrame, captures: DataFrame, day: Column) -> DataFrame:
    """Add to each item the market price of its ``commodity`` on its ``day``: ``market_date`` and ``market_price``.

    It is the mean over all markets on the last date with prices up to that day,
    null if there is none. Prices and items that share a commodity are lined up by
    date in slices of a month; an item without a price in its month takes the last
    one of the months before. So no task holds more than a month of a commodity,
    and later prices never change an item.
    """
    daily = priced_records(captures).where(F.col("commodity").isNotNull()).groupBy("commodity", F.col("price_date").alias("market_date")).agg(
        F.avg("modal_price").alias("market_price"))
    month = lambda d: F.year(d) * 12 + F.month(d)
    quote = F.struct("market_date", "market_price")
    quotes = daily.select("commodity", month(F.col("market_date")).alias("_month"), F.col("market_date").alias("_day"), quote.alias("_quote"))
    own = F.struct(*items.columns)
    asked = items.select("commodity", month(day).alias("_month"), day.alias("_day"), own.alias("_item"))
    # Each month's last quote is carried to all later months, through one row a month and commodity.
    ends = quotes.groupBy("commodity", "_month").agg(F.max("_quote").alias("_end"))
    months = ends.unionByName(asked.where("commodity is not null and _month is not null").select("commodity", "_month").distinct(), True).groupBy(
        "commodity", "_month").agg(F.max("_end").alias("_end"))
    earlier = Window.partitionBy("commodity").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("commodity", "_month", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    up_to = Window.partitionBy("commodity", "_month").orderBy("_day", F.col("_item").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    lined = quotes.unionByName(asked, True).withColumn("_quote", F.last("_quote", ignorenulls=True).over(up_to)).where("_item is not null")
    return lined.join(carried, ["commodity", "_month"], "left").withColumn(
        "_found", F.when(F.col("_day").isNotNull() & F.col("commodity").isNotNull(), F.coalesce("_quote", "_carried"))).select("_item.*", "_found.*")
