"""Orders put together from the web store's export, which has one row per order item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.functions.html import price_value
from harvestlake.functions.text import trim_ws, whole_number
from harvestlake.sources.storefront import storefront_columns

#: Fields that belong to a whole order, though each of its rows repeats them.
ORDER_FIELDS = ["discount", "email", "fulfillment_status_code", "order_shipping", "payment_status_code", "shipping_method"]


def item_quantity(quantity: Column) -> Column:
    """How many of an item were ordered; 0 unless the text is a whole number."""
    return F.coalesce(whole_number(trim_ws(quantity), "bigint"), F.lit(0).cast("bigint"))


def storefront_orders(export: DataFrame) -> DataFrame:
    """One row per order: its own fields, the names of those its rows disagree on, and its items.

    Rows that are equal in all columns are copies and count once. A field takes
    its most frequent value in the order, ties going to the lowest; blank texts are
    no values. ``conflicts`` names the fields with several values. Items are sorted by
    sku, name and quantity.
    """
    def field(name: str) -> Column:
        text = trim_ws(F.col(name))
        text = F.lower(text) if name == "email" else text
        return F.when(text != "", text).alias(name)

    item = F.struct("sku", "name", item_quantity(F.col("quantity")).alias("quantity"))
    rows = storefront_columns(export).distinct().select("order_number", item.alias("item"), *[field(c) for c in ORDER_FIELDS])
    orders = rows.groupBy("order_number").agg(
        *[F.mode(c, True).alias(c) for c in ORDER_FIELDS],
        F.array_compact(F.array(*[F.when(F.min(c) != F.max(c), F.lit(c)) for c in ORDER_FIELDS])).alias("conflicts"),
        F.sort_array(F.collect_list("item")).alias("items"),
    )
    return orders.select("order_number", "email", "shipping_method", "payment_status_code", "fulfillment_status_code",
                         price_value(F.col("order_shipping")).alias("order_shipping"),
                         price_value(F.col("discount")).alias("discount"), "conflicts", "items")
