"""Product demand: how much of each product was ordered, and at what cost.

Order lines arrive as an export with a free-text label per line. The pack
size is read from the label, multiplied by the number of packs, and summed per
product. Everything is column expressions, so the whole job is one scan, one
partial aggregate and one shuffle on the (small) product key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.functions.labels import legacy_pack_size, legacy_product, parse_pack
from harvestlake.functions.text import trim_ws, whole_number


def order_lines(orders: DataFrame) -> DataFrame:
    """Typed order lines; missing item counts and prices become 0."""
    return orders.select(
        F.col("order_number").cast("bigint").alias("order_number"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("category").cast("string").alias("category"),
        F.col("label").cast("string").alias("label"),
        F.coalesce(F.col("items").cast("int"), F.lit(0)).alias("items"),
        F.coalesce(F.col("item_cost").cast("double"), F.lit(0.0)).alias("item_cost"),
        F.coalesce(F.col("current_price").cast("double"), F.lit(0.0)).alias("current_price"),
    )


def _items(items: Column) -> Column:
    return F.coalesce(items.cast("double"), F.lit(0.0))


def pack_quantity(orders: DataFrame, label_col: str = "label", items_col: str = "items") -> DataFrame:
    """Per order line: product, pack amount, unit and ordered quantity (units rule)."""
    pack = parse_pack(F.col(label_col))
    return orders.select(
        "order_number",
        "line_no",
        F.col(label_col).alias("label"),
        pack.product.alias("product"),
        pack.amount.alias("amount"),
        pack.unit.alias("unit"),
        (pack.amount * _items(F.col(items_col))).alias("quantity"),
    )


def pack_quantity_legacy(orders: DataFrame, label_col: str = "label", items_col: str = "items") -> DataFrame:
    """Per order line: product and pack size under the legacy label rule."""
    label = F.col(label_col)
    size = legacy_pack_size(label)
    return orders.select(
        "order_number",
        "line_no",
        label.alias("label"),
        legacy_product(label).alias("product"),
        size.alias("pack_size"),
        (size * _items(F.col(items_col))).alias("quantity"),
    )


def line_amounts(orders: DataFrame) -> DataFrame:
    """Per order line: quantity, price, line amount and unit cost.

    Unit cost is null rather than NaN or infinite when the quantity is zero.
    """
    pack = parse_pack(F.col("label"))
    quantity = pack.amount * _items(F.col("items"))
    price = F.coalesce(F.col("current_price").cast("double"), F.lit(0.0))
    total = quantity * price
    return orders.select(
        "order_number",
        "line_no",
        pack.product.alias("product"),
        pack.unit.alias("unit"),
        quantity.alias("quantity"),
        price.alias("price"),
        total.alias("total_amount"),
        F.when(quantity != 0, total / quantity).alias("unit_cost"),
    )


def _demand(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Sum quantities and average prices per key.

    The mean price is the plain (unweighted) mean over lines with a non-null,
    non-zero quantity; a missing price counts as 0 in it.
    """
    priced = F.when(
        F.col("quantity").isNotNull() & (F.col("quantity") != 0),
        F.coalesce(F.col("current_price").cast("double"), F.lit(0.0)),
    )
    agg = lines.groupBy(*keys).agg(
        F.sum(F.col("quantity")).alias("sum_qty"),
        F.avg(priced).alias("unit_cost"),
    )
    return agg.withColumn("total_cost", F.col("sum_qty") * F.col("unit_cost"))


def product_demand(orders: DataFrame) -> DataFrame:
    """Total quantity, mean pack price and total cost per product and unit."""
    pack = parse_pack(F.col("label"))
    lines = orders.select(
        pack.product.alias("product"),
        pack.unit.alias("unit"),
        (pack.amount * _items(F.col("items"))).alias("quantity"),
        "current_price",
    )
    return _demand(lines, ["product", "unit"]).select(
        "product", "unit", "sum_qty", "unit_cost", "total_cost"
    )


def product_demand_legacy(orders: DataFrame) -> DataFrame:
    """Demand grouped by the untrimmed text before the first hyphen (legacy rule)."""
    label = F.col("label")
    lines = orders.select(
        legacy_product(label).alias("product"),
        (legacy_pack_size(label) * _items(F.col("items"))).alias("quantity"),
        "current_price",
    )
    return _demand(lines, ["product"]).select("product", "sum_qty", "unit_cost", "total_cost")


def unparsed_labels(orders: DataFrame) -> DataFrame:
    """Labels whose pack size cannot be read, with line and item counts."""
    pack = parse_pack(F.col("label"))
    return (
        orders.where(pack.amount.isNull())
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.coalesce(F.col("items").cast("bigint"), F.lit(0))).alias("items_total"),
        )
    )


def storefront_product_demand(export: DataFrame) -> DataFrame:
    """Demand from the web store's export, reading pack sizes from item names.

    The export is all text; the quantity counts only when it is a whole number.
    """
    pack = parse_pack(F.col("name"))
    items = F.coalesce(whole_number(trim_ws(F.col("quantity")), "bigint"), F.lit(0))
    lines = export.select(
        pack.product.alias("product"),
        pack.unit.alias("unit"),
        (pack.amount * items.cast("double")).alias("quantity"),
    )
    return lines.groupBy("product", "unit").agg(
        F.sum(F.col("quantity")).alias("sum_qty"),
        F.count(F.lit(1)).alias("lines"),
    )


def bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products that orders hold both of, with their lift over chance.

    An order holds a product once, in any case and pack size. The lift is
    orders_both * N / (orders_a * orders_b) over the N orders with any product;
    above 1 the two are bought together more often than chance would have it.
    """
    product = F.lower(parse_pack(F.col("label")).product)
    held = orders.select("order_number", product.alias("product")).where(
        F.col("order_number").isNotNull() & (F.col("product") != "")).distinct()
    counts = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    total = held.agg(F.count_distinct("order_number").alias("total"))
    left = held.withColumnRenamed("product", "product_a")
    pairs = left.join(held.withColumnRenamed("product", "product_b"), "order_number").where("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    return (
        both.join(counts.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(counts.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .join(F.broadcast(total), F.lit(True))  # a single row
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                (F.col("orders_both") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def purchase_plan(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """What the ordered produce would cost at market prices, set against what the shop charges.

    Covers products sold by weight. ``prices`` has one row per product with its
    commodity, latest_date and avg_modal (per quintal of 100 kg); products
    without a price keep their row.
    """
    pack = parse_pack(F.col("label"))
    price = F.coalesce(F.col("current_price").cast("double"), F.lit(0.0))
    lines = orders.select(pack.product.alias("product"), pack.unit.alias("unit"),
                          (pack.amount * _items(F.col("items"))).alias("quantity"),
                          (_items(F.col("items")) * price).alias("value")).where(F.col("unit") == "kg")
    ordered = lines.groupBy("product").agg(F.sum("quantity").alias("quantity_kg"), F.sum("value").alias("sales_value"))
    cost = F.col("quantity_kg") * F.col("market_price_kg")
    return (
        ordered.join(prices.select("product", "commodity", "latest_date", (F.col("avg_modal") / 100).alias("market_price_kg")),
                     "product", "left")
        .select("product", "quantity_kg", "sales_value", "commodity", "latest_date", "market_price_kg",
                cost.alias("purchase_cost"), (F.col("sales_value") - cost).alias("margin"))
    )
