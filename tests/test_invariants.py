"""Results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from harvestlake.operators import baskets, catalog, clustering, demand, mail, prices, sales
from harvestlake.sources.tables import read_table


def same(a, b):
    """Equal rows, sums of doubles within the rounding that another order of adding gives."""
    return rows_of_spark(a) == rows_of_spark(b)


@pytest.mark.parametrize("table,op", [
    ("order_export", demand.product_demand),
    ("order_export", demand.product_demand_legacy),
    ("sales_export", sales.daily_spend),
    ("sales_export", sales.weekday_index),
    ("price_pages", prices.market_prices),
    ("price_pages", prices.line_block_records),
    ("price_pages", prices.price_history_merge),
    ("mail_messages", mail.mail_batch_summary),
    ("mail_messages", mail.latest_messages),
    ("mail_messages", mail.duplicate_messages),
])
def test_repartitioning_the_input_changes_nothing(spark, sf001, table, op):
    df = read_table(spark, sf001, table)
    assert same(op(df), op(df.repartition(7)))
    assert same(op(df), op(df.coalesce(1)))


def test_membership_and_lookup_do_not_depend_on_partitioning(spark, sf001):
    foods, terms = read_table(spark, sf001, "foods"), read_table(spark, sf001, "basket_terms")
    assert same(baskets.basket_members(foods, terms), baskets.basket_members(foods.repartition(5), terms))
    entries = catalog.catalog_entries(read_table(spark, sf001, "commodity_lines"))
    products = read_table(spark, sf001, "price_products")
    assert same(catalog.commodity_lookup(products, entries), catalog.commodity_lookup(products.repartition(3), entries))


def test_split_halves_partition_the_rows(spark, sf001):
    features = clustering.sales_features(read_table(spark, sf001, "sales_export"))
    split = clustering.train_test_split(features, (0.8, 0.2), 11, ["sale_id", "features"])
    assert split.count() == features.count()
    train = split.where("is_train").drop("is_train")
    test = split.where("NOT is_train").drop("is_train")
    assert train.count() + test.count() == features.count()
    assert train.select("sale_id").intersect(test.select("sale_id")).count() == 0
    assert abs(train.count() / features.count() - 0.8) <= 0.01


@pytest.mark.parametrize("op,table", [
    (mail.mail_batch_summary, "mail_messages"),
    (mail.latest_messages, "mail_messages"),
    (prices.line_block_records, "price_pages"),
    (sales.daily_spend, "sales_export"),
])
def test_no_global_window_over_fact_rows(spark, sf001, op, table):
    plan = op(read_table(spark, sf001, table))._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("], [], [" not in line for line in windows)
    assert not any(f" {F.lit(1)}" in line for line in windows)
