"""Physical plans: pruned scans, pushed filters, no Python in the hot path."""

import pytest

from harvestlake.plans import baskets, catalog, demand, mail, price_series, prices, sales


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    demand.order_lines_job, demand.pack_quantity_job, demand.unparsed_labels_job,
    baskets.basket_member_counts_job, catalog.commodity_lookup_job, prices.html_table_rows_job,
    prices.market_prices_line_blocks_job, mail.mail_batch_summary_job, mail.duplicate_messages_job,
    sales.daily_spend_by_customer_job,
])
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "PythonEval" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_demand_reads_only_needed_columns(spark, sf0001):
    from harvestlake.operators import demand as ops
    from harvestlake.sources.tables import read_table

    text = plan_text(ops.product_demand(read_table(spark, sf0001, "order_export")))
    assert "ReadSchema: struct<label:string,items:int,current_price:double>" in text


def test_feed_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(prices.market_prices_line_blocks_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,market_report)]" in text


def test_basket_lookup_needs_no_shuffle(spark, sf0001):
    from harvestlake.operators import baskets as ops
    from harvestlake.sources.tables import read_table

    foods, terms = read_table(spark, sf0001, "foods"), read_table(spark, sf0001, "basket_terms")
    assert "BroadcastHashJoin" in plan_text(ops.basket_members(foods, terms))


def test_line_blocks_shuffle_pages_once(spark, sf0001):
    text = plan_text(prices.line_block_records_job(spark, sf0001))
    assert text.count("Exchange hashpartitioning") == 1


def test_unit_errors_shuffle_only_needed_columns(spark, sf0001):
    text = plan_text(price_series.price_unit_errors_job(spark, sf0001))
    assert "min_price" not in text and "struct(modal_price" not in text
    assert text.count("Exchange hashpartitioning") == 2
