"""Upserting price stores and page snapshots: reruns change nothing."""

import datetime as dt
from pathlib import Path

from harvestlake.plans.prices import merge_into_price_store, store_page_snapshots

from test_prices import GOOD, PAGE_SCHEMA, pages, tr

T0 = dt.datetime(2019, 3, 18, 10, 0, 0)


def test_merge_is_idempotent_and_order_free(spark, scratch):
    changed = list(GOOD)
    changed[8] = "1111"
    first = pages(spark, [tr(GOOD)], captured=T0)
    second = spark.createDataFrame([(9, "market_report", "u", T0 + dt.timedelta(days=1), tr(changed))], PAGE_SCHEMA)
    a = f"{scratch}/a"
    merge_into_price_store(spark, first, a)
    merge_into_price_store(spark, second, a)
    again = merge_into_price_store(spark, second, a)
    b = f"{scratch}/b"
    merge_into_price_store(spark, second, b)
    other = merge_into_price_store(spark, first, b)
    assert sorted(again.collect()) == sorted(other.collect())
    (row,) = again.collect()
    assert row["modal_price"] == 1111.0 and row["page_id"] == 9


def test_page_snapshots_append_once(spark, scratch):
    df = pages(spark, ["<html>\r\n</html>", "x"], feed="exch_a_gainers")
    store = f"{scratch}/pages"
    assert store_page_snapshots(spark, df, store) == 2
    assert store_page_snapshots(spark, df, store) == 0
    back = spark.read.parquet(store)
    assert back.count() == 2
    assert {r["html"] for r in back.collect()} == {"<html>\r\n</html>", "x"}
    assert {r["capture_date"] for r in back.collect()} == {dt.date(2019, 3, 18)}


def test_unfinished_version_is_skipped(spark, scratch):
    import os

    from harvestlake.sinks.stores import latest_version, next_version, write_version

    store = f"{scratch}/store"
    write_version(spark.range(3), store, 1)
    os.makedirs(f"{store}/version=2")  # a run that died before committing
    version, rows = latest_version(spark, store)
    assert version == 1 and rows.count() == 3
    assert next_version(spark, store) == 3


def test_summaries_read_the_store(spark, sf001, scratch):
    from harvestlake.plans import prices as price_plans

    store = f"{scratch}/store"
    price_plans.price_history_merge_job(spark, sf001, store=store)
    from_store = price_plans.commodity_daily_prices_job(spark, sf001, store=store)
    from_pages = price_plans.commodity_daily_prices_job(spark, sf001)
    assert sorted(map(str, from_store.collect())) == sorted(map(str, from_pages.collect()))


def test_merge_writes_only_changed_months(spark, scratch):
    later = list(GOOD)
    later[9] = "19 Apr 2019"
    store = f"{scratch}/store"

    def files():
        return {(str(p), p.stat().st_mtime_ns) for p in Path(store).rglob("*.parquet")}

    merge_into_price_store(spark, pages(spark, [tr(GOOD)], captured=T0), store)
    before = files()
    both = spark.createDataFrame([(9, "market_report", "u", T0 + dt.timedelta(days=1), tr(later))], PAGE_SCHEMA)
    assert merge_into_price_store(spark, both, store).count() == 2
    after = files()
    assert before < after and all("part=2019-04" in p for p, _ in after - before)
    assert merge_into_price_store(spark, both, store).count() == 2
    assert files() == after


def test_merge_of_no_pages(spark, scratch):
    none = pages(spark, [tr(GOOD)], captured=T0).limit(0)
    assert merge_into_price_store(spark, none, f"{scratch}/store").count() == 0
