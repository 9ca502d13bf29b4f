"""Daily spend, weekday features and the seeded split on hand-made sales rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestlake.operators import clustering, sales

SCHEMA = (
    "sale_id bigint, first_name string, customer_id bigint, order_date timestamp, "
    "order_subtotal double, unit_price double, quantity int, source_file string, received_at timestamp"
)


def ts(s):
    return dt.datetime.fromisoformat(s)


def sales_rows(spark):
    rows = [
        (1, "A", 10, ts("2018-12-01 00:00:00"), 100.0, 20.0, 5),
        (2, "A", 11, ts("2018-12-01 23:59:59"), 50.0, 25.0, 2),
        (3, "A", 10, ts("2018-12-02 00:00:00"), 30.0, 30.0, 1),
        (4, "B", 12, ts("2018-12-01 12:00:00"), None, None, 3),
        (5, None, None, None, 7.0, float("nan"), None),
        (6, "A", 10, None, -5.0, 1.0, 1),
        (6, "A", 10, None, -5.0, 1.0, 1),
    ]
    full = [r + ("sales_2018-12-01.csv", ts("2018-12-03 00:00:00")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_daily_spend_by_first_name(spark):
    got = {(r["first_name"], r["window_start"]): (r["window_end"], r["spend"])
           for r in sales.daily_spend(sales_rows(spark)).collect()}
    assert got[("A", ts("2018-12-01 00:00:00"))] == (ts("2018-12-02 00:00:00"), 150.0)
    assert got[("A", ts("2018-12-02 00:00:00"))] == (ts("2018-12-03 00:00:00"), 30.0)
    assert got[("B", ts("2018-12-01 00:00:00"))][1] is None
    assert got[("A", None)] == (None, -10.0)
    assert got[(None, None)] == (None, 7.0)
    assert len(got) == 5


def test_daily_spend_by_customer_counts_rows(spark):
    df = sales.daily_spend(sales_rows(spark), keys=("customer_id",), with_count=True)
    got = {(r["customer_id"], r["window_start"]): (r["spend"], r["sales"]) for r in df.collect()}
    assert got[(10, ts("2018-12-01 00:00:00"))] == (100.0, 1)
    assert got[(11, ts("2018-12-01 00:00:00"))] == (50.0, 1)
    assert got[(10, None)] == (-10.0, 2)


def test_day_window_matches_spark_window(spark):
    df = sales_rows(spark).where("order_date IS NOT NULL")
    ours = df.select(F.col("sale_id"), sales.utc_day_start(F.col("order_date")).alias("s"))
    theirs = df.select("sale_id", F.window("order_date", "1 day").start.alias("s"))
    assert sorted(ours.collect()) == sorted(theirs.collect())


def test_weekday_index_and_features(spark):
    df = sales_rows(spark)
    index = {r["weekday"]: (r["sale_rows"], r["weekday_index"]) for r in sales.weekday_index(df).collect()}
    # 2018-12-01 is a Saturday (3 rows), 2018-12-02 a Sunday (1 row).
    assert index == {"Saturday": (3, 0), "Sunday": (1, 1)}
    feats = {r["sale_id"]: r["features"] for r in clustering.sales_features(df).collect()}
    assert feats == {1: [20.0, 5.0, 1.0], 2: [25.0, 2.0, 1.0], 3: [30.0, 1.0, 0.0], 4: [0.0, 3.0, 1.0]}


def test_weekday_ties_are_alphabetical(spark):
    rows = [(i, "A", 1, ts(d), 1.0, 1.0, 1, "f", ts("2019-01-01 00:00:00"))
            for i, d in enumerate(["2018-12-03 10:00:00", "2018-12-04 10:00:00"])]
    index = {r["weekday"]: r["weekday_index"] for r in sales.weekday_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert index == {"Monday": 0, "Tuesday": 1}


def test_distinct_buyers_within_tolerance(spark, sf001):
    from harvestlake.sources.tables import read_table

    feed = read_table(spark, sf001, "sales_export")
    approx = {r["sale_date"]: (r["buyers"], r["sale_rows"]) for r in sales.daily_distinct_buyers_approx(feed).collect()}
    exact = {
        r["d"]: (r["b"], r["n"])
        for r in feed.where("order_date IS NOT NULL")
        .groupBy(F.to_date("order_date").alias("d"))
        .agg(F.countDistinct("customer_id").alias("b"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for day, (b, n) in exact.items():
        assert approx[day][1] == n
        assert abs(approx[day][0] - b) <= max(2, 0.05 * b)


def test_split_is_repeatable_across_partitionings(spark):
    rows = spark.range(20000).select(F.col("id").alias("sale_id"), F.array(F.col("id").cast("double")).alias("features"))
    a = clustering.train_test_split(rows, (0.8, 0.2), 7, ["sale_id", "features"])
    b = clustering.train_test_split(rows.repartition(13), (0.8, 0.2), 7, ["sale_id", "features"])
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("is_train").count() / 20000
    assert abs(share - 0.8) <= 0.01


def test_clustering_laws(spark):
    rows = [(i, [float(x), float(y)]) for i, (x, y) in enumerate(
        [(0, 0), (0, 2), (10, 0), (10, 2)] * 50 + [(5, 5), (20, 20)])]
    features = spark.createDataFrame(rows, "sale_id bigint, features array<double>")
    result = clustering.order_clustering(features, k=3, seed=1)
    scored = result.scored.collect()
    centers = {r["cluster"]: np.array(r["center"]) for r in result.centers.collect()}
    assert len(centers) <= 3
    for r in scored:
        x = np.array(r["features"])
        own = float(((x - centers[r["cluster"]]) ** 2).sum())
        assert r["sq_distance"] == pytest.approx(own)
        assert all(own <= float(((x - c) ** 2).sum()) + 1e-9 for c in centers.values())


def test_squared_distance_matches_numpy(spark):
    df = spark.createDataFrame([([0.0, 0.0], [0.0, 1.0]), ([0.0, 2.0], [0.0, 1.0]),
                                ([10.0, 0.0], [10.0, 1.0]), ([10.0, 2.0], [10.0, 1.0])], "a array<double>, b array<double>")
    total = df.select(F.sum(clustering.squared_distance(F.col("a"), F.col("b")))).first()[0]
    assert total == pytest.approx(4.0)
