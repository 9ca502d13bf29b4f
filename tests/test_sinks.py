"""Writers read back: demand CSV, basket CSV, text batches, lossless CSV and stores."""

import datetime as dt
import glob
import os

import pytest

from pyspark.sql import functions as F

from harvestlake.sinks import files, stores


def test_demand_csv_keeps_padding_and_has_no_header(spark, scratch):
    df = spark.createDataFrame([("Onion ", 1.5, 2.0, 3.0), (" Mint", None, None, None)],
                               "product string, sum_qty double, unit_cost double, total_cost double")
    out = f"{scratch}/demand"
    files.write_demand_csv(df, out)
    text = "".join(open(p).read() for p in glob.glob(f"{out}/part-*"))
    assert sorted(text.splitlines()) == [" Mint,", "Onion ,1.5"]


def test_writers_never_replace_existing_output(spark, scratch):
    df = spark.range(3)
    out = f"{scratch}/table"
    files.write_table(df, out)
    with pytest.raises(Exception):
        files.write_table(df, out)
    assert spark.read.parquet(out).count() == 3


def test_jobs_write_each_run_to_a_new_folder(spark, sf0001, scratch):
    from harvestlake.plans import demand

    first = demand.product_demand_job(spark, sf0001, out_dir=scratch)
    second = demand.product_demand_job(spark, sf0001, out_dir=scratch)
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
    runs = [d for d in os.listdir(scratch) if d.startswith("run-")]
    assert len(runs) == 2


def test_basket_csv_one_file_per_basket(spark, scratch):
    df = spark.createDataFrame([("a", 1, "X,Y", None), ("a", 2, "Z", 1.0), ("b", 3, "W", 2.0)],
                               "basket string, food_id long, description string, fat_g double")
    out = f"{scratch}/baskets"
    files.write_basket_csv(df, out)
    a_files = glob.glob(f"{out}/basket=a/part-*.csv")
    assert len(a_files) == 1
    lines = open(a_files[0]).read().splitlines()
    assert lines[0] == "food_id,description,fat_g"
    assert sorted(lines[1:]) == ['1,"X,Y",null', "2,Z,1.0"]
    back = spark.read.option("header", True).option("nullValue", "null").csv(out)
    assert back.count() == 3


def test_text_batches_escape_line_breaks(spark, scratch):
    df = spark.createDataFrame([("INBOX", 0, "a\nb\\c\r"), ("INBOX", 0, "d"), ("INBOX", 1, "e")],
                               "mailbox string, batch_id long, record string")
    out = f"{scratch}/batches"
    files.write_text_batches(df, out, ["mailbox", "batch_id"])
    batch0 = glob.glob(f"{out}/mailbox=INBOX/batch_id=0/part-*")
    assert len(batch0) == 1
    assert sorted(open(batch0[0]).read().splitlines()) == ["a\\nb\\\\c\\r", "d"]


def test_lossless_csv_round_trip(spark, scratch):
    schema = "mailbox string, seq bigint, subject string, sent_at timestamp, body string"
    rows = [("INBOX", 1, 'He said "hi", then left', dt.datetime(2018, 12, 1, 1, 2, 3, 456789), "l1\nl2\r\n!#,x"),
            ("INBOX", 2, "", None, None), ("INBOX", 3, None, dt.datetime(2019, 1, 1), "  padded  ")]
    df = spark.createDataFrame(rows, schema)
    out = f"{scratch}/export"
    files.write_lossless_csv(df, out)
    back = files.read_lossless_csv(spark, out, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_append_counts_and_versioned_store(spark, scratch):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    store = f"{scratch}/store"
    assert stores.append_counted(df, store) == 5
    assert stores.append_counted(df, store) == 5
    assert spark.read.parquet(store).count() == 10
    vstore = f"{scratch}/versioned"
    assert stores.latest_version(spark, vstore) == (0, None)
    stores.write_version(df, vstore, 1)
    stores.write_version(df.limit(2), vstore, 2)
    version, rows = stores.latest_version(spark, vstore)
    assert version == 2 and rows.count() == 2
    assert os.path.isdir(f"{vstore}/version=1")


def test_basket_csv_can_flatten_commas(spark, scratch):
    df = spark.createDataFrame([("a", 1, "X,Y,RAW", None)], "basket string, food_id long, description string, fat_g double")
    out = f"{scratch}/flat"
    files.write_basket_csv(df, out, flatten_commas=True)
    (path,) = glob.glob(f"{out}/basket=a/part-*.csv")
    assert open(path).read().splitlines()[1] == "1,X Y RAW,null"


def test_lossless_csv_single_file(spark, scratch):
    df = spark.range(50).selectExpr("cast(id as string) as v").repartition(5)
    files.write_lossless_csv(df, f"{scratch}/one", single_file=True)
    assert len(glob.glob(f"{scratch}/one/part-*")) == 1
    assert files.read_lossless_csv(spark, f"{scratch}/one", df.schema).count() == 50


def test_folder_helpers(spark, scratch):
    from harvestlake.sinks import fs

    assert not fs.path_exists(spark, f"{scratch}/missing") and fs.subfolders(spark, f"{scratch}/missing") == []
    files.write_table(spark.range(2), f"{scratch}/t/version=1")
    os.makedirs(f"{scratch}/t/version=2")
    assert fs.subfolders(spark, f"{scratch}/t") == ["version=1", "version=2"]
    assert fs.committed(spark, f"{scratch}/t/version=1") and not fs.committed(spark, f"{scratch}/t/version=2")
