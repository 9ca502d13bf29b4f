"""Day windows, weekdays and date texts are UTC whatever the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harvestlake.functions.dates import java_date_text, utc_date, utc_day_start, weekday_name


@pytest.fixture()
def kolkata(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_helpers_ignore_session_zone(kolkata):
    # 2018-12-01 20:00 UTC is already 2 December in Kolkata.
    df = kolkata.createDataFrame([(1,)], "id int").select(
        F.timestamp_micros(F.lit(1543694400000000)).alias("ts"))
    row = df.select(
        F.unix_micros(utc_day_start(F.col("ts"))).alias("day"),
        utc_date(F.col("ts")).alias("date"),
        weekday_name(F.col("ts")).alias("weekday"),
        java_date_text(F.col("ts")).alias("text"),
    ).first()
    assert row["day"] == 1543622400000000
    assert row["date"] == dt.date(2018, 12, 1)
    assert row["weekday"] == "Saturday"
    assert row["text"] == "Sat Dec 01 20:00:00 UTC 2018"
