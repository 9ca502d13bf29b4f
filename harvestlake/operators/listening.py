"""Listening sessions: runs of one user's plays without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.dates import utc_date

GAP_MINUTES = 30


def listening_sessions(plays: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """One row per session: its user, first and last play, number of plays and of different tracks.

    A play starts a session if the one before it is at least the gap away or if
    there is none. Plays are compared day by day, with the last play and the last
    start of earlier days carried over, so even the busiest listener's plays are
    never sorted in one task. Plays without a time are left out.
    """
    dated = plays.where(F.col("ts").isNotNull()).select("user_id", "ts", "track_id", utc_date(F.col("ts")).alias("_day"))
    days = Window.partitionBy("user_id").orderBy("_day")  # one row a day
    day = Window.partitionBy("user_id", "_day").orderBy("ts")
    last = dated.groupBy("user_id", "_day").agg(F.max("ts").alias("_last"))
    last = last.select("user_id", "_day", F.lag("_last").over(days).alias("_earlier"))
    before = F.coalesce(F.lag("ts").over(day), F.col("_earlier"))
    pause = F.unix_micros("ts") - F.unix_micros(before)
    starts = dated.join(last, ["user_id", "_day"]).withColumn(
        "_start", F.when(before.isNull() | (pause >= int(gap_minutes * 60_000_000)), F.col("ts")))
    carried = starts.groupBy("user_id", "_day").agg(F.max("_start").alias("_start")).select(
        "user_id", "_day", F.last("_start", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("_running"))
    begun = F.last("_start", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0))
    return starts.withColumn("_begun", begun).join(carried, ["user_id", "_day"]).groupBy(
        "user_id", F.coalesce("_begun", "_running").alias("session_start")).agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("plays"), F.count_distinct("track_id").alias("tracks"))
