"""Listening sessions kept current while plays arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.operators.listening import GAP_MINUTES
from harvestlake.sources.tables import schema_of
from harvestlake.streaming.sales import write_complete_snapshots


def read_plays_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder (and subfolders) for play logs in Parquet files, oldest first."""
    reader = spark.readStream.schema(schema_of("play_log")).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(folder)


def listening_sessions_stream(plays: DataFrame, out: str, checkpoint: str, gap_minutes: float = GAP_MINUTES, delay: str | None = None,
                              query_name: str = "listening_sessions"):
    """The sessions of all plays so far, or, with a watermark ``delay``, each session once it is over.

    Without a delay every late play is counted and each trigger writes all
    sessions as a snapshot, so state grows with them. With one, plays later than
    that are dropped and finished sessions leave the state.
    """
    dated = plays.where(F.col("ts").isNotNull())
    timed = dated.withWatermark("ts", delay) if delay else dated
    sessions = timed.groupBy("user_id", F.session_window("ts", f"{int(gap_minutes * 60_000)} milliseconds").alias("session")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("plays"),
        F.size(F.collect_set("track_id")).cast("bigint").alias("tracks")).drop("session")
    writer = sessions.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
    if delay:
        return writer.outputMode("append").format("parquet").option("path", out)
    return writer.outputMode("complete").foreachBatch(write_complete_snapshots(out))
