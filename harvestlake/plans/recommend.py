"""Listening-log jobs: play counts, track ids and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.operators import listening, recommend
from harvestlake.sources.tables import read_table


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_log")


def play_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per (user, track) from the listening log."""
    return recommend.play_counts(_plays(spark, data_dir))


def track_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense track ids by descending play count, ties by track id."""
    return recommend.track_index(_plays(spark, data_dir))


def play_recommendations_job(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Top tracks per user from an implicit-feedback ALS model."""
    return recommend.play_recommendations(_plays(spark, data_dir), top_n=top_n)


def listening_sessions_job(spark: SparkSession, data_dir: str, gap_minutes: float = listening.GAP_MINUTES) -> DataFrame:
    """Each user's plays in sessions without a pause of ``gap_minutes``."""
    return listening.listening_sessions(_plays(spark, data_dir), gap_minutes)
