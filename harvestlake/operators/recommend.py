"""Track recommendations from a listening log (implicit feedback ALS)."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.operators.common import dense_index
from harvestlake.session import checkpoint_root


def play_counts(plays: DataFrame) -> DataFrame:
    """How often each user played each track (map-side combined, so hot tracks do not skew)."""
    return plays.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("plays"))


def track_index(plays: DataFrame) -> DataFrame:
    """Dense 0-based track ids by descending play count, ties by track id."""
    counts = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    indexed = dense_index(counts, [F.desc("plays"), F.asc("track_id")], "track_index")
    return indexed.select("track_id", "plays", F.col("track_index").cast("int").alias("track_index"))


def user_index(plays: DataFrame) -> DataFrame:
    """Dense 0-based user ids by descending activity, ties by user id."""
    counts = plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    indexed = dense_index(counts, [F.desc("plays"), F.asc("user_id")], "user_index")
    return indexed.select("user_id", F.col("user_index").cast("int").alias("user_index"))


def model_ids(counts: DataFrame) -> DataFrame:
    """Dense 0-based ids for the users and tracks of play counts together: (kind, id, index).

    One range-partitioned pass numbers both kinds (users first, each by
    descending play count, ties by id); each kind's first index is then
    subtracted, so both start at 0.
    """
    users = counts.groupBy("user_id").agg(F.sum("plays").alias("plays")).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "plays")
    tracks = counts.groupBy("track_id").agg(F.sum("plays").alias("plays")).select(
        F.lit("track").alias("kind"), F.col("track_id").alias("id"), "plays")
    both = dense_index(users.unionByName(tracks), [F.desc("kind"), F.desc("plays"), F.asc("id")], "_ix")
    first = both.groupBy("kind").agg(F.min("_ix").alias("_first"))
    return both.join(F.broadcast(first), "kind").select(
        "kind", "id", (F.col("_ix") - F.col("_first")).cast("int").alias("index"))


def play_recommendations(plays: DataFrame, top_n: int = 10, rank: int = 10, max_iter: int = 10,
                         reg: float = 0.1, alpha: float = 1.0, seed: int = 7) -> DataFrame:
    """Top tracks per user from an implicit-preference ALS model over play counts.

    Users and tracks get dense integer ids first (ALS needs int ids); the
    model is fitted on the (user, track, plays) matrix and its
    recommendations are mapped back to the original ids.
    """
    checkpoint_root(plays.sparkSession)
    counts = play_counts(plays).checkpoint()  # the log is read once
    ids = model_ids(counts)
    users = ids.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("index").alias("user_index"))
    tracks = ids.where(F.col("kind") == "track").select(F.col("id").alias("track_id"), F.col("index").alias("track_index"))
    ratings = counts.join(users, "user_id").join(tracks, "track_id").select(
        "user_index", "track_index", F.col("plays").cast("float").alias("plays")
    )
    als = ALS(userCol="user_index", itemCol="track_index", ratingCol="plays", implicitPrefs=True,
              rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed,
              coldStartStrategy="drop", nonnegative=True)
    model = als.fit(ratings)
    recs = model.recommendForAllUsers(top_n).select(
        "user_index", F.posexplode("recommendations").alias("pos", "rec")
    )
    return (
        recs.join(users, "user_index")
        .join(tracks.withColumnRenamed("track_index", "_ti"), F.col("rec.track_index") == F.col("_ti"))
        .select(
            "user_id",
            "track_id",
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("rec.rating").cast("double").alias("score"),
        )
    )
