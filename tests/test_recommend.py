"""Play counts, dense track ids and recommendations."""

from pyspark.sql import functions as F

from harvestlake.operators import common, recommend


def plays(spark):
    rows = [("u1", "t1")] * 5 + [("u1", "t2")] * 2 + [("u2", "t2")] * 3 + [("u2", "t3")] + [("u3", "t3")] * 2 + [("u3", "t4")] * 2
    return spark.createDataFrame([(u, None, "a", None, t, None) for u, t in rows],
                                 "user_id string, ts timestamp, artist_id string, artist_name string, track_id string, track_name string")


def test_play_counts(spark):
    got = {(r["user_id"], r["track_id"]): r["plays"] for r in recommend.play_counts(plays(spark)).collect()}
    assert got[("u1", "t1")] == 5 and got[("u2", "t3")] == 1 and len(got) == 6


def test_track_index_ties_by_id(spark):
    got = {r["track_id"]: (r["plays"], r["track_index"]) for r in recommend.track_index(plays(spark)).collect()}
    assert got == {"t1": (5, 0), "t2": (5, 1), "t3": (3, 2), "t4": (2, 3)}


def test_dense_index_over_many_partitions(spark):
    df = spark.range(0, 5000, 1, 9).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    got = common.dense_index(df, [F.desc("g"), F.asc("k")], "ix").collect()
    expected = sorted(((r["g"], r["k"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    by_index = sorted(got, key=lambda r: r["ix"])
    assert [r["ix"] for r in by_index] == list(range(5000))
    assert [(r["g"], r["k"]) for r in by_index] == expected


def test_recommendations_rank_unseen_and_seen_tracks(spark):
    recs = recommend.play_recommendations(plays(spark), top_n=2, rank=2, max_iter=5).collect()
    users = {r["user_id"] for r in recs}
    assert users == {"u1", "u2", "u3"}
    for u in users:
        ranks = sorted(r["rank"] for r in recs if r["user_id"] == u)
        assert ranks == [1, 2]


def test_model_ids_are_dense_per_kind(spark):
    ids = recommend.model_ids(recommend.play_counts(plays(spark))).collect()
    users = {r["id"]: r["index"] for r in ids if r["kind"] == "user"}
    tracks = {r["id"]: r["index"] for r in ids if r["kind"] == "track"}
    assert sorted(users.values()) == [0, 1, 2] and sorted(tracks.values()) == [0, 1, 2, 3]
    assert tracks == {r["track_id"]: r["track_index"] for r in recommend.track_index(plays(spark)).collect()}
