"""Stages of the corpus pipeline on small made-up texts."""

import random

from corpus_pipeline import drop_near_duplicates


def test_near_duplicates_are_dropped_by_row(spark):
    rng = random.Random(11)
    a, b, c, d = (" ".join(f"word{rng.randrange(3000)}" for _ in range(300)) for _ in range(4))
    # Copies that share an id, another text under the id of a copy, and copies without an id.
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, d), (7, d)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c), (7, d)], key=str)
