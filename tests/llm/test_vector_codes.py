"""Compressed vectors, against Lloyd's rounds that compare every part with every entry."""

import random

import numpy as np

from harvestlake.llm import jobs
from harvestlake.llm.vector_codes import assign, compress_vectors


def plain_lloyd(vectors: list[tuple[int, list[int]]], parts: int, entries: int, rounds: int) -> tuple[list, list]:
    """Codebooks and (id, codes, error), with Python's whole numbers."""
    width = len(vectors[0][1]) // parts
    cut = [[v[j * width:(j + 1) * width] for j in range(parts)] for _, v in vectors]
    first = sorted(range(len(vectors)), key=lambda i: vectors[i])[:entries]
    books = [[cut[i][j] for i in first] for j in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for j in range(parts):
            own = [nearest(row[j], books[j])[1] for row in cut]
            for k in range(len(books[j])):
                mine = [row[j] for row, code in zip(cut, own) if code == k]
                if mine:
                    books[j][k] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [[nearest(row[j], books[j]) for j in range(parts)] for row in cut]
    return books, sorted((v[0], [k for _, k in f], sum(d for d, _ in f)) for v, f in zip(vectors, found))


def made_up_vectors(seed: int, count: int, width: int, spread: int) -> list[tuple[int, list[int]]]:
    rng = random.Random(seed)
    return [(i, [rng.randint(-spread, spread) for _ in range(width)]) for i in range(count)]


def test_codes_equal_full_comparisons(spark):
    for seed, spread, rounds in ((1, 2, 6), (2, 300, 6), (3, 5, 1), (4, 1, 9)):  # small spreads give many ties
        vectors = made_up_vectors(seed, 150, 8, spread)
        vectors += [(i, vectors[3][1]) for i in range(150, 170)]
        df = spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>").repartition(3)
        coded, books = compress_vectors(df, parts=4, entries=6, rounds=rounds)
        expected_books, expected = plain_lloyd(vectors, 4, 6, rounds)
        assert books.tolist() == expected_books
        assert sorted((r.vec_id, list(r.codes), r.error) for r in coded.collect()) == expected


def test_parts_of_unmoved_entries_meet_only_moved_ones():
    rows = np.array([[0], [4], [10]])
    codes, distances = np.array([0, 0, 1]), np.array([0, 16, 0])
    assign(rows, np.array([[0], [10], [8]]), np.array([False, False, True]), codes, distances)
    assert codes.tolist() == [0, 0, 1] and distances.tolist() == [0, 16, 0]  # a tie stays with the lower number
    assign(rows, np.array([[0], [10], [7]]), np.array([False, False, True]), codes, distances)
    assert codes.tolist() == [0, 2, 1] and distances.tolist() == [0, 9, 0]


def test_odd_tables(spark):
    schema = "vec_id bigint, vector array<bigint>, codes string, sums int"
    odd = [(5, [1, 2, 3], "x", 1), (5, [1, 2, 3], "y", 2), (None, [7], "z", 3), (1, None, "n", 4), (2, [], "e", 5), (3, [1 << 62, -1], "b", 6)]
    coded, books = compress_vectors(spark.createDataFrame(odd, schema), keep=("vec_id", "sums"), parts=2)
    assert books.shape == (2, 5, 2)
    assert {(r.vec_id, r.sums): r.error for r in coded.collect()} == {(5, 1): 0, (5, 2): 0, (None, 3): 0, (2, 5): 0, (3, 6): 0}
    coded, books = compress_vectors(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books.size == 0


def test_job_drops_unusable_vectors_and_adds_up_labels(spark, scratch):
    inf, nan = float("inf"), float("nan")
    rows = [(i, [((i * 7 + k) % 13 - 6) / 10 for k in range(16)], None if i % 3 else i % 2) for i in range(60)]
    bad = [(90, None, 1), (91, [inf] * 16, 1), (92, [nan] * 16, 1), (93, [None] * 16, 1)]
    spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    whole = [(i, [int(np.floor(4096 * float(np.float32(x)))) for x in v]) for i, v, _ in rows]
    _, expected = plain_lloyd(whole, 8, 16, 6)
    labels = {i: label for i, _, label in rows}
    found = jobs.vector_codes_job(spark, scratch).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == [(i, "".join(f"{c:02x}" for c in codes), e) for i, codes, e in expected]
    for r in found:
        assert r.label_error == sum(e for i, _, e in expected if labels[i] == labels[r.vec_id])
