"""Runs of repeated words, against a direct search over all periods."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from harvestlake.llm import repetitions
from harvestlake.llm.repetitions import LEAST_PERIODS, LEAST_WORDS, repeated_runs


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run (start, length, period), smallest periods first."""
    found = {}
    for period in range(1, len(words) // LEAST_PERIODS + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    found.setdefault((start, length), period)  # longer periods of the same stretch are multiples
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str]) -> str:
    dropped = {i for start, length, period in runs_of(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_texts(seed: int, count: int) -> list[list[str]]:
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = []
        while len(words) < rng.choice([3, 20, 120]):
            part = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 7, 12, 16, 17]))]
            words += (part * rng.randint(1, 9))[:len(part) * 9 - rng.randint(0, len(part))]
            words += [rng.choice("abcdef") for _ in range(rng.randint(0, 3))]
        texts.append(words)
    return texts


def test_runs_equal_a_direct_search():
    texts = random_texts(11, 1500)
    result = repetitions._collapse(pa.array([" ".join(t) for t in texts])).to_pylist()
    for words, got in zip(texts, result):
        assert [(r["start"], r["length"], r["period"]) for r in got["runs"]] == runs_of(words), words
        assert got["collapsed"] == collapsed(words)


def test_long_texts_in_small_slices(monkeypatch):
    monkeypatch.setattr(repetitions, "_SLICE_BYTES", 100)
    texts = ["x " * 40_000, " ".join(map(str, range(3000))) + " ", " ".join(map(str, list(range(2500)) * 5)), "a b"]
    parts = list(repetitions._slices(pa.array(texts)))
    assert sum(map(len, parts)) == 4 and len(parts) > 1
    result = pa.concat_arrays([repetitions._collapse(p) for p in parts]).to_pylist()
    assert [[tuple(r.values()) for r in row["runs"]] for row in result] == [[(0, 40_000, 1)], [], [(0, 12_500, 2500)], []]
    assert [len(row["collapsed"].split()) for row in result] == [1, 3000, 2500, 2]


def test_odd_rows_and_other_columns(spark):
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", " a\x0ba\x0ca a\r\na  a b", "é é é é é é", "a\u00a0a " * 3, "a a a a a a"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    found = {r.doc_id: r.found for r in rows.select("doc_id", "runs", repeated_runs(F.col("text")).alias("found")).collect()}
    assert found[0] is None
    assert [(found[i].runs, found[i].collapsed) for i in (1, 2, 3, 4)] == [([], ""), ([], ""), ([], "one"), ([], "a a a a a")]
    assert [found[i].collapsed for i in (5, 6, 7, 8, 9)] == ["a", "a b", "é", "a\u00a0a a\u00a0a a\u00a0a", "a"]
    assert [tuple(r) for r in found[6].runs] == [(0, 6, 1)]
    assert rows.limit(0).select(repeated_runs(F.col("text"))).count() == 0


def test_words_of_one_number_are_one_word():
    words = np.array([5, 5, 5, 5, 5, 5, -1])
    assert repetitions.find_runs(words, np.array([6])) == [(0, 6, 1)]
    assert repetitions.find_runs(words[:0], np.array([], "int64")) == []
