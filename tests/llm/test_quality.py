"""Quality rules: counts against plain Python, distances against their definition, and verdicts on made-up texts."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from harvestlake.llm import quality
from harvestlake.llm.quality import judge_texts, learn_references, measure, with_distances

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_of(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated windows, counted one by one."""
    text = text or ""
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["a", "b", "Ab", "é", "ß1", "#*", "|", "x&y", "\U0001F600", "der", "und"]
    return ["".join(rng.choice(parts) + rng.choice([" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\xa0", "\x85"])
                    for _ in range(rng.choice([0, 3, 30, 200]))) for _ in range(count)]


ODD = [None, "", " \n\t\n", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a", "x\nx\nx", "x\r\nx\n", "q " * 50_000]


def test_counts_equal_a_direct_count(spark):
    texts = ODD + random_texts(13, 300)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in measure(rows, ("doc_id",)).collect():
        assert tuple(r.measures[n] for n in names) == counts_of(texts[r.doc_id]), texts[r.doc_id]
        assert sum(r.measures.characters) == r.measures.word_chars
        short = [w for w in WORD.findall(texts[r.doc_id] or "") if len(w) <= quality.SHORT_WORD]
        assert {w.word: w["count"] for w in r.measures.short_words} == {w: short.count(w) for w in set(short)}


def distance(p: list[float], q: list[float]) -> float:
    return math.sqrt(sum(x * math.log2(2 * x / (a + b)) for a, b in zip(p, q) for x in (a, b) if x) / 2)


def test_distances_equal_their_definition(spark):
    texts = [t for t in random_texts(7, 80) if len(t.split()) >= 10]
    rows = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    measured = measure(rows, ("doc_id", "lang")).cache()
    references = learn_references(measured)
    assert len(references.shares) == 2
    for r in with_distances(measured, references).collect():
        m = r.measures
        counts = {w.word: w["count"] for w in m.short_words}
        words = [counts.get(w, 0) / m.n_words for w in references.words]
        words.append(1 - sum(words))
        characters = [c / m.word_chars for c in m.characters]
        expected = min((distance(words, w), distance(characters, c)) for c, w in references.shares)
        assert tuple(r.nearest) == pytest.approx(expected, abs=1e-6)


def prose(rng: random.Random, words: int) -> str:
    common = "the of and to in is it on as at".split()
    own = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(5, 9)))
    return " ".join(rng.choice(common) if rng.random() < 0.4 else own() for _ in range(words)).capitalize() + "."


def test_verdicts_and_odd_tables(spark):
    rng = random.Random(5)
    good = [prose(rng, n) for n in [12, 60, 100, 400] * 30]
    bad = [" | ".join(prose(rng, 300).upper().split()), " ".join(w + "$$$" for w in prose(rng, 300).split()), "too short", None, ""]
    rows = [(i, t, "en", 1, True) for i, t in enumerate(good + bad)] + [(0, good[0], None, 2, False)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, measures int, kept boolean")
    judged = judge_texts(docs, ("doc_id",)).collect()
    assert len(judged) == len(rows)
    assert {r.doc_id for r in judged if r.kept} == set(range(len(good)))
    assert {r.doc_id for r in judged if r.base_failed} == {len(good) + 2, len(good) + 3, len(good) + 4}
    assert judge_texts(docs.limit(0)).count() == 0
    unlabelled = judge_texts(docs.withColumn("lang", F.lit(None).cast("string")))
    assert unlabelled.where("kept and nearest is null").count() == len(good) + 3


def test_no_python_takes_part(spark):
    rows = spark.createDataFrame([(1, "a b", "en")], "doc_id int, text string, lang string")
    plan = measure(rows, ("doc_id",))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
