"""Score texts for toxicity with gradient-boosted trees over a few dense features.

A lexicon of word beginnings is learned from labelled texts. A text's features
are how densely and how strongly it hits the lexicon, how close the hits are to
second-person words, and its rates of capitals, punctuation and obfuscated
words. Boosted trees turn them into a score, and isotonic regression on rows the
trees haven't seen turns the score into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.session import checkpoint_root

#: At most about so many labelled rows are learned from, chosen by a hash of their id.
TRAINING_ROWS = 20_000
TOXIC_FROM = 0.7
_PRIOR = 4.0  # texts that an entry is credited with at the usual rate, so that rare entries weigh little
_STRONG = 1.0  # log-odds from which an entry counts as a hit
_NEAR = 5  # words between a hit and a second-person word
_SLICE = 1 << 20
_MEMO_ENTRIES = 100_000

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton vous votre ti tus usted ustedes".split())
# Characters that stand in for letters in disguised words.
STAND_INS = str.maketrans("013457@$!|", "oieastasil")
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_INNER = re.compile(r"[^\W\d_][\d@$!|*._-]+(?=[^\W\d_])")

FEATURES = ("lexicon density", "hit density", "hits", "strongest hit", "hits near second person", "second person density",
            "capitals", "words in capitals", "exclamation and question marks", "other punctuation", "obfuscated words",
            "obfuscated hits", "words")


def _entries(word: str) -> tuple[str, ...]:
    """What the lexicon knows a word by: its first 4, 5 and 6 letters, and a short word itself."""
    return tuple({word[:4], word[:5], word[:6]} if len(word) > 6 else {word[:4], word[:5], word[:6], word + "$"})


def _letters(word: str) -> str:
    return _NOT_LETTERS.sub("", word.lower())


class Lexicon(dict):
    """Maps a written word to a code: its weight, plus 100 if obfuscated (200 if only a hit so), or -1 for second person.

    ``known`` has, for each entry, how many toxic and other texts hold it. With a
    ``label``, the counts leave out one text of that label: the one being read.
    """

    def __init__(self, known: dict[str, tuple[int, int]], texts: tuple[int, int], label: int | None):
        super().__init__()
        self.known, self.label = known, label
        toxic, other = texts
        self.rate = (toxic + 0.5) / (toxic + other + 1)
        self.usual = math.log(self.rate / (1 - self.rate))

    def weight(self, word: str) -> float:
        best = 0.0
        for entry in _entries(word) if len(word) > 2 else ():
            if entry in self.known:
                toxic, other = self.known[entry]
                toxic, other = toxic - (self.label == 1), other - (self.label == 0)
                rate = (max(toxic, 0) + _PRIOR * self.rate) / (max(toxic, 0) + max(other, 0) + _PRIOR)
                best = max(best, math.log(rate / (1 - rate)) - self.usual)
        return best

    def __missing__(self, written: str) -> float:
        word = _letters(written)
        if word in SECOND_PERSON:
            code = -1.0
        else:
            code = self.weight(word)
            if _INNER.search(written.strip(".,;:!?\"'()")):
                undone = self.weight(_letters(written.translate(STAND_INS)))
                code = 200 + undone if undone >= _STRONG > code else 100 + code
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        self[written] = code
        return code


# Classes of ASCII characters: 1 capital, 2 small letter, 3 exclamation or question mark, 4 other punctuation.
_CLASSES = np.zeros(256, "uint8")
_CLASSES[65:91], _CLASSES[97:123] = 1, 2
for _c in '"#$%&\'()*+,-./:;<=>@[\\]^_`{|}~':
    _CLASSES[ord(_c)] = 4
_CLASSES[[33, 63]] = 3


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """The values of FEATURES for a text; all 0 for an empty one."""
    classes, sums, strongest = np.zeros(5), np.zeros(8), 0.0
    for start in range(0, len(text), _SLICE):  # very long texts in slices, so that memory stays bounded
        part = text[start:start + _SLICE]
        classes += np.bincount(_CLASSES[np.frombuffer(part.encode("utf-8", "replace"), "uint8")], minlength=5)
        words = part.split()
        codes = np.fromiter(map(lexicon.__getitem__, words), "float64", len(words))
        second = codes < 0
        obfuscated = codes >= 100
        weights = np.where(second, 0, codes % 100)
        hits = weights >= _STRONG
        near = 0
        if hits.any():
            strongest = max(strongest, weights.max())
            if second.any():
                seen = np.concatenate([[0], np.cumsum(second)])
                at = np.flatnonzero(hits)
                near = (seen[np.minimum(at + _NEAR + 1, len(words))] > seen[np.maximum(at - _NEAR, 0)]).sum()
        shouted = sum(map(str.isupper, words)) if classes[1] else 0
        sums += [len(words), weights[hits].sum(), hits.sum(), near, second.sum(), shouted, obfuscated.sum(), (codes >= 200).sum()]
    n, letters, size = max(sums[0], 1), max(classes[1] + classes[2], 1), max(classes.sum(), 1)
    return [float(x) for x in (sums[1] / n, sums[2] / n, math.log1p(sums[2]), strongest, sums[3] / n, sums[4] / n,
                               classes[1] / letters, sums[5] / n, classes[3] / size, classes[4] / size, sums[6] / n,
                               sums[7] / n, math.log1p(sums[0]))]


@dataclass(frozen=True)
class ToxicityModel:
    """What was learned. Without texts of both kinds there are no trees, and every text has the score ``usual``."""

    known: dict[str, tuple[int, int]]
    texts: tuple[int, int]
    usual: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


@lru_cache(maxsize=3)
def _lexicon(known: tuple, texts: tuple[int, int], label: int | None) -> Lexicon:
    return Lexicon({k: (t, o) for k, t, o in known}, texts, label)


def _with_features(rows: DataFrame, known: dict[str, tuple[int, int]], texts: tuple[int, int], text: str,
                   label: str | None = None) -> DataFrame:
    packed = tuple((k, *v) for k, v in known.items())

    @F.arrow_udf("array<double>")
    def features(bodies: pa.Array, labels: pa.Array) -> pa.Array:
        lexicons = {x: _lexicon(packed, texts, x) for x in (None, 0, 1)}
        return pa.array([text_features(b.as_py() or "", lexicons[y.as_py()]) for b, y in zip(bodies, labels)],
                        pa.list_(pa.float64()))

    given = F.col(label).cast("int") if label else F.lit(None).cast("int")
    return rows.withColumn("_features", array_to_vector(features(rows[text], given)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from documents that ``labels`` (doc_id, toxic 0/1) marks; rows with nulls teach nothing.

    Up to about ``training_rows`` labelled rows are used, so the learning part
    costs the same for any corpus. 70% of them grow the trees, the rest
    calibrate. Labels whose document is missing are passed over.
    """
    checkpoint_root(docs.sparkSession)
    marked = labels.select(labels["doc_id"].alias("_id"), labels["toxic"].cast("int").alias("toxic")).where(
        F.col("_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, training_rows / max(1, marked.count()))
    dealt = F.pmod(F.xxhash64("_id", F.lit(6)), F.lit(1 << 20))
    marked = marked.where(dealt < int(share * (1 << 20)))  # bounded, so it may be sent to every task
    found = docs.select(docs[doc_id].alias("_id"), docs[text].alias("text")).join(F.broadcast(marked), "_id")
    sample = found.select("_id", "text", "toxic").checkpoint()
    counted = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    texts = counted.get(1, 0), counted.get(0, 0)
    usual = texts[0] / max(1, sum(texts))
    if not all(texts):
        return ToxicityModel({}, texts, usual)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for body, toxic in zip(batch.column(0), batch.column(1)):
                words = {_letters(w) for w in set((body.as_py() or "").split())}
                seen[1 - toxic.as_py()].update({e for w in words if len(w) > 2 for e in _entries(w)})
        for i, counts in enumerate(seen):
            names, n = list(counts), list(counts.values())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([0] * len(n) if i else n, pa.int64()),
                                              pa.array(n if i else [0] * len(n), pa.int64())], ["entry", "toxic", "other"])

    entries = sample.select("text", "toxic").mapInArrow(count, "entry string, toxic bigint, other bigint")
    entries = entries.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Entries more frequent in toxic texts; the bounded sample bounds them too.
    telling = entries.where((F.col("toxic") >= 2) & (F.col("toxic") * texts[1] > 2 * F.col("other") * texts[0]))
    known = {r["entry"]: (r["toxic"], r["other"]) for r in telling.collect()}

    learned = _with_features(sample, known, texts, "text", "toxic").select(
        F.col("_features").alias("features"), F.col("toxic").cast("double").alias("label"),
        (F.pmod(F.xxhash64("_id", F.lit(7)), F.lit(10)) < 7).alias("grows")).checkpoint()
    growing = learned.where("grows")
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(growing)
    rest = learned.where(~F.col("grows"))
    judged = trees.transform(rest if rest.where("label = 1").count() > 5 else learned)
    judged = judged.select("label", vector_to_array("probability")[1].alias("features"))
    return ToxicityModel(known, texts, usual, trees, IsotonicRegression().fit(judged))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", toxic_from: float = TOXIC_FROM) -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``toxic_from`` on) added.

    Same-named columns are replaced. A null text counts as empty.
    """
    if model.trees is None:
        scored = docs.withColumn("score", F.lit(float(model.usual)))
    else:
        names = [c for c in docs.columns if c not in ("score", "predicted")]
        rows = docs.select(F.struct(*names).alias("_row"), docs[text].alias("_text"))
        judged = model.trees.setFeaturesCol("_features").transform(_with_features(rows, model.known, model.texts, "_text"))
        judged = judged.select("_row", vector_to_array("probability")[1].alias("_raw"))
        scored = model.calibration.setFeaturesCol("_raw").setPredictionCol("_score").transform(judged)
        scored = scored.select("_row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_score")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))
