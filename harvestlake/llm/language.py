"""Identify languages, of mixed documents too.

Each language is a distribution over letter trigrams. A document is a mixture of
languages whose proportions expectation-maximisation estimates from the
likelihoods of its trigrams. A language joins the mixture only if it raises the
likelihood by more than a penalty, so a text in one language isn't explained by
traces of the others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15  # trigrams are hashed to so many features
SMOOTHING = 0.5
PENALTY = 4.0  # log-likelihood per extra language, times the log of the number of trigrams
STEPS = 12
UNKNOWN = "und"
_SLICE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of a text and their counts; every other character counts as a word break."""
    total = np.zeros(BUCKETS, "int64")
    for start in range(0, len(text), _SLICE):
        part = text[max(0, start - 2):start + _SLICE].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), "uint32")
        codes = np.where(_letters()[codes], codes, 32).astype("uint32")
        left, middle, right = codes[:-2], codes[1:-1], codes[2:]
        hashed = (left * np.uint32(0x9E3779B1)) ^ (middle * np.uint32(0x85EBCA6B)) ^ (right * np.uint32(0xC2B2AE35))
        hashed = (hashed ^ (hashed >> np.uint32(15))) % np.uint32(BUCKETS)
        total += np.bincount(hashed[middle != 32], minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found, total[found]


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of labelled documents and the log-probabilities of trigrams in each.

    Counts cover every row with a text and a language. Each task adds up its own
    rows first; the model has one row per language and trigram bucket, whatever
    the size of the corpus. Without such rows there are no languages.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, "int64"))
        for batch in batches:
            for body, name in zip(batch.column(0), batch.column(1)):
                found, n = trigram_counts(body.as_py())
                counts[name.as_py()][found] += n
        for name, n in counts.items():
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(n[found], pa.int64())],
                ["lang", "bucket", "n"])

    labelled = docs.select(docs[text].alias("text"), docs[lang].alias("lang")).dropna()
    summed = labelled.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = summed.toPandas()
    names = sorted(set(table["lang"]))
    counts = np.full((len(names), BUCKETS), SMOOTHING)
    counts[[names.index(x) for x in table["lang"]], table["bucket"].to_numpy("int64")] += table["n"].to_numpy("float64")
    return names, np.log(counts / counts.sum(1, keepdims=True))


def language_mixture(found: np.ndarray, counts: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The proportion of every language in a document with these trigram counts."""
    each = logs[:, found]
    single = each @ counts
    chosen = [int(np.argmax(single))]
    shares, reached = np.ones(1), single[chosen[0]]
    # Likelihoods relative to the best language of each trigram, so that none underflows.
    likely = np.exp(each - each.max(0))
    reached -= each.max(0) @ counts
    penalty = PENALTY * np.log(counts.sum() + 1)
    while len(chosen) < len(logs):
        mixed = shares @ likely[chosen]
        gains = np.log(0.8 * mixed + 0.2 * likely) @ counts - reached
        gains[chosen] = -np.inf
        best = int(np.argmax(gains))
        if gains[best] <= 0:
            break
        tried = [*chosen, best]
        new, parts = np.append(0.8 * shares, 0.2), likely[tried]
        for _ in range(STEPS):
            new = new * (parts @ (counts / (new @ parts)))
            new /= new.sum()
        total = np.log(new @ parts) @ counts
        if total - reached <= penalty:
            break
        chosen, shares, reached = tried, new, total
    out = np.zeros(len(logs))
    out[chosen] = shares
    return out


def identify_languages(docs: DataFrame, names: list[str], logs: np.ndarray, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` and ``languages`` added (same-named ones are replaced).

    ``languages`` maps each language found to its share of the text;
    ``lang_pred`` is the one with the greatest share, ``score`` that share. A text
    that is null or has no letter is ``und`` with score 0, as is every text if no
    language was learned.
    """
    logs = logs.astype("float32")

    @F.arrow_udf("struct<lang:string,score:double,languages:map<string,double>>")
    def mixture(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            body = value.as_py()
            found, counts = trigram_counts(body) if body and names else ((), ())
            if not len(found):
                out.append({"lang": UNKNOWN, "score": 0.0, "languages": []})
                continue
            shares = language_mixture(found, counts.astype("float64"), logs)
            best = int(np.argmax(shares))
            out.append({"lang": names[best], "score": float(min(1.0, shares[best])),
                        "languages": [(names[i], float(shares[i])) for i in np.flatnonzero(shares)]})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()),
                                        ("languages", pa.map_(pa.string(), pa.float64()))]))

    found = docs.withColumn("_mixture", mixture(docs[text]))
    return found.withColumns({"lang_pred": F.col("_mixture.lang"), "score": F.col("_mixture.score"),
                              "languages": F.col("_mixture.languages")}).drop("_mixture")
