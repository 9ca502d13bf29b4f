"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other link their documents; documents
that are linked, directly or through others, form a group.

Exact copies share one fingerprint, so the search runs over distinct
fingerprints. Each carries its pivot distances: the Hamming distances to a set
of reference fingerprints. By the triangle inequality two fingerprints within k
bits differ by at most k in every coordinate, so a pair is discarded at its
first coordinate that differs by more, and only the survivors are compared bit
by bit.

Pairs are formed without comparing everything with everything: of ``k + 2``
blocks of bits, two fingerprints within k bits share at least two. Fingerprints
that agree on two blocks meet in a bucket. A bucket with many members (a large
group of near copies) would have a quadratic number of pairs; its members are
linked through the fingerprints around them instead, which needs a fixed number
of rows for each member and finds the same groups.
"""

from __future__ import annotations

import itertools
import random
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.llm.components import connected_components
from harvestlake.operators.common import bounded_broadcast
from harvestlake.session import checkpoint_root

SHINGLE_WORDS = 3
MOST_BITS = 2
PIVOTS = 16
BUCKET_PAIRS = 16  # buckets with more fingerprints are linked through their neighbourhoods
_SLICE_WORDS = 1 << 16


def fingerprint_of(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is set if it is set in more than half of the shingles' hashes (XXH64,
    seed 42). Shorter texts are one shingle; a text without words has 0.
    """
    found = (text or "").encode().lower().split()  # bytes know only ASCII letters and spaces
    total = max(len(found) - words + 1, 1 if found else 0)
    if not total:
        return 0
    ones = np.zeros(64, "int64")
    for start in range(0, total, _SLICE_WORDS):
        stop = min(total, start + _SLICE_WORDS)
        part = found[start:stop + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(part) >= words else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(42)), "uint64", stop - start)
        ones += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * ones > total, bitorder="little").view("int64")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text column as a bigint; 0 for null."""
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), words) for t in texts], pa.int64())

    return hashed(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def pivot_distances(bits: Column, pivots: int = PIVOTS) -> list[Column]:
    """Hamming distances to seeded random reference fingerprints."""
    rng = random.Random(64)
    return [F.bit_count(bits.bitwiseXOR(F.lit(_signed(rng.getrandbits(64))))).cast("tinyint").alias(f"d{i}")
            for i in range(pivots)]


def _block_masks(most_bits: int) -> list[int]:
    """Masks of every pair out of ``most_bits + 2`` blocks of bits."""
    count = most_bits + 2
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in itertools.combinations(blocks, 2)]


def close_fingerprints(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``bits``) within ``most_bits`` bits.

    Not every close pair has a link of its own, but any two close fingerprints
    are connected by links, and links connect no others.
    """
    if not 0 <= most_bits <= 2:
        raise ValueError("links are found for up to two differing bits")
    masks = F.array(*[F.lit(_signed(m)) for m in _block_masks(most_bits)])
    keyed = fingerprints.select("bits", F.posexplode(masks).alias("blocks", "mask"))
    keyed = keyed.select("bits", "blocks", F.col("bits").bitwiseAND(F.col("mask")).alias("bucket"))
    crowded = keyed.groupBy("blocks", "bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = keyed.join(crowded, ["blocks", "bucket"]).checkpoint()

    few = met.where(F.col("members") <= BUCKET_PAIRS).select("blocks", "bucket", "bits", *pivot_distances(F.col("bits")))
    left, right = few.alias("x"), few.alias("y")
    near = reduce(Column.__and__, [F.abs(F.col(f"x.d{i}") - F.col(f"y.d{i}")) <= most_bits for i in range(PIVOTS)])
    same = (F.col("x.blocks") == F.col("y.blocks")) & (F.col("x.bucket") == F.col("y.bucket"))
    verified = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= most_bits
    pairs = left.join(right, same & (F.col("x.bits") < F.col("y.bits")) & near & verified)
    pairs = pairs.select(F.col("x.bits").alias("a"), F.col("y.bits").alias("b"))
    return pairs.union(_neighbourhood_links(met.where(F.col("members") > BUCKET_PAIRS).select("bits").distinct(), most_bits)).distinct()


def _neighbourhood_links(members: DataFrame, most_bits: int) -> DataFrame:
    """Links among fingerprints of crowded buckets, in a number of rows proportional to theirs.

    Two fingerprints two bits apart have a value one bit away from both. So each
    one names itself and the 64 values around it, and all that name one value
    (65 at most) are linked to the least of them. For a limit of one bit, each
    names for every bit its value with that bit cleared.
    """
    flips = F.array(*[F.lit(_signed(1 << i)) for i in range(64)])
    bits = F.col("bits")
    if most_bits == 2:
        around = F.concat(F.array(bits), F.transform(flips, lambda f: bits.bitwiseXOR(f)))
        named = members.select("bits", F.explode(around).alias("value"), F.lit(0).alias("bit"))
    else:
        cleared = F.transform(flips, lambda f: bits.bitwiseAND(F.bitwise_not(f)))
        named = members.select("bits", F.posexplode(cleared).alias("bit", "value")).where(F.lit(most_bits == 1))
    least = named.groupBy("value", "bit").agg(F.min("bits").alias("a"), F.max("bits").alias("most")).where("a < most")
    return named.join(least, ["value", "bit"]).where(F.col("bits") > F.col("a")).select("a", F.col("bits").alias("b"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS,
                          most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, its fingerprint as 16 hex digits, and component_id, the least id of its group.

    Texts that are null, empty or without words share fingerprint zero and are
    linked like any others. Repeated rows stay repeated. Null ids belong to a
    group but never name it; a group of nothing else has a null component_id.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(docs[doc_id].alias("doc_id"), fingerprint(docs[text], words).alias("bits")).checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(close_fingerprints(nodes.select("bits"), most_bits))
    # A group is named by the least id among all of its fingerprints.
    named = groups.join(nodes.withColumnRenamed("bits", "node"), "node")
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    moved = groups.join(names, "component").select(F.col("node").alias("bits"), "component_id")
    labels = nodes.join(moved.withColumn("linked", F.lit(True)), "bits", "left").select(
        "bits", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("least")).alias("component_id"))
    labels = labels.checkpoint()
    return marked.join(bounded_broadcast(labels, stored=True), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
