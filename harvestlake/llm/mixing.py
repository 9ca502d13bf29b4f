"""Mix sources to target weights without sorting the corpus.

Every document has a seeded hash. The mix takes, from each source, whole copies
of every document as often as the target fits into the source, and for what
remains the documents whose hash lies below a threshold. The threshold comes
from nested histograms: sizes are summed by source and leading hash bits, the
bucket in which the budget runs out is found, and only that bucket's documents
are summed again by their next bits. The histograms have a bounded number of
rows for each source at any corpus size, and the choice is a plain filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.operators.common import bounded_broadcast
from harvestlake.session import checkpoint_root

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2.0
BITS = 12  # hash bits that one histogram resolves
LEVELS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _key(source: Column) -> Column:
    """A source as a non-null join key that keeps null apart from every text and sorts it last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _bits(hashed: Column, level: int) -> Column:
    """The leading hash bits that ``level`` histograms have resolved."""
    return F.shiftrightunsigned(hashed, 64 - BITS * level)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The target of every source, from its total size: (key, source_size, target).

    ``sizes`` has one row per source (key, source_size). Sources in ascending
    order weigh ``weights`` in turn and share ``share`` times the total size. No
    target exceeds ``most_repeats`` times its source's size; what is cut off goes
    to the other sources by weight. Sources are ordered by the level (words per
    weight) at which they fill up, so that running sums show where the budget
    stops filling them.
    """
    order = Window.orderBy("key")
    cap = F.col("source_size") * F.lit(float(most_repeats))
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("cap", cap).withColumn("fills_at", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    filled = Window.orderBy("fills_at", "key").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    before = F.coalesce(F.sum("cap").over(filled), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    # The level if exactly the sources before this one were full; it rises up to the right one and falls after it.
    levels = weighed.withColumn("level", (budget - before) / open_weight)
    target = F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("key", "source_size", target.alias("target"))


def mix_thresholds(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """One row per source: its size, target, whole copies of all its documents, and the hash threshold of the rest.

    ``sized`` has (key, size, hashed) and is read once for each of the levels, so
    it should be a narrow stored table.
    """
    first = sized.groupBy("key", _bits(F.col("hashed"), 1).alias("bucket")).agg(F.sum("size").alias("size"))
    first = first.checkpoint()
    sizes = first.groupBy("key").agg(F.sum("size").alias("source_size"))
    state = source_targets(sizes, weights, share, most_repeats)
    copies = F.floor(F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0)) + 1e-12)
    state = state.withColumn("copies", copies.cast("bigint")).withColumn(
        "left", F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size")))
    state = state.withColumn("bucket", F.lit(0).cast("bigint"))
    for level in range(1, LEVELS + 1):
        if level == 1:
            buckets = first
        else:  # only the documents of each source's boundary bucket
            inside = sized.join(bounded_broadcast(state.select("key", F.col("bucket").alias("boundary")), stored=True), "key")
            inside = inside.where(_bits(F.col("hashed"), level - 1) == F.col("boundary"))
            buckets = inside.groupBy("key", _bits(F.col("hashed"), level).alias("bucket")).agg(F.sum("size").alias("size"))
        state = _narrow(state, buckets, last=level == LEVELS).checkpoint()
    return state


def _narrow(state: DataFrame, buckets: DataFrame, last: bool) -> DataFrame:
    """Move each source's boundary into one of the next level's buckets.

    The boundary is the first bucket at which the running size reaches what is
    left. After the last level the bucket, by then rarely more than one
    document, is taken if that brings the total nearer to the target.
    """
    running = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
    summed = buckets.withColumn("upto", running)
    joined = summed.join(bounded_broadcast(state.select("key", "left")), "key")
    boundary = joined.where(F.col("upto") >= F.col("left")).groupBy("key").agg(
        F.min(F.struct("bucket", "upto", "size")).alias("at"))
    kept = state.withColumnRenamed("bucket", "parent").join(boundary, "key", "left")
    before = F.col("at.upto") - F.col("at.size")
    # Without a boundary (nothing but rounding is missing), the threshold goes to the end of the parent bucket.
    end = F.shiftleft(F.col("parent") + 1, BITS)
    if last:
        nearer = (F.col("at.upto") - F.col("left")) < (F.col("left") - before)
        bucket = F.coalesce(F.col("at.bucket") + nearer.cast("bigint"), end)
    else:
        bucket = F.coalesce(F.col("at.bucket"), end - 1)
    left = F.when(F.col("at").isNotNull(), F.col("left") - before).otherwise(F.lit(float("inf")))
    return kept.select("key", "source_size", "target", "copies", left.alias("left"), bucket.alias("bucket"))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id", seed: int = 0,
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most_repeats: float = MOST_REPEATS, keep: list[str] | None = None) -> DataFrame:
    """How often the mix takes every document.

    Adds ``size`` (words), ``source_size``, ``target``, ``copies`` (0 up to
    ``most_repeats``) and ``taken`` (size times copies) to the columns ``keep``
    of ``docs`` (all by default); columns of these names are replaced. A null
    source is a source of its own, the last in order; a null text has size 0.
    Rows that repeat a document id are taken or left together. An empty table
    gives an empty result. The seed alone decides which documents a run takes.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    columns = [docs[c].alias(f"kept_{i}") for i, c in enumerate(kept)]
    sized = docs.select(*columns, _key(docs[source]).alias("key"), word_count(docs[text]).alias("size"),
                        F.xxhash64(docs[doc_id], F.lit(seed)).alias("hashed"))
    checkpoint_root(docs.sparkSession)
    if keep is not None:  # few columns: count the words once and read them from the checkpoint after that
        sized = sized.checkpoint()
        narrow = sized
    else:
        narrow = sized.select("key", "size", "hashed").checkpoint()
    limits = mix_thresholds(narrow, weights, share, most_repeats).select(
        "key", "source_size", "target", F.col("copies").alias("whole"), F.col("bucket").alias("threshold"))
    mixed = sized.join(bounded_broadcast(limits, stored=True), "key")
    copies = F.col("whole") + (_bits(F.col("hashed"), LEVELS) < F.col("threshold")).cast("bigint")
    return mixed.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(kept)], "size", "source_size", "target",
                        copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def repeat_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: the given columns, each row as often as it is taken."""
    return mixed.where(F.col("copies") > 0).select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")
