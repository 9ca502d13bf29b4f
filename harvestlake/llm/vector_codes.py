"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are learned by Lloyd's rounds: assign every part to its nearest entry,
then move each entry to the mean of its parts. Most entries soon stay where they
are, so a part keeps its exact distance from round to round. If its own entry
didn't move, only entries that did can have become nearer, and the part is
compared with those alone; a part whose entry moved is compared with all. Either
way the result is that of a full comparison, ties going to the entry of lower
number.

Every round is one pass over the vectors. It also adds up the parts of each
entry, task by task, so that only these sums reach the driver; their number
depends on the codebooks' size, not on the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from harvestlake.llm.vectors import fitted, matrix
from harvestlake.session import checkpoint_root

PARTS = 8
ENTRIES = 16  # of each codebook; at most 256
ROUNDS = 6


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is given and all its components are finite numbers."""
    return F.coalesce(F.forall(vector.cast("array<double>"), lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def _distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each entry."""
    return ((rows[:, None, :] - entries) ** 2).sum(-1)


def assign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring the codes and distances of one part position up to date with its codebook, in place.

    ``moved`` tells for each entry whether it changed since the distances were
    computed. If all did, as in the first round, codes and distances may hold
    anything.
    """
    again = moved[codes]
    stay = np.flatnonzero(~again)
    if again.any():
        found = _distances(rows[again], entries)
        codes[again], distances[again] = found.argmin(1), found.min(1)
    if len(stay) and moved.any():
        candidates = np.flatnonzero(moved)
        found = _distances(rows[stay], entries[candidates])
        code, distance = candidates[found.argmin(1)], found.min(1)
        nearer = (distance < distances[stay]) | ((distance == distances[stay]) & (code < codes[stay]))
        codes[stay[nearer]], distances[stay[nearer]] = code[nearer], distance[nearer]


def _sums(rows: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """For each entry its parts' componentwise sums and, last, their number."""
    own = (codes == np.arange(entries)[:, None]).astype("int64")
    return np.column_stack([own @ rows, own.sum(1)])


def _round(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Assign all parts anew. Each task adds one row that holds only its ``sums``."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), "int64")
        fields: list[pa.Field] = []
        for batch in batches:
            fields = [f.with_nullable(True) for f in batch.schema]
            rows = fitted(matrix(batch["vector"]), parts * width).astype("int64").reshape(-1, parts, width)
            codes = matrix(batch["codes"]).astype("int64").reshape(-1, parts)
            distances = matrix(batch["distances"]).astype("int64").reshape(-1, parts)
            for j in range(parts):
                assign(rows[:, j], books[j], moved[j], codes[:, j], distances[:, j])
                total[j] += _sums(rows[:, j], codes[:, j], entries)
            offsets = np.arange(len(rows) + 1, dtype="int32") * parts
            changed = {"codes": codes, "distances": distances}
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, changed[f.name].ravel()).cast(f.type)
                                              if f.name in changed else batch[f.name] for f in fields], schema=pa.schema(fields))
        if fields:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], f.type) if f.name == "sums" else pa.nulls(1, f.type)
                                              for f in fields], schema=pa.schema(fields))

    schema = StructType([StructField(f.name, f.dataType) for f in state.schema])
    return state.where("sums is null").mapInArrow(run, schema).checkpoint()


def compress_vectors(vectors: DataFrame, keep: Sequence[str] = ("vec_id",), vec_id: str = "vec_id", vector: str = "vector",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The ``keep`` columns of each vector with its ``codes`` and ``error``, and the codebooks (part, entry, component).

    Vectors have whole-number components and are cut into equal consecutive
    parts. Shorter vectors, and those that can't be cut evenly, are filled up
    with zeros. Codebooks start as the parts of the vectors of lowest id, those
    without an id last; of equal ids the lower vector comes first, so reruns
    agree. With fewer vectors than ``entries`` the codebooks are shorter, and
    with none they are empty. An entry that no part is nearest to stays as it
    is. ``error`` is the sum of the parts' squared distances; components so large
    that it might not fit a bigint are cut to the greatest that do. A null vector
    is left out; repeated rows stay and count each time.
    """
    checkpoint_root(vectors.sparkSession)
    given = vectors.where(vectors[vector].isNotNull())
    width = -(-(given.agg(F.max(F.size(vector))).first()[0] or 0) // parts)
    most = math.isqrt((1 << 60) // max(width * parts, 1))
    rows = given.select(
        F.struct(*keep).alias("own"), F.transform(vector, lambda x: F.greatest(F.least(x.cast("bigint"), F.lit(most)), F.lit(-most))).alias("vector"),
        F.array_repeat(F.lit(0), parts).alias("codes"), F.array_repeat(F.lit(0).cast("bigint"), parts).alias("distances"),
        F.lit(None).cast("array<bigint>").alias("sums"), vectors[vec_id].alias("id"))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.zeros((parts, len(first), width), "int64")
    for i, row in enumerate(first):
        books[:, i] = np.pad(np.array(row.vector, "int64"), (0, parts * width - len(row.vector))).reshape(parts, width)
    state, moved = rows.drop("id"), np.ones(books.shape[:2], bool)
    if not first:
        return _result(state), books
    for _ in range(rounds):
        state = _round(state, books, moved)
        sums = state.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n"))
        totals = np.zeros(books.size + moved.size, "int64")
        for row in sums.collect():  # as many as the codebooks have components
            totals[row.pos] = row.n
        totals = totals.reshape(parts, len(first), width + 1)
        counts = totals[..., -1:]
        means = np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books)
        moved, books = (means != books).any(-1), means
        if not moved.any():  # nothing would change in further rounds
            return _result(state), books
    return _result(_round(state, books, moved)), books


def _result(state: DataFrame) -> DataFrame:
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, d: total + d)
    return state.where("sums is null").select("own.*", "codes", error.alias("error"))
