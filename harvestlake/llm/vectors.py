"""Vector columns as matrices, and searches of a stated query set against all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.session import checkpoint_root

#: Queries that travel to the executors at a time; with them, memory is bounded for any number of queries.
QUERY_ROWS = 50_000

Queries = tuple[np.ndarray, np.ndarray]  # ids and one row for each vector


def usable_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) of all rows whose vector isn't null and holds only finite numbers."""
    values = df[vector].cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(df[vec_id].cast("bigint").alias("vec_id"), values.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix of at least one column; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    flat, width = vectors.flatten().to_numpy(zero_copy_only=False), int(lengths.max(initial=1))
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def fitted(rows: np.ndarray, width: int) -> np.ndarray:
    """The matrix with exactly ``width`` columns, cut or filled up with zeros."""
    return rows[:, :width] if rows.shape[1] >= width else np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def search_in_blocks(queries: DataFrame, k: int,
                     search: Callable[[Broadcast], DataFrame], query_rows: int = QUERY_ROWS) -> DataFrame:
    """The best ``k`` answers to every query: (query_id, rank, vec_id, score), ties to the smaller vec_id.

    ``search`` takes a broadcast block of queries, at most about ``query_rows``
    of them, and returns candidates (query_id, vec_id, score) found by scanning
    all rows; its results are stored before the next block is sent. Queries that
    repeat an id are asked once, with the least of their vectors.
    """
    spark = queries.sparkSession
    checkpoint_root(spark)
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint()
    blocks = max(1, -(-asked.count() // query_rows))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast((part["vec_id"].to_numpy(), matrix(part["vector"])))
        found = search(sent).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        answers.append(found.select("query_id", "rank", "vec_id", "score").checkpoint())
        sent.destroy()
    return reduce(DataFrame.union, answers)


def as_batches(rows: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of ``size`` rows; the last may have fewer."""
    held, n = [], 0
    for batch in rows:
        while batch.num_rows:
            part = batch.slice(0, size - n)
            held.append(part)
            n += part.num_rows
            batch = batch.slice(part.num_rows)
            if n == size:
                yield pa.Table.from_batches(held)
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)
