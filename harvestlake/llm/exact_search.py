"""Exact top-k search by columnar branch and bound.

Candidates lie in vertical layout, one row of a matrix per dimension. Scores are
accumulated some dimensions at a time. After each block of dimensions the rest
of a score is at most the product of the two vectors' remaining lengths
(Cauchy-Schwarz); candidates that can't reach the query's k-th best score even so
are dropped, and the survivors are compacted for the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from harvestlake.llm.vectors import as_batches, fitted, matrix, search_in_blocks

DIMENSIONS = 8  # per block
CANDIDATES = 8192  # per vertical block
QUERIES = 256  # whose first partial scores are computed together
LEVELS = 256
_MOST = 2**63 - 1


class TopK:
    """The best scores of every query so far, with the ids they belong to."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.vectors = vectors
        self.cuts = list(range(0, vectors.shape[1], DIMENSIONS)) + [vectors.shape[1]]
        self.rest = _remaining_lengths(vectors.T, self.cuts)
        self.scores = [np.empty(0, "int64")] * len(ids)
        self.found = [np.empty(0, "int64")] * len(ids)

    def add(self, ids: np.ndarray, columns: np.ndarray) -> None:
        """Search one block of candidates, given as one row per dimension."""
        rest = _remaining_lengths(columns, self.cuts)
        first = self.cuts[1]
        for start in range(0, len(self.ids), QUERIES):
            partial = self.vectors[start:start + QUERIES, :first] @ columns[:first]
            for i, scores in enumerate(partial, start):
                self._search(i, scores, ids, columns, rest)

    def _search(self, i: int, scores: np.ndarray, ids: np.ndarray, columns: np.ndarray, rest: np.ndarray) -> None:
        query, alive = self.vectors[i], np.flatnonzero(ids != self.ids[i])
        scores = scores[alive]
        most = self.rest[0, i] * rest[0].max(initial=0)  # no sum of products exceeds it
        exact = most < 2**53  # if not, sums are rounded, and survivors are scored again in whole numbers
        room = 1e-3 if exact else 1e-9 * most
        if len(self.scores[i]) == self.k:
            least = self.scores[i][-1]
        elif len(alive) > self.k:  # the exact scores of a few promising candidates give a first bound
            likely = alive[np.argpartition(-scores, self.k)[:4 * self.k] if len(alive) > 4 * self.k else slice(None)]
            least = np.sort(query @ columns[:, likely])[-self.k]
        else:
            least = -np.inf
        for j in range(1, len(self.cuts) - 1):
            # The lengths are rounded, so the bound gets a little room. What is too large to compare stays.
            keep = ~(scores + self.rest[j, i] * rest[j, alive] * (1 + 1e-9) + room < min(least, _MOST))
            alive, scores = alive[keep], scores[keep]
            if not len(alive):
                return
            a, b = self.cuts[j], self.cuts[j + 1]
            scores = scores + query[a:b] @ columns[a:b, alive]
        scores = scores.astype("int64") if exact else _whole_scores(query, columns[:, alive])
        scores = np.concatenate([self.scores[i], scores])
        found = np.concatenate([self.found[i], ids[alive]])
        order = np.lexsort((found, -scores))[:self.k]
        self.scores[i], self.found[i] = scores[order], found[order]


def _whole_scores(query: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers of any size, cut to what a long can hold."""
    whole = [int(x) for x in query]
    sums = (sum(a * int(b) for a, b in zip(whole, column)) for column in columns.T)
    return np.array([max(-_MOST, min(_MOST, x)) for x in sums], "int64")


def _levels_of(vectors: np.ndarray, levels: int) -> np.ndarray:
    return np.nan_to_num(np.floor(levels * vectors))  # the largest double stands for anything above it


def _remaining_lengths(columns: np.ndarray, cuts: list[int]) -> np.ndarray:
    """For each cut and each vector, the length of its part from there on."""
    return np.sqrt(np.stack([(columns[cut:] ** 2).sum(0) for cut in cuts]))


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, levels: int = LEVELS) -> DataFrame:
    """The ``k`` candidates of greatest integer inner product with every query.

    Both tables have (vec_id, vector) as :func:`usable_vectors` gives them; each
    component x counts as floor(levels * x). A query's own id is no candidate.
    Returns (query_id, rank from 1, vec_id, score), ties to the smaller vec_id,
    and fewer rows where there are fewer candidates. Repeated candidate rows
    count each time; missing components count as 0. Scores are exact; those that a
    long can't hold become its limit.

    All candidates are scanned where they lie, once for each block of queries;
    only the best of each task are shuffled.
    """
    def search(sent: Broadcast) -> DataFrame:
        def best(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, vectors = sent.value
            if not len(ids):
                return
            top = TopK(ids, _levels_of(vectors, levels), k)
            for part in as_batches(rows, CANDIDATES):
                columns = _levels_of(fitted(matrix(part["vector"]), vectors.shape[1]), levels).T
                top.add(part["vec_id"].to_numpy(), np.ascontiguousarray(columns))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids, [len(x) for x in top.found]), pa.int64()),
                pa.array(np.concatenate(top.found), pa.int64()),
                pa.array(np.concatenate(top.scores), pa.int64())], ["query_id", "vec_id", "score"])

        return candidates.mapInArrow(best, "query_id bigint, vec_id bigint, score bigint")

    return search_in_blocks(queries, k, search)
