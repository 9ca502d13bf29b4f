"""Approximate nearest neighbours by cosine, over robust-pruned directed graphs.

The vectors are indexed in shards of bounded size. In a shard every vector is a
node. A greedy beam search from a central node proposes neighbours for it;
pruning walks them from near to far and drops each one that lies much nearer to
a neighbour already kept than to the node itself, so the kept edges point in
different directions. A query runs the same beam search in every shard, and the
best answers of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from harvestlake.llm.vectors import as_batches, fitted, matrix, search_in_blocks
from harvestlake.session import checkpoint_root

SHARD_ROWS = 8192
EDGES = 24
BUILD_BEAM = 40
SEARCH_BEAM = 96
RELAX = 1.2  # how much nearer another neighbour must be to make an edge redundant
_BATCH = 512
_EXPAND = 4  # beam entries whose edges are followed in one step
_FLOOR = np.float32(-np.inf)


def beam_search(queries: np.ndarray, points: np.ndarray, edges: np.ndarray, entry: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk all queries through the graph at once: for each, the ids and similarities of the best nodes met.

    ``edges`` names missing neighbours by the number of points; ``points`` has a
    row of zeros there. Missing answers have that id and similarity -inf.
    """
    none, rows = len(points) - 1, np.arange(len(queries))[:, None]
    step = np.arange(_EXPAND * edges.shape[1], dtype="int32")
    met = np.full((len(queries), none + 1), -1, "int32")  # the place where a node was met last; -1: not yet
    met[:, none] = met[:, entry] = len(step)
    ids = np.full((len(queries), beam), none)
    near = np.full((len(queries), beam), _FLOOR)
    fresh = np.zeros((len(queries), beam), bool)
    ids[:, 0], near[:, 0], fresh[:, 0] = entry, queries @ points[entry], True
    while (going := np.flatnonzero(fresh.any(1))).size:
        row = rows[:len(going)]
        open_near = np.where(fresh[going], near[going], _FLOOR)
        best = np.argpartition(-open_near, _EXPAND - 1, axis=1)[:, :_EXPAND]
        usable = open_near[row, best] > _FLOOR
        fresh[going[:, None], best] = False
        found = np.where(usable[:, :, None], edges[ids[going[:, None], best]], none).reshape(len(going), -1)
        new = met[going[:, None], found] < 0
        met[going[:, None], found] = np.where(new, step, len(step))
        new &= met[going[:, None], found] == step  # a node reached twice in one step counts once
        found = np.where(new, found, none)
        reached = np.matmul(points[found], queries[going][:, :, None])[:, :, 0]
        reached[~new] = _FLOOR
        every = np.concatenate([near[going], reached], axis=1)
        best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        near[going] = every[row, best]
        ids[going] = np.concatenate([ids[going], found], axis=1)[row, best]
        fresh[going] = np.concatenate([fresh[going], new], axis=1)[row, best]
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def prune(nodes: np.ndarray, proposed: np.ndarray, points: np.ndarray, keep: int, relax: float) -> np.ndarray:
    """Up to ``keep`` diverse neighbours for each node out of its proposed ones; the rest is filled with the missing id."""
    none, rows = len(points) - 1, np.arange(len(nodes))
    vectors = points[proposed]
    away = 2 - 2 * np.matmul(vectors, points[nodes][:, :, None])[:, :, 0]
    away[(proposed == none) | (proposed == nodes[:, None])] = np.inf
    apart = 2 - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    kept = np.full((len(nodes), keep), none)
    for i in range(keep):
        nearest = away.argmin(1)
        usable = away[rows, nearest] < np.inf
        if not usable.any():
            break
        kept[usable, i] = proposed[rows, nearest][usable]
        away[relax * apart[rows, nearest] <= away] = np.inf
        away[rows, nearest] = np.inf
    return kept


def _link_back(nodes: np.ndarray, edges: np.ndarray, points: np.ndarray, relax: float) -> None:
    """Give every neighbour of the nodes an edge back, pruning where there are too many."""
    none, room = len(points) - 1, edges.shape[1]
    to, back = edges[nodes].ravel(), np.repeat(nodes, room)
    to, back = to[to != none], back[to != none]
    while to.size:
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        now = place < room
        incoming = np.full((len(targets), room), none)
        incoming[np.repeat(np.arange(len(targets)), counts)[now], place[now]] = back[now]
        incoming[(incoming[:, :, None] == edges[targets][:, None, :]).any(2)] = none
        proposed = np.sort(np.concatenate([edges[targets], incoming], axis=1), axis=1)  # missing ids go last
        full = proposed[:, room] != none
        edges[targets[~full]] = proposed[~full, :room]
        for part in np.array_split(np.flatnonzero(full), max(1, -(-full.sum() // _BATCH))):
            edges[targets[part]] = prune(targets[part], proposed[part], points, room, relax)
        to, back = to[~now], back[~now]


def build_graph(points: np.ndarray, edges: int = EDGES, beam: int = BUILD_BEAM, relax: float = RELAX,
                seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges and entry node of a graph over unit vectors; ``points`` ends with a row of zeros.

    Nodes enter in random order, in batches no larger than the graph that they
    are searched in; a second pass searches all of them in the finished graph.
    """
    none = len(points) - 1
    graph = np.full((none + 1, edges), none)
    entry = int(np.argmax(points[:none] @ points[:none].mean(0)))
    order = np.random.default_rng(seed).permutation(none)
    order = np.concatenate([[entry], order[order != entry]])
    for strict in (True, False):
        start = 1 if strict else 0
        while start < none:
            nodes = order[start:start + (min(_BATCH, start) if strict else _BATCH)]
            proposed, _ = beam_search(points[nodes], points, graph, entry, beam)
            proposed = np.concatenate([proposed, graph[nodes]], axis=1)
            graph[nodes] = prune(nodes, proposed, points, edges, 1.0 if strict else relax)
            _link_back(nodes, graph, points, relax)
            start += len(nodes)
    return graph, entry


_INDEX = "entry int, width int, ids binary, owners binary, vectors binary, edges binary"


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index every row of (vec_id, vector): one row for each graph of at most ``shard_rows`` vectors.

    Rows are indexed where they are read, without a shuffle. Equal vectors share
    one node, so a vector that is repeated many times doesn't crowd the graph.
    Zero vectors have no direction and are left out.
    """
    def build(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in as_batches(rows, shard_rows):
            ids, vectors = part["vec_id"].to_numpy(), np.ascontiguousarray(matrix(part["vector"]))
            some = vectors.any(1)
            ids, vectors = ids[some], vectors[some]
            if not len(ids):
                continue
            nodes, owners = np.unique(vectors, axis=0, return_inverse=True)
            order = np.lexsort((ids, owners.ravel()))
            graph, entry = build_graph(_unit(nodes))
            row = [entry, nodes.shape[1], ids[order].astype("int64").tobytes(), owners.ravel()[order].astype("int32").tobytes(),
                   nodes.astype("float64").tobytes(), graph.astype("int32").tobytes()]
            kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)],
                                             [c.split()[0] for c in _INDEX.split(", ")])

    checkpoint_root(vectors.sparkSession)
    return vectors.mapInArrow(build, _INDEX).checkpoint()


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Single-precision unit vectors and a last row of zeros."""
    largest = np.abs(vectors).max(1, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)
    scaled = scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)
    return np.concatenate([scaled, np.zeros((1, vectors.shape[1]))]).astype("float32")


def _in_range(vectors: np.ndarray) -> np.ndarray:
    """The vectors times powers of two, which change no cosine, so that products neither overflow nor vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(-1, keepdims=True))[1])


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by cosine: (query_id, rank from 1, vec_id, score).

    ``queries`` has (vec_id, vector) like the indexed table; a query's own id is
    no answer. Scores are computed in double precision from the original
    vectors; ties go to the smaller vec_id. Zero query vectors get no answer.
    """
    def search(sent: Broadcast) -> DataFrame:
        def best(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked, wanted = sent.value
            some = wanted.any(1) if len(asked) else np.zeros(0, bool)
            asked, wanted = asked[some], wanted[some]
            for batch in rows:
                for shard in batch.to_pylist():
                    yield from _search_shard(shard, asked, wanted, k, beam)

        return index.mapInArrow(best, "query_id bigint, vec_id bigint, score double")

    return search_in_blocks(queries, k, search)


def _search_shard(shard: dict, asked: np.ndarray, wanted: np.ndarray, k: int, beam: int) -> Iterator[pa.RecordBatch]:
    ids, owners = np.frombuffer(shard["ids"], "int64"), np.frombuffer(shard["owners"], "int32")
    vectors = np.frombuffer(shard["vectors"], "float64").reshape(-1, shard["width"])
    edges = np.frombuffer(shard["edges"], "int32").reshape(len(vectors) + 1, -1)
    points = _unit(vectors)
    # Owners are sorted, and ids within them: the ids of node n start at first[n].
    first = np.searchsorted(owners, np.arange(len(vectors) + 1))
    for start in range(0, len(asked), _BATCH):
        names, rows = asked[start:start + _BATCH], wanted[start:start + _BATCH]
        found, _ = beam_search(fitted(_unit(rows)[:-1], shard["width"]), points, edges, shard["entry"], beam)
        out = []
        for name, row, nodes in zip(names, rows, found):
            nodes = nodes[nodes < len(vectors)][:4 * k]
            near, row = _in_range(vectors[nodes]), _in_range(row)
            width = min(len(row), shard["width"])
            scores = near[:, :width] @ row[:width] / (np.linalg.norm(near, axis=1) * np.linalg.norm(row))
            # A node's least k + 1 ids are enough, as one may be the query itself.
            answers = [(-s, i) for s, n in zip(scores, nodes) for i in ids[first[n]:min(first[n + 1], first[n] + k + 1)] if i != name]
            out += [(name, i, -s) for s, i in sorted(answers)[:k]]
        if out:
            a, b, c = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.float64())],
                                             ["query_id", "vec_id", "score"])
