"""Approximate nearest neighbours by NN-descent and greedy graph search.

Every vector starts with random neighbours in its shard. Joins then bring it the
neighbours of its neighbours, and it keeps the nearest, until hardly any list
changes. A query walks the finished graph of every shard: it keeps a list of the
nearest vectors seen and looks next at the neighbours of the best one not yet
expanded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.storage import stored
from atelier.llm.vectors import matrix, packed, query_blocks, search, shards_for, usable

NEIGHBOURS = 20
PASSES, SETTLED = 8, 0.02
ENTRIES, BEAM, EXPANDED = 64, 96, 4
#: A walk looks at a fixed number of nodes, so it finds less in larger graphs.
GRAPH_ROWS = 1 << 13
_CHUNK = 256
LISTS = "part long, node int, neighbours array<int>, changed long"


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _nearest(nodes: np.ndarray, candidates: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest distinct candidates of each node, best first; -1 where there are fewer."""
    candidates = np.sort(candidates, axis=1)
    near = (rows[candidates] @ rows[nodes][:, :, None])[:, :, 0]
    near[candidates == nodes[:, None]] = -np.inf
    near[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -np.inf
    near[candidates < 0] = -np.inf
    order = np.argsort(-near, axis=1, kind="stable")[:, :k]
    chosen = np.take_along_axis(candidates, order, axis=1)
    chosen[np.take_along_axis(near, order, axis=1) == -np.inf] = -1
    return chosen


def _improve(_: tuple, vectors: pa.Table, hops: pa.Table) -> pa.Table:
    """Keep each node's nearest among its neighbours and those that the join brought."""
    order = np.argsort(vectors.column("node").to_numpy())
    rows = _unit(matrix(vectors.column("embedding"))[order])
    node = hops.column("node").to_numpy()
    found = hops.column("found").combine_chunks()
    lengths = np.diff(found.offsets.to_numpy())
    owner, reached = np.repeat(node, lengths), found.flatten().to_numpy()
    order = np.argsort(owner, kind="stable")
    owner, reached = owner[order], reached[order]
    nodes, first, counts = np.unique(owner, return_index=True, return_counts=True)
    own = hops.filter(hops.column("own"))
    old = np.full((len(rows), NEIGHBOURS), -1)
    for at, before in zip(own.column("node").to_pylist(), own.column("found").to_pylist()):
        old[at, : len(before)] = before
    lists, changed = [], []
    for begin in range(0, len(nodes), _CHUNK):
        part = slice(begin, begin + _CHUNK)
        candidates = np.full((len(nodes[part]), counts[part].max()), -1)
        inside = np.arange(candidates.shape[1]) < counts[part][:, None]
        candidates[inside] = reached[first[begin] : first[begin] + counts[part].sum()]
        chosen = _nearest(nodes[part], candidates, rows, NEIGHBOURS)
        known = (chosen[:, :, None] == old[nodes[part]][:, None, :]).any(axis=2)
        changed.append((~known & (chosen >= 0)).sum(axis=1))
        lists += [row[row >= 0] for row in chosen]
    part = np.full(len(nodes), vectors.column("part")[0].as_py())
    return pa.table({"part": part, "node": nodes, "neighbours": pa.array(lists, pa.list_(pa.int32())), "changed": np.concatenate(changed)})


def neighbour_graph(vectors: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """Shards of ``vectors`` with numbered nodes, and each node's list of near nodes."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(shards_for(rows, GRAPH_ROWS))).cast("long")
    place = Window.partitionBy("part").orderBy("vec_id")
    nodes = stored(vectors.withColumn("part", part).withColumn("node", (F.row_number().over(place) - 1)))
    sizes = nodes.groupBy("part").agg(F.count("*").alias("size"))
    chance = F.transform(F.sequence(F.lit(1), F.lit(NEIGHBOURS)), lambda i: F.pmod(F.xxhash64("part", "node", i), F.col("size")).cast("int"))
    lists = stored(nodes.join(sizes, "part").select("part", "node", F.array_distinct(chance).alias("neighbours")))
    for _ in range(PASSES):
        forward = lists.select("part", "node", F.explode("neighbours").alias("via"))
        backward = forward.select("part", F.col("via").alias("node"), F.col("node").alias("via"))
        last = Window.partitionBy("part", "node").orderBy(F.xxhash64("via"))
        backward = backward.withColumn("place", F.row_number().over(last)).where(F.col("place") <= NEIGHBOURS // 2).drop("place")
        near = lists.select("part", F.col("node").alias("via"), F.col("neighbours").alias("found"))
        hops = forward.union(backward).distinct().join(near, ["part", "via"]).select("part", "node", "found", F.lit(False).alias("own"))
        own = lists.select("part", "node", F.col("neighbours").alias("found"), F.lit(True).alias("own"))
        grouped = nodes.groupBy("part").cogroup(hops.union(own).groupBy("part"))
        lists = stored(grouped.applyInArrow(_improve, LISTS))
        changed, kept = lists.agg(F.sum("changed"), F.sum(F.size("neighbours"))).first()
        if (changed or 0) <= SETTLED * (kept or 0):
            break
    return nodes, lists


def _walk(queries: np.ndarray, rows: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The nodes nearest to each query that a greedy walk over the links finds, -1 where there are fewer."""
    count, size = len(queries), len(rows)
    line = np.arange(count)[:, None]
    entries = np.unique(np.linspace(0, size - 1, ENTRIES).astype(np.int64))
    seen = np.zeros((count, size + 1), bool)
    seen[:, entries] = seen[:, size] = True
    beam = np.full((count, BEAM), size)
    near = np.full((count, BEAM), -np.inf, np.float32)
    beam[:, : len(entries)], near[:, : len(entries)] = entries, queries @ rows[entries].T
    done = near == -np.inf
    while not done.all():
        rank = np.argsort(np.where(done, np.inf, -near), axis=1)[:, :EXPANDED]
        fresh = ~done[line, rank]
        done[line, rank] = True
        reached = np.where(fresh[:, :, None], links[np.minimum(beam[line, rank], size - 1)], size).reshape(count, -1)
        reached.sort(axis=1)
        reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = size
        reached[seen[line, reached]] = size
        seen[line, reached] = True
        found = (rows[np.minimum(reached, size - 1)] @ queries[:, :, None])[:, :, 0]
        found[reached == size] = -np.inf
        beam, near = np.concatenate([beam, reached], axis=1), np.concatenate([near, found], axis=1)
        done = np.concatenate([done, found == -np.inf], axis=1)
        best = np.argpartition(-near, BEAM - 1, axis=1)[:, :BEAM]
        beam, near, done = beam[line, best], near[line, best], done[line, best]
    return np.where(near == -np.inf, -1, beam)


def _both_ways(links: np.ndarray) -> np.ndarray:
    """Each node's links and as many of those that lead to it; the node count where there are fewer."""
    size, width = links.shape
    target, source = links.T.reshape(-1), np.tile(np.arange(size), width)
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    kept = (place < width) & (target < size)
    back = np.full((size, width), size)
    back[target[kept], place[kept]] = source[kept]
    return np.concatenate([links, back], axis=1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 5) -> DataFrame:
    """For each query, about the ``k`` other vectors with the largest cosine.

    Both tables have ``vec_id`` and ``embedding`` of one common length; other
    columns are ignored. Vectors that are null or zero or hold a null or non-finite
    component take no part, and a query never finds rows with its own id. Returns
    ``query_id, rank, vec_id, score``; the score is the exact cosine in double
    precision, ties go to smaller ids, and there are fewer than ``k`` rows if there
    are no more vectors. Every vector is in the graph.
    """

    def find(query_ids: np.ndarray, query_rows: np.ndarray, ids: np.ndarray, rows: np.ndarray, links: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        graph = np.frombuffer(links, "<i4").reshape(len(ids), NEIGHBOURS).astype(np.int64)
        reached = _walk(_unit(query_rows), _unit(rows), _both_ways(np.where(graph < 0, len(ids), graph)))
        norms, query_norms = np.sqrt((rows * rows).sum(axis=1)), np.sqrt((query_rows * query_rows).sum(axis=1))
        for number, at in enumerate(reached):
            at = at[at >= 0]
            at = at[ids[at] != query_ids[number]]
            scores = (rows[at] * query_rows[number]).sum(axis=1) / (norms[at] * query_norms[number])
            order = np.lexsort((ids[at], -scores))[:k]
            yield number, ids[at[order]], scores[order]

    rows = usable(vectors, nonzero=True)
    nodes, lists = neighbour_graph(rows, vectors.count())
    padded = F.slice(F.concat("neighbours", F.array_repeat(F.lit(-1), NEIGHBOURS)), 1, NEIGHBOURS)
    links = lists.select("part", "node", padded.alias("links"))
    graph = nodes.join(links, ["part", "node"])
    shards = stored(_with_links(graph))
    return search(shards, stored(query_blocks(usable(queries, nonzero=True))), find, k, "double")


def _with_links(graph: DataFrame) -> DataFrame:
    """Packed shards whose rows and links are in node order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [row.astype("<i4").tobytes() for row in matrix(batch.column("links"))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("part", "node", "vec_id", "embedding")] + [pa.array(links, pa.binary())], ["part", "node", "vec_id", "embedding", "links"])

    rows = graph.select("part", "node", "vec_id", "embedding", "links").mapInArrow(encode, "part long, node int, vec_id long, embedding array<double>, links binary")
    return packed(rows)
