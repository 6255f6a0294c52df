"""Exact search for the largest inner products, by MaxScore over term postings.

Each vector component is a term, and each shard holds its postings: the term's
value in every vector. A term's share of a score lies between bounds known from
the shard. Terms that can't lift a vector into the best ``k`` even together are
non-essential: the essential postings are traversed in full, and the others are
probed only for vectors that can still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.storage import stored
from atelier.llm.vectors import packed, query_blocks, search, shards_for, usable

PROBED = 4


def _best(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, skip: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of every vector that reaches the ``k``-th best score of the shard."""
    least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    terms = np.argsort(least - most, kind="stable")
    spread = np.append(np.cumsum((most - least)[terms][::-1])[::-1], 0)
    alive = np.flatnonzero(~skip)
    if len(alive) <= k:
        return alive, query @ postings[:, alive]
    lead = max(1, len(terms) // 4)
    partial = query[terms[:lead]] @ postings[terms[:lead]]
    leaders = alive[np.argpartition(partial[alive], len(alive) - k)[-k:]]
    enough = (query @ postings[:, leaders]).min()
    essential = max(lead, int(np.searchsorted(-spread, -(enough - least.sum()), side="right")))
    essential = min(essential, len(terms))
    partial += query[terms[lead:essential]] @ postings[terms[lead:essential]]
    partial = partial[alive]
    rest = np.append(np.cumsum(most[terms][::-1])[::-1], 0)
    for begin in range(essential, len(terms) + PROBED, PROBED):
        able = partial + rest[min(begin, len(terms))] >= enough
        alive, partial = alive[able], partial[able]
        probe = terms[begin : begin + PROBED]
        partial = partial + query[probe] @ postings[np.ix_(probe, alive)]
    return alive, partial


def largest_inner_products(vectors: DataFrame, queries: DataFrame, *, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query, the ``k`` other vectors with the largest integer inner product.

    Both tables have ``vec_id`` and ``embedding`` of one common length; each
    component x counts as ``floor(scale * x)``. Other columns are ignored. Vectors
    that are null or hold a null or non-finite component take no part, and a query
    never finds rows with its own id. Returns ``query_id, rank, vec_id, score``,
    ties to smaller ids; fewer than ``k`` rows if there are no more vectors.
    """

    def whole(rows: DataFrame) -> DataFrame:
        return usable(rows).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))

    def find(query_ids: np.ndarray, query_rows: np.ndarray, ids: np.ndarray, rows: np.ndarray, _: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        postings = np.ascontiguousarray(rows.T)
        if len(postings) * abs(rows).max() * abs(query_rows).max() >= 2**53:
            postings, query_rows = postings.astype(np.int64), query_rows.astype(np.int64)
        low, high = postings.min(axis=1), postings.max(axis=1)
        for number, query in enumerate(query_rows):
            at, scores = _best(query, postings, low, high, ids == query_ids[number], k)
            order = np.lexsort((ids[at], -scores))[:k]
            yield number, ids[at[order]], scores[order].astype(np.int64)

    rows = whole(vectors)
    parts = F.pmod(F.xxhash64("vec_id"), F.lit(shards_for(vectors.count())))
    shards = stored(packed(rows.withColumn("part", parts.cast("long"))))
    return search(shards, stored(query_blocks(whole(queries))), find, k, "long")
