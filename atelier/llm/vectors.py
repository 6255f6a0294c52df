"""Vectors in packed blocks, and searches of every query block in every shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_SHARDS, SHARD_ROWS, QUERY_ROWS = 16, 1 << 15, 1024
RESULT = "query_id long, vec_id long, score {}"
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def usable(vectors: DataFrame, *, nonzero: bool = False) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of vectors whose components are all finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.selectExpr("vec_id", "CAST(embedding AS array<double>) AS embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.where(F.exists("embedding", lambda x: x != 0)) if nonzero else rows


def shards_for(rows: int, shard_rows: int = SHARD_ROWS) -> int:
    return max(LEAST_SHARDS, -(-rows // shard_rows))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as one row per vector."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _packed(table: pa.Table) -> pa.Table:
    if "node" in table.column_names:
        table = table.sort_by("node")
    rest = table.column("links").to_pylist() if "links" in table.column_names else []
    return pa.table(
        {
            "part": table.column("part")[:1],
            "ids": [table.column("vec_id").to_numpy().astype("<i8").tobytes()],
            "rows": [np.ascontiguousarray(matrix(table.column("embedding")), "<f8").tobytes()],
            "links": [b"".join(rest)],
        }
    )


def packed(rows: DataFrame) -> DataFrame:
    """One row per ``part`` of ``rows(part, vec_id, embedding[, node, links])``, with everything in it as bytes, by node."""
    return rows.groupBy("part").applyInArrow(_packed, "part long, ids binary, rows binary, links binary")


def search(shards: DataFrame, queries: DataFrame, find: Search, k: int, score: str) -> DataFrame:
    """Search every packed query block in every packed shard and merge the shards' best ``k``.

    ``find`` gets the queries' ids and rows, the shard's ids and rows, and its
    links, and yields each query's number with the ids and scores it found.
    Returns ``query_id, rank, vec_id, score``, best first, ties to smaller ids.
    A shard is read once, and the query blocks pass by it one after the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for row in range(batch.num_rows):
                ids, rows = (np.frombuffer(batch.column(c)[row].as_py(), kind) for c, kind in (("ids", "<i8"), ("rows", "<f8")))
                rows = rows.reshape(len(ids), -1)
                if not batch.column("block")[row].is_valid:
                    shard = ids, rows, batch.column("links")[row].as_py()
                elif shard:
                    found = [*find(ids, rows, *shard)]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "query_id": np.repeat(ids[[q for q, _, _ in found]], [len(i) for _, i, _ in found]),
                            "vec_id": np.concatenate([i for _, i, _ in found]),
                            "score": np.concatenate([s for _, _, s in found]),
                        }
                    )

    last = shards.agg(F.max("part")).first()[0] or 0
    blocks = queries.selectExpr(f"explode(sequence(0L, {last}L)) AS part", "part AS block", "ids", "rows", "links")
    placed = shards.selectExpr("part", "CAST(null AS long) AS block", "ids", "rows", "links").union(blocks)
    placed = placed.repartitionById(last + 1, F.col("part").cast("int")).sortWithinPartitions(F.asc_nulls_first("block"))
    found = placed.select("block", "ids", "rows", "links").mapInArrow(run, RESULT.format(score))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def query_blocks(queries: DataFrame) -> DataFrame:
    """Queries packed into blocks of about ``QUERY_ROWS``."""
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    return packed(queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long")))
