"""Cutting a corpus into shards of equal size whose documents resemble each other.

The documents' metadata span a space, with one dimension for each column. It is
cut in two along the dimension in which its documents lie furthest apart, at the
point that gives both sides their share of the bytes, and each side is cut again
until a part is worth one shard. Every step finds the cuts of all parts at once,
by adding up bytes in cells and looking closer at the cell that holds the cut.
Only the cuts reach the Spark driver, one fewer than there are shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.storage import stored

#: A key is a place in its dimension (30 bits), then part of the text's checksum and of a hash of the id, to tell equal places apart.
PLACE_BITS, TEXT_BITS, ID_BITS = 30, 16, 16
CELL_BITS = 10
#: A cut may be off by this share of a shard.
TOLERANCE = 0.001
PER_DOCUMENT = 16


class Part(NamedTuple):
    """A region that ``shards`` shards from ``first`` on share; once cut, its sides are parts ``sides`` and ``sides + 1``."""

    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    sides: int = -1


class Search(NamedTuple):
    """Where a part's cut lies: between two keys of a dimension, with so many bytes between the lower one and the cut."""

    dimension: int
    low: int
    high: int
    bytes: float


def _located(parts: list[Part], searches: dict[int, Search]):
    """A function of the keys that gives each document's part, and its cell there if it lies where a cut is searched (else -1)."""
    dimension, cut, sides = (np.array([getattr(p, name) for p in parts], np.int64) for name in ("dimension", "cut", "sides"))
    nowhere = Search(0, 1, 0, 0)
    searched, low, high = (np.array([getattr(searches.get(i, nowhere), name) for i in range(len(parts))], np.int64) for name in ("dimension", "low", "high"))
    shift = np.array([max(0, int(span).bit_length() - CELL_BITS) for span in np.maximum(high - low, 0)], np.int64)

    @F.arrow_udf("struct<part:int,key:bigint,cell:int>")
    def locate(*keys: pa.Array) -> pa.Array:
        table = np.stack([key.to_numpy(zero_copy_only=False) for key in keys])
        part, moving = np.zeros(table.shape[1], np.int64), np.arange(table.shape[1])
        while len(moving := moving[sides[part[moving]] >= 0]):
            at = part[moving]
            part[moving] = sides[at] + (table[dimension[at], moving] >= cut[at])
        key = table[searched[part], np.arange(len(part))]
        inside = (key >= low[part]) & (key <= high[part])
        cell = np.where(inside, (key - low[part]) >> shift[part], -1)
        return pa.StructArray.from_arrays([pa.array(part, pa.int32()), pa.array(key), pa.array(cell, pa.int32())], ["part", "key", "cell"])

    return locate


def _keys(documents: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """A key for each dimension. Numbers lie by value; other values have no order and get places by their hash. Nulls come first."""
    numbers = {d: F.col(d).cast("double") for d in dimensions if isinstance(documents.schema[d].dataType, T.NumericType)}
    numbers = {d: F.when(F.abs(value) < float("inf"), value) for d, value in numbers.items()}
    ends = documents.agg(F.lit(0), *[f(value) for value in numbers.values() for f in (F.min, F.max)]).first()[1:]
    last = (1 << PLACE_BITS) - 1
    places = {d: 1 + F.pmod(F.xxhash64(d), F.lit(last)) for d in dimensions}
    for i, (d, value) in enumerate(numbers.items()):
        low, high = ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0
        places[d] = 1 + F.floor((value / 2 - low / 2) / max(high / 2 - low / 2, 1e-300) * (last - 1))
    text = F.shiftright(F.crc32(F.coalesce(F.col("text").cast("string"), F.lit(""))), 32 - TEXT_BITS)
    tie = F.shiftleft(text, ID_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS))
    return [F.shiftleft(F.coalesce(F.when(F.col(d).isNotNull(), places[d]), F.lit(0)).cast("long"), TEXT_BITS + ID_BITS) + tie for d in dimensions]


def _cut(rows: DataFrame, keys: list[str], parts: list[Part], tolerance: float) -> list[Part]:
    """Cut every part that is worth several shards."""
    spans = [f(key).alias(f"{f.__name__}_{key}") for key in keys for f in (F.min, F.max)]
    found = rows.withColumn("at", _located(parts, {})(*keys)).groupBy("at.part").agg(F.sum("size").alias("size"), *spans).collect()
    searches = {}
    for row in found:
        part = parts[row["part"]]
        if part.shards > 1:
            widest = max(range(len(keys)), key=lambda d: row[f"max_{keys[d]}"] - row[f"min_{keys[d]}"])
            low, high = row[f"min_{keys[widest]}"], row[f"max_{keys[widest]}"]
            searches[row["part"]] = Search(widest, low, high, row["size"] * (part.shards // 2) / part.shards)

    cuts = {}
    before = Window.partitionBy("part").orderBy("cell")
    while searches:
        cells = rows.select("size", _located(parts, searches)(*keys).alias("at")).select("size", "at.*").where("cell >= 0")
        cells = cells.groupBy("part", "cell").agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        cells = cells.withColumn("before", F.sum("size").over(before) - F.col("size"))
        aims = F.element_at(F.create_map(*[F.lit(x) for i, s in searches.items() for x in (i, float(s.bytes))]), F.col("part"))
        holding = cells.where(F.col("before") <= aims).groupBy("part").agg(F.max_by(F.struct("before", "size", "low", "high"), "cell").alias("cell")).select("part", "cell.*")
        closer = {}
        for row in holding.collect():
            search = searches[row["part"]]
            under, over = search.bytes - row["before"], row["before"] + row["size"] - search.bytes
            if min(under, over) <= tolerance or row["low"] == row["high"]:
                cuts[row["part"]] = (search.dimension, row["low"] if under <= over else row["high"] + 1)
            else:
                closer[row["part"]] = Search(search.dimension, row["low"], row["high"], under)
        searches = closer

    parts = list(parts)
    for i, part in enumerate(parts[:]):
        if part.sides < 0 and part.shards > 1:
            dimension, cut = cuts.get(i, (0, 0))
            half = part.shards // 2
            parts[i] = part._replace(dimension=dimension, cut=cut, sides=len(parts))
            parts += [Part(part.first, half), Part(part.first + half, part.shards - half)]
    return parts


class Shards:
    """A plan of shards, which tells the shard of every document of the corpus that it was made for."""

    def __init__(self, keys: list[Column], parts: list[Part]):
        self.keys, self.parts = keys, parts

    def shard(self, *keys: Column | str) -> Column:
        """The shard as a column of the documents, or of a table that holds their ``keys``."""
        first = F.array(*[F.lit(p.first) for p in self.parts])
        return F.element_at(first, _located(self.parts, {})(*(keys or self.keys))["part"] + 1)


def document_size() -> Column:
    """The UTF-8 bytes of a document's text and a fixed amount for the rest of its row."""
    return (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + PER_DOCUMENT).cast("long")


def _planned(documents: DataFrame, shards: int, dimensions: Sequence[str]) -> tuple[DataFrame, Shards]:
    names, columns = [f"key_{i}" for i in range(len(dimensions))], _keys(documents, dimensions)
    checksum = F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = stored(documents.select("doc_id", document_size().alias("size"), checksum.alias("text_crc32"), *[c.alias(n) for c, n in zip(columns, names)]))
    tolerance = TOLERANCE * (rows.agg(F.sum("size")).first()[0] or 0) / shards
    parts = [Part(0, shards)]
    while any(part.sides < 0 and part.shards > 1 for part in parts):
        parts = _cut(rows, names, parts, tolerance)
    plan = Shards(columns, parts)
    return rows.select("doc_id", "size", "text_crc32", plan.shard(*names).alias("shard")), plan


def assign_shards(documents: DataFrame, *, shards: int, dimensions: Sequence[str] = ("source", "lang", "n_chars")) -> DataFrame:
    """Give every document a place in one of ``shards`` shards of nearly equal size.

    Takes ``documents(doc_id, text)`` with the metadata columns ``dimensions``;
    other columns are ignored. A document weighs the UTF-8 bytes of its text (null:
    none) and 16 more. Shards differ by hardly more than their largest document;
    only rows that repeat an id and a text can't be told apart and stay together.
    Documents with equal metadata lie together too, except where a cut must go
    through them; then copies of a text stay together if they can. Null metadata
    count as a value of their own. Returns ``doc_id, size, text_crc32, shard, slot``,
    where ``slot`` numbers the documents of a shard from 0. An empty table gives an
    empty result.
    """
    rows, _ = _planned(documents, shards, dimensions)
    # Stored, so that places in a piece of the table hold for all that follows.
    placed = stored(rows.select("*", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("row")))
    before = Window.partitionBy("shard").orderBy("piece")
    pieces = placed.groupBy("shard", "piece").count().select("shard", "piece", (F.sum("count").over(before) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("row"))
    slots = placed.withColumn("number", number).join(pieces, ["shard", "piece"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))


def write_shards(documents: DataFrame, folder: str, *, shards: int, dimensions: Sequence[str] = ("source", "lang", "n_chars")) -> None:
    """Write the documents, with all their columns, to a new folder that has a folder for each shard. A column ``shard`` is replaced."""
    _, plan = _planned(documents, shards, dimensions)
    documents.withColumn("shard", plan.shard()).hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
