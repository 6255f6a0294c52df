"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document's set holds its distinct word shingles. Equal sets form a class, and
only one document of each class takes part in the search:

1. Every class is posted under each of its signature's coordinate values, and
   the collisions of every value are counted.
2. Two sets similar enough to link agree on at least ``matches`` coordinates (a
   pair misses that with a chance below one in a million). So a class with fewer
   shared values links with nothing, and of the others the ``matches - 1`` most
   common values can be skipped: any pair still meets under a rarer one.
3. The members of short posting lists are paired, and pairs that agree on too
   few coordinates are dropped. Long lists, which only large groups of copies
   have, are tied to one member instead of being paired.
4. What is tied together this way is a family. Its full sets are compared in
   blocks, each block as one matrix product, which returns only the links that
   hold each group together.

No list, family or document is capped. Comparing a family of m different sets
takes m * m / (2 * block * block) tasks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.bitmaps import bitmap, cells_for, holds
from atelier.llm.components import connected_components
from atelier.llm.storage import stored
from atelier.llm.words import FIRST, SECOND, Words, scramble

COORDINATES = 32
SHORT_LIST = 32
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 20
_SLICE = 1 << 15
_FACTORS = scramble(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles, A-Z lower-cased; short texts are one shingle."""
    words = Words((text or b"").lower())
    return np.unique(FIRST.runs(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the signature's hash functions."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(hashes), _SLICE):
        values = hashes[begin : begin + _SLICE, None] * _FACTORS
        least = np.minimum(least, (values ^ (values >> np.uint64(32))).min(axis=0))
    return scramble(least + _FACTORS)


def least_matches(similarity: float, chance: float = 1e-6) -> int:
    """The most coordinates that a pair of this similarity agrees on but for ``chance``."""
    missed = 0.0
    for matches in range(COORDINATES + 1):
        missed += math.comb(COORDINATES, matches) * similarity**matches * (1 - similarity) ** (COORDINATES - matches)
        if missed > chance:
            return max(1, matches)
    return COORDINATES


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, low, high, coordinates = [], [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                hashes = shingles(text, size)
                counts.append(len(hashes))
                low.append(hashes.sum(dtype=np.uint64))
                high.append(scramble(hashes ^ np.uint64(SECOND.base)).sum(dtype=np.uint64))
                coordinates.append(signature(hashes))
            flat = pa.array(np.concatenate(coordinates or [np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(low, np.uint64).view(np.int64)),
                    pa.array(np.array(high, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * COORDINATES, flat),
                ],
                ["doc_id", "n_shingles", "low", "high", "signature"],
            )

    return run


def _sets(size: int, members: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = members.value
        for batch in batches:
            chosen = batch.filter(pa.array(holds(bits, batch.column("cell").to_numpy())))
            hashes = [shingles(text, size).tobytes() for text in chosen.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([chosen.column("doc_id"), pa.array(hashes, pa.binary())], ["class_id", "hashes"])

    return run


def _sets_of(texts: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``members(class_id, ...)`` with their full sets. Only texts that a bitmap of the members lets pass are moved."""
    cells = cells_for(members.count())
    members_bitmap = bitmap(members.select(F.pmod(F.xxhash64("class_id"), F.lit(cells)).alias("cell")), cells)
    known = texts.sparkSession.sparkContext.broadcast(members_bitmap)
    located = texts.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(cells)).alias("cell"))
    return located.mapInArrow(_sets(size, known), "class_id long, hashes binary").join(members, "class_id")


def _linked(sets: list[np.ndarray], similarity_percent: int) -> np.ndarray:
    """Which pairs of sets are similar enough, as a boolean matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    first = np.concatenate([[True], flat[1:] != flat[:-1]])
    column = np.cumsum(first) - 1
    shared = np.bincount(column) > 1
    inside = shared[column]
    owner, column = owner[inside], (np.cumsum(shared) - 1)[column[inside]]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for begin in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[lo:hi], column[lo:hi] - begin] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common >= similarity_percent * union


def _holding_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links ``(root, member)`` that hold each connected group of the matrix together."""
    left = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if left[root]:
            left[root] = False
            edge = [root]
            while len(edge):
                found = linked[edge].any(axis=0) & left
                left &= ~found
                edge = np.flatnonzero(found)
                yield from ((root, member) for member in edge)


def _compare(similarity_percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("class_id").to_numpy()
        sets = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
        pairs = np.array(list(_holding_links(_linked(sets, similarity_percent))), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return run


def _candidates(classes: DataFrame, matches: int) -> DataFrame:
    """Pairs ``(a, b)`` that tie every class to its possible partners."""
    postings = classes.select("class_id", F.explode("signature").alias("value"))
    met = postings.groupBy("value").agg(F.count("*").alias("met")).where("met > 1")
    shared = postings.join(met, "value")
    commonest = Window.partitionBy("class_id").orderBy(F.desc("met"), F.desc("value"))
    rare = shared.withColumn("place", F.row_number().over(commonest)).where(F.col("place") >= matches)
    rare = stored(rare.select("class_id", "value"))
    lists = rare.groupBy("value").agg(F.count("*").alias("length"), F.min("class_id").alias("hub")).where("length > 1")
    joined = rare.join(lists, "value")
    long = joined.where((F.col("length") > SHORT_LIST) & (F.col("class_id") > F.col("hub"))).select(F.col("hub").alias("a"), F.col("class_id").alias("b"))
    short = joined.where(F.col("length") <= SHORT_LIST).select("value", "class_id")
    pairs = (
        short.toDF("value", "a").join(short.toDF("value", "b"), "value").where("a < b").select("a", "b").distinct()
        .join(classes.select(F.col("class_id").alias("a"), F.col("signature").alias("of_a")), "a")
        .join(classes.select(F.col("class_id").alias("b"), F.col("signature").alias("of_b")), "b")
        .where(F.size(F.array_intersect("of_a", "of_b")) >= matches)
    )
    return long.distinct().union(pairs.select("a", "b"))


def near_duplicates(documents: DataFrame, *, shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have ``100 * intersection >= similarity_percent * union``.

    Takes ``documents(doc_id, text)`` with distinct, non-null ids; other columns
    are ignored. Returns ``doc_id, n_shingles, class_id, component_id, kept``:
    the smallest id with the same set, the smallest id reachable over links, and
    whether the document is that one. Null and blank texts have an empty set and
    stay alone. An empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, low long, high long, signature array<long>"))
    classes = stored(
        signed.where("n_shingles > 0").groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("class_id"), F.first("signature").alias("signature"))
    )
    families = connected_components(_candidates(classes, least_matches(similarity_percent / 100))).toDF("class_id", "family")
    families = stored(families.join(classes.select("class_id", "n_shingles"), "class_id"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    members = families.join(families.groupBy("family").agg(blocks.alias("blocks")), "family").withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks"))
    sets = _sets_of(texts, members, shingle_words)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    links = (
        sets.select("class_id", "family", "hashes", "block", other.alias("other"))
        .groupBy("family", F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block"))
        .applyInArrow(_compare(similarity_percent), "a long, b long")
    )
    joined = connected_components(links).toDF("class_id", "component_id")
    found = classes.select("n_shingles", "low", "high", "class_id").join(joined, "class_id", "left")
    component = F.coalesce("component_id", "class_id", "doc_id")
    return signed.drop("signature").join(found, ["n_shingles", "low", "high"], "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def without_near_duplicates(documents: DataFrame, *, shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, and without rows that have no ``doc_id``.

    Of rows that repeat an id one stays. Only the texts that may have to go are
    moved: a bitmap tells most of the others.
    """
    found = near_duplicates(documents, shingle_words=shingle_words, similarity_percent=similarity_percent)
    found = stored(found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("kept").alias("kept")))
    doubtful = found.where("rows > 1 OR NOT kept")
    cells = cells_for(doubtful.count())
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(cells))
    bits = documents.sparkSession.sparkContext.broadcast(bitmap(doubtful.select(cell.alias("cell")), cells))

    @F.arrow_udf("boolean")
    def marked(cell: pa.Array) -> pa.Array:
        return pa.array(holds(bits.value, cell.to_numpy()))

    named = documents.where("doc_id IS NOT NULL")
    chosen = named.where(marked(cell)).join(found.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.where(~marked(cell)).unionByName(chosen.select(documents.columns))
