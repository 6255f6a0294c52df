"""The prefix trie of a corpus of conversations: what they have in common from their beginning on.

A node stands for the distinct sequence of a conversation's first turns. It is
known by a digest, a polynomial over its turns' hashes, which can be continued
across the pieces of a sorted table, so a long conversation needn't meet in one
task. Nodes are counted by digest. A node with many turns below it belongs to the
trie's crown, and the subtrees that hang from the crown are dealt to shards. Each
shard gives its nodes slots of flat arrays by a minimal perfect hash, links every
slot to its parent's, and adds up subtrees from the deepest level to the highest.
The crown does the same with what the subtrees hand up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.storage import stored
from atelier.llm.words import scramble

SHARD_TURNS = 1 << 18
BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
PREFIXES = "conv_id long, piece int, depth long, a long, b long, up_a long, up_b long, bytes long"
NODES = "a long, b long, up_a long, up_b long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, top boolean"
ENDS = "a long, b long, ends_sha256 string"


class Slots:
    """A minimal perfect hash: each of ``keys`` (rows of two numbers) has a slot of its own, below their number.

    Keys that meet in one place of a level move on to the next. Every slot holds
    its key, so a key that wasn't given is told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros_like(keys)
        rest, taken = keys, 0
        while len(rest):
            if len(self.levels) == 64:
                raise ValueError("the same key was given twice")
            place = self._place(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            level = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            settled = alone[place]
            self.keys[level[place[settled]]] = rest[settled]
            self.levels.append(level)
            rest, taken = rest[~settled], taken + int(settled.sum())

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (scramble(scramble(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' slots, -1 for those that have none."""
        found = np.full(len(keys), -1)
        for number, level in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = level[self._place(keys[open_], number, len(level))]
        return np.where((found >= 0) & (self.keys[found] == keys).all(axis=1), found, -1) if len(self.keys) else found


def _hashes(batch: pa.RecordBatch) -> np.ndarray:
    """Two numbers for each turn, from its role and text."""
    roles, texts = (batch.column(name).cast(pa.binary()).to_pylist() for name in ("role", "text"))
    digests = [hashlib.blake2b(b"%d %b%b" % (len(role), role, text), digest_size=16).digest() for role, text in zip(roles, texts)]
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and digest the turns of sorted conversations as if each began in this piece of the table."""
    piece, powers = TaskContext.get().partitionId(), np.ones((1, 2), np.uint64)
    last, count, total = None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, index = batch.column("conv_id").to_numpy(), np.arange(batch.num_rows)
        new = np.concatenate([[last is None or ids[0] != last], ids[1:] != ids[:-1]])
        start = np.maximum.accumulate(np.where(new, index, -1))
        depth = 1 + np.where(start >= 0, index - start, count + index)
        if depth.max() >= len(powers):
            powers = np.concatenate([np.ones((1, 2), np.uint64), np.cumprod(np.tile(BASES, (2 * int(depth.max()), 1)), axis=0, dtype=np.uint64)])
        terms = _hashes(batch) * powers[depth]
        sums = np.cumsum(terms, axis=0, dtype=np.uint64)
        before = np.where((start > 0)[:, None], sums[start - 1], np.uint64(0))
        before[start < 0] -= total
        digest = sums - before
        above = (digest - terms).view(np.int64)
        last, count, total = ids[-1], int(depth[-1]), digest[-1]
        digest = digest.view(np.int64)
        columns = [ids, np.full(len(ids), piece, np.int32), depth, digest[:, 0], digest[:, 1], above[:, 0], above[:, 1], batch.column("bytes")]
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [c.split()[0] for c in PREFIXES.split(", ")])


def _shifted(values: np.ndarray, count: int, total: np.ndarray) -> np.ndarray:
    """Digests of what follows ``count`` turns with digest ``total``."""
    factors = np.array([pow(int(base), count, 1 << 64) for base in BASES], np.uint64)
    return (values.astype(np.int64).view(np.uint64).reshape(-1, 2) * factors + total).view(np.int64)


def _carried(rows: DataFrame) -> dict[int, tuple[int, int, np.ndarray]]:
    """For each piece that goes on with an earlier one's last conversation: its id, and the count and digest of its turns so far."""
    end = F.max_by(F.struct("conv_id", "depth", "a", "b"), F.struct("conv_id", "depth")).alias("end")
    carried, before = {}, None
    for row in rows.groupBy("piece").agg(F.min("conv_id").alias("begins"), end).orderBy("piece").collect():
        goes_on = before is not None and before[0] == row["begins"]
        if goes_on:
            carried[row["piece"]] = before
        count, total = row["end"]["depth"], np.array([[row["end"]["a"], row["end"]["b"]]], np.int64)
        if goes_on and row["end"]["conv_id"] == before[0]:
            count, total = before[1] + count, _shifted(total, before[1], before[2])
        before = (row["end"]["conv_id"], count, total.view(np.uint64)[0])
    return carried


def _continue(carried: dict[int, tuple[int, int, np.ndarray]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name).to_numpy().copy() for name in batch.schema.names}
            for piece in set(columns["piece"].tolist()) & set(carried):
                conv_id, count, total = carried[piece]
                at = np.flatnonzero((columns["piece"] == piece) & (columns["conv_id"] == conv_id))
                columns["depth"][at] += count
                for names in (("a", "b"), ("up_a", "up_b")):
                    values = _shifted(np.stack([columns[n][at] for n in names], axis=1), count, total)
                    for i, name in enumerate(names):
                        columns[name][at] = values[:, i]
            yield pa.RecordBatch.from_pydict({name: pa.array(c) for name, c in columns.items()})

    return run


def prefixes(turns: DataFrame) -> DataFrame:
    """A row for each turn: its place in its conversation (``depth``) and the digests of the turns up to it and before it."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"), F.octet_length(text).cast("long").alias("bytes"))
    rows = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = stored(rows.mapInArrow(_prefixes, PREFIXES))
    carried = _carried(rows)
    return (rows.mapInArrow(_continue(carried), PREFIXES) if carried else rows).drop("piece")


def _subtrees(table: pa.Table) -> pa.Table:
    """Add up the subtrees of all nodes in ``table``; the columns of sums hold what nodes elsewhere have handed up."""
    column = {name: table.column(name).to_numpy() for name in table.column_names if name != "parent_conv_id"}
    keys, above = (np.stack([column[a], column[b]], axis=1).view(np.uint64) for a, b in (("a", "b"), ("up_a", "up_b")))
    slots = Slots(keys)
    own = slots.find(keys)
    parent = np.where(column["depth"] > 0, slots.find(above), -1)
    children, leaves, saved, conv_id = np.zeros((4, len(own)), np.int64)
    children[own], leaves[own], conv_id[own] = column["n_children"], column["n_leaves"], column["conv_id"]
    saved[own] = column["saved_tokens"] + (column["n_convs"] - 1) * column["bytes"]
    linked = np.flatnonzero(parent >= 0)
    np.add.at(children, parent[linked], 1)
    leaves += children == 0
    order = linked[np.argsort(-column["depth"][linked], kind="stable")]
    for level in np.split(order, 1 + np.flatnonzero(np.diff(column["depth"][order]))):
        np.add.at(leaves, parent[level], leaves[own[level]])
        np.add.at(saved, parent[level], saved[own[level]])
    given = table.column("parent_conv_id").combine_chunks().cast(pa.int64())
    parents = pa.compute.if_else(pa.array(parent >= 0), pa.array(conv_id[parent]), given)
    worked_out = {"parent_conv_id": parents, "n_children": children[own], "n_leaves": leaves[own], "saved_tokens": saved[own], "top": parent < 0}
    names = [c.split()[0] for c in NODES.split(", ")]
    return pa.table({name: worked_out[name] if name in worked_out else table.column(name) for name in names})


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of sorted rows that end at the same node."""
    for batch in batches:
        if batch.num_rows:
            a, b, ids = (batch.column(name).to_numpy() for name in ("a", "b", "conv_id"))
            first = np.concatenate([[0], 1 + np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1]))])
            joined = [",".join(map(str, run.tolist())) for run in np.split(ids, first[1:])]
            yield pa.RecordBatch.from_pydict({"a": a[first], "b": b[first], "first": ids[first], "ids": joined})


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each node in order, without holding them all."""
    node, running = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids"))):
            if (a, b) == node:
                running.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, running.hexdigest())], ["a", "b", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, *, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn`` (null first), then role and text; every row counts
    as a turn, repeated ones too, and null roles and texts as empty. Rows without a
    ``conv_id`` are left out. ``conversations(conv_id)`` may name conversations that
    have no turns. Other columns are ignored. Without conversations the result is
    empty; otherwise the root stands for the empty beginning that all share.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (ends of branches below or at the node), ``saved_tokens`` (bytes of
    text below or at the node that needn't be stored again) and ``ends_sha256`` (a
    checksum of the conversations that end at the node).

    A subtree of up to ``shard_turns`` turns is worked out in one task. Nodes with
    more below them meet in one task as well: at most the longest conversation's
    length for each ``shard_turns`` turns of the corpus.
    """
    rows = stored(prefixes(turns))
    ends = rows.groupBy("conv_id").agg(F.max("depth").alias("turns"), F.max_by("a", "depth").alias("a"), F.max_by("b", "depth").alias("b"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        none = F.lit(0).cast("long")
        ends = ends.unionByName(named.join(ends, "conv_id", "left_anti").select("conv_id", none.alias("turns"), none.alias("a"), none.alias("b")))
    ends = stored(ends)

    counted = rows.join(ends.select("conv_id", "turns"), "conv_id").groupBy("a", "b").agg(
        *[F.first(name).alias(name) for name in ("up_a", "up_b", "depth", "bytes")],
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("turns") - F.col("depth") + 1).alias("below"),
    )
    nodes = stored(counted)
    sums = [F.lit(0).cast("long").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    crown = nodes.where(F.col("below") > shard_turns)

    # On the way of each conversation: the last node of the crown, and the first below it.
    marked = rows.join(crown.select("a", "b", F.col("conv_id").alias("above")), ["a", "b"], "left")
    hangs = marked.groupBy("conv_id").agg(F.min_by("a", F.when(F.col("above").isNull(), F.col("depth"))).alias("top"), F.max_by("above", F.when(F.col("above").isNotNull(), F.col("depth"))).alias("above"))
    shard = F.pmod(F.xxhash64("top"), F.lit(1 + nodes.count() // shard_turns))
    smallest = ends.agg(F.min("conv_id")).first()[0]
    above = F.coalesce("above", F.lit(smallest).cast("long")).alias("parent_conv_id")
    columns = ["a", "b", "up_a", "up_b", "conv_id", "depth", "n_convs", "bytes"]
    hanging = nodes.where(F.col("below") <= shard_turns).join(hangs, "conv_id").select(*columns, above, shard.alias("shard"), *sums)
    below = stored(hanging.groupBy("shard").applyInArrow(_subtrees, NODES))

    handed = below.where("top").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select("*", *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "up_a", "up_b", "depth", "bytes")])
    crown = crown.select(columns).unionByName(root).join(handed, ["a", "b"], "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"])
    crown = crown.withColumn("parent_conv_id", F.lit(None).cast("long")).groupBy().applyInArrow(_subtrees, NODES)

    joined = ends.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_ended, "a long, b long, first long, ids string")
    checksums = joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_checksums, ENDS)
    found = below.unionByName(crown).join(checksums, ["a", "b"], "left")
    return found.drop("a", "b", "up_a", "up_b", "top").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
