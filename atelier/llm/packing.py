"""Packing documents into training sequences by harmonic classes.

A document longer than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens
belongs to class k, and a sequence of class k is closed once it holds k
documents. Every worker fills the classes of its own partition, so nothing is
shuffled. The room left in closed sequences is filled by cutting documents of
class 1 and longer ones, which also fill whole sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from atelier.llm.tokens import ROOM, word_encoder

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
CLASSES = 64
WAITING = 256
ROWS = 512


class Piece(NamedTuple):
    """Part of a document; ``ids`` is a view, so cutting copies nothing."""

    doc_id: int
    start: int
    ids: memoryview
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4


class Sequence:
    """Pieces that will lie one behind the other."""

    def __init__(self) -> None:
        self.pieces: list[Piece] = []
        self.used = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length


class Supply:
    """Documents that may be cut to any length, in order."""

    def __init__(self) -> None:
        self.pieces: deque[Piece] = deque()
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.tokens += piece.length

    def pour(self, into: Sequence, tokens: int) -> None:
        """Move up to ``tokens`` tokens, cutting the last document if need be."""
        tokens = min(tokens, self.tokens)
        self.tokens -= tokens
        while tokens:
            piece = self.pieces.popleft()
            if piece.length > tokens:
                self.pieces.appendleft(piece._replace(start=piece.start + tokens, ids=piece.ids[4 * tokens :]))
                piece = piece._replace(ids=piece.ids[: 4 * tokens])
            into.add(piece)
            tokens -= piece.length


def harmonic_sequences(documents: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Fill sequences of ``capacity`` tokens; only what remains at the end gives shorter ones.

    Those have lengths that are powers of two, so they need no padding. At most
    one open sequence per class and ``WAITING`` closed ones are held in memory.
    """
    opened: dict[int, Sequence] = {}
    closed: deque[Sequence] = deque()
    supply = Supply()

    def filled(most: int) -> Iterator[list[Piece]]:
        while len(closed) > most or (closed and supply.tokens >= capacity - closed[0].used):
            if supply.tokens < capacity - closed[0].used:
                for piece in closed.pop().pieces:
                    supply.add(piece)
                if not closed:
                    break
                continue
            sequence = closed.popleft()
            supply.pour(sequence, capacity - sequence.used)
            yield sequence.pieces
        while supply.tokens >= capacity:
            sequence = Sequence()
            supply.pour(sequence, capacity)
            yield sequence.pieces

    for document in documents:
        kind = min(CLASSES, capacity // max(1, document.length))
        if kind < 2:
            supply.add(document)
        else:
            sequence = opened.setdefault(kind, Sequence())
            if sequence.used + document.length > capacity:
                closed.append(opened.pop(kind))
                sequence = opened.setdefault(kind, Sequence())
            sequence.add(document)
            if kind < CLASSES and len(sequence.pieces) == kind:
                closed.append(opened.pop(kind))
        yield from filled(WAITING)
    closed.extend(opened.values())
    yield from filled(0)
    while supply.tokens:
        sequence = Sequence()
        supply.pour(sequence, 1 << (supply.tokens.bit_length() - 1))
        yield sequence.pieces


def _pack(tokenizer: str, capacity: int, end_id: int, word_room: int = ROOM):
    end = end_id.to_bytes(4, "little")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = word_encoder(tokenizer, word_room).encode
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                ids = memoryview(encode(text.as_py()) + end)
                yield Piece(doc_id, 0, ids, len(ids) // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (c.split() for c in SCHEMA.split(", "))])
        first = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for number, pieces in enumerate(harmonic_sequences(documents(batches), capacity)):
            offset = 0
            for p in pieces:
                rows.append((p.doc_id, p.start, p.length, bytes(p.ids), p.doc_tokens, first + number, offset))
                offset += p.length
            if len(rows) >= ROWS:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    return run


def pack_sequences(documents: DataFrame, tokenizer: str, *, capacity: int = 4096, end_id: int = 2, word_room: int = ROOM) -> DataFrame:
    """Pack every document's tokens, with ``end_id`` behind them, into sequences of ``capacity`` tokens.

    Takes ``documents(doc_id, text)``; other columns are ignored, a null text
    counts as empty, and repeated rows are packed as often as they occur. Returns
    one row per piece: its document and first token there (``start``), its
    ``length`` and ``ids`` (little-endian unsigned 32-bit), the document's
    ``doc_tokens``, and its place: ``sequence_id`` and ``offset``. Sequences are
    full but for a few at the end of each partition, whose lengths are powers of
    two. An empty table gives an empty result. Each Python worker remembers the ids
    of known words in about ``word_room`` bytes; less room takes more time and
    changes no row.
    """
    return documents.selectExpr("doc_id", "string(text) AS text").mapInArrow(_pack(tokenizer, capacity, end_id, word_room), SCHEMA)
