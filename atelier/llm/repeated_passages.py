"""Removing passages that occur more than once in a corpus.

A window is a number of consecutive words. Its anchor is the shorter run of words
inside it with the least hash, so equal windows have equal anchors, and one
anchor serves several neighbouring windows.

1. Every partition sketches its anchors by hash cell, and the merged counts never
   underestimate how often a window occurs.
2. Windows whose cell was hit only once can't repeat. The others, and only they,
   are grouped exactly by a hash of all their words. Each batch of documents
   sends a window it holds many times only once, so a passage in a third of all
   documents makes no large group.
3. Words covered by a repeated window are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.bitmaps import bitmap, cells_for, holds
from atelier.llm.words import FIRST, SECOND, Words, scramble


def _anchors(words: Words, window: int, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the text, its anchor's position, and the hashes of all runs of an anchor's length."""
    length = window // 2 + 1
    runs = FIRST.runs(words, length, prefix=prefix)
    views = np.lib.stride_tricks.sliding_window_view(runs, window - length + 1)
    return np.arange(len(views)) + views.argmin(axis=1), runs


def _cells(window: int, cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for text in batch.column("text").cast(pa.binary()):
                words = Words(text.as_py())
                if len(words) >= window:
                    anchors, runs = _anchors(words, window, FIRST.prefix(words))
                    found.append(runs[anchors[np.concatenate([[True], anchors[1:] != anchors[:-1]])]])
            cell, hits = np.unique(np.concatenate(found) & np.uint64(cells - 1), return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": cell.astype(np.int64), "hits": np.minimum(hits, 2).astype(np.int32)})

    return run


def repeated_cells(texts: DataFrame, window: int) -> tuple[int, np.ndarray]:
    """The number of cells, and a bitmap of those that anchors hit at least twice.

    A text has about one anchor for each 60 bytes. Once the bitmap can't grow any
    more, more windows pass to the exact grouping, and none is lost.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = cells_for(size // 60)
    hits = texts.mapInArrow(_cells(window, cells), "cell long, hits int").groupBy("cell").agg(F.sum("hits").alias("hits"))
    return cells, bitmap(hits.where("hits > 1").select("cell"), cells)


def _spans(documents: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring windows (sorted by document and start) to spans: document, start, length."""
    if not len(starts):
        return documents, starts, starts
    new = np.concatenate([[True], (documents[1:] != documents[:-1]) | (starts[1:] > starts[:-1] + window)])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return documents[first], starts[first], starts[last] + window - starts[first]


def _windows(window: int, cells: int, repeated: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            first, second, places, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
            for text in batch.column("text").cast(pa.binary()):
                words, own = Words(text.as_py()), np.zeros(0, np.int64)
                if len(words) >= window:
                    prefix = FIRST.prefix(words)
                    anchors, runs = _anchors(words, window, prefix)
                    own = np.flatnonzero(holds(bits, (runs & np.uint64(cells - 1)).astype(np.int64))[anchors])
                    if len(own):
                        first.append(FIRST.runs(words, window, own, prefix))
                        second.append(SECOND.runs(words, window, own))
                        places.append(own)
                counts.append(len(own))
            one, two, start = np.concatenate(first), np.concatenate(second), np.concatenate(places)
            document = np.repeat(ids, counts)
            order = np.lexsort((two, one))
            one, two = one[order], two[order]
            head = np.flatnonzero(np.concatenate([np.ones(min(1, len(one)), bool), (one[1:] != one[:-1]) | (two[1:] != two[:-1])]))
            times = np.diff(np.concatenate([head, [len(one)]]))
            here = np.zeros(len(one), bool)
            here[order] = np.repeat(times > 1, times)
            span_document, span_start, span_length = _spans(document[here], start[here], window)
            key = scramble(span_document.astype(np.uint64) * np.uint64(SECOND.base) + span_start.astype(np.uint64))
            yield pa.RecordBatch.from_pydict(
                {
                    "first": np.concatenate([one[head], key]).view(np.int64),
                    "second": np.concatenate([two[head].astype(np.uint32).view(np.int32), np.zeros(len(key), np.int32)]),
                    "times": np.concatenate([np.minimum(times, 2), np.full(len(key), 2)]).astype(np.int32),
                    "doc_id": np.concatenate([document[order[head]], span_document]),
                    "span": np.concatenate([(start[order[head]] << 32) + window, (span_start << 32) + span_length]),
                }
            )

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
            words = (text.as_py() or b"").split()
            totals.append(len(words))
            if spans.is_valid:
                packed = spans.values.to_numpy()
                starts, edges = packed >> 32, np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + (packed & 0xFFFFFFFF), -1)
                words = [w for w, covered in zip(words, np.cumsum(edges[:-1]).tolist()) if not covered]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(documents: DataFrame, *, window: int = 50) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts elsewhere in the corpus.

    Takes ``documents(doc_id, text)`` with distinct, non-null ids; other columns
    are ignored. A passage that repeats inside one document counts too, and no
    occurrence is spared. Returns ``doc_id, n_words, n_removed, text``, where
    ``text`` has the words that stay, joined by single spaces. A null text has no
    words; texts shorter than a window lose none. An empty table gives an empty result.
    """
    texts = documents.selectExpr("doc_id", "string(text) AS text")
    cells, repeated = repeated_cells(texts, window)
    found = texts.mapInArrow(_windows(window, cells, texts.sparkSession.sparkContext.broadcast(repeated)), "first long, second int, times int, doc_id long, span long")
    total = F.sum("times").over(Window.partitionBy("first", "second"))
    covered = found.withColumn("total", total).where("total > 1").groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return texts.join(covered, "doc_id", "left").mapInArrow(_remove, "doc_id long, n_words long, n_removed long, text string")
