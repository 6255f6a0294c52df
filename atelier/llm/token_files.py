"""Token files: a corpus as packed token ids, in document order.

A file is a run of segments. Each starts with the lengths of its three parts:
the document ids, the documents' token counts, and the token ids packed by
``frames_of_reference``. Files are numbered in document order.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.frames_of_reference import decode, encode
from atelier.llm.storage import stored
from atelier.llm.tokens import word_encoder

SEGMENT_IDS = 1 << 21
_LENGTHS = "<3Q"


def _write(folder: str, tokenizer: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_encoder(tokenizer), TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        name = f"part-{number:06d}-{uuid.uuid4().hex}.tokens"
        documents: list[int] = []
        texts: list[bytes] = []
        total = waiting = 0
        out = None

        def segment() -> None:
            ids = np.frombuffer(b"".join(texts), "<u4")
            parts = [np.array(documents, "<i8").tobytes(), encode(np.array([len(t) // 4 for t in texts], np.uint32)), encode(ids)]
            out.write(struct.pack(_LENGTHS, *map(len, parts)) + b"".join(parts))
            documents.clear()
            texts.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}")
                documents.append(doc_id)
                texts.append(encoder.encode(text.as_py()) + end)
                waiting += len(texts[-1]) // 4
                if waiting >= SEGMENT_IDS:
                    segment()
                    total, waiting = total + waiting, 0
        if out is not None:
            if texts:
                segment()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([number], pa.int64()), "file": [name], "n_tokens": pa.array([total + waiting], pa.int64())})

    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, *, end_id: int = 1) -> DataFrame:
    """Write every document's token ids, with ``end_id`` behind them, in ascending ``doc_id`` order.

    Takes ``documents(doc_id, text)``; other columns are ignored and a null text
    counts as empty. ``folder`` is one that all executors share. Returns the list
    of files: ``part``, ``file``, ``n_tokens`` and ``start``, the number of ids in
    the files before it. Only listed files count: one that a lost or repeated task
    left behind isn't in the list. An empty table gives an empty list.
    """
    ordered = documents.selectExpr("doc_id", "string(text) AS text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(_write(folder, tokenizer, end_id), "part long, file string, n_tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            start = row["start"]
            with store.open_input_stream(f"{base}/{row['file']}") as source:
                while lengths := source.read(struct.calcsize(_LENGTHS)):
                    documents, counts, ids = (source.read(n) for n in struct.unpack(_LENGTHS, lengths))
                    documents, counts, ids = np.frombuffer(documents, "<i8"), decode(counts).astype(np.int64), decode(ids)
                    ends = np.cumsum(counts)
                    offsets = np.concatenate([[0], 4 * ends]).astype(np.int64)
                    data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(documents), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_pydict({"doc_id": documents, "start": start + ends - counts, "n_tokens": counts, "ids": data.cast(pa.binary())})
                    start += int(ends[-1])

    return run


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``."""
    return files.select("file", "start").repartition(max(1, files.count()), "file").mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids binary")
