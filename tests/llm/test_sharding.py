"""Shards have nearly equal sizes, hold every document once and keep like documents together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from atelier.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, shard string, size string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, lang, None if t is None else len(t), "x", "y") for i, t, s, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(2)
    # A third of all rows are copies of one text, and one source has most of the others.
    rows = [(i, "copy " * 40 if i % 3 == 0 else "ä" * int(rng.integers(0, 600)), "big" if rng.random() < 0.7 else f"s{i % 5}", "en" if i % 2 else None) for i in range(6000)]
    return rows, documents(spark, rows).repartition(6)


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_sizes_are_nearly_equal(corpus, shards):
    rows, table = corpus
    found = assign_shards(table, shards=shards).collect()
    sizes = {i: len((t or "").encode()) + 16 for i, t, _, _ in rows}
    assert {r["doc_id"]: r["size"] for r in found} == sizes and len(found) == len(rows)
    assert all(r["text_crc32"] == zlib.crc32((rows[r["doc_id"]][1] or "").encode()) for r in found)
    total, slots = Counter(), defaultdict(list)
    for r in found:
        total[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(total) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(total.values()) - min(total.values()) <= 4 * max(sizes.values())


def test_cuts_follow_the_metadata(spark):
    rows = [(i, "same length", f"s{i % 4}", "en") for i in range(400)]
    found = assign_shards(documents(spark, rows), shards=4).collect()
    assert len({(r["shard"], r["doc_id"] % 4) for r in found}) == 4


def test_written_shards_hold_the_documents(corpus, spark, scratch):
    rows, table = corpus
    write_shards(table, f"{scratch}/shards", shards=5)
    written = spark.read.parquet(f"{scratch}/shards")
    expected = {r["doc_id"]: r["shard"] for r in assign_shards(table, shards=5).collect()}
    assert {r["doc_id"]: r["shard"] for r in written.select("doc_id", "shard").collect()} == expected
    assert written.drop("shard").exceptAll(table.drop("shard")).isEmpty() and written.count() == len(rows)


def test_odd_tables(spark):
    assert assign_shards(documents(spark, []), shards=3).count() == 0
    same = [(1, "a", None, None)] * 6 + [(None, None, None, None)] * 2 + [(2, "", "s", "en"), (3, "long " * 50000, "s", "en")]
    found = assign_shards(documents(spark, same), shards=3).collect()
    assert len(found) == 10 and len({r["shard"] for r in found if r["doc_id"] == 1}) == 1
    assert len({(r["shard"], r["slot"]) for r in found}) == 10 and {r["shard"] for r in found} <= {0, 1, 2}
