"""Every stage of the corpus pipeline on odd documents. All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, masked string, lang_pred string"  # the last three clash with names used inside
SENTENCE = "the quick brown fox jumps over the lazy dog and runs to the river where it rests until noon"


@pytest.fixture(scope="module")
def documents(spark):
    texts = [SENTENCE, SENTENCE, f"{SENTENCE} a@b.cd", None, "", " \n", "12 34", f"other words {SENTENCE[::-1]}"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 2 else f"s{i % 2}", len(t or ""), 1, "m", "p") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=lambda s: s if isinstance(s, str) else "")
def test_stage_takes_odd_documents(spark, documents, name, stage):
    found = stage(spark, documents, "")
    assert found.count() > 0
    if stage is not corpus_pipeline.pack:
        assert found.columns == documents.columns
    assert stage(spark, documents.where("false"), "").count() == 0


def test_repeated_rows(spark, documents):
    last = documents.count() - 2
    named = corpus_pipeline.identify_language(spark, documents, "")
    assert sorted(r["doc_id"] for r in named.collect()) == [0, 1, 2, last, last]
    single = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert sorted(r["doc_id"] for r in single.collect()) == [0, 3, 4, 5, 6, last]


def test_documents_without_any_language_are_kept(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.identify_language(spark, unlabelled, "").collect()
    last = documents.count() - 2
    assert sorted((r["doc_id"], r["lang"]) for r in found) == [(0, None), (1, None), (2, None), (last, None), (last, None)]


def test_rows_without_an_id(spark, documents):
    nameless = documents.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")).withColumn("lang", F.lit("en"))
    rows = documents.where("doc_id = 1").union(nameless)
    masked = corpus_pipeline.mask_personal_data(spark, rows, "").where("doc_id IS NULL").collect()
    assert [(r["text"], r["n_chars"]) for r in masked] == [(f"{SENTENCE} [EMAIL]", len(SENTENCE) + 8)]
    assert corpus_pipeline.pack(spark, rows, "").where("doc_id IS NULL").count() > 0
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        assert {r["doc_id"] for r in stage(spark, rows, "").collect()} == {1}
    unlabelled = rows.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()} == {1}
