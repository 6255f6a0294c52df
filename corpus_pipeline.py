"""A training corpus from raw documents, in five stages.

Each stage takes a session, the documents that the stage before kept, and the
folder of tables. All but the last return documents with their columns. Rows that
repeat a ``doc_id`` stay until near-duplicate removal, which keeps one of them.
Language identification, near-duplicate removal and source mixing tell documents
apart by ``doc_id`` and leave out rows where it is null; the personal data stage
and packing treat such rows like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import languages, mixing, near_duplicates, packing, personal_data
from atelier.llm.queries import table, tokenizer_file
from atelier.llm.storage import stored

#: Bytes for known words in each Python worker that packs. The executors' heaps are still large from the stages before.
WORD_ROOM = 96 << 20


def _few_texts_at_once(spark: SparkSession) -> None:
    """Hand Python workers batches of a thousand rows, as texts can be long. The session keeps this setting."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language to the one found, and drop those without any letter.

    If no document has a language to learn from, the others keep theirs unchanged.
    """
    _few_texts_at_once(spark)
    model = languages.train(docs)
    if not model.langs:
        return docs.where(F.col("doc_id").isNotNull() & F.col("text").cast("string").rlike(r"\p{L}"))
    return languages.name_languages(docs.where("doc_id IS NOT NULL"), model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    _few_texts_at_once(spark)
    return near_duplicates.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    _few_texts_at_once(spark)
    masked = personal_data.mask_texts(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources come near their target weights. Texts without words add nothing and go."""
    copies = mixing.mix_sources(docs).selectExpr("doc_id", "int(round(try_divide(taken, size))) AS copies").where("copies > 0")
    return docs.join(copies.select("doc_id", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id"), "doc_id").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    _few_texts_at_once(spark)
    return packing.pack_sequences(docs, tokenizer_file(), word_room=WORD_ROOM)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next begins."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
