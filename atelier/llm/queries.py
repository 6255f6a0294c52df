"""The corpus operations applied to the tables of a folder, each as a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import inner_products, languages, mixing, near_duplicates, nearest_neighbours, packing, personal_data, repeated_passages, sharding, token_files, whitening
from atelier.sources.tables import table_path
from atelier.sources.workspace import fresh_location


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    documents = table(spark, folder, "documents")
    found = languages.identify(documents, languages.train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=3, similarity_percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept", "class_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_sequences(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 35 words that occur again are removed."""
    cleaned = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    base = ("email", "ip", "card", "phone")
    found = personal_data.personal_data(table(spark, folder, "documents"))
    counts = [F.size(personal_data.of_kinds("spans", kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list("spans", *base), 256).alias("base_sha256"), personal_data.span_list("spans").alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources with cyclic weights takes."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by graph search."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back, with a checksum of each one's ids."""
    files_folder = fresh_location(spark, "tokens")
    files = token_files.write_token_files(table(spark, folder, "documents"), files_folder, tokenizer_file())
    return token_files.read_token_files(files, files_folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest integer inner product for every fiftieth one, exactly."""
    vectors = table(spark, folder, "embeddings")
    return inner_products.largest_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the eight main directions of the table, with equal variance in each."""
    found = whitening.whiten(table(spark, folder, "embeddings"), components=8, scale=1024, offset=100000)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in forty shards of nearly equal bytes. Adding a shard would move documents between all of them."""
    placed = sharding.assign_shards(table(spark, folder, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))
