"""Reading feeds as streams and keeping per-batch outputs replay-safe."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.sources.commits import committed, is_committed, read_committed, read_labelled, write_committed
from atelier.sources.schemas import SCHEMAS


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    *,
    glob: str = "*.parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``glob`` with a declared schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def read_feeds(spark: SparkSession, feeds: dict[str, tuple[str, str]], *, max_files_per_batch: int | None = None) -> DataFrame:
    """Several tables' feeds, each at ``(folder, glob)``, as one stream.

    Every row has one struct column per table, and only that of its own table isn't NULL.
    """
    parts = []
    for name, (folder, glob) in feeds.items():
        rows = read_feed(spark, folder, SCHEMAS[name], glob=glob, max_files_per_batch=max_files_per_batch)
        parts.append(rows.select([F.struct("*").alias(t) if t == name else F.lit(None).cast(SCHEMAS[t]).alias(t) for t in feeds]))
    return reduce(DataFrame.unionByName, parts)


def rows_of(feed: DataFrame, table: str) -> DataFrame:
    """The rows that one table contributed to :func:`read_feeds`, with its own columns."""
    return feed.where(F.col(table).isNotNull()).select(f"{table}.*")


def feed_schema(*tables: str) -> T.StructType:
    """What :func:`read_feeds` returns for these tables, with the ``batch`` number."""
    return T.StructType([*[T.StructField(t, SCHEMAS[t]) for t in tables], T.StructField("batch", T.IntegerType())])


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Commit a micro-batch's rows once under ``out``; a replayed batch writes nothing.

    Micro-batches are replayed with the same input after a restart, so a batch
    that already committed has nothing to add; one cut short before its commit
    is written again into a new attempt and the partial one stays invisible.
    """
    if not is_committed(df.sparkSession, out, {"batch": batch_id}):
        write_committed(df, out, {"batch": batch_id})


def read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Every committed batch under ``out``; ``schema`` may ask for the ``batch`` number."""
    return read_committed(spark, out, ["batch"], schema)


def read_batch(spark: SparkSession, out: str, batch_id: int, schema: T.StructType) -> DataFrame | None:
    """The rows one batch committed, or ``None`` when it committed nothing."""
    return read_labelled(spark, out, {"batch": batch_id}, schema)


def latest_batch(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The rows of the highest committed batch under ``out``."""
    done = committed(spark, out, ["batch"])
    if done is None:
        return spark.createDataFrame([], schema)
    top = done.agg(F.max("batch")).first()[0]
    return read_batch(spark, out, top, schema)


def run_until_caught_up(writer) -> None:
    """Start a stream with an available-now trigger and wait until it has read the feed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
