"""Writing outputs so that a retry never deletes, duplicates or half-shows data.

Every write goes to a new attempt folder below ``<root>/data`` and is followed
by a small commit marker below ``<root>/commits``. Readers only see committed
attempts, so an attempt that died half-way stays invisible and is simply
written again, into a new folder, by the next try. Nothing is overwritten or
removed. Labels (such as a micro-batch number) name what an attempt holds;
when several committed attempts carry the same labels, the first one wins
(attempt names begin with the time).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from atelier.sources.workspace import materialize


def _labels_path(labels: dict[str, object]) -> str:
    return "".join(f"/{k}={v}" for k, v in labels.items())


def _markers(spark: SparkSession, path: str) -> DataFrame | None:
    """The commit markers under ``path``, or ``None`` if nothing was ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """The winning ``attempt`` per combination of label ``keys``, or ``None`` before any commit."""
    commits = _markers(spark, f"{root.rstrip('/')}/commits")
    if commits is None:
        return None
    return commits.groupBy(*keys).agg(F.min("attempt").alias("attempt"))


def committed_attempt(spark: SparkSession, root: str, labels: dict[str, object]) -> str | None:
    """The winning attempt with these labels, from their own folder: no other commit is listed."""
    commits = _markers(spark, f"{root.rstrip('/')}/commits{_labels_path(labels)}")
    return None if commits is None else commits.agg(F.min("attempt")).first()[0]


def is_committed(spark: SparkSession, root: str, labels: dict[str, object]) -> bool:
    return committed_attempt(spark, root, labels) is not None


def read_labelled(spark: SparkSession, root: str, labels: dict[str, object], schema: T.StructType) -> DataFrame | None:
    """The rows committed with these labels, or ``None``; opens only their own folder."""
    attempt = committed_attempt(spark, root, labels)
    if attempt is None:
        return None
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/data{_labels_path(labels)}/attempt={attempt}")


def _new_attempt() -> str:
    return f"a{time.time_ns():020d}-{uuid.uuid4().hex}"


def write_committed(
    df: DataFrame, root: str, labels: dict[str, object] | None = None, partition_by: tuple[str, ...] = ()
) -> str:
    """Write ``df`` as a new attempt under ``root`` and commit it; returns the attempt name."""
    spark = df.sparkSession
    base = root.rstrip("/")
    where = _labels_path(labels or {})
    attempt = _new_attempt()
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{base}/data{where}/attempt={attempt}")
    marker = spark.createDataFrame([(True,)], "committed boolean")
    marker.write.mode("errorifexists").parquet(f"{base}/commits{where}/attempt={attempt}")
    return attempt


def write_committed_by(df: DataFrame, root: str, key: str, values: list) -> None:
    """Commit the rows of ``df`` for each of ``values`` of column ``key`` on its own, computing ``df`` once.

    The rows are the same as after one :func:`write_committed` per value, and a
    value without rows is committed too.
    """
    base, attempt, rows = root.rstrip("/"), _new_attempt(), materialize(df)
    found = rows.select(key).distinct()

    def split(part: DataFrame, folder: str) -> None:
        part.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(key, "attempt").parquet(f"{base}/{folder}")

    with_rows = {row[0] for row in found.collect()}
    if with_rows:
        split(rows.repartitionByRange(key, *[c for c in df.columns if c != key]), "data")
        split(found.withColumn("committed", F.lit(True)).coalesce(1), "commits")
    for value in sorted(set(values) - with_rows):
        write_committed(rows.where(F.lit(False)).drop(key), root, {key: value})


def read_committed(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """All committed rows under ``root`` (labels and partitions as columns), cast to ``schema``."""
    base = root.rstrip("/")
    done = committed(spark, base, keys)
    if done is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(f"{base}/data").join(done, [*keys, "attempt"], "left_semi")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
