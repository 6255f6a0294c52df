"""Opening the salon tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from atelier.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with its type.

    Extra stored columns are allowed (they are never read); nullability is not
    compared because Parquet writers mark every column nullable.
    """
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, base_dir: str, name: str, *, validate: bool = True
) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    With ``validate`` the stored schema (a Parquet footer read, no data scan) is
    checked first, so a missing column or a changed type fails here.
    """
    declared = SCHEMAS[name]
    path = table_path(base_dir, name)
    if validate:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def _local_path(path: str) -> str:
    parsed = urlparse(path)
    return f"{parsed.netloc}{parsed.path}".rstrip("/") if parsed.scheme in ("", "file") else path.rstrip("/")


def feed_location(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """``(folder, glob)`` for streaming table ``name``, stored as one file or as a folder of parts.

    A stream reads a folder; a table stored as a single file is streamed from
    ``base_dir`` with a glob naming that file, a table stored as a folder from
    the folder itself. The answer comes from Spark's file listing.
    """
    path = table_path(base_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and _local_path(files[0]) == _local_path(path):
        return base_dir, f"{name}.parquet"
    return path, "*.parquet"


class Salon:
    """The salon tables under one folder, each opened once on first use."""

    def __init__(self, spark: SparkSession, base_dir: str, *, validate: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.validate = validate

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, validate=self.validate)

    @cached_property
    def brides(self) -> DataFrame:
        return self.table("brides")

    @cached_property
    def dresses(self) -> DataFrame:
        return self.table("dresses")

    @cached_property
    def seamstresses(self) -> DataFrame:
        return self.table("seamstresses")

    @cached_property
    def alterations(self) -> DataFrame:
        return self.table("alterations")

    @cached_property
    def alteration_requests(self) -> DataFrame:
        return self.table("alteration_requests")

    @cached_property
    def rentals(self) -> DataFrame:
        return self.table("rentals")

    @cached_property
    def appointments(self) -> DataFrame:
        return self.table("appointments")

    @cached_property
    def alteration_completions(self) -> DataFrame:
        return self.table("alteration_completions")
