"""Building small salon tables inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atelier.sources.schemas import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """A DataFrame with the declared schema of ``table`` holding ``rows``."""
    return spark.createDataFrame(rows, SCHEMAS[table])
