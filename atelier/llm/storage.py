"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from atelier.sources.workspace import fresh_location


def stored(table: DataFrame) -> DataFrame:
    """Write ``table`` to a new folder that all executors share, and continue from there.

    Columnar files take less room than a checkpoint, and later steps read only
    the columns they need. Losing an executor costs nothing that was stored.
    """
    path = fresh_location(table.sparkSession, "corpus")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
