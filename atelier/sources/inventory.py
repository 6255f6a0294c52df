"""Opening all salon tables at once and reporting what each holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.sources.schemas import ID_COLUMNS
from atelier.sources.tables import read_table


def open_salon_tables(spark: SparkSession, base_dir: str, *, view_prefix: str = "") -> dict[str, DataFrame]:
    """Read every table with its declared schema and register it as a SQL view.

    Fails with a schema mismatch if a stored table lacks a declared column or
    stores one with another type.
    """
    tables = {name: read_table(spark, base_dir, name) for name in ID_COLUMNS}
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{view_prefix}{name}")
    return tables


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """``table_name, rows, distinct_rows, distinct_ids, null_ids`` for one table.

    One grouping over all columns gives the distinct rows with their
    multiplicities (partially aggregated per task); every figure follows from
    those groups, so the table is read once.
    """
    key = ID_COLUMNS[name]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct(key).alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_copies"))), F.lit(0)).cast("long").alias("null_ids"),
    )


def load_salon_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open and register all seven tables, then report their row and key counts."""
    tables = open_salon_tables(spark, base_dir)
    return reduce(DataFrame.unionByName, [table_profile(n, df) for n, df in tables.items()])


LOAD_SALON_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
  (SELECT count(DISTINCT {key}) FROM {name}) AS distinct_ids,
  (SELECT count(*) FROM {name} WHERE {key} IS NULL) AS null_ids"""
    for name, key in ID_COLUMNS.items()
)
