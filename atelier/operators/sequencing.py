"""Numbering rows within a group without sending a whole group to one task.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside a
single task. When a group is hot (one skill, one studio or one category can
hold a third of all rows) that task holds a third of the data. The numbering
here runs in three levels instead:

1. rows are cut into buckets of ``2**bucket_bits`` consecutive ids (an exact
   arithmetic shift); a bucket holds at most that many rows because ids are
   unique within a group;
2. bucket sizes are aggregated and turned into offsets with windows over the
   aggregated counts only (distinct sort values per group, buckets per value);
3. rows are numbered within their bucket and shifted by the bucket's offset.

Only aggregated counts ever meet in one task, and every row-level window
partition holds at most one bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets hold 2**16 = 65,536 consecutive ids: row-level window partitions stay
# small while the aggregated level has 65,536 times fewer rows than the input.
DEFAULT_BUCKET_BITS = 16


def dedupe_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for tables whose rows equal in ``key`` are identical copies.

    Because copies are identical, removing duplicate rows is enough: a hash
    aggregate over the columns, with a map-side partial step so copies that
    sit in the same input split merge before the shuffle. (Dropping duplicates
    by key instead keeps the other columns in the aggregation buffer, which
    forces a sort-based aggregate for string columns.) ``key`` documents the
    identity the rows share.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column")
    return df.distinct()


def _group_key(columns: Sequence[str]) -> Column:
    # A struct compares NULL fields as equal, so a NULL group (such as a dress
    # without category) forms one group and still joins on plain equality.
    return F.struct(*[F.col(c) for c in columns]) if columns else F.lit(0)


def sequence_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    id_col: str,
    *,
    name: str = "seq",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each ``by`` group, ordered by ``(*order, id_col)``.

    ``order`` columns sort ascending and must not be NULL (build a sort key
    first when a descending or NULLs-last order is wanted). ``id_col`` is an
    integer that is unique within a group. ``by`` columns may be NULL; a NULL
    value forms a group of its own.
    """
    grp, bucket = "_seq_group", "_seq_bucket"
    keyed = df.withColumn(grp, _group_key(by)).withColumn(
        bucket, F.shiftright(F.col(id_col).cast("long"), bucket_bits)
    )
    sort_keys = [grp, *order]

    fine = keyed.groupBy(*sort_keys, bucket).agg(F.count(F.lit(1)).alias("_seq_n"))
    within_value = Window.partitionBy(*sort_keys).orderBy(bucket)
    fine = fine.withColumn("_seq_in", F.sum("_seq_n").over(within_value) - F.col("_seq_n"))

    if order:
        coarse = fine.groupBy(*sort_keys).agg(F.sum("_seq_n").alias("_seq_m"))
        within_group = Window.partitionBy(grp).orderBy(*order)
        coarse = coarse.withColumn("_seq_out", F.sum("_seq_m").over(within_group) - F.col("_seq_m"))
        offsets = fine.join(coarse, sort_keys).select(
            *sort_keys, bucket, (F.col("_seq_out") + F.col("_seq_in")).alias("_seq_offset")
        )
    else:
        offsets = fine.select(*sort_keys, bucket, F.col("_seq_in").alias("_seq_offset"))
    in_bucket = Window.partitionBy(*sort_keys, bucket).orderBy(id_col)
    return (
        keyed.join(offsets, [*sort_keys, bucket])
        .withColumn(name, F.col("_seq_offset") + F.row_number().over(in_bucket))
        .drop(grp, bucket, "_seq_offset")
    )
