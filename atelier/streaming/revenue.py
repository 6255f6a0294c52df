"""Revenue per wedding year and month, kept current as bookings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.plans.common import brides_with_event
from atelier.sources.schemas import RENTALS
from pyspark.sql import types as T

from atelier.streaming.feeds import latest_batch, read_feed, run_until_caught_up, write_batch

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("rentals", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("paid_revenue", T.LongType()),
    ]
)


def rental_revenue_totals(rentals: DataFrame, dresses: DataFrame, brides: DataFrame) -> DataFrame:
    """``year, month, rentals, revenue, paid_revenue`` from a stream (or table) of bookings.

    Bookings are joined to the static catalog and brides first, so only kept
    rental ids enter the de-duplication state.
    """
    kept = (
        rentals.select("rental_id", "bride_id", "dress_id", "paid")
        .join(brides_with_event(brides), "bride_id")
        .join(dresses.select("dress_id", "dress_price"), "dress_id")
        .dropDuplicates(["rental_id"])
    )
    price = F.col("dress_price").cast("long")
    return kept.groupBy(
        F.year("event_date").cast("int").alias("year"), F.month("event_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum(price).alias("revenue"),
        F.sum(F.when(F.col("paid"), price)).alias("paid_revenue"),
    )


def stream_rental_revenue(
    spark: SparkSession,
    feed_folder: str,
    dresses: DataFrame,
    brides: DataFrame,
    out: str,
    checkpoint: str,
    *,
    glob: str = "*.parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the totals up to date; each batch commits the complete table, the latest one is current."""
    feed = read_feed(spark, feed_folder, RENTALS, glob=glob, max_files_per_batch=max_files_per_batch)
    run_until_caught_up(
        rental_revenue_totals(feed, dresses, brides)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda totals, batch_id: write_batch(totals, out, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return latest_batch(spark, out, TOTALS_SCHEMA).select(
        "year",
        "month",
        "rentals",
        "revenue",
        F.coalesce(F.col("paid_revenue"), F.lit(0).cast("long")).alias("paid_revenue"),
    )
