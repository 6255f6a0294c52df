"""Cheap estimates for chain-scale monitoring, and the audit sample.

Distinct counts use HyperLogLog++ and quantiles use Spark's approximate
percentile sketch, both merged from per-task partial states, so no group is
ever gathered in one place. The audit sample is drawn by hashing each rental
id with a seed, so it is reproducible however the data is partitioned and
whichever task recomputes a lost partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.rules import JOB_TYPES
from atelier.plans.common import brides_with_event, distinct_rentals
from atelier.plans.routing import skilled_workload
from atelier.sources.workspace import materialize

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile sketch: errors stay within 1/10,000 of a group.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_brides_by_month(rentals: DataFrame, brides: DataFrame) -> DataFrame:
    """Estimated distinct renting brides per wedding year and month."""
    return (
        rentals.select("bride_id")
        .join(brides_with_event(brides), "bride_id")
        .groupBy(F.year("event_date").cast("int").alias("year"), F.month("event_date").cast("int").alias("month"))
        .agg(F.approx_count_distinct("bride_id", DISTINCT_RSD).cast("double").alias("brides_est"))
    )


def approx_price_quantiles_by_category(dresses: DataFrame) -> DataFrame:
    """Per category: exact priced count and approximate price quartiles."""
    q = F.percentile_approx("dress_price", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    return (
        dresses.where(F.col("dress_price").isNotNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "category_id",
            "n",
            F.col("_q")[0].cast("int").alias("p25"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


def approx_workload_percentiles(seamstresses: DataFrame, alterations: DataFrame) -> DataFrame:
    """Per exact skill: seamstress count and approximate median, 90th and 99th workload."""
    q = F.percentile_approx("workload", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        skilled_workload(seamstresses, alterations)
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "skill",
            "n",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
        .where(F.col("skill").isin(list(JOB_TYPES)))
    )


def approx_top_rented_dresses(rentals: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Dresses holding at least ``min_share`` of all bookings, with their booking counts.

    The per-dress count is a partially aggregated group-by, so each task ships
    at most one row per dress. It is checkpointed once: the threshold needs the
    total (one scalar read on the Spark driver) and the filter reads the counts
    again, so the bookings are scanned a single time. Counts are exact, which
    is within any allowed error.
    """
    pairs = rentals.select("dress_id", "rental_id").distinct()
    per_dress = materialize(pairs.groupBy("dress_id").agg(F.count(F.lit(1)).alias("rentals_est")))
    total = per_dress.agg(F.sum("rentals_est")).first()[0] or 0
    return per_dress.where(F.col("rentals_est") >= F.lit(min_share * total))


def audit_sample_rentals(rentals: DataFrame, brides: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible ``fraction`` sample of rentals per studio.

    Each rental is kept when the hash of its id and ``seed``, mapped to
    ``[0, 1)``, falls below ``fraction``: an independent draw per rental that
    does not depend on partitioning or retries.
    """
    draw = (F.xxhash64(F.col("rental_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return (
        distinct_rentals(rentals.select("rental_id", "bride_id", "dress_id"))
        .where(draw < F.lit(fraction))
        .join(brides.select("bride_id", "studio_id"), "bride_id")
        .select("rental_id", "studio_id", "bride_id", "dress_id")
    )
