"""Least-loaded assignment of an ordered batch, without a loop.

Handing jobs out one at a time, each to the worker of the right skill with the
fewest jobs (ties to the lowest id), is a merge: a worker with load ``L`` is
chosen at levels ``L, L+1, L+2, ...``, and the greedy loop takes these
"tickets" in ``(level, worker_id)`` order. So the k-th job of a skill gets the
k-th ticket of that skill, and the whole batch becomes an equi-join between
numbered jobs and numbered tickets.

Only tickets below a fill level ``H`` are needed: the smallest ``H`` whose
ticket count reaches the batch size ``n``. With loads sorted, ``H`` equals
``min over i of ceil((n + S_i) / i)``, where ``S_i`` sums the ``i`` smallest
loads; that minimum is taken over the load histogram, so fewer than
``n + workers`` tickets are ever made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.sequencing import sequence_within

# Long ticket runs are cut into chunks so no single array grows with the batch.
TICKET_CHUNK = 1024


def _ceil_div(numerator, denominator):
    return F.floor((numerator + denominator - F.lit(1)) / denominator).cast("long")


def fill_levels(batch_sizes: DataFrame, workers: DataFrame, group: str, load: str) -> DataFrame:
    """``(group, fill_level)``: the level up to which each group's batch fills its workers.

    ``batch_sizes`` holds ``(group, n)`` and ``workers`` one row per worker with
    its ``group`` and ``load``. Groups with no worker get no row.
    """
    histogram = workers.groupBy(group, load).agg(F.count(F.lit(1)).alias("_c"))
    by_load = Window.partitionBy(group).orderBy(load)
    histogram = (
        histogram.withColumn("_before", F.sum("_c").over(by_load) - F.col("_c"))
        .withColumn("_sum_before", F.sum(F.col("_c") * F.col(load)).over(by_load) - F.col("_c") * F.col(load))
        .join(batch_sizes, group)
    )
    # Within a block of equal loads the candidate ratio is monotone in i, so its
    # minimum sits at the first or the last worker of the block.
    n, a, s, c, level = F.col("n"), F.col("_before"), F.col("_sum_before"), F.col("_c"), F.col(load)
    first = _ceil_div(n + s + level, a + 1)
    last = _ceil_div(n + s + c * level, a + c)
    return histogram.groupBy(group).agg(F.min(F.least(first, last)).alias("fill_level"))


def assign_least_loaded(
    jobs: DataFrame,
    workers: DataFrame,
    *,
    group: str,
    job_id: str,
    worker_id: str,
    load: str,
    assigned: str | None = None,
) -> DataFrame:
    """Give every job the worker the one-at-a-time greedy loop would give it.

    ``jobs`` needs ``group`` (the skill it requires; NULL never matches) and a
    unique ``job_id`` that fixes the order. ``workers`` holds one row per worker
    with ``group``, ``worker_id`` and its current ``load``. Returns ``jobs`` with
    ``assigned`` (default: ``worker_id``) set, NULL when its group has no worker.
    """
    assigned = assigned or worker_id
    jobs = jobs.where(F.col(group).isNotNull())
    numbered_jobs = sequence_within(jobs, [group], [], job_id, name="_ticket")
    sizes = jobs.groupBy(group).agg(F.count(F.lit(1)).alias("n"))

    levels = fill_levels(sizes, workers, group, load)
    runs = (
        workers.select(group, worker_id, load)
        .join(levels, group)
        .where(F.col(load) < F.col("fill_level"))
        .withColumn("_len", F.col("fill_level") - F.col(load))
        .withColumn(
            "_chunk",
            F.explode(F.sequence(F.lit(0).cast("long"), _ceil_div(F.col("_len"), F.lit(TICKET_CHUNK)) - 1)),
        )
        .withColumn("_from", F.col(load) + F.col("_chunk") * TICKET_CHUNK)
        .withColumn("_to", F.least(F.col("_from") + TICKET_CHUNK, F.col("fill_level")) - 1)
        .select(group, worker_id, F.explode(F.sequence("_from", "_to")).alias("_level"))
    )
    tickets = sequence_within(runs, [group], ["_level"], worker_id, name="_ticket").select(
        group, "_ticket", F.col(worker_id).alias("_assigned")
    )
    out = numbered_jobs.join(tickets, [group, "_ticket"], "left").drop("_ticket")
    if assigned in jobs.columns:
        out = out.drop(assigned)
    return out.withColumnRenamed("_assigned", assigned)
