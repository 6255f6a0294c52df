"""Alteration routing: classify incoming jobs and hand them to seamstresses.

A job's type comes from keywords in the first 100 characters of its
description. Each classified job goes to the seamstress of exactly that skill
who holds the fewest jobs (ties to the lowest id), counting both her history
and the jobs already handed out earlier in the same batch, in job-id order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.rules import JOB_TYPES, classify_description, rejection_reason
from atelier.operators.leveling import assign_least_loaded
from atelier.operators.sequencing import dedupe_copies
from atelier.sources.workspace import materialize

REQUEST_COLUMNS = ["fix_id", "bride_id", "dress_id", "description", "logged_at"]
ASSIGNED_COLUMNS = [*REQUEST_COLUMNS, "fix_type", "seamstress_id"]
ALTERATION_COLUMNS = ["fix_id", "bride_id", "dress_id", "description", "fix_type", "seamstress_id", "logged_at"]


class RejectedRequests(ValueError):
    """A batch holds requests that match no classification rule."""


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``fix_id``: a redelivered request is an identical copy."""
    return dedupe_copies(requests.select(*REQUEST_COLUMNS), "fix_id")


def classify_requests(requests: DataFrame) -> DataFrame:
    """Every distinct request with its ``fix_type`` (NULL when no rule holds)."""
    return distinct_requests(requests).withColumn("fix_type", classify_description(F.col("description")))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """``fix_id, description, reason`` for the requests no rule classifies."""
    return (
        classify_requests(requests)
        .where(F.col("fix_type").isNull())
        .select("fix_id", "description", rejection_reason(F.col("description")).alias("reason"))
    )


def job_counts(alterations: DataFrame) -> DataFrame:
    """``seamstress_id, jobs``: alteration rows per assigned seamstress (partial aggregate)."""
    return (
        alterations.where(F.col("seamstress_id").isNotNull())
        .groupBy("seamstress_id")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )


def seamstress_workload(seamstresses: DataFrame, alterations: DataFrame) -> DataFrame:
    """``seamstress_id, skill, workload`` for every seamstress, 0 when she has no job."""
    return (
        seamstresses.select("seamstress_id", "skill")
        .join(job_counts(alterations), "seamstress_id", "left")
        .select("seamstress_id", "skill", F.coalesce(F.col("jobs"), F.lit(0)).cast("long").alias("workload"))
    )


def skilled_workload(seamstresses: DataFrame, alterations: DataFrame) -> DataFrame:
    """Workloads of seamstresses whose skill is exactly one of the job types."""
    return seamstress_workload(seamstresses, alterations).where(F.col("skill").isin(list(JOB_TYPES)))


def least_loaded_seamstress(seamstresses: DataFrame, alterations: DataFrame) -> DataFrame:
    """Per job type, the seamstress of that skill with the fewest jobs, lowest id on a tie."""
    best = F.min(F.struct("workload", "seamstress_id"))
    return (
        skilled_workload(seamstresses, alterations)
        .groupBy("skill")
        .agg(best.alias("_best"))
        .select("skill", F.col("_best.seamstress_id").alias("seamstress_id"), F.col("_best.workload").alias("workload"))
    )


def assign_batch(
    requests: DataFrame,
    seamstresses: DataFrame,
    loads: DataFrame,
    *,
    on_invalid: str = "skip",
) -> tuple[DataFrame, DataFrame]:
    """Classify ``requests`` once and return ``(assigned, rejected)``.

    Assignment runs in ``fix_id`` order against ``loads`` (``seamstress_id,
    workload`` for the seamstresses' current jobs; missing ones count 0).
    ``rejected`` holds ``fix_id, description, reason``. With
    ``on_invalid="fail"`` the batch raises :class:`RejectedRequests` before
    anything is written if any request is rejected; with ``"skip"`` rejected
    requests are only reported.
    """
    if on_invalid not in ("skip", "fail"):
        raise ValueError("on_invalid must be 'skip' or 'fail'")
    # The batch and the loads are each read by several steps: compute them once.
    classified = materialize(classify_requests(requests))
    rejected = classified.where(F.col("fix_type").isNull()).select(
        "fix_id", "description", rejection_reason(F.col("description")).alias("reason")
    )
    if on_invalid == "fail":
        bad = rejected.select("fix_id").limit(1).collect()
        if bad:
            raise RejectedRequests(f"request {bad[0]['fix_id']} matches no classification rule")
    workers = materialize(
        seamstresses.where(F.col("skill").isin(list(JOB_TYPES)))
        .select("seamstress_id", "skill")
        .join(loads.select("seamstress_id", "workload"), "seamstress_id", "left")
        .select(
            F.col("skill").alias("fix_type"),
            "seamstress_id",
            F.coalesce(F.col("workload"), F.lit(0)).cast("long").alias("workload"),
        )
    )
    assigned = assign_least_loaded(
        classified.where(F.col("fix_type").isNotNull()),
        workers,
        group="fix_type",
        job_id="fix_id",
        worker_id="seamstress_id",
        load="workload",
    )
    return assigned.select(*ASSIGNED_COLUMNS), rejected


def assign_requests(
    requests: DataFrame,
    seamstresses: DataFrame,
    loads: DataFrame,
    *,
    on_invalid: str = "skip",
) -> DataFrame:
    """The assigned requests of :func:`assign_batch`."""
    return assign_batch(requests, seamstresses, loads, on_invalid=on_invalid)[0]


def history_loads(alterations: DataFrame) -> DataFrame:
    """``seamstress_id, workload`` from the alterations history."""
    return job_counts(alterations).withColumnRenamed("jobs", "workload")


def assign_alterations(
    requests: DataFrame, alterations: DataFrame, seamstresses: DataFrame, *, on_invalid: str = "skip"
) -> DataFrame:
    """The batch assignment against the seamstresses' full alteration history."""
    return assign_requests(requests, seamstresses, history_loads(alterations), on_invalid=on_invalid)


def workload_after_assignment(seamstresses: DataFrame, alterations: DataFrame, assigned: DataFrame) -> DataFrame:
    """``seamstress_id, skill, before, added, after`` once a batch has been assigned."""
    added = (
        assigned.where(F.col("seamstress_id").isNotNull())
        .groupBy("seamstress_id")
        .agg(F.count(F.lit(1)).alias("added"))
    )
    return (
        seamstress_workload(seamstresses, alterations)
        .join(added, "seamstress_id", "left")
        .select(
            "seamstress_id",
            "skill",
            F.col("workload").alias("before"),
            F.coalesce(F.col("added"), F.lit(0)).cast("long").alias("added"),
        )
        .withColumn("after", F.col("before") + F.col("added"))
    )


def skill_load_summary(seamstresses: DataFrame, alterations: DataFrame) -> DataFrame:
    """Per exact skill: seamstresses, total jobs, lightest and heaviest load, idle count."""
    return skilled_workload(seamstresses, alterations).groupBy("skill").agg(
        F.count(F.lit(1)).alias("seamstresses"),
        F.sum("workload").cast("long").alias("total_jobs"),
        F.min("workload").alias("min_load"),
        F.max("workload").alias("max_load"),
        F.count(F.when(F.col("workload") == 0, 1)).alias("idle"),
    )


def alteration_type_audit(alterations: DataFrame) -> DataFrame:
    """Logged jobs whose stored type differs from what the rule gives their description."""
    rule = classify_description(F.col("description"))
    return (
        alterations.select("fix_id", F.col("fix_type").alias("stored_type"), rule.alias("rule_type"), "seamstress_id")
        .where(~F.col("stored_type").eqNullSafe(F.col("rule_type")))
    )


def seamstress_backlog(seamstresses: DataFrame, alterations: DataFrame, completions: DataFrame) -> DataFrame:
    """Every seamstress's open jobs: logged, assigned and not finished."""
    open_jobs = alterations.where(F.col("seamstress_id").isNotNull()).select("fix_id", "seamstress_id").join(completions.select("fix_id"), "fix_id", "left_anti")
    counts = open_jobs.groupBy("seamstress_id").agg(F.count(F.lit(1)).alias("open_jobs"))
    return seamstresses.join(counts, "seamstress_id", "left").select(
        "seamstress_id", "skill", F.coalesce("open_jobs", F.lit(0)).cast("long").alias("open_jobs")
    )


def cover_leave(seamstresses: DataFrame, alterations: DataFrame, completions: DataFrame, away: int) -> DataFrame:
    """Hand out the open jobs of seamstress ``away``: ``fix_id, fix_type, seamstress_id``.

    In ``fix_id`` order, each job goes to the colleague whose skill is exactly
    the job's stored type and who has the fewest open jobs, ties to the lowest
    id. ``seamstress_id`` is NULL where the job has no type or nobody else has
    the skill.
    """
    held = alterations.where(F.col("seamstress_id").isNotNull()).select("fix_id", "fix_type", "seamstress_id")
    held = held.join(completions.select("fix_id"), "fix_id", "left_anti")
    jobs = materialize(held.where(F.col("seamstress_id") == away).select("fix_id", "fix_type"))
    loads = held.groupBy("seamstress_id").agg(F.count(F.lit(1)).alias("workload"))
    colleagues = materialize(
        seamstresses.where((F.col("seamstress_id") != away) & F.col("skill").isNotNull())
        .select(F.col("skill").alias("fix_type"), "seamstress_id")
        .join(loads, "seamstress_id", "left")
        .fillna(0, ["workload"])
    )
    handed = assign_least_loaded(jobs, colleagues, group="fix_type", job_id="fix_id", worker_id="seamstress_id", load="workload")
    untyped = jobs.where(F.col("fix_type").isNull()).withColumn("seamstress_id", F.lit(None).cast("long"))
    return handed.select("fix_id", "fix_type", "seamstress_id").unionByName(untyped)


def reassigned(alterations: DataFrame, handed: DataFrame) -> DataFrame:
    """The alterations table with the jobs of ``handed(fix_id, seamstress_id)`` at their new seamstress."""
    moves = handed.select("fix_id", F.struct("seamstress_id").alias("move"))
    holder = F.when(F.col("move").isNotNull(), F.col("move.seamstress_id")).otherwise(F.col("seamstress_id"))
    return alterations.join(moves, "fix_id", "left").withColumn("seamstress_id", holder).select(*ALTERATION_COLUMNS)


SEAMSTRESS_BACKLOG_SQL = """
SELECT s.seamstress_id, s.skill, count(a.fix_id) AS open_jobs
FROM seamstresses s LEFT JOIN (
  SELECT fix_id, seamstress_id FROM alterations WHERE fix_id NOT IN (SELECT fix_id FROM alteration_completions)
) a ON a.seamstress_id = s.seamstress_id
GROUP BY s.seamstress_id, s.skill
"""


def merge_assigned(alterations: DataFrame, assigned: DataFrame) -> DataFrame:
    """Upsert assigned requests into the alterations table by ``fix_id``.

    History rows keep their values unless the batch carries the same ``fix_id``,
    in which case the batch wins; merging the same batch twice changes nothing.
    The anti join only needs the batch's ids, so adaptive execution can
    broadcast them when the batch turns out small.
    """
    batch = assigned.select(*ALTERATION_COLUMNS)
    kept = alterations.select(*ALTERATION_COLUMNS).join(batch.select("fix_id"), "fix_id", "left_anti")
    return kept.unionByName(batch)


def delay_minutes() -> Column:
    """Whole minutes from logging to arrival; the times have no zone, and none is applied."""
    return F.expr("CAST(CAST(received_at - logged_at AS INTERVAL MINUTE) AS BIGINT)")


def late_requests(requests: DataFrame, hours: int = 48) -> DataFrame:
    """Requests received more than ``hours`` after they were logged, with the delay in minutes."""
    late = F.col("received_at") > F.col("logged_at") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return (
        dedupe_copies(requests.select("fix_id", "logged_at", "received_at"), "fix_id")
        .where(late)
        .select(
            "fix_id",
            "logged_at",
            "received_at",
            delay_minutes().alias("delay_minutes"),
        )
    )


# DuckDB statements computing the same results. RULE_SQL is the classification
# rule as a DuckDB expression over ``description``.
RULE_SQL = """CASE
  WHEN contains(substring(description, 1, 100), 'תוספת') OR contains(substring(description, 1, 100), 'רוכסן') THEN 'Complex'
  WHEN contains(substring(description, 1, 100), 'הצרה') THEN 'Standard'
  WHEN starts_with(substring(description, 1, 100), 'מכפלת') THEN 'Simple' END"""

CLASSIFY_ALTERATION_REQUESTS_SQL = f"""
SELECT DISTINCT fix_id, bride_id, dress_id, description, logged_at, {RULE_SQL} AS fix_type
FROM alteration_requests
"""

REJECTED_ALTERATION_REQUESTS_SQL = f"""
SELECT DISTINCT fix_id, description,
  CASE WHEN description IS NULL THEN 'missing_description' ELSE 'no_keyword' END AS reason
FROM alteration_requests WHERE ({RULE_SQL}) IS NULL
"""

SEAMSTRESS_WORKLOAD_SQL = """
SELECT s.seamstress_id, s.skill, count(a.fix_id) AS workload
FROM seamstresses s LEFT JOIN alterations a ON a.seamstress_id = s.seamstress_id
GROUP BY s.seamstress_id, s.skill
"""

LEAST_LOADED_SEAMSTRESS_SQL = f"""
WITH w AS ({SEAMSTRESS_WORKLOAD_SQL})
SELECT skill, seamstress_id, workload FROM (
  SELECT *, row_number() OVER (PARTITION BY skill ORDER BY workload, seamstress_id) AS rn
  FROM w WHERE skill IN ('Simple', 'Standard', 'Complex')
) WHERE rn = 1
"""

SKILL_LOAD_SUMMARY_SQL = f"""
WITH w AS ({SEAMSTRESS_WORKLOAD_SQL})
SELECT skill, count(*) AS seamstresses, CAST(sum(workload) AS BIGINT) AS total_jobs,
  min(workload) AS min_load, max(workload) AS max_load, count(*) FILTER (WHERE workload = 0) AS idle
FROM w WHERE skill IN ('Simple', 'Standard', 'Complex') GROUP BY skill
"""

ALTERATION_TYPE_AUDIT_SQL = f"""
SELECT fix_id, fix_type AS stored_type, {RULE_SQL} AS rule_type, seamstress_id
FROM alterations WHERE fix_type IS DISTINCT FROM ({RULE_SQL})
"""

LATE_ALTERATION_REQUESTS_SQL = """
SELECT DISTINCT fix_id, logged_at, received_at,
  CAST(floor(epoch_us(received_at - logged_at) / 60000000) AS BIGINT) AS delay_minutes
FROM alteration_requests WHERE received_at - logged_at > INTERVAL 48 HOURS
"""
