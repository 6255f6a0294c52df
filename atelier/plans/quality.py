"""Data-quality checks on the registration data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.rules import JOB_TYPES, name_key, phone_key


def duplicate_bride_registrations(brides: DataFrame) -> DataFrame:
    """Brides registered again under a new id: ``bride_id, duplicate_of, group_size``.

    Brides match on their normalised name plus the digits of their phone.
    Groups are found with an aggregate (smallest id and size per match key)
    joined back to the brides, so even one very large group is handled by
    partial aggregation and a skew-split join rather than by one task.
    """
    keyed = brides.where(F.col("bride_name").isNotNull() & F.col("bride_phone").isNotNull()).select(
        "bride_id", name_key(F.col("bride_name")).alias("_name"), phone_key(F.col("bride_phone")).alias("_phone")
    )
    groups = (
        keyed.groupBy("_name", "_phone")
        .agg(F.min("bride_id").alias("duplicate_of"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return (
        keyed.join(groups, ["_name", "_phone"])
        .where(F.col("bride_id") != F.col("duplicate_of"))
        .select("bride_id", "duplicate_of", "group_size")
    )


def seamstress_skill_anomalies(seamstresses: DataFrame, alterations: DataFrame) -> DataFrame:
    """Seamstresses whose stored skill matches no job type exactly, and so never get work.

    ``suggested_skill`` is the job type the stored value becomes once blanks
    and letter case are ignored (NULL when none fits); ``workload`` is her
    current number of jobs, counted with a partial aggregate before the join.
    """
    cleaned = F.initcap(F.trim(F.col("skill")))
    jobs = alterations.where(F.col("seamstress_id").isNotNull()).groupBy("seamstress_id").agg(
        F.count(F.lit(1)).alias("_jobs")
    )
    return (
        seamstresses.where(F.col("skill").isNull() | ~F.col("skill").isin(list(JOB_TYPES)))
        .select("seamstress_id", "skill", F.when(cleaned.isin(list(JOB_TYPES)), cleaned).alias("suggested_skill"))
        .join(jobs, "seamstress_id", "left")
        .select("seamstress_id", "skill", "suggested_skill", F.coalesce(F.col("_jobs"), F.lit(0)).cast("long").alias("workload"))
    )


SEAMSTRESS_SKILL_ANOMALIES_SQL = """
SELECT s.seamstress_id, s.skill,
  CASE WHEN upper(substr(trim(s.skill), 1, 1)) || lower(substr(trim(s.skill), 2)) IN ('Simple', 'Standard', 'Complex')
       THEN upper(substr(trim(s.skill), 1, 1)) || lower(substr(trim(s.skill), 2)) END AS suggested_skill,
  count(a.fix_id) AS workload
FROM seamstresses s LEFT JOIN alterations a ON a.seamstress_id = s.seamstress_id
WHERE s.skill IS NULL OR s.skill NOT IN ('Simple', 'Standard', 'Complex')
GROUP BY s.seamstress_id, s.skill
"""

DUPLICATE_BRIDE_REGISTRATIONS_SQL = """
WITH k AS (
  SELECT bride_id,
    lower(regexp_replace(trim(regexp_replace(bride_name, '\\s+', ' ', 'g')), '\\s+', ' ', 'g')) AS nk,
    regexp_replace(bride_phone, '[^0-9]', '', 'g') AS pk
  FROM brides WHERE bride_name IS NOT NULL AND bride_phone IS NOT NULL
),
g AS (SELECT nk, pk, min(bride_id) AS duplicate_of, count(*) AS group_size FROM k GROUP BY nk, pk HAVING count(*) >= 2)
SELECT k.bride_id, g.duplicate_of, g.group_size FROM k JOIN g ON k.nk = g.nk AND k.pk = g.pk
WHERE k.bride_id <> g.duplicate_of
"""
