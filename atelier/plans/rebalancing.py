"""Levelling the open alteration jobs among the seamstresses of a skill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.rules import JOB_TYPES
from atelier.operators.sequencing import sequence_within
from atelier.sources.workspace import materialize


def rebalance_alterations(seamstresses: DataFrame, alterations: DataFrame, completions: DataFrame) -> DataFrame:
    """The fewest handovers that leave all seamstresses of a skill with equally many open jobs of its type.

    Where jobs can't be split evenly, those who hold the most keep one more (ties to the
    lowest id). Jobs held by nobody, or by somebody without the skill, move too. Of too
    many jobs the newest go. Returns ``fix_id, fix_type, from_id, to_id``, one row per moved job.
    """
    jobs = alterations.where(F.col("fix_type").isin(list(JOB_TYPES))).select("fix_id", "fix_type", "seamstress_id").join(completions.select("fix_id"), "fix_id", "left_anti")
    jobs = materialize(jobs)
    team = seamstresses.where(F.col("skill").isin(list(JOB_TYPES))).select("seamstress_id", F.col("skill").alias("fix_type"))
    held = jobs.groupBy("fix_type", "seamstress_id").agg(F.count(F.lit(1)).alias("_n"))
    totals = held.groupBy("fix_type").agg(F.sum("_n").alias("_jobs")).join(team.groupBy("fix_type").agg(F.count(F.lit(1)).alias("_team")), "fix_type")
    members = team.join(held, ["fix_type", "seamstress_id"], "left").fillna(0, ["_n"]).withColumn("_fewer", -F.col("_n"))
    ranked = sequence_within(members, ["fix_type"], ["_fewer"], "seamstress_id", name="_place").join(totals, "fix_type")
    share = F.floor(F.col("_jobs") / F.col("_team")) + (F.col("_place") <= F.col("_jobs") % F.col("_team")).cast("long")
    shares = materialize(ranked.select("fix_type", "seamstress_id", "_n", share.alias("_share")))

    key = ["fix_type", "seamstress_id"]
    crowded = jobs.join(shares.where("_n > _share").select(*key, "_share"), key)
    spare = sequence_within(crowded, key, [], "fix_id", name="_kept").where(F.col("_kept") > F.col("_share")).select(jobs.columns)
    held_by_others = jobs.where(F.col("seamstress_id").isNotNull()).join(team, key, "left_anti")
    loose = held_by_others.unionByName(jobs.where(F.col("seamstress_id").isNull())).join(totals.select("fix_type"), "fix_type", "left_semi")
    moving = sequence_within(materialize(spare.unionByName(loose)), ["fix_type"], [], "fix_id", name="_turn")

    short = shares.where("_n < _share").select("fix_type", F.col("seamstress_id").alias("to_id"), F.explode(F.sequence(F.col("_n") + 1, F.col("_share"))).alias("_level"))
    places = sequence_within(short, ["fix_type"], ["_level"], "to_id", name="_turn").drop("_level")
    return moving.join(places, ["fix_type", "_turn"]).select("fix_id", "fix_type", F.col("seamstress_id").alias("from_id"), "to_id")
