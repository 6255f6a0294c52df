"""Where jobs put the tables they write when the caller names no location.

Jobs that persist results (curated tables, snapshots, streaming checkpoints)
write under the folder the cluster names in ``spark.checkpoint.dir``: a shared
file system that every executor and the Spark driver can reach, so the output
survives the loss of any single machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, never used folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/atelier/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    For intermediate results that a plan reads several times (a batch that is
    both counted and numbered, per-worker loads used by several steps): the
    source is scanned once instead of once per reference, and the lineage is
    cut, so a lost executor recomputes from the checkpoint files rather than
    from the raw tables.
    """
    return df.checkpoint(eager=True)
