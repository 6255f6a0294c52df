"""The alteration intake feed: continuous assignment, daily counts and late alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.rules import classify_description
from atelier.plans.routing import ASSIGNED_COLUMNS, RULE_SQL, assign_batch, classify_requests, delay_minutes, history_loads
from atelier.sources.schemas import ALTERATION_REQUESTS
from atelier.sources.workspace import materialize
from atelier.streaming.feeds import latest_batch, read_batch, read_batches, read_feed, run_until_caught_up, write_batch

ASSIGNED_SCHEMA = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("bride_id", T.LongType()),
        T.StructField("dress_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("fix_type", T.StringType()),
        T.StructField("seamstress_id", T.LongType()),
    ]
)
LOADS_SCHEMA = T.StructType([T.StructField("seamstress_id", T.LongType()), T.StructField("workload", T.LongType())])
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("logged_day", T.DateType()),
        T.StructField("fix_type", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)


def _assign_each_batch(out: str, seamstresses: DataFrame, history: DataFrame):
    """Log what each batch changes in the assignments, and the loads after it.

    Jobs are handed out in ``fix_id`` order. A request that arrives after later
    ones may change who gets those, so each batch hands out again what follows its
    first request of a skill, from the loads as they were at that point. Only those
    earlier assignments are read, and only those that change are written.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        loads = history if batch_id == 0 else read_batch(spark, f"{out}/loads", batch_id - 1, LOADS_SCHEMA)
        if loads is None:
            raise RuntimeError(f"the loads after batch {batch_id - 1} are missing under {out}")
        batch = batch.persist()
        again = None if batch_id == 0 else _handed_out_again(spark, out, batch, batch_id)
        if again is None:
            changed, rejected = assign_batch(batch, seamstresses, loads)
        else:
            requests = [c for c in again.columns if c not in ("fix_type", "seamstress_id")]
            assigned, rejected = assign_batch(batch.select(*requests).unionByName(again.select(*requests)), seamstresses, _added(loads, again, -1))
            who = F.struct("seamstress_id").alias("_who")  # equal also when both are null
            changed = assigned.select("*", who).join(again.select("fix_id", who), ["fix_id", "_who"], "left_anti")
        write_batch(rejected, f"{out}/rejected", batch_id)
        write_batch(changed.select(*ASSIGNED_COLUMNS), f"{out}/assigned", batch_id)
        # The loads go last: they are what the next batch starts from.
        written = read_batch(spark, f"{out}/assigned", batch_id, ASSIGNED_SCHEMA)
        if again is not None:
            loads = _added(loads, again.join(written.select("fix_id"), "fix_id", "left_semi"), -1)
        write_batch(_added(loads, written, 1), f"{out}/loads", batch_id)
        batch.unpersist()

    return run


def _handed_out_again(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> DataFrame | None:
    """Earlier assignments that follow the batch's first request of their skill, if there are any."""
    first = classify_requests(batch).where(F.col("fix_type").isNotNull()).groupBy("fix_type").agg(F.min("fix_id").alias("_first"))
    earliest = first.agg(F.min("_first")).first()[0]
    before = _latest(_logged(spark, out).where((F.col("batch") < batch_id) & (F.col("fix_id") > F.lit(earliest))))
    again = materialize(before.join(first, "fix_type").where("fix_id > _first").select(*ASSIGNED_COLUMNS))
    return None if again.isEmpty() else again


def _logged(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/assigned", T.StructType([*ASSIGNED_SCHEMA, T.StructField("batch", T.IntegerType())]))


def _latest(logged: DataFrame) -> DataFrame:
    """The last logged row of each request."""
    row = F.struct(*[c for c in ASSIGNED_COLUMNS if c != "fix_id"])
    return logged.groupBy("fix_id").agg(F.max_by(row, "batch").alias("_row")).select("fix_id", "_row.*")


def _added(loads: DataFrame, assigned: DataFrame, sign: int) -> DataFrame:
    """The loads with ``assigned`` jobs added or taken away, one row per seamstress."""
    jobs = assigned.where(F.col("seamstress_id").isNotNull()).groupBy("seamstress_id").agg((sign * F.count(F.lit(1))).alias("workload"))
    both = loads.select("seamstress_id", F.col("workload").cast("long")).unionByName(jobs)
    return both.groupBy("seamstress_id").agg(F.sum("workload").cast("long").alias("workload"))


def current_loads(spark: SparkSession, out: str) -> DataFrame:
    """``seamstress_id, workload``: the jobs each seamstress holds after the latest batch, those logged before the stream included."""
    return latest_batch(spark, f"{out}/loads", LOADS_SCHEMA)


def stream_assign_alterations(
    spark: SparkSession,
    feed_folder: str,
    alterations: DataFrame,
    seamstresses: DataFrame,
    out: str,
    checkpoint: str,
    *,
    glob: str = "*.parquet",
    max_files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> DataFrame:
    """Assign requests as they arrive; returns the assignments of all requests so far.

    The result equals the batch assignment of the same requests, in whatever order
    they arrive. Redelivered copies are dropped across micro-batches by the
    stream's checkpointed de-duplication state. Each batch commits the assignments
    it changes, its rejects and the seamstresses' new loads (:func:`current_loads`)
    under ``out``; a batch replayed after a restart skips whatever it had already
    committed.
    """
    feed = read_feed(spark, feed_folder, ALTERATION_REQUESTS, glob=glob, max_files_per_batch=max_files_per_batch)
    requests = feed.dropDuplicates(["fix_id"])
    history = history_loads(alterations)
    writer = (
        requests.writeStream.foreachBatch(_assign_each_batch(out, seamstresses, history))
        .option("checkpointLocation", checkpoint)
    )
    if until_caught_up:
        run_until_caught_up(writer)
    else:
        writer.start()
    return _latest(_logged(spark, out)).select(*ASSIGNED_COLUMNS)


def intake_daily_counts(requests: DataFrame) -> DataFrame:
    """Requests per logged day and job type (``rejected`` when none), one count per fix_id.

    Works on a stream (stateful de-duplication and aggregation) as on a table.
    """
    typed = requests.select(
        "fix_id",
        F.to_date("logged_at").alias("logged_day"),
        F.coalesce(classify_description(F.col("description")), F.lit("rejected")).alias("fix_type"),
    )
    return typed.dropDuplicates(["fix_id"]).groupBy("logged_day", "fix_type").agg(F.count(F.lit(1)).alias("requests"))


def stream_intake_daily_counts(
    spark: SparkSession,
    feed_folder: str,
    out: str,
    checkpoint: str,
    *,
    glob: str = "*.parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the per-day counts current; late requests update days already reported.

    No watermark is set: a request is counted for its logged day however late
    it arrives, and its id stays in the de-duplication state. Each batch
    writes the complete, updated table to its own ``batch=N`` folder; the
    latest folder is the current answer.
    """
    feed = read_feed(spark, feed_folder, ALTERATION_REQUESTS, glob=glob, max_files_per_batch=max_files_per_batch)
    run_until_caught_up(
        intake_daily_counts(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda counts, batch_id: write_batch(counts, out, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return latest_batch(spark, out, COUNTS_SCHEMA)


def late_requests_stream(requests: DataFrame, hours: int = 48) -> DataFrame:
    """Late requests of a stream, each id once: filtered first, so only late ids are kept in state."""
    late = F.col("received_at") > F.col("logged_at") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return (
        requests.where(late)
        .dropDuplicates(["fix_id"])
        .select(
            "fix_id",
            "logged_at",
            "received_at",
            delay_minutes().alias("delay_minutes"),
        )
    )


def stream_late_requests(
    spark: SparkSession,
    feed_folder: str,
    out: str,
    checkpoint: str,
    *,
    glob: str = "*.parquet",
    hours: int = 48,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Append alerts for late requests to ``out`` (an exactly-once file sink)."""
    feed = read_feed(spark, feed_folder, ALTERATION_REQUESTS, glob=glob, max_files_per_batch=max_files_per_batch)
    run_until_caught_up(
        late_requests_stream(feed, hours)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return spark.read.parquet(out)


# DuckDB statement for the counts once the whole feed has been read.
INTAKE_DAILY_COUNTS_SQL = f"""
SELECT CAST(logged_at AS DATE) AS logged_day, coalesce({RULE_SQL}, 'rejected') AS fix_type,
  count(DISTINCT fix_id) AS requests
FROM alteration_requests GROUP BY 1, 2
"""
