"""The star's run log: which published run readers use, and which dates still need a load.

Every star load appends rows to a run log (``started``, then ``complete`` or ``failed``). A row
may be written twice when a logger retries, so rows equal in ``run_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUBLISHED_COLUMNS = ["run_id", "run_ts", "snapshot_date", "batch_id", "run_dir"]


def latest_published_run(runs: DataFrame) -> DataFrame:
    """The newest complete run (greatest run_ts, ties: greater run_id); at most one row."""
    complete = runs.dropDuplicates(["run_id"]).where(F.col("status") == "complete")
    return complete.orderBy(F.col("run_ts").desc(), F.col("run_id").desc()).limit(1).select(*PUBLISHED_COLUMNS)


def dates_to_resume(runs: DataFrame) -> DataFrame:
    """Every date from the first to the last logged snapshot date without a complete run.

    Columns: snapshot_date, last_status (of the date's newest run, null if it never ran),
    next_attempt (1 + its largest attempt, 1 if it never ran), next_batch_id (1 + the largest
    batch id of all complete runs, the same on every row).
    """
    log = runs.dropDuplicates(["run_id"])
    is_complete = F.col("status") == "complete"
    span = log.agg(
        F.min("snapshot_date").alias("first"),
        F.max("snapshot_date").alias("last"),
        (F.coalesce(F.max(F.when(is_complete, F.col("batch_id"))), F.lit(0)) + 1).cast("long").alias("next_batch_id"),
    )
    days = span.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("snapshot_date"), "next_batch_id"
    )
    per_day = log.groupBy("snapshot_date").agg(
        F.max_by("status", F.struct("run_ts", "run_id")).alias("last_status"),
        F.max("attempt").alias("max_attempt"),
        F.count_if(is_complete).alias("completes"),
    )
    joined = days.join(per_day, "snapshot_date", "left").where(F.coalesce(F.col("completes"), F.lit(0)) == 0)
    return joined.select(
        "snapshot_date",
        "last_status",
        (F.coalesce(F.col("max_attempt"), F.lit(0)) + 1).cast("int").alias("next_attempt"),
        "next_batch_id",
    )
