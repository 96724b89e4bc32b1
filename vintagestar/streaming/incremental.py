"""Incremental star load: every micro-batch of newly landed records is folded into the star.

Each batch is cleaned and merged into the last committed star with ``fold=True``, so values and
names keep the greatest seen and the result equals one batch load over everything landed. The
batch's star is written under a fresh run folder and recorded in the run log with the stream's
batch id. A batch replayed after a failure (same id) finds its run in the log and changes
nothing; a restart resumes from the checkpoint at the next batch. Existing facts keep their ids
and new ones get ids above every stored id, so ids never change across batches.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagestar import schemas
from vintagestar.operators.cleaning import clean_observations
from vintagestar.plans import commits, star
from vintagestar.streaming.sources import file_stream


def stream_name(checkpoint: str) -> str:
    """A name for the stream that keeps its progress in this checkpoint folder."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def fold_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, star_root: str, stream: str = "default"
) -> None:
    """Fold one micro-batch of raw records into the star under ``star_root``.

    Only a batch of the same stream with the same id counts as done: other loads and other streams
    number their batches on their own.

    The load reduces the batch once into a rollup table of its run folder, so the batch's rows
    are read a single time.
    """
    log = commits.read_run_log(spark, star_root).where(F.col("batch_id") == batch_id)
    if log.where(F.col("run_dir").contains(f"/stream={stream}/")).limit(1).count():
        return
    current = star.latest_written(spark, star_root) or star.empty_star(spark)
    run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    star.load_star(
        spark, clean_observations(batch), current, star_root, run_ts, fold=True, batch_id=batch_id, stream=stream
    )


def start_incremental_load(
    spark: SparkSession, source: str, star_root: str, checkpoint: str, files_per_batch: int | None = None
):
    """Start the incremental load over landed raw files; runs until no file is left."""
    stream = file_stream(spark, source, schemas.OBSERVATIONS_RAW, files_per_batch)
    name = stream_name(checkpoint)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: fold_batch(spark, batch, batch_id, star_root, name))
        .trigger(availableNow=True)
        .start()
    )
