"""Snapshot files folded into the star as they arrive.

Each file is one multi-line JSON array of records, so it is read whole. A file that isn't such an array from its
first to its last character is set aside with its path, and adds nothing to the star, not even the
records before the fault; the other files of its batch are folded as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagestar import schemas
from vintagestar.functions.json_text import keep_measure_text, record_texts
from vintagestar.sources.snapshots import with_path_date
from vintagestar.streaming.incremental import fold_batch, stream_name


def snapshot_file_stream(spark: SparkSession, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """New snapshot files under a path or glob as a stream: file_path, snapshot_date, content."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_path_date(reader.text(pattern, wholetext=True))


def fold_files(spark: SparkSession, files: DataFrame, batch_id: int, star_root: str, stream: str = "default") -> None:
    """Fold one micro-batch of files into the star; a batch that was folded before changes nothing.

    The unreadable ones are written to ``<star_root>/_unreadable`` first.
    """
    batch_root = f"{star_root.rstrip('/')}/stream={stream}/_files/batch={batch_id}"
    parsed = files.select("file_path", "snapshot_date", record_texts("content").alias("records"))
    parsed.write.mode("overwrite").parquet(batch_root)
    stored = spark.read.schema(parsed.schema).parquet(batch_root)
    unreadable = f"{star_root.rstrip('/')}/_unreadable/stream={stream}/batch={batch_id}"
    stored.where("records IS NULL").select("file_path", "snapshot_date").write.mode("overwrite").parquet(unreadable)
    record = F.from_json(keep_measure_text("text"), schemas.RAW_RECORD)
    raw = stored.select("snapshot_date", F.explode("records").alias("text")).select("snapshot_date", record.alias("r"))
    fold_batch(spark, raw.select("snapshot_date", "r.*"), batch_id, star_root, stream)


def read_unreadable(spark: SparkSession, star_root: str) -> DataFrame:
    """Every file that was set aside: file_path, snapshot_date, stream, batch."""
    folder = f"{star_root.rstrip('/')}/_unreadable"
    return spark.read.option("basePath", folder).parquet(f"{folder}/stream=*")


def start_file_load(files: DataFrame, star_root: str, checkpoint: str):
    """Start folding a stream of files (file_path, snapshot_date, content); runs until no file is left."""
    spark, name = files.sparkSession, stream_name(checkpoint)
    return (
        files.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: fold_files(spark, batch, batch_id, star_root, name))
        .trigger(availableNow=True)
        .start()
    )
