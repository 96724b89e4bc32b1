"""The country summary maintained by a streaming aggregation while raw records arrive.

Records are cleaned as they stream in and aggregated per (country name, code) in Spark's state
store; the checkpoint keeps the source offsets and the state together, so a restart resumes
with the next unprocessed files and neither loses nor double-counts rows. Each micro-batch
writes the complete summary to its own ``batch_id=N`` folder, and readers take the newest one,
so a reader never sees a half-written summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagestar import schemas
from vintagestar.operators.cleaning import clean_observations
from vintagestar.operators.summary import SUMMARY_KEYS
from vintagestar.streaming.sources import file_stream


def start_summary_stream(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, files_per_batch: int | None = None
):
    """Start the stream over landed raw files; runs until no file is left (available-now)."""
    stream = file_stream(spark, source, schemas.OBSERVATIONS_RAW, files_per_batch)
    summary = clean_observations(stream).groupBy(*SUMMARY_KEYS).agg(
        F.avg("gdp_usd").alias("avg_gdp_usd"), F.count("gdp_usd").alias("year_count")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/batch_id={batch_id}")

    return (
        summary.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def read_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest complete summary written by the stream."""
    layer = spark.read.parquet(out_root)
    newest = layer.agg(F.max("batch_id")).first()[0]
    return layer.where(F.col("batch_id") == newest).drop("batch_id")
