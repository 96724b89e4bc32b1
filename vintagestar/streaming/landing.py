"""Landing API responses as they arrive, one extraction at a time.

Each micro-batch appends its responses to a response log (Parquet, by snapshot date) and then
re-evaluates only the extractions the batch touched, from all their logged responses: the
latest response per page wins, so a later retry replaces an earlier one. A complete extraction
(page 1 valid and every page 1..N valid) has its records written to the landing, replacing that
extraction's folder; every re-evaluated extraction also gets a status row. Readers take the
records that an extraction's newest status row came with, if that says complete, so an extraction
lands only when complete, and its records stop counting if a later retry breaks or empties it. The checkpoint holds the stream's
progress; replaying a batch appends identical responses, which change no outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagestar import schemas
from vintagestar.sources import pages as api
from vintagestar.sources.tables import read_declared
from vintagestar.streaming.sources import file_stream

_RECORDS = T.StructType(
    [
        T.StructField("page", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("record", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("indicator_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
_STATUS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("indicator_id", T.StringType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _paths(root: str) -> tuple[str, str, str]:
    root = root.rstrip("/")
    return f"{root}/responses", f"{root}/records", f"{root}/status"


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Log one micro-batch of responses and land the extractions it completes."""
    responses_path, records_path, status_path = _paths(root)
    batch.write.mode("append").partitionBy("snapshot_date").parquet(responses_path)
    touched = batch.select(*api.EXTRACTION).distinct()
    # A batch holds few snapshot dates; only their folders of the log are read.
    dates = [r["snapshot_date"] for r in batch.select("snapshot_date").distinct().collect()]
    logged = spark.read.schema(schemas.API_PAGES).parquet(responses_path).where(F.col("snapshot_date").isin(dates))
    logged = logged.join(touched, api.EXTRACTION, "left_semi")

    base = root.rstrip("/")
    used = api.written_used_responses(spark, logged, f"{base}/_used/batch={batch_id}")
    outcomes_path = f"{base}/_outcomes/batch={batch_id}"
    touched.join(api.extraction_outcomes(logged, used), api.EXTRACTION, "left").select(
        *api.EXTRACTION,
        F.coalesce(F.col("succeeded"), F.lit(False)).alias("complete"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    ).write.mode("overwrite").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    complete = outcomes.where("complete").select(*api.EXTRACTION)
    records = api.page_records(logged, used).join(complete, api.EXTRACTION, "left_semi")
    (
        records.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .sortWithinPartitions(*api.EXTRACTION, "page", "position")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*api.EXTRACTION)
        .parquet(records_path)
    )
    # The status rows go last: they are what readers trust.
    outcomes.write.mode("append").parquet(status_path)


def start_landing_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = None
):
    """Start landing responses from a folder of landed response files (available-now)."""
    stream = file_stream(spark, source, schemas.API_PAGES, files_per_batch)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: land_batch(spark, batch, batch_id, root))
        .trigger(availableNow=True)
        .start()
    )


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Records of every extraction whose newest status is complete, as landed with that status."""
    _, records_path, status_path = _paths(root)
    status = read_declared(spark, status_path, _STATUS, partitioned=True)
    newest = status.withColumn(
        "_n", F.row_number().over(Window.partitionBy(*api.EXTRACTION).orderBy(F.col("batch_id").desc()))
    ).where("_n = 1 AND complete")
    records = read_declared(spark, records_path, _RECORDS, partitioned=True)
    return records.join(newest, [*api.EXTRACTION, "batch_id"], "left_semi").select(
        *api.EXTRACTION, "page", "position", "record"
    )
