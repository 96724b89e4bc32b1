"""Writing the processed, analytics and quarantine layers of one run date.

Each writer replaces exactly one run date's folder and returns that date read back from the
layer, so what a caller sees is what readers of the layer will see.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagestar import schemas
from vintagestar.operators import cleaning, runs, summary
from vintagestar.sources.lake import read_dated, write_dated
from vintagestar.sources.tables import read_declared

log = logging.getLogger(__name__)

RANKED = T.StructType(schemas.SUMMARY.fields + [T.StructField("rank", T.IntegerType())])


def write_processed(spark: SparkSession, cleaned: DataFrame, root: str, run_date: dt.date | str) -> DataFrame:
    """All cleaned rows under ``run_date=D`` of the processed layer; other dates are kept."""
    write_dated(cleaned.select(*[f.name for f in schemas.CLEANED.fields]), root, run_date)
    return read_dated(spark, root, run_date, schemas.CLEANED)


def write_analytics(spark: SparkSession, ranked: DataFrame, root: str, run_date: dt.date | str) -> DataFrame:
    """The ranked country summary under ``run_date=D`` of the analytics layer."""
    write_dated(ranked.select(*[f.name for f in RANKED.fields]), root, run_date)
    return read_dated(spark, root, run_date, RANKED)


def write_quarantine(spark: SparkSession, raw: DataFrame, root: str, run_date: dt.date | str) -> DataFrame:
    """The rows cleaning drops, with their reason, under ``run_date=D`` of a quarantine layer."""
    return write_report(spark, cleaning.quarantine_rows(raw), root, run_date)


def write_report(spark: SparkSession, rows: DataFrame, root: str, run_date: dt.date | str) -> DataFrame:
    """Any result under ``run_date=D`` of a layer of its own; other dates are kept."""
    write_dated(rows, root, run_date)
    return read_dated(spark, root, run_date, rows.schema).drop("run_date")


def publish_country_analytics(
    spark: SparkSession, raw: DataFrame, root: str, run_date: dt.date | str, top: int = 10
) -> DataFrame:
    """Raw records -> cleaned rows -> ranked summary, written to the analytics layer.

    Logs the summary row count and the top-ranked rows, read from the written layer (so the
    summary is computed once).
    """
    ranked = summary.rank_by_average(summary.country_summary(cleaning.clean_observations(raw)))
    written = write_analytics(spark, ranked, root, run_date)
    log.info("country summary rows: %d", written.count())
    for row in written.where(F.col("rank") <= top).orderBy("rank").collect():
        log.info("rank %d: %s (%s) mean %s over %d rows", row["rank"], row["country_name"],
                 row["country_iso3"], row["avg_gdp_usd"], row["year_count"])
    return written.drop("run_date")


def catch_up_missed_days(spark: SparkSession, raw: DataFrame, run_log: DataFrame, root: str) -> DataFrame:
    """The ranked country summary of every day without a complete run, written under its run date.

    Each row also has the attempt that this run is for its day. Other days of the layer stay as they are.
    """
    missed = runs.dates_to_resume(run_log).select(F.col("snapshot_date").alias("run_date"), F.col("next_attempt").alias("attempt"))
    # One row for each day of the log.
    days = sorted(r["run_date"] for r in missed.select("run_date").collect())
    rows = summary.summaries_as_of(cleaning.clean_observations(raw), days).join(missed, "run_date")
    columns = [*[f.name for f in RANKED.fields], "attempt", "run_date"]
    rows.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(root)
    written = read_declared(spark, root, rows.select(*columns).schema, partitioned=True)
    return written.where(F.col("run_date").isin(days))


def compact_raw_history(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """One row for each distinct record, with the dates of all snapshots that hold it, repeats included.

    Raises an error unless the written layer accounts for every raw row, so that it can safely replace them.
    """
    record = [f.name for f in schemas.RAW_RECORD.fields]
    compacted = raw.groupBy(*record).agg(F.sort_array(F.collect_list("snapshot_date")).alias("snapshot_dates"))
    compacted.write.mode("overwrite").parquet(root)
    written = spark.read.schema(compacted.schema).parquet(root)
    held, landed = written.agg(F.sum(F.size("snapshot_dates"))).first()[0] or 0, raw.count()
    if held != landed:
        raise RuntimeError(f"the compacted layer holds {held} of {landed} raw rows; keep the raw layer")
    return written
