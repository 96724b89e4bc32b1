"""The extraction job: API responses to landed raw records, one folder per snapshot date.

An extraction (one indicator on one snapshot date) lands only when page 1 is valid and every
page 1..N has a valid response; otherwise it lands nothing and is reported with its first
failing page. Records are landed unmodified, one JSON text per line, under ``snapshot_date=D``;
the job also keeps a Parquet record table with each record's page and position, which is what
it returns (read back), and a per-extraction report of records served against the advertised
total.

Rerunning an extraction replaces its own records only; one that fails leaves what it landed before. The days
of a run are written anew with what other extractions landed there (dynamic partition overwrite): a folder for
each extraction would cost more time than its records, as there are thousands. That overwrite touches only
folders that get a row, so an extraction without records lands one blank line, which readers skip.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagestar.sources import pages as api
from vintagestar.sources.tables import read_declared

log = logging.getLogger(__name__)


@dataclass
class Extraction:
    records: DataFrame
    failures: DataFrame
    totals: DataFrame
    landing_root: str


def extract_snapshots(spark: SparkSession, responses: DataFrame, out_root: str) -> Extraction:
    """Land the records of every complete extraction of ``responses`` under ``out_root``."""
    out_root = out_root.rstrip("/")
    used = api.written_used_responses(spark, responses, f"{out_root}/_used")
    outcomes = _written(api.extraction_outcomes(responses, used), f"{out_root}/_outcomes")
    written = _land(spark, api.page_records(responses, used), outcomes, out_root)
    totals = api.reconcile_totals(responses, used)
    return Extraction(written, _failures(outcomes), totals, f"{out_root}/raw")


def extract_with_retries(
    spark: SparkSession, responses: DataFrame, out_root: str, most_attempts: int = api.MOST_ATTEMPTS
) -> DataFrame:
    """Land every extraction that is complete after repeating failed requests; returns the requests made.

    ``responses`` play the API (see ``sources.pages.requested_pages``); ``sources.http_pages`` makes the same
    attempts on a live one, with a wait between them. Extractions that stay incomplete are logged with their
    first failed page and written to ``<out_root>/_failures``.
    """
    out_root = out_root.rstrip("/")
    requests = _written(api.requested_pages(responses, most_attempts), f"{out_root}/_requests")
    outcomes = _written(api.requested_outcomes(requests), f"{out_root}/_outcomes")
    _land(spark, api.accepted_records(responses, requests), outcomes, out_root)
    _written(_failures(outcomes), f"{out_root}/_failures")
    return requests


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _failures(outcomes: DataFrame) -> DataFrame:
    failures = outcomes.where(~F.col("succeeded")).select(*api.EXTRACTION, "first_failed_page")
    failed = failures.count()
    if failed:
        log.warning("%d extractions failed and landed nothing", failed)
    return failures


def _land(spark: SparkSession, records: DataFrame, outcomes: DataFrame, out_root: str) -> DataFrame:
    """Writes the records of the extractions that succeeded to both landings; returns them read back."""
    succeeded = outcomes.where("succeeded").select(*api.EXTRACTION)
    emptied = outcomes.where("succeeded AND records = 0").select(*api.EXTRACTION)
    rows = records.join(succeeded, api.EXTRACTION, "left_semi").unionByName(emptied, allowMissingColumns=True)
    table = f"{out_root}/records"
    days = succeeded.select("snapshot_date").distinct()

    def landed() -> DataFrame:
        return read_declared(spark, table, rows.schema, partitioned=True)

    others = landed().join(days, "snapshot_date", "left_semi").join(succeeded, api.EXTRACTION, "left_anti")
    (
        # The rebalance gives a small day one file and splits a large one over several tasks.
        rows.unionByName(others)
        .hint("rebalance", F.col("snapshot_date"))
        .sortWithinPartitions(*api.EXTRACTION, "page", "position")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(table)
    )
    written = landed()
    (
        written.join(days, "snapshot_date", "left_semi")
        .select("snapshot_date", "record")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .text(f"{out_root}/raw")
    )
    return written.join(succeeded, api.EXTRACTION, "left_semi").where("record IS NOT NULL")
