"""Comparing the stored fact with what the newest landed snapshots say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagestar.functions.parsing import parse_measure, parse_year
from vintagestar.operators.cleaning import flatten_records
from vintagestar.schemas import FACT_KEYS


def reconcile_fact(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """One row for each key that is stored or has a landed value, with both values and a status.

    The landed value is the greatest one in the newest snapshot that holds the key, whether that is readable there
    or not. Status: ``missing`` (not stored), ``not_landed`` (never in any snapshot), ``withdrawn`` (stored, but
    the newest snapshot has no value), ``same`` or ``differs``. NaN equals NaN and is the greatest value.

    Both sides are reduced to a row for each key before they meet, so a hot country or indicator costs no more
    than any other.
    """
    landed = flatten_records(raw).select(
        F.col("country_iso3").alias("country_key"),
        parse_year("date").alias("time_key"),
        F.col("indicator_id").alias("indicator_key"),
        F.struct("snapshot_date", parse_measure("value").alias("value")).alias("seen"),
    )
    landed = landed.dropna(subset=FACT_KEYS).groupBy(*FACT_KEYS).agg(F.max("seen").alias("newest"))
    stored = fact.groupBy(*FACT_KEYS).agg(F.count("*").alias("stored_rows"), F.max("gdp_usd").alias("stored_value"))
    both = stored.join(landed, FACT_KEYS, "full_outer").select(
        *FACT_KEYS,
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        "stored_value",
        F.col("newest.value").alias("landed_value"),
        F.col("newest.snapshot_date").alias("landed_on"),
    )
    stored_value, landed_value = F.col("stored_value"), F.col("landed_value")
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("landed_on").isNull(), "not_landed")
        .when(landed_value.isNull() & stored_value.isNotNull(), "withdrawn")
        .when(stored_value.eqNullSafe(landed_value), "same")
        .otherwise("differs")
    )
    return both.where("stored_rows > 0 OR landed_value IS NOT NULL").withColumn("status", status)
