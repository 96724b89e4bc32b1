"""From landed raw records to cleaned observation rows, and the accounting around it.

Cleaning is one narrow projection plus one filter: the nested country and indicator codes are
flattened, the year and the measure are parsed from text, and rows without a measure are
dropped (zero, negative and NaN measures stay). Only the struct leaves read here are scanned:
Parquet nested-column pruning keeps the read schema to ``country.id``, ``country.value``,
``indicator.id``, ``date`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagestar.functions.parsing import parse_measure, parse_year

CLEANED_COLUMNS = ["country_name", "country_iso3", "indicator_id", "year", "gdp_usd"]


def flatten_records(raw: DataFrame) -> DataFrame:
    """Nested record to flat columns; text unchanged, other fields dropped, no filter."""
    return raw.select(
        "snapshot_date",
        F.col("country.value").alias("country_name"),
        F.col("country.id").alias("country_iso3"),
        F.col("indicator.id").alias("indicator_id"),
        "date",
        "value",
    )


def year_of_dates(raw: DataFrame) -> DataFrame:
    """Each distinct date text with the integer year it parses to (null included as a text)."""
    return raw.select("date").distinct().select("date", parse_year("date").alias("year"))


def measure_of_values(raw: DataFrame) -> DataFrame:
    """Each distinct measure text with the double it parses to (null included as a text)."""
    return raw.select("value").distinct().select("value", parse_measure("value").alias("gdp_usd"))


def drop_null_measure(raw: DataFrame) -> DataFrame:
    """Records whose measure reads as a double, with the parsed measure; repeats kept."""
    return raw.select(
        "snapshot_date",
        F.col("country.id").alias("country_iso3"),
        F.col("indicator.id").alias("indicator_id"),
        "date",
        parse_measure("value").alias("gdp_usd"),
    ).where(F.col("gdp_usd").isNotNull())


def clean_observations(raw: DataFrame) -> DataFrame:
    """Cleaned rows: flat codes and names, integer year (null stays), double measure (null dropped)."""
    return raw.select(
        F.col("country.value").alias("country_name"),
        F.col("country.id").alias("country_iso3"),
        F.col("indicator.id").alias("indicator_id"),
        parse_year("date").alias("year"),
        parse_measure("value").alias("gdp_usd"),
        "snapshot_date",
    ).where(F.col("gdp_usd").isNotNull())


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """The records cleaning drops, with the reason: ``null_value`` or ``unparsable_value``."""
    return raw.where(parse_measure("value").isNull()).select(
        "snapshot_date",
        F.col("country.id").alias("country_iso3"),
        F.col("indicator.id").alias("indicator_id"),
        "date",
        "value",
        F.when(F.col("value").isNull(), "null_value").otherwise("unparsable_value").alias("reason"),
    )


def distinct_rows(cleaned: DataFrame) -> DataFrame:
    """Whole-row de-duplication of cleaned rows (nulls equal nulls, NaN equals NaN)."""
    return cleaned.select(*CLEANED_COLUMNS).distinct()


def preview_rows(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """A handful of cleaned rows for a log; which rows is not specified."""
    return cleaned.select(*CLEANED_COLUMNS).limit(n)


def row_audit(raw: DataFrame) -> DataFrame:
    """Raw, kept, dropped, summary and staged row counts of one run, in a single scan.

    Rows are first counted per (country name, code) pair with partial aggregation, so the second
    (global) aggregation sees one row per pair, however skewed the pairs are.
    """
    kept = parse_measure("value").isNotNull()
    per_pair = raw.groupBy(
        F.col("country.value").alias("country_name"), F.col("country.id").alias("country_iso3")
    ).agg(F.count("*").alias("raw_rows"), F.count_if(kept).alias("kept_rows"))
    totals = per_pair.agg(
        F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum("kept_rows"), F.lit(0)).cast("long").alias("kept_rows"),
        F.count_if(F.col("kept_rows") > 0).alias("summary_rows"),
    )
    return totals.select(
        "raw_rows",
        "kept_rows",
        (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
        "summary_rows",
        F.col("kept_rows").alias("staged_rows"),
    )


def snapshot_audit(raw: DataFrame) -> DataFrame:
    """Per snapshot date: raw, kept, dropped rows, and rows landed after the snapshot's UTC day."""
    day_end_us = (F.unix_date("snapshot_date").cast("long") + 1) * F.lit(86_400_000_000)
    late = F.unix_micros("landed_at") >= day_end_us
    return (
        raw.groupBy("snapshot_date")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(parse_measure("value").isNotNull()).alias("kept_rows"),
            F.count_if(late).alias("late_rows"),
        )
        .select(
            "snapshot_date",
            "raw_rows",
            "kept_rows",
            (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
            "late_rows",
        )
    )
