"""Declared schemas of every table the jobs read or write.

Declaring them (instead of inferring) keeps an empty snapshot readable, keeps the measure as text
until it is parsed on purpose, and lets a missing star table read as an empty typed table.
"""

from __future__ import annotations

from pyspark.sql import types as T

CODE_NAME = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("value", T.StringType())]
)

# One landed raw record per snapshot, as stored in the raw table.
OBSERVATIONS_RAW = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("indicator", CODE_NAME),
        T.StructField("country", CODE_NAME),
        T.StructField("countryiso3code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("decimal", T.IntegerType()),
    ]
)

# The record as it appears inside a snapshot file or an API page (no snapshot columns).
RAW_RECORD = T.StructType(
    [
        T.StructField("indicator", CODE_NAME),
        T.StructField("country", CODE_NAME),
        T.StructField("countryiso3code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("decimal", T.IntegerType()),
    ]
)

# Cleaned observations; also the staging rows of the star load.
CLEANED = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("country_iso3", T.StringType()),
        T.StructField("indicator_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gdp_usd", T.DoubleType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

STAGING = T.StructType([f for f in CLEANED.fields if f.name != "snapshot_date"])

SUMMARY = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("country_iso3", T.StringType()),
        T.StructField("avg_gdp_usd", T.DoubleType()),
        T.StructField("year_count", T.LongType()),
    ]
)

DIM_COUNTRY = T.StructType(
    [
        T.StructField("country_key", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("income_level", T.StringType()),
    ]
)

DIM_INDICATOR = T.StructType(
    [
        T.StructField("indicator_key", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
    ]
)

DIM_TIME = T.StructType(
    [
        T.StructField("time_key", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("era", T.StringType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("measurement_id", T.LongType()),
        T.StructField("country_key", T.StringType()),
        T.StructField("time_key", T.IntegerType()),
        T.StructField("indicator_key", T.StringType()),
        T.StructField("gdp_usd", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

STAR_TABLES = {
    "dim_country": DIM_COUNTRY,
    "dim_indicator": DIM_INDICATOR,
    "dim_time": DIM_TIME,
    "fact_gdp": FACT,
}

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("finished_ts", T.TimestampNTZType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_dir", T.StringType()),
    ]
)

API_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("indicator_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Column length limits of the staging table and the star (characters, trailing spaces ignored).
STAGING_LENGTH_LIMITS = {"country_name": 100, "country_iso3": 3, "indicator_id": 20}
STAR_LENGTH_LIMITS = {
    "dim_country": {"country_key": 3, "country_name": 100, "region": 100, "income_level": 50},
    "dim_indicator": {"indicator_key": 20, "indicator_name": 100},
    "dim_time": {"era": 20},
    "fact_gdp": {"country_key": 3, "indicator_key": 20},
}

# Required (NOT NULL) columns of the star.
STAR_REQUIRED = {
    "dim_country": ["country_key", "country_name"],
    "dim_indicator": ["indicator_key"],
    "dim_time": ["time_key", "year", "decade"],
    "fact_gdp": ["measurement_id", "country_key", "time_key", "indicator_key"],
}

# Primary and natural keys of the star.
STAR_KEYS = {
    "dim_country": [["country_key"]],
    "dim_indicator": [["indicator_key"]],
    "dim_time": [["time_key"]],
    "fact_gdp": [["measurement_id"], ["country_key", "time_key", "indicator_key"]],
}

# Foreign keys of the fact: fact column -> (dimension table, dimension column).
FACT_REFERENCES = {
    "country_key": ("dim_country", "country_key"),
    "time_key": ("dim_time", "time_key"),
    "indicator_key": ("dim_indicator", "indicator_key"),
}

FACT_KEYS = ["country_key", "time_key", "indicator_key"]
