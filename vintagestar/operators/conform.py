"""Conforming staging rows into dimension and fact candidates for the star.

Every candidate is an aggregation keyed by the dimension's key (partial aggregation first, so a
hot country or indicator is reduced map-side before the shuffle). Codes compare exactly: no
trimming, case folding or Unicode normalisation, and names are ordered in binary (code point)
order.

Revision policy. ``revisions="max"`` reproduces what the daily load has always computed over the
whole history: the largest value per observation and the greatest name per code, so a downward
revision or a rename that sorts lower never lands. ``revisions="latest"`` lets the newest
snapshot that holds an observation (or a name) win; it is one aggregation too, taking the maximum
of (snapshot_date, value) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagestar.functions.buckets import decade_of, era_of
from vintagestar.schemas import FACT_KEYS

REVISION_POLICIES = ("max", "latest")


def _check_policy(revisions: str) -> None:
    if revisions not in REVISION_POLICIES:
        raise ValueError(f"revisions must be one of {REVISION_POLICIES}, got {revisions!r}")


def drop_null_keys(staging: DataFrame, keys: tuple[str, ...] = ("country_iso3", "year", "indicator_id")) -> DataFrame:
    """Staging rows whose key columns are all present (empty text is present)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return staging.where(cond)


def project_star_keys(staging: DataFrame) -> DataFrame:
    """Staging rows with all three keys, renamed to the star's key names."""
    return drop_null_keys(staging).select(
        F.col("country_iso3").alias("country_key"),
        F.col("year").alias("time_key"),
        F.col("indicator_id").alias("indicator_key"),
        "gdp_usd",
    )


def resolve_country_names(staging: DataFrame, revisions: str = "max") -> DataFrame:
    """One name per non-null country code: country_key, country_name.

    ``max``: the greatest non-null name in binary order over all rows (null if all are null).
    ``latest``: the greatest non-null name among the rows of the newest snapshot that has one.
    """
    _check_policy(revisions)
    coded = staging.where(F.col("country_iso3").isNotNull())
    if revisions == "max":
        # Distinct (code, name) pairs first: a hash aggregation that shrinks the rows before the
        # text maximum, which Spark computes by sorting its input.
        coded = coded.select("country_iso3", "country_name").distinct()
        name = F.max("country_name")
    else:
        named = F.when(F.col("country_name").isNotNull(), F.struct("snapshot_date", "country_name"))
        name = F.max(named).getField("country_name")
    return coded.groupBy(F.col("country_iso3").alias("country_key")).agg(name.alias("country_name"))


def distinct_indicators(staging: DataFrame) -> DataFrame:
    """One row per non-null indicator code; its name is the code again."""
    ids = staging.where(F.col("indicator_id").isNotNull()).select("indicator_id").distinct()
    return ids.select(
        F.col("indicator_id").alias("indicator_key"), F.col("indicator_id").alias("indicator_name")
    )


def dedupe_measurements(staging: DataFrame, revisions: str = "max") -> DataFrame:
    """One fact candidate per (country_key, time_key, indicator_key).

    ``max``: the largest value over all snapshots (NaN counts as the largest).
    ``latest``: the largest value among the rows of the newest snapshot holding the key.
    """
    _check_policy(revisions)
    rows = drop_null_keys(staging).select(
        F.col("country_iso3").alias("country_key"),
        F.col("year").alias("time_key"),
        F.col("indicator_id").alias("indicator_key"),
        "gdp_usd",
        *(["snapshot_date"] if revisions == "latest" else []),
    )
    if revisions == "max":
        value = F.max("gdp_usd")
    else:
        value = F.max(F.struct("snapshot_date", "gdp_usd")).getField("gdp_usd")
    return rows.groupBy(*FACT_KEYS).agg(value.alias("gdp_usd"))


def observed_years(staging: DataFrame) -> DataFrame:
    """Distinct non-null years of the staging rows."""
    return staging.where(F.col("year").isNotNull()).select("year").distinct()


def time_candidates(staging: DataFrame) -> DataFrame:
    """One time-dimension candidate per observed year: time_key, year, decade, era."""
    return observed_years(staging).select(
        F.col("year").alias("time_key"),
        "year",
        decade_of("year").alias("decade"),
        era_of("year").alias("era"),
    )


def observation_rollup(staging: DataFrame) -> DataFrame:
    """Staging rows reduced to one row per (code, year, indicator, name), null keys included.

    Each row keeps the largest value of its group. Under the ``max`` policy every dimension and
    fact candidate above gives the same result from this rollup as from the staging rows, so a
    load aggregates the staging rows once (partially, before the shuffle) and derives everything
    else from the much smaller rollup. The name is a grouping key rather than a ``max``, which
    keeps this a hash aggregation (a text maximum would force a sort of every row).
    """
    return staging.groupBy("country_iso3", "year", "indicator_id", "country_name").agg(
        F.max("gdp_usd").alias("gdp_usd")
    )
