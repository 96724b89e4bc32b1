"""Per-country summary of the cleaned rows, its ranking and the top of the ranking.

The summary groups by (country name, code) - null keys form their own groups - and averages the
measure over every cleaned row of every snapshot, so a year captured in N snapshots counts N
times. Partial aggregation happens before the shuffle, so a hot entity holding a large share of
the rows costs one partial row per task, not a skewed reduce task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagestar.operators.numbering import number_rows
from vintagestar.schemas import FACT_KEYS

SUMMARY_KEYS = ("country_name", "country_iso3")

# Ranking order: highest mean first (NaN counts as the highest), then code, then name,
# ascending with nulls first, in binary order.
def rank_order() -> list:
    return [
        F.col("avg_gdp_usd").desc_nulls_last(),
        F.col("country_iso3").asc_nulls_first(),
        F.col("country_name").asc_nulls_first(),
    ]


def country_summary(cleaned: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Mean measure and row count per group (default: per country name and code)."""
    return cleaned.groupBy(*keys).agg(
        F.avg("gdp_usd").alias("avg_gdp_usd"), F.count("gdp_usd").alias("year_count")
    )


def country_summary_latest(cleaned: DataFrame) -> DataFrame:
    """Summary over only the rows of the newest snapshot holding each (code, indicator, year).

    Rows are first reduced to one partial sum per observation key, snapshot and name (partial
    aggregation before the shuffle, so repeated copies of a row collapse map-side however many
    there are); the newest snapshot per key is then chosen over those reduced rows, whose number
    per key is bounded by the number of snapshots rather than by the data.
    """
    obs = ["country_iso3", "indicator_id", "year"]
    partial = cleaned.groupBy(*obs, "snapshot_date", "country_name").agg(
        F.sum("gdp_usd").alias("_sum"), F.count("gdp_usd").alias("_n")
    )
    newest = F.max("snapshot_date").over(Window.partitionBy(*obs))
    kept = partial.withColumn("_newest", newest).where(F.col("snapshot_date") == F.col("_newest"))
    return kept.groupBy(*SUMMARY_KEYS).agg(
        (F.sum("_sum") / F.sum("_n")).alias("avg_gdp_usd"), F.sum("_n").cast("long").alias("year_count")
    )


def facts_by_country_era(fact: DataFrame, countries: DataFrame, times: DataFrame) -> DataFrame:
    """Stored facts per country, indicator and era: rows, rows with a value, and their mean.

    Facts whose country or year is in no dimension are left out. A country stored several times
    counts once, under its greatest name in binary order.
    """
    names = countries.groupBy("country_key").agg(F.max("country_name").alias("country_name"))
    placed = fact.join(names, "country_key").join(times.select("time_key", "era"), "time_key")
    return placed.groupBy("country_key", "country_name", "indicator_key", "era").agg(
        F.count("*").alias("facts"), F.count("gdp_usd").alias("valued"), F.avg("gdp_usd").alias("avg_gdp_usd")
    )


def rank_by_average(summary: DataFrame) -> DataFrame:
    """Every summary row with ``rank`` 1..n by mean (highest first), then code, then name.

    Numbered in a range-partitioned sort rather than a single-partition window.
    """
    ranked = number_rows(summary, rank_order(), name="rank", ordered=True)
    return ranked.select(
        "country_name", "country_iso3", "avg_gdp_usd", "year_count", F.col("rank").cast("int")
    )


def top_countries(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked summary rows with their rank (fewer if there are fewer rows).

    Planned as a distributed top-k (each task keeps its best k); only k rows are then numbered.
    """
    top = summary.orderBy(*rank_order()).limit(k)
    return top.select(
        "country_name",
        "country_iso3",
        "avg_gdp_usd",
        "year_count",
        F.row_number().over(Window.orderBy(*rank_order())).cast("int").alias("rank"),
    )


def yearly_country_growth(
    fact: DataFrame, dim_country: DataFrame, dim_indicator: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Countries ranked within each indicator and year, with growth and rank change on the year before.

    Facts without a value or with a key that no dimension has are left out; of facts with the same keys the
    greatest value counts (NaN is the greatest). A year without a value stays a gap: the year after it has no
    previous value. Growth from zero is null. Equal values share a rank.
    """
    valued = fact.where(F.col("gdp_usd").isNotNull())
    for dimension, key in ((dim_country, "country_key"), (dim_indicator, "indicator_key"), (dim_time, "time_key")):
        valued = valued.join(dimension.select(key), key, "left_semi")
    values = valued.groupBy(*FACT_KEYS).agg(F.max("gdp_usd").alias("value"))
    in_year = Window.partitionBy("indicator_key", "time_key").orderBy(F.col("value").desc())
    ranked = values.withColumn("rank", F.rank().over(in_year))
    by_year = Window.partitionBy("indicator_key", "country_key").orderBy("time_key")
    follows = F.lag("time_key").over(by_year) == F.col("time_key") - 1
    compared = ranked.select(
        "*",
        F.when(follows, F.lag("value").over(by_year)).alias("previous_value"),
        F.when(follows, F.lag("rank").over(by_year)).alias("previous_rank"),
    )
    names = dim_country.groupBy("country_key").agg(F.max("country_name").alias("country_name"))
    return compared.join(names, "country_key", "left").select(
        "indicator_key",
        "time_key",
        "country_key",
        "country_name",
        "value",
        "previous_value",
        F.when(F.col("previous_value") != 0, F.col("value") / F.col("previous_value") - 1).alias("growth"),
        "rank",
        "previous_rank",
    )


def summaries_as_of(cleaned: DataFrame, days: list[dt.date]) -> DataFrame:
    """The ranked country summary as it stood on each of the given days, in one pass over the rows.

    A day's summary covers all snapshots up to it. Rows are reduced to sums for each group and snapshot, running sums
    follow from these, and each running sum holds for the days before the group's next snapshot. Columns:
    run_date and those of the ranked summary.
    """
    per_snapshot = cleaned.groupBy(*SUMMARY_KEYS, "snapshot_date").agg(F.sum("gdp_usd").alias("total"), F.count("*").alias("rows"))
    by_snapshot = Window.partitionBy(*SUMMARY_KEYS).orderBy("snapshot_date")
    running = per_snapshot.select(
        *SUMMARY_KEYS,
        "snapshot_date",
        F.lead("snapshot_date").over(by_snapshot).alias("next_date"),
        F.sum("total").over(by_snapshot).alias("total"),
        F.sum("rows").over(by_snapshot).alias("year_count"),
    )
    wanted = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    holds = F.filter(wanted, lambda d: (d >= F.col("snapshot_date")) & (F.col("next_date").isNull() | (d < F.col("next_date"))))
    as_of = running.select(
        F.explode(holds).alias("run_date"), *SUMMARY_KEYS, (F.col("total") / F.col("year_count")).alias("avg_gdp_usd"), "year_count"
    )
    return as_of.withColumn("rank", F.row_number().over(Window.partitionBy("run_date").orderBy(*rank_order())))
