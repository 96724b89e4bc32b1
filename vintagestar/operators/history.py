"""How observations and names change from one snapshot to the next.

Both reports first reduce the rows to one value per key and snapshot (an aggregation, partial
before the shuffle). Only then does a window compare consecutive snapshots of a key, so each
window partition holds at most one row per snapshot date, whatever the skew of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OBSERVATION_KEY = ["country_iso3", "indicator_id", "year"]


def revision_report(cleaned: DataFrame) -> DataFrame:
    """Every (observation, snapshot) whose value differs from the key's previous snapshot.

    The value of a key in a snapshot is the largest of its rows there (NaN is the largest, and
    NaN equals NaN). The first snapshot of a key gives no row.
    """
    per_snapshot = (
        cleaned.where(
            F.col("country_iso3").isNotNull() & F.col("indicator_id").isNotNull() & F.col("year").isNotNull()
        )
        .groupBy(*OBSERVATION_KEY, "snapshot_date")
        .agg(F.max("gdp_usd").alias("value"))
    )
    w = Window.partitionBy(*OBSERVATION_KEY).orderBy("snapshot_date")
    with_prev = per_snapshot.select(
        *OBSERVATION_KEY,
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("previous_snapshot_date"),
        F.lag("value").over(w).alias("previous_value"),
        "value",
    )
    return with_prev.where(
        F.col("previous_snapshot_date").isNotNull() & ~F.col("value").eqNullSafe(F.col("previous_value"))
    )


def rename_report(raw: DataFrame) -> DataFrame:
    """Every (code, snapshot) whose chosen name differs from the code's previous snapshot.

    The chosen name of a code in a snapshot is the greatest of its non-null names (binary order,
    exact text), over all its rows whatever their measure.
    """
    per_snapshot = (
        raw.where(F.col("country.id").isNotNull() & F.col("country.value").isNotNull())
        .groupBy(F.col("country.id").alias("country_iso3"), "snapshot_date")
        .agg(F.max("country.value").alias("name"))
    )
    w = Window.partitionBy("country_iso3").orderBy("snapshot_date")
    with_prev = per_snapshot.select(
        "country_iso3",
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("previous_snapshot_date"),
        F.lag("name").over(w).alias("previous_name"),
        "name",
    )
    return with_prev.where(
        F.col("previous_snapshot_date").isNotNull() & (F.col("name") != F.col("previous_name"))
    )
