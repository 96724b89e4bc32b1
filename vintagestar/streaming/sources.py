"""File-stream sources: landed files read as a stream.

A stream reads a folder that files land in over time. ``arrival_ranges`` cuts a stored table into
ranges of an arrival column (``landed_at`` for raw records, ``fetched_at`` for API pages). Landing
one range after the other, and running the stream after each, replays a historical table through
the same streaming job that serves live landings, in the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def arrival_ranges(df: DataFrame, column: str, ranges: int) -> list[DataFrame]:
    """``df`` cut into at most ``ranges`` parts of about equal size, earliest arrivals first.

    Rows with the same arrival time stay in one part; rows without one come first. Only the cut
    points come to the driver, and each part filters on the stored column, so its scan can skip
    what arrived at other times.
    """
    at = F.unix_micros(column)
    shares = [k / ranges for k in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(at, shares).alias("cuts"), F.max(at).alias("last")).first()
    marks = [F.timestamp_micros(F.lit(m)) for m in sorted(set(cuts["cuts"] or [])) if m < cuts["last"]]
    if not marks:
        return [df]
    arrived = F.col(column)
    between = [df.where((arrived > low) & (arrived <= high)) for low, high in zip(marks, marks[1:])]
    return [df.where(arrived.isNull() | (arrived <= marks[0])), *between, df.where(arrived > marks[-1])]


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder``.

    A micro-batch takes all files that have landed since the one before, or ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
