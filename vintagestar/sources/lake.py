"""Dated lake layers: write one run date's folder, read one or all run dates back.

A layer is a folder of ``<column>=YYYY-MM-DD`` sub-folders. Writing overwrites exactly one date's
folder, so a rerun replaces that date (also with an empty result, which dynamic partition
overwrite would silently skip) and leaves every other date alone. Reading the layer root
discovers the date as a typed partition column, and a filter on it prunes the other folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagestar.functions.paths import dated_folder


def write_dated(
    df: DataFrame,
    root: str,
    run_date: dt.date | str,
    column: str = "run_date",
    fmt: str = "parquet",
) -> str:
    """Replace one date's folder of a layer with ``df``; returns the folder written."""
    folder = dated_folder(root, run_date, column)
    df.drop(column).write.mode("overwrite").format(fmt).save(folder)
    return folder


def read_layer(
    spark: SparkSession,
    root: str,
    schema: T.StructType | None = None,
    column: str = "run_date",
) -> DataFrame:
    """A whole dated layer with the date as a column."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(column, T.DateType())]))
    return reader.parquet(root)


def read_dated(
    spark: SparkSession,
    root: str,
    run_date: dt.date | str,
    schema: T.StructType | None = None,
    column: str = "run_date",
) -> DataFrame:
    """One date of a dated layer; only that date's folder is scanned."""
    day = run_date if isinstance(run_date, str) else run_date.isoformat()
    return read_layer(spark, root, schema, column).where(F.col(column) == F.lit(day).cast("date"))
