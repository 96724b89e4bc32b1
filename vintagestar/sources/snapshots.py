"""Raw snapshot files: each file is one multi-line JSON array of records, landed per run day.

The files are read whole (one row per file, as ``spark.read.text(..., wholetext=True)`` gives
them, or as a table of file contents) and parsed with a declared record schema, so an empty
snapshot (``[]``) still yields a typed, empty result and the measure keeps the text written.

A file that does not parse (for example, truncated mid-record) becomes exactly one row whose
record columns are all null, so it stays visible; ``strict=True`` fails the scan instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagestar import schemas
from vintagestar.functions.json_text import json_elements, keep_measure_text, parse_record_array
from vintagestar.functions.paths import date_from_parts, dated_folder, path_part

# Fields of a snapshot record that the scan keeps (unit is not read from files).
SNAPSHOT_RECORD = T.StructType(
    [f for f in schemas.RAW_RECORD.fields if f.name != "unit"]
)

# Text kept exactly when records are landed as JSON lines (microsecond timestamps).
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_snapshot_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Whole snapshot files matching a glob, one row per file: file_path, snapshot_date, content.

    The snapshot date is recovered from the ``year=/month=/day=`` parts of the path.
    """
    # wholetext must be passed to text() itself: its own default would override an option.
    return with_path_date(spark.read.text(pattern, wholetext=True))


def with_path_date(files: DataFrame) -> DataFrame:
    """Whole text files (column value) as file_path, snapshot_date, content."""
    path = F.col("_metadata.file_path")
    return files.select(
        path.alias("file_path"),
        date_from_parts(path_part(path, "year"), path_part(path, "month"), path_part(path, "day")).alias(
            "snapshot_date"
        ),
        F.col("value").alias("content"),
    )


def scan_snapshot_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """One row per array element of every file (file_path, snapshot_date, record columns)."""
    parsed = files.select(
        "file_path",
        "snapshot_date",
        parse_record_array(F.col("content"), SNAPSHOT_RECORD, strict).alias("records"),
    )
    # A file that does not parse keeps one all-null record; '[]' keeps none.
    null_record = F.lit(None).cast(SNAPSHOT_RECORD)
    records = F.when(F.col("records").isNull(), F.array(null_record)).otherwise(F.col("records"))
    return parsed.select("file_path", "snapshot_date", F.explode(records).alias("r")).select(
        "file_path", "snapshot_date", *[F.col(f"r.{f.name}").alias(f.name) for f in SNAPSHOT_RECORD.fields]
    )


def classify_snapshot_files(files: DataFrame) -> DataFrame:
    """Per file: number of array elements (null when it does not parse) and ok/empty/corrupt."""
    elements = F.size(json_elements(F.col("content"))).cast("long")
    elements = F.when(json_elements(F.col("content")).isNotNull(), elements)
    return files.select("file_path", "snapshot_date", elements.alias("elements")).withColumn(
        "status",
        F.when(F.col("elements").isNull(), "corrupt").when(F.col("elements") == 0, "empty").otherwise("ok"),
    )


def union_layouts(landed: DataFrame, scanned_files: DataFrame) -> DataFrame:
    """Bag union of records from the raw table layout and from snapshot files, by column name."""
    columns = [f.name for f in schemas.OBSERVATIONS_RAW.fields if f.name != "landed_at"]
    left = landed.select(*[c for c in columns if c in landed.columns])
    right = scanned_files.select(*[c for c in columns if c in scanned_files.columns])
    out = left.unionByName(right, allowMissingColumns=True)
    types = {f.name: f.dataType for f in schemas.OBSERVATIONS_RAW.fields}
    return out.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


def land_raw_records(records: DataFrame, root: str, snapshot_date: dt.date | str) -> str:
    """Land one run day's raw records, unmodified, as JSON lines under ``snapshot_date=D``.

    Overwrites that day's folder only; an empty input empties the day.
    """
    folder = dated_folder(root, snapshot_date, "snapshot_date")
    (
        records.drop("snapshot_date")
        .write.mode("overwrite")
        .option("timestampFormat", _TS_FORMAT)
        .option("ignoreNullFields", True)
        .json(folder)
    )
    return folder


def read_landed_records(
    spark: SparkSession, root: str, snapshot_date: dt.date | str | None = None
) -> DataFrame:
    """Landed raw records read back with the raw table's schema (one day, or all days)."""
    schema = T.StructType(
        [f for f in schemas.OBSERVATIONS_RAW.fields if f.name != "snapshot_date"]
        + [T.StructField("snapshot_date", T.DateType())]
    )
    df = (
        spark.read.schema(schema)
        .option("timestampFormat", _TS_FORMAT)
        .option("basePath", root)
        .json(root)
    )
    if snapshot_date is not None:
        day = snapshot_date if isinstance(snapshot_date, str) else snapshot_date.isoformat()
        df = df.where(F.col("snapshot_date") == F.lit(day).cast("date"))
    return df.select(*[f.name for f in schemas.OBSERVATIONS_RAW.fields])


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records landed one JSON text per line under ``snapshot_date=D`` (as the extraction lands
    them), parsed with the record schema; the measure keeps the text written. Lines split across
    tasks, unlike the multi-line snapshot files. Blank lines are no records, and a landing without any
    folder has none."""
    lines = spark.read.option("basePath", root).text(root)
    if "snapshot_date" not in lines.columns:
        lines = lines.withColumn("snapshot_date", F.lit(None))
    lines = lines.where("value != ''").withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    record = F.from_json(keep_measure_text(F.col("value")), schemas.RAW_RECORD)
    return lines.select("snapshot_date", record.alias("r")).select(
        "snapshot_date", *[F.col(f"r.{f.name}").alias(f.name) for f in schemas.RAW_RECORD.fields]
    )
