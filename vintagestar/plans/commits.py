"""The run log of a star: numbered commits, in the order in which loads took effect.

Commit n is one small file, ``<star_root>/_runs/<n>.json``, with the log rows of one load. It is written under
another name and then renamed, which fails if n is taken. So of two loads that started from the same star only
one can be the next commit; the other has to start again from the star that got there first. Order is
that of the numbers. Run times play no part in it, because clocks differ between machines.
"""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagestar import schemas

WRITTEN = ("complete", "rejected")


def log_folder(star_root: str) -> str:
    return f"{star_root.rstrip('/')}/_runs"


def read_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all files of ``write_lines`` in a folder, with their file's name; none if there is no folder.

    Values are stored as text, so that JSON keeps the microseconds of times.
    """
    try:
        rows = spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])).json(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("file_name", T.StringType())]))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], "_metadata.file_name")


def read_run_log(spark: SparkSession, star_root: str) -> DataFrame:
    """All log rows with their commit number; empty if nothing was logged yet."""
    rows = read_lines(spark, log_folder(star_root), schemas.LOAD_RUNS)
    return rows.withColumn("commit_no", F.regexp_extract("file_name", r"^(\d+)", 1).cast("long")).drop("file_name")


def newest(spark: SparkSession, star_root: str, statuses: tuple[str, ...] = WRITTEN):
    """The log row of the last commit with one of the statuses, or None. Only this row reaches the driver."""
    log = read_run_log(spark, star_root).where(F.col("status").isin(*statuses))
    return log.orderBy(*[F.col(c).desc() for c in ("commit_no", "run_ts", "run_id")]).first()


def last_number(spark: SparkSession, star_root: str) -> int:
    """The number of the last commit, 0 if there is none."""
    return read_run_log(spark, star_root).agg(F.coalesce(F.max("commit_no"), F.lit(0))).first()[0]


def write_lines(spark: SparkSession, path: str, rows: list[dict]) -> tuple:
    """Write a few rows as one small file of JSON lines, all values as text; returns its file system and path."""
    lines = "".join(json.dumps({k: None if v is None else str(v) for k, v in row.items()}) + "\n" for row in rows)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(target, True)
    out.write(bytearray(lines.encode()))
    out.close()
    return files, target


def commit(spark: SparkSession, star_root: str, number: int, rows: list[dict]) -> bool:
    """Writes log rows as commit ``number``; returns False, and changes nothing, if that number is taken."""
    folder = log_folder(star_root)
    files, claim = write_lines(spark, f"{folder}/_claim-{rows[0]['run_id']}-{number}", rows)
    fs = spark._jvm.org.apache.hadoop.fs
    target = fs.Path(f"{folder}/{number:012d}.json")
    context = fs.FileContext.getFileContext(files.makeQualified(target).toUri(), spark._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    try:
        context.rename(claim, target, no_overwrite)
    except Py4JJavaError as err:
        if "FileAlreadyExistsException" not in err.java_exception.getClass().getName():
            raise
        files.delete(claim, False)
        return False
    return True


def append(spark: SparkSession, star_root: str, rows: list[dict]) -> int:
    """Writes log rows as the next commit, whatever was committed before; returns its number."""
    number = last_number(spark, star_root) + 1
    while not commit(spark, star_root, number, rows):
        number += 1
    return number
