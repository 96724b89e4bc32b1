"""Reading the stored tables: the raw landed records, the stored star and the run log.

Tables are Parquet folders or files named ``<folder>/<name>.parquet``. Star tables are read with
their declared schema, and a star table that does not exist yet reads as an empty table of that
schema, so the first load of an empty star needs no special case.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagestar import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored Parquet table of a folder, schema as stored."""
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the declared columns, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, partitioned: bool = False
) -> DataFrame:
    """Read a Parquet table with its declared schema; a missing path reads as empty.

    ``partitioned``: the schema is given to the reader, so partition folders take the declared
    types instead of inferred ones (a code like ``0012`` stays text).
    """
    try:
        df = spark.read.schema(schema).parquet(path) if partitioned else spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return conform(df, schema)


def observations_raw(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_table(spark, folder, "observations_raw"), schemas.OBSERVATIONS_RAW)


def stored_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star as stored by earlier loads, under its star table names."""
    stored = {
        "dim_country": "country_dim",
        "dim_indicator": "indicator_dim",
        "dim_time": "time_dim",
        "fact_gdp": "gdp_fact",
    }
    return {
        star_name: read_declared(spark, table_path(folder, name), schemas.STAR_TABLES[star_name])
        for star_name, name in stored.items()
    }
