"""The staging table the star load reads from: emptied, filled with the cleaned rows, emptied.

Two targets are supported. A relational database over JDBC, where Spark empties the table with
``TRUNCATE`` (keeping its definition) and appends in batches of ``batch_size`` rows over at most
``connections`` parallel connections; and a Spark catalog table, emptied with ``TRUNCATE TABLE``
and filled with ``insertInto``. Both keep the table's definition across loads, and both are
emptied again after the star load so that staged rows never survive into the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagestar import schemas

STAGING_COLUMNS = [f.name for f in schemas.STAGING.fields]
STAGING_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STAGING.fields)


def stage_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 5000,
    connections: int = 8,
) -> None:
    """Empty the JDBC staging table (keeping its definition) and append ``df`` in batches."""
    (
        df.select(*STAGING_COLUMNS)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .option("numPartitions", connections)
        .jdbc(url, table, properties=properties)
    )


def empty_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> None:
    """Empty the JDBC staging table, keeping its definition."""
    stage_jdbc(spark.createDataFrame([], schemas.STAGING), url, table, properties)


def create_catalog_staging(spark: SparkSession, database: str, location: str, table: str) -> str:
    """Create (if absent) a managed staging table in a database stored at ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    name = f"{database}.{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({STAGING_DDL}) USING parquet")
    return name


def stage_catalog(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Empty the catalog staging table and append ``df``."""
    spark.sql(f"TRUNCATE TABLE {table}")
    df.select(*STAGING_COLUMNS).write.insertInto(table)


def empty_catalog(spark: SparkSession, table: str) -> None:
    spark.sql(f"TRUNCATE TABLE {table}")
