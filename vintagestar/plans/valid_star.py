"""Publishing a star of which some rows break a constraint: these are set aside, the rest passes the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagestar.operators import constraints
from vintagestar.plans import star


def write_valid_star(spark: SparkSession, built: star.Star, run_dir: str) -> None:
    """Write the rows of a built star that meet all constraints to a run folder, the others beside them.

    Dimensions are judged and written first, since facts are judged by what stays of them. What was set aside is
    in ``<run_dir>/_set_aside/table=<name>``, with the reason.
    """
    judged = {name: constraints.judge_dimension(built[name], name) for name in star.DIMENSIONS}
    star.write_tables({name: constraints.staying(df) for name, df in judged.items()}, run_dir)
    dimensions = {name: spark.read.parquet(star.star_table_path(run_dir, name)) for name in star.DIMENSIONS}
    judged["fact_gdp"] = constraints.judge_facts(built["fact_gdp"], dimensions)
    star.write_fact_parts(spark, constraints.staying(judged["fact_gdp"]), run_dir)
    for name, df in judged.items():
        write_set_aside(df, name, run_dir)


def write_set_aside(judged: DataFrame, table: str, run_dir: str) -> None:
    rows = constraints.set_aside(judged, table).drop("table_name")
    rows.write.mode("overwrite").parquet(f"{run_dir}/_set_aside/table_name={table}")


def read_set_aside(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every row that a load set aside: reason, row (as JSON), table_name."""
    folder = f"{run_dir}/_set_aside"
    return spark.read.option("basePath", folder).parquet(f"{folder}/table_name=*")


def publish_valid_star(
    spark: SparkSession, staging: DataFrame, current: dict[str, DataFrame], star_root: str, run_ts: str
) -> star.StarLoad:
    """A star load that leaves out staging rows with over-long texts and all that breaks a constraint."""
    judged = constraints.judge_staging(staging)
    prepared = star.prepare_load(spark, constraints.staying(judged), current, star_root, run_ts, valid_only=True)
    write_set_aside(judged, "staging", prepared.run_dir)
    return star.commit_load(spark, prepared)
