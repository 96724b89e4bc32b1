"""Setting rows aside that break a constraint, so that the rest of a star can be published.

Each function marks the rows of one table with the first constraint they break, in the column ``reason``;
null means that the row stays. Tables depend on each other: a fact whose dimension row was set aside
goes too, so dimensions come first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagestar.operators.quality import is_too_long
from vintagestar.schemas import FACT_KEYS, FACT_REFERENCES, STAGING_LENGTH_LIMITS, STAR_KEYS, STAR_LENGTH_LIMITS, STAR_REQUIRED


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def _broken(required: list[str], limits: dict[str, int]) -> Column:
    missing = _any([F.col(c).isNull() for c in required])
    too_long = _any([F.coalesce(is_too_long(c, n), F.lit(False)) for c, n in limits.items()])
    return F.when(missing, "not_null").when(too_long, "max_length")


def judge_staging(staging: DataFrame) -> DataFrame:
    """Staging rows with a text that the star has no room for are marked ``max_length``."""
    return staging.withColumn("reason", _broken([], STAGING_LENGTH_LIMITS))


def judge_dimension(dimension: DataFrame, name: str) -> DataFrame:
    """Rows without a required value or with an over-long text, then all but one of each key (``unique``).

    Of rows with the same key the one with the greatest values stays, column by column.
    """
    key = STAR_KEYS[name][0]
    others = [F.col(c).desc_nulls_last() for c in dimension.columns if c not in key]
    marked = dimension.withColumn("reason", _broken(STAR_REQUIRED[name], STAR_LENGTH_LIMITS[name]))
    place = F.row_number().over(Window.partitionBy(*key, "reason").orderBy(*others))
    return marked.withColumn("reason", F.coalesce("reason", F.when(place > 1, "unique")))


def judge_facts(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Facts with a key that no dimension has (``foreign_key``), then all but the greatest value of each key.

    ``dimensions`` hold the rows that stay. NaN is the greatest value and null the least; equal values keep the smallest id.
    """
    marked = fact
    for column, (name, dim_column) in FACT_REFERENCES.items():
        known = dimensions[name].select(F.col(dim_column).alias(column), F.lit(True).alias(f"has_{column}"))
        marked = marked.join(known, column, "left")
    missing = _any([F.col(f"has_{c}").isNull() for c in FACT_REFERENCES])
    marked = marked.select(*fact.columns, F.when(missing, "foreign_key").alias("reason"))
    best_first = Window.partitionBy(*FACT_KEYS, "reason").orderBy(F.col("gdp_usd").desc_nulls_last(), "measurement_id")
    return marked.withColumn("reason", F.coalesce("reason", F.when(F.row_number().over(best_first) > 1, "unique")))


def staying(judged: DataFrame) -> DataFrame:
    return judged.where("reason IS NULL").drop("reason")


def set_aside(judged: DataFrame, table: str) -> DataFrame:
    """The marked rows in one form for all tables: table_name, reason, row (as JSON)."""
    row = F.to_json(F.struct(*[c for c in judged.columns if c != "reason"]), {"ignoreNullFields": "false"})
    return judged.where("reason IS NOT NULL").select(F.lit(table).alias("table_name"), "reason", row.alias("row"))
