"""Constraint checks of the star, run as data-quality jobs before a star is published.

Parquet accepts NOT NULL without enforcing it and rejects PRIMARY KEY, so the constraints a
relational warehouse would enforce are checked here, each as a DataFrame of counts or offending
rows. Each check reads a table once: all columns of a table are counted in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagestar.schemas import (
    FACT_REFERENCES,
    STAGING_LENGTH_LIMITS,
    STAR_KEYS,
    STAR_LENGTH_LIMITS,
    STAR_REQUIRED,
)


def _unpivot(counts: DataFrame, table: str, columns: list[str], value_name: str) -> DataFrame:
    """One aggregated row of per-column counts to one row per column."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias(value_name)) for c in columns])
    )
    return counts.select(stacked.alias("s")).select(
        F.lit(table).alias("table_name"), "s.column_name", f"s.{value_name}"
    )


def check_not_null(tables: dict[str, DataFrame], required: dict[str, list[str]] = STAR_REQUIRED) -> DataFrame:
    """Per required column: table_name, column_name, nulls (zero counts included)."""
    parts = []
    for table, columns in required.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(_unpivot(counts, table, columns, "nulls"))
    return _union(parts)


def is_too_long(column: str, limit: int) -> Column:
    """More characters than the limit, trailing spaces ignored."""
    return F.length(F.rtrim(F.col(column))) > limit


def _too_long(column: str, limit: int) -> Column:
    return F.count_if(is_too_long(column, limit))


def check_max_length(
    tables: dict[str, DataFrame],
    limits: dict[str, dict[str, int]] = STAR_LENGTH_LIMITS,
) -> DataFrame:
    """Per limited column: table_name, column_name, limit, violations (trailing spaces ignored)."""
    parts = []
    for table, cols in limits.items():
        counts = tables[table].agg(*[_too_long(c, n).alias(c) for c, n in cols.items()])
        part = _unpivot(counts, table, list(cols), "violations")
        lim = F.create_map(*[x for c, n in cols.items() for x in (F.lit(c), F.lit(n))])
        parts.append(part.select("table_name", "column_name", lim[F.col("column_name")].alias("limit"), "violations"))
    return _union(parts)


def check_staging_length(staging: DataFrame) -> DataFrame:
    """Length check of the staging rows (table_name ``staging``)."""
    return check_max_length({"staging": staging}, {"staging": STAGING_LENGTH_LIMITS})


def check_unique(tables: dict[str, DataFrame], keys: dict[str, list[list[str]]] = STAR_KEYS) -> DataFrame:
    """Per key: table_name, key_columns, duplicate_keys, excess_rows; null keys not counted."""
    parts = []
    for table, key_sets in keys.items():
        for key in key_sets:
            present = F.lit(True)
            for k in key:
                present = present & F.col(k).isNotNull()
            dupes = tables[table].where(present).groupBy(*key).count().where(F.col("count") > 1)
            parts.append(
                dupes.agg(
                    F.count("*").alias("duplicate_keys"),
                    F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("excess_rows"),
                ).select(
                    F.lit(table).alias("table_name"),
                    F.lit(",".join(key)).alias("key_columns"),
                    "duplicate_keys",
                    "excess_rows",
                )
            )
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame], references=FACT_REFERENCES) -> DataFrame:
    """One row per fact and broken reference: measurement_id, column_name, value (as text).

    A null key breaks its reference. Dimensions are de-duplicated keys, joined as anti joins.
    """
    fact = tables["fact_gdp"]
    parts = []
    for fact_col, (dim, dim_col) in references.items():
        keys = tables[dim].select(F.col(dim_col).alias(fact_col)).where(F.col(fact_col).isNotNull()).distinct()
        broken = fact.join(keys, fact_col, "left_anti")
        parts.append(
            broken.select(
                "measurement_id", F.lit(fact_col).alias("column_name"), F.col(fact_col).cast("string").alias("value")
            )
        )
    return _union(parts)


def star_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Total violations per check and table; ``publishable`` only if every total is zero.

    Each table is read once for its not-null and length counts together; keys are checked by
    one aggregation per key, references by one anti join per dimension (dimensions are small).
    """
    parts = []
    for table in STAR_REQUIRED:
        df = tables[table]
        nulls = sum((F.count_if(F.col(c).isNull()) for c in STAR_REQUIRED[table]), F.lit(0))
        longs = sum((_too_long(c, n) for c, n in STAR_LENGTH_LIMITS[table].items()), F.lit(0))
        counts = df.agg(nulls.cast("long").alias("not_null"), longs.cast("long").alias("max_length"))
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        F.struct(F.lit("not_null").alias("check_name"), F.col("not_null").alias("violations")),
                        F.struct(F.lit("max_length").alias("check_name"), F.col("max_length").alias("violations")),
                    )
                ).alias("c")
            ).select("c.check_name", F.lit(table).alias("table_name"), "c.violations")
        )
    unique = check_unique(tables).groupBy("table_name").agg(F.sum("excess_rows").alias("violations"))
    parts.append(unique.select(F.lit("unique").alias("check_name"), "table_name", "violations"))
    fk = check_foreign_keys(tables).agg(F.count("*").alias("violations"))
    parts.append(fk.select(F.lit("foreign_key").alias("check_name"), F.lit("fact_gdp").alias("table_name"), "violations"))
    audit = _union(parts).select("check_name", "table_name", F.col("violations").cast("long"))
    # The audit has a fixed, small number of rows (checks x tables), so one window is fine.
    clean = F.max(F.col("violations")).over(Window.partitionBy(F.lit(1))) == 0
    return audit.withColumn("publishable", clean)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
