"""Keyed merges of the star: insert-if-absent, type-1 upsert, fact upsert, semi and cascade joins.

Parquet tables have no MERGE, so every merge is a join that produces the whole new table; the
caller writes it to a new folder (never over the folder being read). The source side of every
merge has one row per key and no null keys, which the conforming aggregations guarantee.

Upserts join with presence flags rather than ``coalesce``, so an incoming null
overwrites (as an ``UPDATE SET c = EXCLUDED.c`` would) and columns the source does not carry
(curated ``region`` and ``income_level``) survive an update and are null on insert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagestar.operators.numbering import number_rows
from vintagestar.schemas import FACT_KEYS

_IN_TARGET = "_in_target"
_IN_SOURCE = "_in_source"


def _action(matched: str = "matched", untouched: str = "untouched", inserted: str = "inserted"):
    t, s = F.col(_IN_TARGET).isNotNull(), F.col(_IN_SOURCE).isNotNull()
    return F.when(t & s, matched).when(t, untouched).otherwise(inserted)


def _flagged_outer(target: DataFrame, source: DataFrame, keys: Sequence[str], carried: Sequence[str]) -> DataFrame:
    t = target.withColumn(_IN_TARGET, F.lit(True))
    s = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in carried]).withColumn(
        _IN_SOURCE, F.lit(True)
    )
    return t.join(s, list(keys), "full_outer")


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows unchanged (action ``kept``) plus source rows whose key is new (``inserted``)."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.withColumn("action", F.lit("kept")).unionByName(
        new.select(*target.columns).withColumn("action", F.lit("inserted"))
    )


def upsert_dimension(
    target: DataFrame, source: DataFrame, keys: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Type-1 upsert: matched rows take the source's ``update`` columns (null overwrites), other
    target columns are kept; new keys are inserted with those other columns null. A key stored
    twice gives two updated rows. Adds ``action``: matched, untouched or inserted."""
    joined = _flagged_outer(target, source, keys, update)
    present = F.col(_IN_SOURCE).isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update:
            cols.append(F.when(present, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, _action().alias("action"))


def semi_join_dimensions(candidates: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact candidates whose three keys all exist in their dimensions (each kept once)."""
    out = candidates
    for fact_col, (dim_name, dim_col) in {
        "country_key": ("dim_country", "country_key"),
        "time_key": ("dim_time", "time_key"),
        "indicator_key": ("dim_indicator", "indicator_key"),
    }.items():
        keys = dims[dim_name].select(F.col(dim_col).alias(fact_col))
        out = out.join(keys, fact_col, "left_semi")
    return out.select(*candidates.columns)


def max_measurement_id(fact: DataFrame) -> int:
    """The largest stored id (0 for an empty fact). One scalar comes back to the driver."""
    row = fact.agg(F.max("measurement_id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_surrogate_keys(new_rows: DataFrame, above: int, name: str = "measurement_id") -> DataFrame:
    """Unique ids greater than ``above`` for rows with unique fact keys; order and gaps open."""
    numbered = number_rows(new_rows, FACT_KEYS, name="_no", ordered=False)
    return numbered.withColumn(name, F.col("_no") + F.lit(above)).drop("_no")


def upsert_fact(
    fact: DataFrame,
    candidates: DataFrame,
    run_ts: str,
    above: int | None = None,
    keep_greatest: bool = False,
) -> DataFrame:
    """Upsert candidates on (country_key, time_key, indicator_key).

    Matched facts take the candidate value and ``loaded_at = run_ts`` and keep their id
    (``updated``); other facts are unchanged (``untouched``); unmatched candidates are inserted
    with new ids above every stored id and ``loaded_at = run_ts`` (``inserted``). With ``keep_greatest`` a
    matched fact changes only if the candidate value is greater.
    """
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    if above is None:
        above = max_measurement_id(fact)
    # Two joins, not one full outer join: that would run again for the numbering of the new rows.
    incoming = candidates.select(*FACT_KEYS, F.col("gdp_usd").alias("_src_gdp_usd"), F.lit(True).alias(_IN_SOURCE))
    in_source = F.col(_IN_SOURCE).isNotNull()
    if keep_greatest:
        in_source = in_source & F.coalesce(F.col("_src_gdp_usd") > F.col("gdp_usd"), F.col("gdp_usd").isNull())
    existing = fact.join(incoming, FACT_KEYS, "left").select(
        "measurement_id",
        *FACT_KEYS,
        F.when(in_source, F.col("_src_gdp_usd")).otherwise(F.col("gdp_usd")).alias("gdp_usd"),
        F.when(in_source, stamp).otherwise(F.col("loaded_at")).alias("loaded_at"),
        F.when(in_source, "updated").otherwise("untouched").alias("action"),
    )
    new = candidates.select(*FACT_KEYS, "gdp_usd").join(fact.select(*FACT_KEYS), FACT_KEYS, "left_anti")
    inserted = assign_surrogate_keys(new, above).select(
        "measurement_id", *FACT_KEYS, "gdp_usd", stamp.alias("loaded_at"), F.lit("inserted").alias("action")
    )
    return existing.unionByName(inserted)


def cascade_delete(
    fact: DataFrame, dim_country: DataFrame, removals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove requested country keys (compared exactly) from the country dimension and every fact
    referring to them. Returns (fact, dim_country)."""
    requested = removals.select("country_key").distinct()
    return (
        fact.join(requested, "country_key", "left_anti").select(*fact.columns),
        dim_country.join(requested, "country_key", "left_anti").select(*dim_country.columns),
    )
