"""Rebuilding the star history from an empty start, one published star per snapshot date.

Running the daily load once per snapshot date d (over all rows landed up to d, from an empty
star) gives, for every date, a star whose facts are the keys seen up to d, each holding the
largest value seen up to d, all stamped with d's run time; a fact's id is given on the day it
first appears. Because that fold only ever takes maxima, the whole history is computed at once
instead of by one load per day, and stored as validity intervals:

* per key and snapshot, the largest value (one aggregation, partial before the shuffle), then a
  running maximum over the key's snapshots (a window whose partitions hold at most one row per
  snapshot date); only the snapshots where the running value changes start a new version;
* each version is valid from its snapshot date up to (not including) the next version's date;
* ids are numbered once, ordered by first appearance and then by key, so every id given on a
  later day is larger than every id given earlier; a key keeps its id across versions.

The four history tables hold one row per version (``valid_from``, ``valid_to``), so the output
grows with the number of changes, not with days x keys. The star of day d is the rows valid on d
(``read_star_as_of``), with ``loaded_at`` = d at 06:30. Each day is audited from the violating
rows' intervals (a sweep over the few dates) and logged ``complete`` or ``rejected`` in the run
log, with ``run_dir`` = ``<root>@<date>``, which ``plans.star.read_star`` resolves.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagestar import schemas
from vintagestar.functions.buckets import decade_of, era_of
from vintagestar.operators.numbering import number_rows
from vintagestar.plans import commits, star
from vintagestar.sources.tables import read_declared

RUN_TIME = dt.time(6, 30)
HISTORY = "history_{table}"


def _history_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{HISTORY.format(table=table)}"


def _versions(per_day: DataFrame, key: list[str], value: str) -> DataFrame:
    """Versions of each key: rows where the running maximum of ``value`` changes.

    ``per_day`` has one row per key and snapshot_date; the result has key, value, valid_from,
    valid_to (the next version's date, null for the current version).
    """
    by_day = Window.partitionBy(*key).orderBy("snapshot_date")
    running = F.max(value).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    steps = per_day.select(*key, "snapshot_date", running.alias(value))
    marked = steps.select(
        "*",
        F.lag("snapshot_date").over(by_day).isNull().alias("_first"),
        F.lag(value).over(by_day).alias("_previous"),
    )
    changed = marked.where(F.col("_first") | ~F.col(value).eqNullSafe(F.col("_previous")))
    return changed.select(
        *key,
        value,
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(by_day).alias("valid_to"),
    )


def replay_history(spark: SparkSession, staging: DataFrame, out_root: str) -> DataFrame:
    """Write the star history under ``out_root``, log every day; returns the last day's fact."""
    out_root = out_root.rstrip("/")
    # One row per snapshot date: bounded by the number of days, not by the data.
    dates = [r[0] for r in staging.select("snapshot_date").distinct().collect() if r[0] is not None]
    days = spark.createDataFrame([(d,) for d in dates], "run_date date")

    keys = schemas.FACT_KEYS
    keyed = staging.where(
        F.col("country_iso3").isNotNull() & F.col("year").isNotNull() & F.col("indicator_id").isNotNull()
    ).select(
        F.col("country_iso3").alias("country_key"),
        F.col("year").alias("time_key"),
        F.col("indicator_id").alias("indicator_key"),
        "gdp_usd",
        "snapshot_date",
    )
    per_day = keyed.groupBy(*keys, "snapshot_date").agg(F.max("gdp_usd").alias("gdp_usd"))
    first_seen = per_day.groupBy(*keys).agg(F.min("snapshot_date").alias("first_day"))
    ids = number_rows(first_seen, ["first_day", *keys], name="measurement_id", ordered=True).drop("first_day")
    fact = _versions(per_day, keys, "gdp_usd").join(ids, keys).select(
        "measurement_id", *keys, "gdp_usd", "valid_from", "valid_to"
    )

    coded = staging.where(F.col("country_iso3").isNotNull())
    name_days = coded.groupBy(F.col("country_iso3").alias("country_key"), "snapshot_date").agg(
        F.max("country_name").alias("country_name")
    )
    country = _versions(name_days, ["country_key"], "country_name").select(
        "country_key",
        "country_name",
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("income_level"),
        "valid_from",
        "valid_to",
    )
    indicator = (
        staging.where(F.col("indicator_id").isNotNull())
        .groupBy(F.col("indicator_id").alias("indicator_key"))
        .agg(F.min("snapshot_date").alias("valid_from"))
        .select("indicator_key", F.col("indicator_key").alias("indicator_name"), "valid_from",
                F.lit(None).cast("date").alias("valid_to"))
    )
    time = (
        staging.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.min("snapshot_date").alias("valid_from"))
        .select(F.col("year").alias("time_key"), "year", decade_of("year").alias("decade"),
                era_of("year").alias("era"), "valid_from", F.lit(None).cast("date").alias("valid_to"))
    )
    tables = {"dim_country": country, "dim_indicator": indicator, "dim_time": time, "fact_gdp": fact}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        writes = [pool.submit(df.write.mode("overwrite").parquet, _history_path(out_root, name)) for name, df in tables.items()]
        for future in writes:
            future.result()

    last = _publish_days(spark, out_root, days)
    if last is None:
        return spark.createDataFrame([], schemas.FACT)
    return read_star_as_of(spark, out_root, last)["fact_gdp"]


def _history_schema(table: str):
    from pyspark.sql import types as T

    return T.StructType(
        [f for f in schemas.STAR_TABLES[table].fields if f.name != "loaded_at"]
        + [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]
    )


def _valid_on(day: Column) -> Column:
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))


def read_star_as_of(spark: SparkSession, root: str, day: dt.date | str) -> dict[str, DataFrame]:
    """The star of one day of a replayed history: rows valid on that day."""
    day_text = day if isinstance(day, str) else day.isoformat()
    d = F.lit(day_text).cast("date")
    out = {}
    for name in star.STAR_NAMES:
        hist = read_declared(spark, _history_path(root, name), _history_schema(name)).where(_valid_on(d))
        if name == "fact_gdp":
            hist = hist.withColumn("loaded_at", F.lit(f"{day_text} 06:30:00").cast("timestamp_ntz"))
        out[name] = hist.select(*[f.name for f in schemas.STAR_TABLES[name].fields])
    return out


def _violations(spark: SparkSession, root: str) -> DataFrame:
    """History rows breaking a not-null or length rule, with their validity interval."""
    parts = []
    for name in star.STAR_NAMES:
        hist = read_declared(spark, _history_path(root, name), _history_schema(name))
        bad = F.lit(False)
        for c in schemas.STAR_REQUIRED[name]:
            bad = bad | F.col(c).isNull()
        for c, n in schemas.STAR_LENGTH_LIMITS[name].items():
            bad = bad | F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False))
        parts.append(hist.where(bad).select("valid_from", "valid_to"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _publish_days(spark: SparkSession, root: str, days: DataFrame) -> dt.date | None:
    """Audit every day from the violating rows' intervals and log each day; returns the last day.

    Unique keys and foreign keys hold by construction (one version per key and day; every fact
    key enters its dimension on the fact's first day), so the per-day audit counts the rows
    breaking a not-null or length rule that are valid that day: +1 where such a row starts, -1
    where it ends, summed in date order over the few snapshot dates.
    """
    bad = _violations(spark, root)
    events = bad.select(F.col("valid_from").alias("run_date"), F.lit(1).alias("delta")).unionByName(
        bad.where(F.col("valid_to").isNotNull()).select(F.col("valid_to").alias("run_date"), F.lit(-1).alias("delta"))
    )
    per_day = events.groupBy("run_date").agg(F.sum("delta").alias("delta"))
    calendar = days.unionByName(per_day.select("run_date")).distinct()
    swept = (
        calendar.join(per_day, "run_date", "left")
        .select("run_date", F.sum(F.coalesce("delta", F.lit(0))).over(Window.orderBy("run_date")).alias("violations"))
        .join(days, "run_date", "left_semi")
    )
    rows = []
    for r in sorted(swept.collect(), key=lambda r: r["run_date"]):
        ts = dt.datetime.combine(r["run_date"], RUN_TIME)
        rows.append(
            {
                "run_id": int(r["run_date"].strftime("%Y%m%d")),
                "run_ts": ts,
                "finished_ts": ts,
                "snapshot_date": r["run_date"],
                "attempt": 1,
                "status": "complete" if r["violations"] == 0 else "rejected",
                "batch_id": None,
                "run_dir": f"{root}@{r['run_date']}",
            }
        )
    if rows:
        commits.append(spark, root, rows)
    return rows[-1]["snapshot_date"] if rows else None
