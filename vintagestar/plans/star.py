"""Loading the star all or nothing, and finding the star readers must use.

A load computes the new tables from the staging rows and the current star, writes them
under a fresh run folder (never over the folder being read), reads them back, audits
them (not-null, length, unique and foreign-key checks) and only then commits a run-log row:
``complete`` when the audit is clean, ``rejected`` otherwise. Readers take the newest complete
run, so a failed audit or an interrupted write (no log row at all) leaves the previous star
readable.

Loads may overlap. Each one remembers which commit its current star came from, and can only become the
next one after that (see ``plans.commits``). A load that finds its place taken merges the same staging rows
into the star that got there first and tries again, so the result is always that of loads run one after another.

A run folder holds one sub-folder per table. The fact lies in parts, by a hash of indicator and year; a
load rewrites the parts for which it has candidates and takes over the others where they lie. The table
``fact_parts`` of a run says where each part is. ``<root>@<date>`` names one day of a replayed
history (see ``plans.replay``), and a path with a ``{table}`` field names tables kept elsewhere.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagestar import schemas
from vintagestar.operators import conform, merge, quality
from vintagestar.plans import commits
from vintagestar.sources.tables import read_declared

STAR_NAMES = ("dim_country", "dim_indicator", "dim_time", "fact_gdp")
DIMENSIONS = ("dim_country", "dim_indicator", "dim_time")
ACTIONS = ("inserted", "updated", "untouched")
#: Parts of a new fact; a later load keeps the number that it finds.
FACT_PARTS = 16
_PARTS = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("parts", T.IntegerType()),
        T.StructField("folder", T.StringType()),
        T.StructField("facts", T.LongType()),
        T.StructField("max_id", T.LongType()),
    ]
)


class Star(dict):
    """The four tables by name, the commit they came with (0 for none), and the parts of the fact.

    ``parts`` has a row for each part: its number, how many there are, folder, facts, greatest id. It is empty for a
    fact that does not lie in parts.
    """

    def __init__(self, tables: dict[str, DataFrame], commit_no: int = 0, parts: list | None = None):
        super().__init__(tables)
        self.commit_no = commit_no
        self.parts = parts or []


@dataclass
class StarLoad:
    """Outcome of one star load."""

    run_dir: str
    run_id: int
    published: bool
    tables: Star
    audit: DataFrame
    fact_actions: dict[str, int]


@dataclass
class PreparedLoad:
    """A star that is written but not committed, with all it takes to build it anew on another star."""

    star_root: str
    run_id: int
    run_dir: str
    run_ts: str
    staged: DataFrame
    base: int
    fact_actions: dict[str, int]
    options: dict = field(default_factory=dict)


def star_table_path(run_dir: str, table: str) -> str:
    return run_dir.replace("{table}", table) if "{table}" in run_dir else f"{run_dir.rstrip('/')}/{table}"


def read_star(spark: SparkSession, run_dir: str, commit_no: int = 0) -> Star:
    """The four tables of one run folder, with declared schemas (missing tables read as empty).

    A run folder that ends in ``@<date>`` names one day of a replayed history; any other @ is part
    of the path, as in the address of a cloud store.
    """
    if re.search(r"@\d{4}-\d{2}-\d{2}$", run_dir):
        from vintagestar.plans.replay import read_star_as_of

        root, day = run_dir.rsplit("@", 1)
        return Star(read_star_as_of(spark, root, day), commit_no)
    tables = {name: read_declared(spark, star_table_path(run_dir, name), schemas.STAR_TABLES[name]) for name in DIMENSIONS}
    # One row for each part, of which there is a fixed number.
    parts = commits.read_lines(spark, star_table_path(run_dir, "fact_parts"), _PARTS).collect()
    if parts:
        tables["fact_gdp"] = _read_parts(spark, parts)
    else:
        tables["fact_gdp"] = read_declared(spark, star_table_path(run_dir, "fact_gdp"), schemas.FACT)
    return Star(tables, commit_no, parts)


def _read_parts(spark: SparkSession, parts: list) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schemas.FACT)
    return spark.read.schema(schemas.FACT).parquet(*[p["folder"] for p in parts])


def empty_star(spark: SparkSession) -> Star:
    return Star({name: spark.createDataFrame([], schemas.STAR_TABLES[name]) for name in STAR_NAMES})


def latest_published(spark: SparkSession, star_root: str) -> Star | None:
    """The star of the newest complete run, or None when nothing was published yet."""
    row = commits.newest(spark, star_root, ("complete",))
    return None if row is None else read_star(spark, row["run_dir"], row["commit_no"])


def latest_written(spark: SparkSession, star_root: str) -> Star | None:
    """The star of the newest run whose four tables were fully written, audited clean or not.

    Loads continue from it so that no landed data is lost while a star is held
    back from readers by its audit; readers keep using ``latest_published``.
    """
    row = commits.newest(spark, star_root)
    return None if row is None else read_star(spark, row["run_dir"], row["commit_no"])


def new_run_id() -> int:
    return uuid.uuid4().int >> 65


def next_batch_id(spark: SparkSession, star_root: str) -> int:
    done = commits.read_run_log(spark, star_root).where(F.col("status") == "complete")
    return done.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]


def build_star(
    staging: DataFrame,
    current: dict[str, DataFrame],
    run_ts: str,
    revisions: str = "max",
    fold: bool = False,
    rolled_up: bool = False,
) -> dict[str, DataFrame]:
    """The four new tables, each with an ``action`` column, from staging rows and the current star.

    Dimensions first (type-1 name upsert for countries, insert-if-absent for indicators and
    years), then the fact: candidates semi-joined to the updated dimensions and upserted.

    Under the ``max`` policy the staging rows are first rolled up per observation key (see
    ``conform.observation_rollup``); pass ``rolled_up=True`` when they already are.

    With ``fold`` the staging rows are only the newly arrived ones, and names and values keep the
    greatest of what the current star holds and what arrived, so folding snapshots one at a
    time gives the same star as one load over all of them.
    """
    if revisions == "max" and not rolled_up:
        staging = conform.observation_rollup(staging)
    dims = build_dimensions(staging, current, revisions, fold)
    candidates = merge.semi_join_dimensions(conform.dedupe_measurements(staging, revisions), dims)
    fact = merge.upsert_fact(current["fact_gdp"], candidates, run_ts, keep_greatest=fold)
    return {**dims, "fact_gdp": fact}


def build_dimensions(
    staging: DataFrame, current: dict[str, DataFrame], revisions: str = "max", fold: bool = False
) -> dict[str, DataFrame]:
    """The three new dimensions, each with an ``action`` column, without touching the fact."""
    names = conform.resolve_country_names(staging, revisions)
    if fold:
        names = _keep_greatest(names, current["dim_country"], ["country_key"], "country_name")
    country = merge.upsert_dimension(current["dim_country"], names, ["country_key"], ["country_name"])
    indicator = merge.insert_if_absent(
        current["dim_indicator"], conform.distinct_indicators(staging), ["indicator_key"]
    )
    time = merge.insert_if_absent(current["dim_time"], conform.time_candidates(staging), ["time_key"])
    return {"dim_country": country, "dim_indicator": indicator, "dim_time": time}


def _keep_greatest(source: DataFrame, stored: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Source rows whose ``column`` becomes the greatest of the source and the stored value."""
    held = stored.groupBy(*keys).agg(F.max(column).alias("_held"))
    return source.join(held, keys, "left").select(
        *keys, F.greatest(F.col(column), F.col("_held")).alias(column)
    )


def _write_star(
    spark: SparkSession, staged: DataFrame, current: Star, run_dir: str, run_ts: str, revisions: str, fold: bool
) -> dict[str, int]:
    """Build and write a star: the dimensions first, then the fact against the written dimensions.

    Returns how many facts were inserted, updated and left untouched.
    """
    write_tables(build_dimensions(staged, current, revisions, fold), run_dir)
    dims = {name: spark.read.parquet(star_table_path(run_dir, name)) for name in DIMENSIONS}
    candidates = merge.semi_join_dimensions(conform.dedupe_measurements(staged, revisions), dims)
    return upsert_fact_parts(spark, current, candidates, run_dir, run_ts, fold)


def part_of(parts: int) -> Column:
    """The part a fact lies in. Values of one indicator and year tend to change together, so they share a part."""
    return F.pmod(F.xxhash64("indicator_key", "time_key"), F.lit(parts)).cast("int")


def upsert_fact_parts(
    spark: SparkSession, current: Star, candidates: DataFrame, run_dir: str, run_ts: str, keep_greatest: bool = False
) -> dict[str, int]:
    """Upsert candidates into the fact, writing only the parts that have any.

    The candidates are written first, since they decide which parts are read and are joined twice.
    """
    n_parts = current.parts[0]["parts"] if current.parts else FACT_PARTS
    path = f"{run_dir.rstrip('/')}/_candidates"
    candidates.withColumn("part", part_of(n_parts)).write.mode("overwrite").parquet(path)
    incoming = spark.read.parquet(path)
    if current.parts:
        touched = {r["part"] for r in incoming.select("part").distinct().collect()}
        stored = _read_parts(spark, [p for p in current.parts if p["part"] in touched])
        kept = [p for p in current.parts if p["part"] not in touched]
    else:
        stored, kept = current["fact_gdp"], []
    above = max((p["max_id"] for p in current.parts), default=None)
    fact = merge.upsert_fact(stored, incoming.drop("part"), run_ts, above, keep_greatest)
    counts = write_fact_parts(spark, fact, run_dir, n_parts, kept)
    return counts | {"untouched": counts["untouched"] + sum(p["facts"] for p in kept)}


def write_fact_parts(
    spark: SparkSession, fact: DataFrame, run_dir: str, n_parts: int = FACT_PARTS, kept: list | None = None
) -> dict[str, int]:
    """Write facts in parts, and the list of all parts with those ``kept`` where they are.

    Files also say what the load did to each fact, if it has a column action; returns how many facts underwent
    which action.
    """
    path = star_table_path(run_dir, "fact_gdp")
    action = F.col("action") if "action" in fact.columns else F.lit(None).cast("string").alias("action")
    parted = fact.select(*[f.name for f in schemas.FACT.fields], action, part_of(n_parts).alias("part"))
    # The rebalance splits large parts over several tasks and merges small ones, so that files have a fair size.
    parted.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(path)
    new = read_declared(spark, path, parted.schema, partitioned=True)
    counts = [F.count_if(F.col("action") == a).alias(a) for a in ACTIONS]
    rows = new.groupBy("part").agg(F.count("*").alias("facts"), F.max("measurement_id").alias("max_id"), *counts).collect()
    written = [r.asDict() | {"parts": n_parts, "folder": f"{path}/part={r['part']}"} for r in rows]
    listed = [{f.name: p[f.name] for f in _PARTS.fields} for p in [*written, *(kept or [])]]
    commits.write_lines(spark, f"{star_table_path(run_dir, 'fact_parts')}/parts.json", listed)
    return {a: sum(r[a] for r in rows) for a in ACTIONS}


def write_tables(tables: dict[str, DataFrame], run_dir: str) -> None:
    """Write independent star tables as concurrent Spark jobs (their declared columns only).

    Each write is its own job; submitting them from separate driver threads lets the scheduler
    run them side by side instead of paying each job's fixed cost in turn. The first failure is
    raised after all writes have ended.
    """

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        columns = [f.name for f in schemas.STAR_TABLES[name].fields]
        df.select(*columns).write.mode("overwrite").parquet(star_table_path(run_dir, name))

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for future in [pool.submit(write, item) for item in tables.items()]:
            future.result()


def _audit(spark: SparkSession, tables: dict[str, DataFrame]) -> tuple[DataFrame, bool]:
    """The audit of written tables, evaluated once (a row for each check and table), and whether it is clean."""
    audit = quality.star_audit(tables)
    rows = audit.collect()
    return spark.createDataFrame(rows, audit.schema), all(r["violations"] == 0 for r in rows)


def prepare_load(
    spark: SparkSession,
    staging: DataFrame,
    current: dict[str, DataFrame],
    star_root: str,
    run_ts: str,
    revisions: str = "max",
    fold: bool = False,
    stream: str | None = None,
    valid_only: bool = False,
) -> PreparedLoad:
    """Write the star that staging rows make of the current one, without committing it.

    The staging rows feed four aggregations, so they are first reduced once - to a rollup per
    observation key under the ``max`` policy, to the cleaned rows themselves otherwise - and
    written to ``<run_dir>/_staging``; every later step reads that table (a written table cuts
    the lineage, and an executor lost later costs a re-read, not a re-parse of raw records).

    A load of a stream's batch goes to a folder of that stream, by which the run log tells its
    batch ids from those of other loads. ``valid_only`` sets aside whatever breaks a constraint (see
    ``plans.valid_star``).
    """
    run_id = new_run_id()
    source = conform.observation_rollup(staging) if revisions == "max" else staging
    parent = star_root.rstrip("/") + (f"/stream={stream}" if stream else "")
    stamp = re.sub(r"[-:.]", "", run_ts).replace(" ", "T")
    staged_path = f"{parent}/run={stamp}-{run_id}/_staging"
    source.write.mode("overwrite").parquet(staged_path)
    options = {"revisions": revisions, "fold": fold, "valid_only": valid_only}
    prepared = PreparedLoad(star_root, run_id, "", run_ts, spark.read.parquet(staged_path), 0, {}, options)
    return _build(spark, prepared, current, f"{parent}/run={stamp}-{run_id}")


def _build(spark: SparkSession, load: PreparedLoad, current: dict[str, DataFrame], run_dir: str) -> PreparedLoad:
    current = current if isinstance(current, Star) else Star(current)
    load.run_dir, load.base = run_dir, current.commit_no
    built = f"{run_dir}/_built" if load.options["valid_only"] else run_dir
    load.fact_actions = _write_star(spark, load.staged, current, built, load.run_ts, load.options["revisions"], load.options["fold"])
    if load.options["valid_only"]:
        from vintagestar.plans.valid_star import write_valid_star

        write_valid_star(spark, read_star(spark, built), run_dir)
    return load


def commit_load(
    spark: SparkSession,
    load: PreparedLoad,
    snapshot_date: dt.date | None = None,
    batch_id: int | None = None,
    attempt: int = 1,
) -> StarLoad:
    """Audit a prepared star and commit it: complete only when every check finds nothing, else rejected.

    If another load was committed since its current star was read, the star is built anew on that one.
    """
    first_dir, again = load.run_dir, 0
    while True:
        written = read_star(spark, load.run_dir, load.base + 1)
        audit, published = _audit(spark, written)
        row = {
            "run_id": load.run_id,
            "run_ts": dt.datetime.fromisoformat(load.run_ts),
            "finished_ts": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            "snapshot_date": snapshot_date,
            "attempt": attempt,
            "status": "complete" if published else "rejected",
            "batch_id": next_batch_id(spark, load.star_root) if published and batch_id is None else batch_id,
            "run_dir": load.run_dir,
        }
        if commits.commit(spark, load.star_root, load.base + 1, [row]):
            return StarLoad(load.run_dir, load.run_id, published, written, audit, load.fact_actions)
        again += 1
        load = _build(spark, load, latest_written(spark, load.star_root), f"{first_dir}-{again}")


def load_star(
    spark: SparkSession,
    staging: DataFrame,
    current: dict[str, DataFrame],
    star_root: str,
    run_ts: str,
    snapshot_date: dt.date | None = None,
    revisions: str = "max",
    fold: bool = False,
    batch_id: int | None = None,
    stream: str | None = None,
    valid_only: bool = False,
    attempt: int = 1,
) -> StarLoad:
    """One all-or-nothing star load into a fresh run folder under ``star_root``."""
    prepared = prepare_load(spark, staging, current, star_root, run_ts, revisions, fold, stream, valid_only)
    return commit_load(spark, prepared, snapshot_date, batch_id, attempt)
