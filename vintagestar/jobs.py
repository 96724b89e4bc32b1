"""Ready-to-run jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the stored tables
(``observations_raw``, ``api_pages``, ``raw_files``, the stored star and the run log, one
``<name>.parquet`` each), runs one operator or one whole plan, and returns a DataFrame. Jobs that
write (layers, star runs, stream checkpoints) write into a fresh folder under the cluster's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.

Run parameters default to one example run: the run time ``DEFAULT_RUN_TS`` and the dates below.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagestar import schemas
from vintagestar.functions.paths import date_from_parts, path_part
from vintagestar.operators import cleaning, conform, history, merge, quality, reconcile, runs, summary
from vintagestar.plans import daily, extract, layers, star
from vintagestar.plans.extract import extract_snapshots
from vintagestar.plans.replay import read_star_as_of
from vintagestar.plans.replay import replay_history as replay
from vintagestar.plans.valid_star import publish_valid_star as publish_valid
from vintagestar.sources import drift, pages, snapshots, tables
from vintagestar.sources import staging as stg
from vintagestar.streaming.files import start_file_load
from vintagestar.streaming.incremental import start_incremental_load
from vintagestar.streaming.landing import read_landed, start_landing_stream
from vintagestar.streaming.sources import arrival_ranges, file_stream
from vintagestar.streaming.summary import read_summary, start_summary_stream
from vintagestar.workspace import fresh_folder, shared_root

log = logging.getLogger(__name__)

DEFAULT_RUN_TS = "2027-01-01 06:30:00"
DEFAULT_RUN_DATE = "2027-01-01"
DEFAULT_LANDING_DATE = "2026-10-15"
DEFAULT_READ_DATE = "2026-11-02"
#: Landings that a stored table is replayed in.
LANDINGS = 4


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.observations_raw(spark, folder)


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_observations(_raw(spark, folder))


def _rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows rolled up per observation key and checkpointed: every star candidate (names,
    codes, years, values) derives from it, so the raw rows are parsed and aggregated once."""
    shared_root(spark)
    return conform.observation_rollup(_staging(spark, folder)).checkpoint(eager=True)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "raw_files").select("file_path", "snapshot_date", "content")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "api_pages")


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return tables.stored_star(spark, folder)


# --- cleaning --------------------------------------------------------------------------------


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records with the nested codes and names as flat columns, nothing filtered."""
    return cleaning.flatten_records(_raw(spark, folder))


def cast_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date text with the integer year it parses to."""
    return cleaning.year_of_dates(_raw(spark, folder))


def cast_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct measure text with the double it parses to."""
    return cleaning.measure_of_values(_raw(spark, folder))


def drop_null_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records whose measure reads as a double, with the parsed measure."""
    return cleaning.drop_null_measure(_raw(spark, folder))


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned observation rows of every snapshot (the staging rows of the star)."""
    return _staging(spark, folder)


def dropped_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows cleaning drops, with the reason, written to a dated quarantine layer and read back."""
    root = fresh_folder(spark, "quarantine")
    return layers.write_quarantine(spark, _raw(spark, folder), root, DEFAULT_RUN_DATE)


def row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, kept, dropped, summary and staged row counts, in one scan."""
    return cleaning.row_audit(_raw(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Five cleaned rows for a log."""
    return cleaning.preview_rows(_staging(spark, folder))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows without whole-row repeats."""
    return cleaning.distinct_rows(_staging(spark, folder))


def snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, kept, dropped and late-landed rows per snapshot date."""
    return cleaning.snapshot_audit(_raw(spark, folder))


# --- conforming ------------------------------------------------------------------------------


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows with all three star keys present."""
    return conform.drop_null_keys(_staging(spark, folder))


def project_star_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows renamed to the star's key names."""
    return conform.project_star_keys(_staging(spark, folder))


def resolve_country_name(spark: SparkSession, folder: str) -> DataFrame:
    """One name per country code: the greatest in binary order."""
    return conform.resolve_country_names(_staging(spark, folder))


def distinct_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One indicator row per code seen, named by the code."""
    return conform.distinct_indicators(_staging(spark, folder))


def dedupe_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """One fact candidate per key with the largest value over all snapshots."""
    return conform.dedupe_measurements(_staging(spark, folder))


def distinct_on_year(spark: SparkSession, folder: str) -> DataFrame:
    """One time-dimension candidate per observed year."""
    return conform.time_candidates(_staging(spark, folder))


def decade_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each observed year with its decade."""
    return conform.time_candidates(_staging(spark, folder)).select("year", "decade")


def era_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each observed year with its era label."""
    return conform.time_candidates(_staging(spark, folder)).select("year", "era")


def load_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Fact candidates stamped with the run's single load time."""
    stamp = F.lit(DEFAULT_RUN_TS).cast("timestamp_ntz")
    return conform.dedupe_measurements(_staging(spark, folder)).withColumn("loaded_at", stamp)


# --- summaries -------------------------------------------------------------------------------


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean measure and row count per country name and code."""
    return summary.country_summary(_staging(spark, folder))


def rank_by_average(spark: SparkSession, folder: str) -> DataFrame:
    """The country summary ranked by mean, highest first."""
    return summary.rank_by_average(summary.country_summary(_staging(spark, folder)))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-ranked countries."""
    return summary.top_countries(summary.country_summary(_staging(spark, folder)))


def country_summary_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The country summary over only the newest snapshot holding each observation."""
    return summary.country_summary_latest(_staging(spark, folder))


def revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose value changed from one snapshot to the next."""
    return history.revision_report(_staging(spark, folder))


def rename_report(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes whose chosen name changed from one snapshot to the next."""
    return history.rename_report(_raw(spark, folder))


# --- layers ----------------------------------------------------------------------------------


def write_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows written to the processed layer under the run date, read back."""
    root = fresh_folder(spark, "processed")
    return layers.write_processed(spark, _staging(spark, folder), root, DEFAULT_RUN_DATE)


def write_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked summary written to the analytics layer under the run date, read back."""
    root = fresh_folder(spark, "analytics")
    ranked = summary.rank_by_average(summary.country_summary(_staging(spark, folder)))
    return layers.write_analytics(spark, ranked, root, DEFAULT_RUN_DATE)


def publish_country_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analytics job: raw records to the ranked summary in the analytics layer."""
    root = fresh_folder(spark, "analytics")
    return layers.publish_country_analytics(spark, _raw(spark, folder), root, DEFAULT_RUN_DATE)


def write_raw_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One day's raw records landed as JSON lines and read back."""
    root = fresh_folder(spark, "raw")
    day = F.lit(DEFAULT_LANDING_DATE).cast("date")
    snapshots.land_raw_records(_raw(spark, folder).where(F.col("snapshot_date") == day), root, DEFAULT_LANDING_DATE)
    return snapshots.read_landed_records(spark, root, DEFAULT_LANDING_DATE)


def dated_layer_read(spark: SparkSession, folder: str) -> DataFrame:
    """The raw records of one snapshot date."""
    return _raw(spark, folder).where(F.col("snapshot_date") == F.lit(DEFAULT_READ_DATE).cast("date"))


def run_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot date recovered from each file's year=/month=/day= path and checked."""
    files = _files(spark, folder)
    parts = files.select(
        "file_path",
        "snapshot_date",
        path_part("file_path", "year").alias("year"),
        path_part("file_path", "month").alias("month"),
        path_part("file_path", "day").alias("day"),
    )
    dated = parts.withColumn("path_date", date_from_parts(F.col("year"), F.col("month"), F.col("day")))
    return dated.select(
        "file_path", "year", "month", "day", "path_date", (F.col("path_date") == F.col("snapshot_date")).alias("agrees")
    )


# --- snapshot files --------------------------------------------------------------------------


def scan_raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every landed snapshot file; a bad file gives one all-null row."""
    return snapshots.scan_snapshot_files(_files(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that snapshot files carry, with their JSON types and since when."""
    shared_root(spark)
    return drift.schema_drift_report(_files(spark, folder))


def compact_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each distinct raw record, with the snapshots that hold it."""
    return layers.compact_raw_history(spark, _raw(spark, folder), fresh_folder(spark, "compacted"))


def corrupt_snapshot_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot file's element count and status (ok, empty, corrupt)."""
    return snapshots.classify_snapshot_files(_files(spark, folder))


def union_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All records of both raw layouts, matched by column name."""
    scanned = snapshots.scan_snapshot_files(_files(spark, folder)).drop("file_path")
    return snapshots.union_layouts(_raw(spark, folder), scanned)


# --- API pages -------------------------------------------------------------------------------


def paged_source(spark: SparkSession, folder: str) -> DataFrame:
    """Pages 1..N of every extraction with the response used for each."""
    return pages.served_pages(_pages(spark, folder))


def unpack_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every response split into metadata and records, or the problem it has."""
    return pages.unpack_envelope(_pages(spark, folder))


def concat_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the used valid pages 1..N of every extraction."""
    return pages.page_records(_pages(spark, folder))


def page_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Records served against the advertised total, per extraction."""
    return pages.reconcile_totals(_pages(spark, folder))


# --- star ------------------------------------------------------------------------------------


def semi_join_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Fact candidates whose keys exist in the stored dimensions."""
    stored = _stored(spark, folder)
    return merge.semi_join_dimensions(conform.dedupe_measurements(_rollup(spark, folder)), stored)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The stored indicator dimension plus unseen codes."""
    stored = _stored(spark, folder)
    out = merge.insert_if_absent(stored["dim_indicator"], conform.distinct_indicators(_staging(spark, folder)), ["indicator_key"])
    return out.drop("action")


def upsert_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The stored country dimension after the type-1 name upsert."""
    return load_dim_country(spark, folder).drop("action")


def load_dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension after the upsert, with what each row underwent."""
    stored = _stored(spark, folder)
    names = conform.resolve_country_names(_staging(spark, folder))
    return merge.upsert_dimension(stored["dim_country"], names, ["country_key"], ["country_name"])


def load_dim_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator dimension after inserting unseen codes, with the action."""
    stored = _stored(spark, folder)
    return merge.insert_if_absent(stored["dim_indicator"], conform.distinct_indicators(_staging(spark, folder)), ["indicator_key"])


def load_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension after inserting unseen years, with the action."""
    stored = _stored(spark, folder)
    return merge.insert_if_absent(stored["dim_time"], conform.time_candidates(_staging(spark, folder)), ["time_key"])


def upsert_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact after upserting the candidates."""
    stored = _stored(spark, folder)
    candidates = conform.dedupe_measurements(_rollup(spark, folder))
    return merge.upsert_fact(stored["fact_gdp"], candidates, DEFAULT_RUN_TS).drop("action")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New fact candidates with ids above every stored id."""
    stored = _stored(spark, folder)
    fact = stored["fact_gdp"]
    candidates = conform.dedupe_measurements(_rollup(spark, folder))
    new = candidates.join(fact.select(*schemas.FACT_KEYS), schemas.FACT_KEYS, "left_anti")
    keyed = merge.assign_surrogate_keys(new, merge.max_measurement_id(fact))
    return keyed.select(*schemas.FACT_KEYS, "gdp_usd", "measurement_id")


def load_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the upsert against the updated dimensions, with each row's action."""
    stored = _stored(spark, folder)
    built = star.build_star(_rollup(spark, folder), stored, DEFAULT_RUN_TS, rolled_up=True)
    return built["fact_gdp"]


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Removes requested countries: writes the trimmed country dimension and fact to a run folder
    and returns the fact as written."""
    stored = _stored(spark, folder)
    removals = tables.read_table(spark, folder, "country_removals")
    fact, countries = merge.cascade_delete(stored["fact_gdp"], stored["dim_country"], removals)
    run_dir = fresh_folder(spark, "removals")
    star.write_tables({"fact_gdp": fact, "dim_country": countries}, run_dir)
    return star.read_star(spark, run_dir)["fact_gdp"]


def facts_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts summarised by indicator and era."""
    stored = _stored(spark, folder)
    joined = stored["fact_gdp"].join(stored["dim_time"].select("time_key", "era"), "time_key")
    return joined.groupBy("indicator_key", "era").agg(
        F.count("*").alias("facts"), F.count("gdp_usd").alias("valued"), F.avg("gdp_usd").alias("avg_gdp_usd")
    )


def facts_by_country_era(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts summarised by country, indicator and era, written to the analytics layer."""
    stored = _stored(spark, folder)
    rows = summary.facts_by_country_era(stored["fact_gdp"], stored["dim_country"], stored["dim_time"])
    return layers.write_report(spark, rows, fresh_folder(spark, "analytics"), DEFAULT_RUN_DATE)


def yearly_country_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked within each year and indicator, with growth, written to the analytics layer."""
    stored = _stored(spark, folder)
    rows = summary.yearly_country_growth(stored["fact_gdp"], *[stored[name] for name in star.DIMENSIONS])
    return layers.write_report(spark, rows, fresh_folder(spark, "analytics"), DEFAULT_RUN_DATE)


def scan_star_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact read with its declared schema."""
    return _stored(spark, folder)["fact_gdp"]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required values per star column."""
    required = {_STORED_NAMES[k]: v for k, v in schemas.STAR_REQUIRED.items()}
    return quality.check_not_null(_stored_as_named(spark, folder), required)


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Over-long text values per limited column of staging and the star."""
    stored = _stored_as_named(spark, folder)
    named_limits = {_STORED_NAMES[k]: v for k, v in schemas.STAR_LENGTH_LIMITS.items()}
    return quality.check_staging_length(_staging(spark, folder)).unionByName(
        quality.check_max_length(stored, named_limits)
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by more than one row, per star key."""
    stored = _stored_as_named(spark, folder)
    keys = {_STORED_NAMES[k]: v for k, v in schemas.STAR_KEYS.items()}
    return quality.check_unique(stored, keys)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose keys are missing from their dimension."""
    return quality.check_foreign_keys(_stored(spark, folder))


def star_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per check and table of the stored star, and whether it may be published."""
    audit = quality.star_audit(_stored(spark, folder))
    return audit.withColumn("table_name", F.coalesce(F.create_map(*[F.lit(x) for kv in _STORED_NAMES.items() for x in kv])[F.col("table_name")], F.col("table_name")))


_STORED_NAMES = {
    "dim_country": "country_dim",
    "dim_indicator": "indicator_dim",
    "dim_time": "time_dim",
    "fact_gdp": "gdp_fact",
}


def _stored_as_named(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored star keyed by the names its tables are stored under."""
    stored = _stored(spark, folder)
    return {_STORED_NAMES[k]: v for k, v in stored.items()}


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """A full star load into a fresh run folder, audited; returns the new fact."""
    root = fresh_folder(spark, "star")
    load = star.load_star(spark, _staging(spark, folder), _stored(spark, folder), root, DEFAULT_RUN_TS)
    return load.tables["fact_gdp"]


def load_star_latest(spark: SparkSession, folder: str) -> DataFrame:
    """A star load in which the newest snapshot holding an observation wins."""
    root = fresh_folder(spark, "star")
    load = star.load_star(
        spark, _staging(spark, folder), _stored(spark, folder), root, DEFAULT_RUN_TS, revisions="latest"
    )
    return load.tables["fact_gdp"]


def publish_valid_star(spark: SparkSession, folder: str) -> DataFrame:
    """A star load that sets aside every row that breaks a constraint; returns the published fact."""
    load = publish_valid(spark, _staging(spark, folder), _stored(spark, folder), fresh_folder(spark, "star"), DEFAULT_RUN_TS)
    return load.tables["fact_gdp"]


def reconcile_star(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact compared with the newest snapshots key by key; logs how many keys have each status."""
    found = reconcile.reconcile_fact(_raw(spark, folder), _stored(spark, folder)["fact_gdp"])
    report = layers.write_report(spark, found, fresh_folder(spark, "reconciliation"), DEFAULT_RUN_DATE)
    for row in report.groupBy("status").count().orderBy("status").collect():
        log.info("%s: %d keys", row["status"], row["count"])
    return report


def daily_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily job; returns its one-row report."""
    base = fresh_folder(spark, "daily")
    roots = daily.DailyRoots(f"{base}/processed", f"{base}/analytics", f"{base}/star")
    return daily.run_daily(spark, _raw(spark, folder), _stored(spark, folder), roots, DEFAULT_RUN_TS)


# --- run log ---------------------------------------------------------------------------------


def _run_log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.conform(tables.read_table(spark, folder, "load_runs"), schemas.LOAD_RUNS)


def latest_published_star(spark: SparkSession, folder: str) -> DataFrame:
    """The run readers must use: the newest complete one."""
    return runs.latest_published_run(_run_log(spark, folder))


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot dates still needing a load, with the attempt to use."""
    return runs.dates_to_resume(_run_log(spark, folder))


def catch_up_missed_days(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics of every day without a complete run."""
    return layers.catch_up_missed_days(spark, _raw(spark, folder), _run_log(spark, folder), fresh_folder(spark, "analytics"))


# --- extraction, staging, history, streams ---------------------------------------------------


def extract_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The extraction job over the stored responses; returns the landed records."""
    return extract_snapshots(spark, _pages(spark, folder), fresh_folder(spark, "extract")).records


def extract_with_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Every page that the extractions ask for, with the attempts it took; complete extractions are landed."""
    requests = extract.extract_with_retries(spark, _pages(spark, folder), fresh_folder(spark, "extract"))
    return requests.drop("n")


def extract_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain from API responses to the star; returns the new fact."""
    return daily.run_from_responses(
        spark, _pages(spark, folder), _stored(spark, folder), fresh_folder(spark, "chain"), DEFAULT_RUN_TS
    )


def jdbc_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the cleaned rows (emptied first) and return the staged table."""
    base = fresh_folder(spark, "staging")
    database = "vintagestar_" + base.rsplit("-", 1)[-1]
    table = stg.create_catalog_staging(spark, database, f"{base}/warehouse", "stg_observations")
    stg.stage_catalog(spark, _staging(spark, folder), table)
    return spark.table(table)


def truncate_reload(spark: SparkSession, folder: str) -> DataFrame:
    """A full load through staging: empty, stage, load the star from staging, empty again."""
    base = fresh_folder(spark, "staging")
    database = "vintagestar_" + base.rsplit("-", 1)[-1]
    table = stg.create_catalog_staging(spark, database, f"{base}/warehouse", "stg_observations")
    stg.stage_catalog(spark, _staging(spark, folder), table)
    staged = spark.table(table)
    star.load_star(spark, staged, _stored(spark, folder), f"{base}/star", DEFAULT_RUN_TS)
    stg.empty_catalog(spark, table)
    return spark.table(table)


def replay_history(spark: SparkSession, folder: str) -> DataFrame:
    """The star history rebuilt from an empty start; returns the last day's fact."""
    return replay(spark, _staging(spark, folder), fresh_folder(spark, "replay"))


def _replay_arrivals(spark: SparkSession, df: DataFrame, column: str, start: Callable) -> None:
    """Lands the rows in order of arrival and runs the stream that ``start`` begins after each landing."""
    source = fresh_folder(spark, "arrivals")
    for landing in arrival_ranges(df, column, LANDINGS):
        landing.write.mode("append").parquet(source)
        start(source).awaitTermination()


def streaming_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The country summary maintained by a stream over the records in arrival order."""
    out = fresh_folder(spark, "summary")
    _replay_arrivals(
        spark, _raw(spark, folder), "landed_at",
        lambda source: start_summary_stream(spark, source, f"{out}/summary", f"{out}/_checkpoint"),
    )
    return read_summary(spark, f"{out}/summary")


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The star folded batch by batch from a stream of the records; returns the final fact."""
    out = fresh_folder(spark, "incremental")
    _replay_arrivals(
        spark, _raw(spark, folder), "landed_at",
        lambda source: start_incremental_load(spark, source, f"{out}/star", f"{out}/_checkpoint"),
    )
    latest = star.latest_written(spark, f"{out}/star") or star.empty_star(spark)
    return latest["fact_gdp"].select(*schemas.FACT_KEYS, "gdp_usd")


def stream_files_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """The star folded from a stream of snapshot files in the order in which they were written; returns the final fact."""
    out = fresh_folder(spark, "files")
    files = tables.read_table(spark, folder, "raw_files")
    _replay_arrivals(
        spark, files, "modified_at",
        lambda source: start_file_load(file_stream(spark, source, files.schema), f"{out}/star", f"{out}/_checkpoint"),
    )
    latest = star.latest_written(spark, f"{out}/star") or star.empty_star(spark)
    return latest["fact_gdp"].select(*schemas.FACT_KEYS, "gdp_usd")


def streaming_landing(spark: SparkSession, folder: str) -> DataFrame:
    """API responses landed by a stream in fetch order; returns the landed records."""
    out = fresh_folder(spark, "landing")
    _replay_arrivals(
        spark, _pages(spark, folder), "fetched_at",
        lambda source: start_landing_stream(spark, source, f"{out}/landing", f"{out}/_checkpoint"),
    )
    return read_landed(spark, f"{out}/landing")


def star_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The fact as published on one day (``DEFAULT_LANDING_DATE``) of the rebuilt history."""
    root = fresh_folder(spark, "replay")
    replay(spark, _staging(spark, folder), root)
    return read_star_as_of(spark, root, DEFAULT_LANDING_DATE)["fact_gdp"]
