"""Restarts and failures: streams resume without double counting, replays change nothing,
an interrupted star write leaves the published star readable, real snapshot files are read."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_bag, spark_rows
from vintagestar import jobs, schemas
from vintagestar.operators import summary
from vintagestar.plans import commits, star
from vintagestar.sources import snapshots
from vintagestar.streaming import incremental
from vintagestar.streaming.summary import read_summary, start_summary_stream
from vintagestar.workspace import fresh_folder


def _halves(spark, folder):
    raw = jobs._raw(spark, folder)
    cut = F.lit("2026-10-01").cast("date")
    return raw.where(F.col("snapshot_date") < cut), raw.where(F.col("snapshot_date") >= cut)


def test_summary_stream_restarts_without_double_counting(spark, sf0001):
    first, second = _halves(spark, sf0001)
    base = fresh_folder(spark, "test-restart")
    source, out, checkpoint = f"{base}/source", f"{base}/out", f"{base}/_checkpoint"
    first.repartition(2).write.parquet(f"{source}/part=1")
    start_summary_stream(spark, source, out, checkpoint, files_per_batch=1).awaitTermination()
    second.repartition(2).write.parquet(f"{source}/part=2")
    start_summary_stream(spark, source, out, checkpoint, files_per_batch=1).awaitTermination()
    start_summary_stream(spark, source, out, checkpoint, files_per_batch=1).awaitTermination()
    cols = ["country_name", "country_iso3", "avg_gdp_usd", "year_count"]
    batch = summary.country_summary(jobs.clean_observations(spark, sf0001))
    assert_same_bag(spark_rows(read_summary(spark, out), cols), spark_rows(batch, cols), "restarted summary")


def test_incremental_replayed_batch_changes_nothing(spark, sf0001):
    first, second = _halves(spark, sf0001)
    root = fresh_folder(spark, "test-fold")
    incremental.fold_batch(spark, first, 0, root)
    incremental.fold_batch(spark, second, 1, root)
    runs_before = commits.read_run_log(spark, root).count()
    incremental.fold_batch(spark, second, 1, root)
    assert commits.read_run_log(spark, root).count() == runs_before
    fact = star.latest_written(spark, root)["fact_gdp"]
    cols = [*schemas.FACT_KEYS, "gdp_usd"]
    assert_same_bag(spark_rows(fact, cols), spark_rows(jobs.dedupe_measurements(spark, sf0001), cols), "folded")
    ids_first = {
        tuple(r[k] for k in schemas.FACT_KEYS): r["measurement_id"]
        for r in star.read_star(spark, commits.read_run_log(spark, root).where("batch_id = 0").first()["run_dir"])["fact_gdp"].collect()
    }
    ids_last = {tuple(r[k] for k in schemas.FACT_KEYS): r["measurement_id"] for r in fact.collect()}
    assert all(ids_last[k] == v for k, v in ids_first.items())
    assert min(v for k, v in ids_last.items() if k not in ids_first) > max(ids_first.values())


def test_interrupted_write_leaves_published_star(spark, sf0001):
    root = fresh_folder(spark, "test-crash")
    staging = jobs.clean_observations(spark, sf0001).where("length(country_iso3) <= 3 AND length(indicator_id) <= 20")
    load = star.load_star(spark, staging, star.empty_star(spark), root, "2027-01-01 06:30:00")
    assert load.published
    # A later run that stopped after writing one table: no run-log row, so readers ignore it.
    crashed = f"{root}/run=crashed"
    load.tables["dim_country"].limit(1).write.parquet(star.star_table_path(crashed, "dim_country"))
    published = star.latest_published(spark, root)
    assert published["fact_gdp"].count() == load.tables["fact_gdp"].count()


def test_reads_snapshot_files_from_the_dated_layout(spark, tmp_path):
    # Made-up snapshot files in the year=/month=/day= layout; the second is truncated.
    good = '[\n  {"country": {"id": "AA", "value": "Alpha"}, "indicator": {"id": "GDP"}, "date": "2001", "value": 1.50}\n]'
    for day, text in [("01", good), ("02", good[:40])]:
        folder = tmp_path / "raw" / "year=2026" / "month=07" / f"day={day}"
        os.makedirs(folder)
        (folder / "data.json").write_text(text)
    files = snapshots.read_snapshot_files(spark, f"{tmp_path}/raw/year=*/month=*/day=*/data.json")
    rows = sorted(snapshots.scan_snapshot_files(files).collect(), key=lambda r: r["snapshot_date"])
    assert [r["snapshot_date"] for r in rows] == [dt.date(2026, 7, 1), dt.date(2026, 7, 2)]
    assert rows[0]["value"] == "1.50" and rows[0]["country"]["id"] == "AA"
    assert rows[1]["country"] is None and rows[1]["value"] is None


def test_landed_lines_read_back_with_exact_measures(spark, sf0001):
    from vintagestar.plans.extract import extract_snapshots
    from vintagestar.sources import pages as api

    root = fresh_folder(spark, "test-lines")
    result = extract_snapshots(spark, jobs._pages(spark, sf0001), root)
    lines = snapshots.read_landed_lines(spark, result.landing_root)
    assert lines.count() == result.records.count()
    texts = {r["value"] for r in lines.where("value IS NOT NULL").select("value").collect()}
    assert texts and all("E" not in t or "E+" in t or "E-" in t or t.replace(".", "").isdigit() for t in texts)
    assert api.EXTRACTION[0] in lines.columns
