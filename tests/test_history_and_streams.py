"""Layers, replay and streams agree with the batch computations over the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_bag, spark_rows
from vintagestar import jobs, schemas
from vintagestar.operators import conform
from vintagestar.plans import layers
from vintagestar.workspace import fresh_folder


def test_processed_rerun_replaces_only_its_date(spark, sf0001):
    cleaned = jobs.clean_observations(spark, sf0001)
    root = fresh_folder(spark, "test-processed")
    layers.write_processed(spark, cleaned, root, "2027-01-01")
    layers.write_processed(spark, cleaned, root, "2027-01-02")
    layers.write_processed(spark, cleaned.limit(0), root, "2027-01-02")
    layer = spark.read.parquet(root)
    counts = {r["run_date"].isoformat(): r["count"] for r in layer.groupBy("run_date").count().collect()}
    assert counts == {"2027-01-01": cleaned.count()}


def test_replay_equals_batch_candidates_and_orders_ids(spark, sf0001):
    fact = jobs.replay_history(spark, sf0001)
    batch = jobs.dedupe_measurements(spark, sf0001)
    cols = [*schemas.FACT_KEYS, "gdp_usd"]
    assert_same_bag(spark_rows(fact, cols), spark_rows(batch, cols), "replay")
    assert {r["loaded_at"].isoformat() for r in fact.select("loaded_at").distinct().collect()} == {"2026-12-31T06:30:00"}
    staging = jobs.clean_observations(spark, sf0001).where("country_iso3 IS NOT NULL AND year IS NOT NULL AND indicator_id IS NOT NULL")
    first = staging.groupBy(
        F.col("country_iso3").alias("country_key"), F.col("year").alias("time_key"), F.col("indicator_id").alias("indicator_key")
    ).agg(F.min("snapshot_date").alias("first_day"))
    per_day = fact.join(first, schemas.FACT_KEYS).groupBy("first_day").agg(
        F.min("measurement_id").alias("lo"), F.max("measurement_id").alias("hi")
    ).orderBy("first_day").collect()
    for earlier, later in zip(per_day, per_day[1:]):
        assert earlier["hi"] < later["lo"]
    assert fact.select("measurement_id").distinct().count() == fact.count()


def test_incremental_load_equals_batch(spark, sf0001):
    cols = [*schemas.FACT_KEYS, "gdp_usd"]
    assert_same_bag(
        spark_rows(jobs.incremental_load(spark, sf0001), cols),
        spark_rows(jobs.dedupe_measurements(spark, sf0001), cols),
        "incremental",
    )


def test_streaming_summary_equals_batch(spark, sf0001):
    cols = ["country_name", "country_iso3", "avg_gdp_usd", "year_count"]
    assert_same_bag(
        spark_rows(jobs.streaming_country_summary(spark, sf0001), cols),
        spark_rows(jobs.country_summary(spark, sf0001), cols),
        "streaming summary",
    )


def test_streaming_landing_equals_extraction(spark, sf0001):
    cols = ["snapshot_date", "indicator_id", "page", "position", "record"]
    assert_same_bag(
        spark_rows(jobs.streaming_landing(spark, sf0001), cols),
        spark_rows(jobs.extract_snapshot(spark, sf0001), cols),
        "landing",
    )


def test_extraction_lands_only_complete_extractions(spark, sf0001):
    landed = jobs.extract_snapshot(spark, sf0001)
    concat = jobs.concat_pages(spark, sf0001)
    assert landed.join(concat, ["snapshot_date", "indicator_id", "page", "position"], "left_anti").count() == 0


def test_star_as_of_a_middle_day_equals_a_load_up_to_that_day(spark, sf0001):
    fact = jobs.star_as_of(spark, sf0001)
    day = F.lit(jobs.DEFAULT_LANDING_DATE).cast("date")
    staging = jobs.clean_observations(spark, sf0001).where(F.col("snapshot_date") <= day)

    cols = [*schemas.FACT_KEYS, "gdp_usd"]
    assert_same_bag(spark_rows(fact, cols), spark_rows(conform.dedupe_measurements(staging), cols), "as of")
    assert {r["loaded_at"].isoformat() for r in fact.select("loaded_at").distinct().collect()} == {
        f"{jobs.DEFAULT_LANDING_DATE}T06:30:00"}
