"""Physical plans: no Python evaluation, no cartesian products, pruned scans and partitions."""

from __future__ import annotations

import pytest

from vintagestar import jobs
from vintagestar.plans import layers
from vintagestar.sources.lake import read_dated
from vintagestar.workspace import fresh_folder

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_observations", "country_summary", "country_summary_latest", "revision_report", "rename_report",
     "dedupe_measurements", "load_dim_country", "semi_join_dimensions", "check_foreign_keys",
     "resume_after_stop", "facts_by_era"],
)
def test_no_python_or_cartesian_operators(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in text], text


@pytest.mark.parametrize("name", ["unpack_envelope", "concat_pages", "page_total_reconciliation", "paged_source"])
def test_bodies_are_parsed_once_in_arrow_batches(spark, sf0001, name):
    # Only a strict parser can tell a broken body from a valid one, and Spark's own JSON functions are not strict.
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in text and op != "ArrowEvalPython"], text
    assert 0 < text.count("ArrowEvalPython") <= text.count("FileScan")


def test_cleaning_reads_only_needed_leaves(spark, sf0001):
    text = plan_text(jobs.clean_observations(spark, sf0001))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "indicator:struct<id:string>," in schema and "country:struct<id:string,value:string>" in schema
    assert "landed_at" not in schema


def test_dated_read_prunes_partitions(spark, sf0001):
    root = fresh_folder(spark, "test-prune")
    cleaned = jobs.clean_observations(spark, sf0001)
    layers.write_processed(spark, cleaned, root, "2027-01-01")
    layers.write_processed(spark, cleaned, root, "2027-01-02")
    df = read_dated(spark, root, "2027-01-02")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(run_date" in text and "2027-01-02" in text
    assert df.count() == cleaned.count()
