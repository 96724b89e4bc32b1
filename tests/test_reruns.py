"""Loads and extractions that run again: nothing landed or published earlier may get lost."""

from __future__ import annotations

import datetime as dt
import json

from vintagestar import jobs, schemas
from vintagestar.plans import commits, daily, star
from vintagestar.plans.extract import extract_snapshots
from vintagestar.sources import pages
from vintagestar.streaming import incremental, landing
from vintagestar.streaming.sources import arrival_ranges
from vintagestar.workspace import fresh_folder

RESPONSES = (
    "fetch_id bigint, indicator_id string, page int, per_page int, snapshot_date date, fetched_at timestamp, "
    "http_status int, request_url string, body string"
)


def _response(spark, *rows):
    """Made-up API responses: (indicator, day, page, body)."""
    now = dt.datetime(2026, 7, 1)
    return spark.createDataFrame(
        [(k, i, page, 50, dt.date(2026, 7, day), now, 200, "", body) for k, (i, day, page, body) in enumerate(rows)],
        RESPONSES,
    )


def _body(*values):
    return json.dumps([{"page": 1, "pages": 1, "total": len(values)}, [{"value": v} for v in values]])


def _landed(spark, root):
    rows = spark.read.parquet(f"{root}/records").collect()
    return sorted((str(r["snapshot_date"]), r["indicator_id"], json.loads(r["record"])["value"]) for r in rows)


def test_stream_batch_after_published_load_is_folded(spark, sf0001):
    raw = jobs._raw(spark, sf0001)
    root = fresh_folder(spark, "test@streams")
    commits.append(spark, root, [{
        "run_id": 1, "run_ts": dt.datetime(2026, 1, 1), "attempt": 1, "status": "complete", "batch_id": 0,
        "run_dir": f"{root}/run=earlier",
    }])
    incremental.fold_batch(spark, raw.limit(2000), 0, root, "one")
    first = commits.read_run_log(spark, root).count()
    incremental.fold_batch(spark, raw.limit(2000), 0, root, "one")
    assert commits.read_run_log(spark, root).count() == first == 2
    incremental.fold_batch(spark, raw, 0, root, "two")
    assert commits.read_run_log(spark, root).count() == 3
    fact = star.latest_written(spark, root)["fact_gdp"]
    assert fact.count() == jobs.dedupe_measurements(spark, sf0001).select(*schemas.FACT_KEYS).count()


def test_rerun_of_an_extraction_replaces_only_its_own_landing(spark):
    root = fresh_folder(spark, "test-extract")
    extract_snapshots(spark, _response(spark, ("A", 1, 1, _body(1)), ("B", 1, 1, _body(2)), ("A", 2, 1, _body(3))), root)
    again = extract_snapshots(spark, _response(spark, ("A", 1, 1, _body(9))), root)
    assert [json.loads(r["record"])["value"] for r in again.records.collect()] == [9]
    assert _landed(spark, root) == [("2026-07-01", "A", 9), ("2026-07-01", "B", 2), ("2026-07-02", "A", 3)]


def test_extractions_of_one_day_share_their_files(spark):
    root = fresh_folder(spark, "test-extract")
    landed = extract_snapshots(spark, _response(spark, *[(f"I{k}", 1, 1, _body(k)) for k in range(40)]), root)
    assert landed.records.count() == 40
    assert len(landed.records.inputFiles()) < 10
    assert len(spark.read.text(landed.landing_root).inputFiles()) < 10
    extract_snapshots(spark, _response(spark, ("I3", 1, 1, _body(90, 91))), root)
    lines = spark.read.text(landed.landing_root).where("value <> ''").collect()
    assert sorted(json.loads(r["value"])["value"] for r in lines) == [k for k in range(40) if k != 3] + [90, 91]


def test_failed_extractions_land_nothing_and_are_all_reported(spark):
    root = fresh_folder(spark, "test-extract")
    extract_snapshots(spark, _response(spark, ("I0", 1, 1, _body(1))), root)
    failed = extract_snapshots(spark, _response(spark, *[(f"I{k}", 1, 1, "broken") for k in range(25)]), root)
    assert failed.records.count() == 0
    assert failed.failures.count() == 25
    assert _landed(spark, root) == [("2026-07-01", "I0", 1)]
    only_failures = extract_snapshots(spark, _response(spark, ("A", 1, 1, "broken")), fresh_folder(spark, "test-extract"))
    assert only_failures.records.count() == 0


def test_every_response_gives_rows_or_a_problem(spark):
    good = '[{"pages": 1}, [{"value": 1}]'
    odd = _response(
        spark, ("A", 1, 1, good + "] x"), ("B", 1, 1, '[{"pages": 1}, {"value": 1}]'), ("C", 1, 1, '[{"pages": 1}, "x"]'),
        ("D", 1, 1, good + "]"),
    )
    rows = pages.unpack_envelope(odd).collect()
    assert sorted(r["fetch_id"] for r in rows) == [0, 1, 2, 3]
    assert [r["problem"] is None for r in sorted(rows, key=lambda r: r["fetch_id"])] == [False, False, False, True]


def test_extraction_without_page_one_is_served_as_one_missing_page(spark):
    rows = pages.served_pages(_response(spark, ("A", 1, 2, _body(1)))).collect()
    assert [(r["indicator_id"], r["page"], r["fetch_id"]) for r in rows] == [("A", 1, None)]


def test_removal_writes_the_trimmed_dimension_too(spark, sf0001):
    fact = jobs.cascade_delete(spark, sf0001)
    run_dir = fact.inputFiles()[0].rsplit("/fact_gdp/", 1)[0]
    removed = {r["country_key"] for r in jobs.tables.read_table(spark, sf0001, "country_removals").collect()}
    kept = {r["country_key"] for r in star.read_star(spark, run_dir)["dim_country"].collect()}
    assert kept and not kept & removed


def test_streamed_retry_that_empties_an_extraction_removes_its_records(spark):
    root = fresh_folder(spark, "test-landing")
    landing.land_batch(spark, _response(spark, ("A", 1, 1, _body(1, 2)), ("B", 1, 1, _body(3))), 0, root)
    assert landing.read_landed(spark, root).count() == 3
    retry = _response(spark, ("A", 1, 1, _body())).selectExpr(
        "fetch_id + 10 fetch_id", "indicator_id", "page", "per_page", "snapshot_date", "fetched_at + interval 1 hour fetched_at",
        "http_status", "request_url", "body",
    )
    landing.land_batch(spark, retry, 1, root)
    assert [r["indicator_id"] for r in landing.read_landed(spark, root).collect()] == ["B"]


def test_arrival_ranges_are_in_order_and_whole(spark):
    days = [None, 3, 1, 2, 2, 2, 9, 8, 7, 5]
    rows = [(k, d and dt.datetime(2026, 7, d)) for k, d in enumerate(days)]
    table = spark.createDataFrame(rows, "id int, at timestamp")
    parts = [[(r["at"] or dt.datetime.min, r["id"]) for r in part.collect()] for part in arrival_ranges(table, "at", 4)]
    assert len(parts) > 2 and all(parts)
    assert all(max(a)[0] < min(b)[0] for a, b in zip(parts, parts[1:]))
    assert sorted(i for part in parts for _, i in part) == list(range(10))
    assert [p.count() for p in arrival_ranges(table.limit(0), "at", 4)] == [0]


def test_responses_become_facts_in_one_job(spark):
    def record(country, year, value):
        return {"indicator": {"id": "X"}, "country": {"id": country, "value": country}, "date": year, "value": value}

    # Made-up responses: a value revised on the next day, and an extraction that fails.
    def body(*records):
        return json.dumps([{"page": 1, "pages": 1, "total": len(records)}, records])

    responses = _response(
        spark, ("X", 1, 1, body(record("AA", "2001", 1.5), record("BB", "2001", None))),
        ("X", 2, 1, body(record("AA", "2001", 2.5), record("AA", "2002", "7"))), ("Y", 1, 1, "broken"),
    )
    fact = daily.run_from_responses(
        spark, responses, star.empty_star(spark), fresh_folder(spark, "test-chain"), "2027-01-01 06:30:00"
    )
    rows = sorted((r["country_key"], r["time_key"], r["indicator_key"], r["gdp_usd"]) for r in fact.collect())
    assert rows == [("AA", 2001, "X", 2.5), ("AA", 2002, "X", 7.0)]


def test_preview_union_and_staging(spark, sf0001):
    cleaned = jobs.clean_observations(spark, sf0001)
    preview = jobs.preview_rows(spark, sf0001)
    assert preview.count() == 5 and preview.join(cleaned, preview.columns[:1], "left_anti").count() == 0
    files = jobs.scan_raw_snapshots(spark, sf0001).count()
    assert jobs.union_snapshots(spark, sf0001).count() == jobs._raw(spark, sf0001).count() + files
    assert jobs.jdbc_staging_load(spark, sf0001).count() == cleaned.count()
    emptied = jobs.truncate_reload(spark, sf0001)
    assert emptied.count() == 0 and emptied.columns
