"""Fields of a changing feed, compaction of the raw history, and days that were missed. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

from vintagestar import schemas
from vintagestar.plans import layers
from vintagestar.sources.drift import schema_drift_report
from vintagestar.workspace import fresh_folder

D1, D2, D3 = (dt.date(2026, 7, d) for d in (1, 2, 3))


def test_fields_types_and_gaps_of_a_feed(spark):
    contents = [
        (D1, json.dumps([{"a": 1, "b": {"c": "x", "d": {"e": 1}}}, {"a": None}])), (D2, '[{"a": "1", "a": true}, 5]'), (D3, '[{"z": 1}'),
        (D3, "[]"), (D3, '{"z": 1}'),
    ]
    files = spark.createDataFrame(contents, "snapshot_date date, content string")
    rows = {(r["field"], r["json_type"]): (r["records"], r["files"], r["first_date"], r["last_date"]) for r in schema_drift_report(files).collect()}
    assert rows == {
        ("a", "number"): (1, 1, D1, D1), ("a", "null"): (1, 1, D1, D1), ("a", "boolean"): (1, 1, D2, D2),
        ("b", "object"): (1, 1, D1, D1), ("b", "absent"): (2, 2, D1, D2),
        ("b.c", "string"): (1, 1, D1, D1), ("b.c", "absent"): (2, 2, D1, D2),
        ("b.d", "object"): (1, 1, D1, D1), ("b.d", "absent"): (2, 2, D1, D2),
    }
    assert schema_drift_report(files.where("content = '[]'")).count() == 0


def _raw(spark, *rows):
    return spark.createDataFrame(
        [(day, None, ("X", "X"), country, None, "2001", value, None, None, None) for day, country, value in rows], schemas.OBSERVATIONS_RAW)


def test_compacted_history_expands_to_every_raw_row(spark):
    raw = _raw(spark, (D2, ("A", "A"), "5"), (D1, ("A", "A"), "5"), (D1, ("A", "A"), "5"), (D1, ("A", "A"), "5.0"), (D1, None, None), (D1, (None, None), None))
    compacted = layers.compact_raw_history(spark, raw, fresh_folder(spark, "test-compact"))
    assert compacted.count() == 4
    expanded = compacted.selectExpr("explode(snapshot_dates) snapshot_date", "country", "value")
    assert sorted(map(str, expanded.collect())) == sorted(map(str, raw.select("snapshot_date", "country", "value").collect()))


def test_missed_days_are_written_and_others_left_alone(spark):
    root, at = fresh_folder(spark, "test-missed"), dt.datetime(2026, 7, 1)
    log = spark.createDataFrame(
        [(1, at, at, D1, 2, "failed", None, ""), (2, at, at, D2, 1, "complete", 1, ""), (3, at, None, D3 + dt.timedelta(days=1), 1, "started", None, "")], schemas.LOAD_RUNS)
    raw = _raw(spark, (D1, ("A", "A"), "1"), (D2, ("A", "A"), "3"), (D2, ("B", "B"), "9"), (D3 + dt.timedelta(days=1), ("A", "A"), "NaN"))
    finished = layers.catch_up_missed_days(spark, raw.limit(0), log.limit(0), root)
    assert finished.count() == 0
    rows = layers.catch_up_missed_days(spark, raw, log, root).collect()
    assert sorted((r["run_date"].day, r["rank"], r["country_iso3"], str(r["avg_gdp_usd"]), r["year_count"], r["attempt"]) for r in rows) == [
        (1, 1, "A", "1.0", 1, 3), (3, 1, "B", "9.0", 1, 1), (3, 2, "A", "2.0", 2, 1), (4, 1, "A", "nan", 3, 2), (4, 2, "B", "9.0", 1, 2)]
