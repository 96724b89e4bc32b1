"""Snapshot files and API envelopes, on small made-up files and responses."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from vintagestar.sources import pages, snapshots

DAY = dt.date(2026, 7, 1)

# Made-up snapshot files: a good one (numbers written in several forms), an empty one, a
# truncated one.
GOOD = """[
  {"indicator": {"id": "GDP", "value": "Gross"}, "country": {"id": "AA", "value": "Alpha"},
   "date": "1989", "value": 1.2E+12, "obs_status": "E", "decimal": 0, "footnote": "x"},
  {"indicator": {"id": "GDP", "value": "Gross"}, "country": {"id": "BB", "value": "Beta "},
   "countryiso3code": "XBB", "date": "1990", "value": "12.5", "obs_status": "", "decimal": 1},
  {"indicator": {"id": "GDP", "value": "Gross"}, "country": null,
   "countryiso3code": "", "date": "1991", "value": null, "obs_status": "", "decimal": 1},
  {"indicator": {"id": "GDP", "value": "Gross"}, "country": {"id": "CC", "value": "Gamma"},
   "countryiso3code": "XCC", "date": "1992", "value": -0.50, "obs_status": "", "decimal": 1}
]"""
FILES = [("a/year=2026/month=07/day=01/data.json", DAY, GOOD),
         ("b/year=2026/month=07/day=02/data.json", dt.date(2026, 7, 2), "[]"),
         ("c/year=2026/month=07/day=03/data.json", dt.date(2026, 7, 3), GOOD[:150])]


@pytest.fixture()
def files(spark):
    return spark.createDataFrame(FILES, "file_path string, snapshot_date date, content string")


def test_scan_keeps_measure_text_and_marks_bad_files(files):
    rows = snapshots.scan_snapshot_files(files).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_path"][0], []).append(r)
    assert len(by_file["a"]) == 4 and "b" not in by_file and len(by_file["c"]) == 1
    assert [r["value"] for r in by_file["a"]] == ["1.2E+12", "12.5", None, "-0.50"]
    assert by_file["a"][0]["countryiso3code"] is None
    assert by_file["a"][1]["country"]["value"] == "Beta "
    assert by_file["a"][2]["country"] is None
    bad = by_file["c"][0]
    assert bad["snapshot_date"] == dt.date(2026, 7, 3) and bad["date"] is None and bad["indicator"] is None


def test_strict_scan_fails_on_a_bad_file(files):
    with pytest.raises(Exception):
        snapshots.scan_snapshot_files(files, strict=True).collect()


def test_classify_files(files):
    got = {r["file_path"][0]: (r["elements"], r["status"]) for r in snapshots.classify_snapshot_files(files).collect()}
    assert got == {"a": (4, "ok"), "b": (0, "empty"), "c": (None, "corrupt")}


def _body(page, n_pages, total, records):
    return json.dumps([{"page": page, "pages": n_pages, "per_page": "2", "total": total}, records])


REC = [{"country": {"id": "AA", "value": "Alpha"}, "value": 1.5}, {"country": {"id": "BB"}, "value": None}]
# Made-up API responses: extraction X is complete (page 2 retried), Y misses page 2 and has a
# one-element error body, Z's page 1 is an HTML error.
RESPONSES = [
    (1, "X", 1, DAY, dt.datetime(2026, 7, 1, 5, 0), 200, _body(1, 2, 3, REC)),
    (2, "X", 2, DAY, dt.datetime(2026, 7, 1, 5, 1), 502, "<html>bad gateway</html>"),
    (3, "X", 2, DAY, dt.datetime(2026, 7, 1, 5, 2), 200, _body(2, 2, 3, REC[:1])),
    (4, "X", 3, DAY, dt.datetime(2026, 7, 1, 5, 3), 200, _body(3, 2, 3, None)),
    (5, "Y", 1, DAY, dt.datetime(2026, 7, 1, 5, 0), 200, _body(1, 3, 6, REC)),
    (6, "Y", 3, DAY, dt.datetime(2026, 7, 1, 5, 1), 200, json.dumps([{"message": "invalid"}])),
    (7, "Z", 1, DAY, dt.datetime(2026, 7, 1, 5, 0), 502, "<html>"),
    (8, "Z", 2, DAY, dt.datetime(2026, 7, 1, 5, 0), 200, _body(2, 2, 3, REC)[:40]),
    (9, "W", 1, DAY, dt.datetime(2026, 7, 1, 5, 0), 200, json.dumps({"page": 1})),
    (10, "W", 2, DAY, dt.datetime(2026, 7, 1, 5, 0), 200, json.dumps([[1], REC])),
]


@pytest.fixture()
def responses(spark):
    return spark.createDataFrame(
        RESPONSES,
        "fetch_id bigint, indicator_id string, page int, snapshot_date date, fetched_at timestamp, "
        "http_status int, body string",
    )


def test_unpack_envelope_problems(responses):
    rows = pages.unpack_envelope(responses).collect()
    problems = {r["fetch_id"]: r["problem"] for r in rows if r["problem"]}
    assert problems == {2: "http_error", 6: "one_element", 7: "http_error", 8: "not_json", 9: "bad_shape", 10: "bad_shape"}
    first = sorted((r for r in rows if r["fetch_id"] == 1), key=lambda r: r["position"])
    assert [json.loads(r["record"]) for r in first] == REC
    assert first[0]["pages"] == 2 and first[0]["total"] == 3
    assert not [r for r in rows if r["fetch_id"] == 4]


def test_served_pages_records_and_totals(responses):
    served = {(r["indicator_id"], r["page"]): r["fetch_id"] for r in pages.served_pages(responses).collect()}
    assert served == {("X", 1): 1, ("X", 2): 3, ("Y", 1): 5, ("Y", 2): None, ("Y", 3): 6, ("Z", 1): 7, ("W", 1): 9}
    recs = pages.page_records(responses).collect()
    assert sorted((r["indicator_id"], r["page"], r["position"]) for r in recs) == [
        ("X", 1, 0), ("X", 1, 1), ("X", 2, 0), ("Y", 1, 0), ("Y", 1, 1)]
    totals = {r["indicator_id"]: r for r in pages.reconcile_totals(responses).collect()}
    assert set(totals) == {"X", "Y"}
    assert (totals["X"]["served"], totals["X"]["missing_pages"], totals["X"]["complete"]) == (3, 0, True)
    assert (totals["Y"]["served"], totals["Y"]["missing_pages"], totals["Y"]["complete"]) == (2, 2, False)
    outcomes = {r["indicator_id"]: (r["succeeded"], r["first_failed_page"]) for r in pages.extraction_outcomes(responses).collect()}
    assert outcomes == {"X": (True, None), "Y": (False, 2), "Z": (False, 1), "W": (False, 1)}


def test_pages_are_served_without_parsing_any_but_the_first(spark):
    # Made-up responses: page 2 is broken, page 3 lies past the last page, and another extraction has no page 1.
    first = '[{"pages": 2}, [{"value": 1}]]'
    rows = [(1, "A", 1, 200, first), (2, "A", 2, 200, "[{"), (3, "A", 3, 200, first), (4, "B", 2, 200, first)]
    stored = spark.createDataFrame(rows, "fetch_id bigint, indicator_id string, page int, http_status int, body string")
    stored = stored.selectExpr("*", "date'2026-01-01' snapshot_date", "timestamp'2026-01-01 00:00:00' fetched_at")
    served = pages.served_pages(stored)
    assert {(r["indicator_id"], r["page"], r["fetch_id"], r["body"]) for r in served.collect()} == {
        ("A", 1, 1, first), ("A", 2, 2, "[{"), ("B", 1, None, None)
    }
    # The parser sees rows of page 1 alone: the filter on page lies below it.
    plan = served._jdf.queryExecution().optimizedPlan().toString()
    assert "(page" in plan[plan.index("ArrowEvalPython") :] and plan.count("ArrowEvalPython") == 1
