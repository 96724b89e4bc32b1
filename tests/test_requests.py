"""Requests that fail and are repeated, broken bodies, and extractions that run again. All responses are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from vintagestar import schemas
from vintagestar.functions.json_text import parse_response
from vintagestar.plans import daily, extract, star
from vintagestar.sources import pages
from vintagestar.sources.http_pages import read_pages
from vintagestar.sources.snapshots import read_landed_lines
from vintagestar.workspace import fresh_folder

DAY = dt.date(2026, 7, 1)


def _body(n_pages, *values):
    return json.dumps([{"page": 1, "pages": n_pages, "total": 9}, [{"value": v} for v in values]])


def _log(spark, rows):
    """(indicator, page, status, body), answered one second after the other."""
    start = dt.datetime(2026, 7, 1)
    return spark.createDataFrame(
        [(k, i, page, 50, DAY, start + dt.timedelta(seconds=k), status, "", body) for k, (i, page, status, body) in enumerate(rows)],
        schemas.API_PAGES,
    )


def test_pages_are_asked_for_until_a_response_is_valid(spark):
    good, bad = _body(1, 1), "<html>"
    log = _log(spark, [
        ("third", 1, 502, good), ("third", 1, 200, bad), ("third", 1, 200, _body(2, 1, 2)), ("third", 2, 200, _body(2, 3)),
        ("late", 1, 502, bad), ("late", 1, 502, bad), ("late", 1, 502, bad), ("late", 1, 200, good), ("late", 2, 200, good),
        ("short", 1, 200, _body(2, 5)), ("short", 2, 502, bad),
        ("gap", 1, 200, _body(3, 5)), ("gap", 3, 200, good),
        ("headless", 2, 200, good),
        ("early", 1, 200, _body(1, 7)), ("early", 1, 200, _body(4, 8)),
    ])
    root = fresh_folder(spark, "test-requests")
    rows = extract.extract_with_retries(spark, log, root).collect()
    found = {(r["indicator_id"], r["page"]): (r["attempts"], r["fetch_id"], r["complete"]) for r in rows}
    assert found == {
        ("third", 1): (3, 2, True), ("third", 2): (1, 3, True),
        ("late", 1): (3, None, False),
        ("short", 1): (1, 9, False), ("short", 2): (3, None, False),
        ("gap", 1): (1, 11, False), ("gap", 2): (3, None, False), ("gap", 3): (1, 12, False),
        ("headless", 1): (3, None, False),
        ("early", 1): (1, 14, True),
    }
    failures = {r["indicator_id"]: r["first_failed_page"] for r in spark.read.parquet(f"{root}/_failures").collect()}
    assert failures == {"late": 1, "short": 2, "gap": 2, "headless": 1}
    landed = spark.read.parquet(f"{root}/records").collect()
    assert sorted((r["indicator_id"], r["page"], json.loads(r["record"])["value"]) for r in landed) == [
        ("early", 1, 7), ("third", 1, 1), ("third", 1, 2), ("third", 2, 3)]


def test_live_requests_are_repeated(spark, tmp_path):
    # A made-up API whose pages answer 502 twice before they work; tries are counted in files, since tasks share no memory.
    folder = str(tmp_path)

    def fetch(url, timeout):
        page = url.rsplit("page=", 1)[1]
        with open(f"{folder}/{page}", "a+") as tries:
            tries.write("x")
            tries.seek(0)
            return (200, _body(2, 1)) if len(tries.read()) > 2 else (502, "busy")

    served = read_pages(spark, "https://api.invalid", ["A"], "2026-07-01", fetch=fetch, wait=0).collect()
    assert sorted((r["page"], r["http_status"]) for r in served) == [(1, 200), (2, 200)]


@pytest.mark.parametrize(("body", "problem"), [
    ('[{"pages": 1}, [{"value": 1}] ]', None),
    ('[{"pages": 1}, null]', None),
    ('[{"pages": 1}, [{"value": 1}]] ]', "not_json"),
    ('[{"pages": 1}, [{"value": 1}]] []', "not_json"),
    ("[{'pages': 1}, [{'value': 1}]]", "not_json"),
    ('[{"pages": NaN}, []]', "not_json"),
    ("[" * 100_000, "not_json"),
    ("", "not_json"),
    (None, "not_json"),
    ('[{"pages": 1}, "[x]"]', "bad_shape"),
    ('[[], []]', "bad_shape"),
    ('{"pages": 1}', "bad_shape"),
    ("[]", "bad_shape"),
    ('[{"message": "no such indicator"}]', "one_element"),
])
def test_every_body_gives_its_records_or_one_problem(spark, body, problem):
    rows = pages.unpack_envelope(_log(spark, [("A", 1, 200, body)])).collect()
    if problem:
        assert [r["problem"] for r in rows] == [problem]
    else:
        assert all(r["problem"] is None for r in rows) and len(rows) == body.count("value")
    served = pages.extraction_outcomes(_log(spark, [("A", 1, 200, body)])).first()
    assert served["succeeded"] == (problem is None)


def test_records_keep_the_text_of_the_source():
    record = '{"value" : 1.20E+3, "name": "\\u00e9,]"}'
    parts = parse_response(f' [ {{"pages":"2"}} , [{record} , 7]] \n')
    assert parts == {"elements": 2, "metadata": '{"pages":"2"}', "records": [record, "7"]}


def test_rerun_without_records_empties_the_landing(spark):
    root = fresh_folder(spark, "test-rerun")
    first = extract.extract_snapshots(spark, _log(spark, [("A", 1, 200, _body(1, 1, 2)), ("B", 1, 200, _body(1, 3))]), root)
    assert first.records.count() == 3
    again = extract.extract_snapshots(spark, _log(spark, [("A", 1, 200, _body(1))]), root)
    assert again.records.count() == 0
    assert [r["value"] for r in read_landed_lines(spark, again.landing_root).collect()] == ["3"]


def test_chain_in_which_every_extraction_fails_leaves_the_star_as_it_is(spark):
    stored = star.empty_star(spark)
    stored["fact_gdp"] = spark.createDataFrame([(5, "AA", 2001, "X", 1.0, dt.datetime(2026, 1, 1))], schemas.FACT)
    fact = daily.run_from_responses(spark, _log(spark, [("A", 1, 502, "")]), stored, fresh_folder(spark, "test-chain"), "2027-01-01 06:30:00")
    assert fact.collect() == stored["fact_gdp"].collect()
