"""The paged API data source, served by a made-up in-process API (no network)."""

from __future__ import annotations

import json

from vintagestar.sources import pages
from vintagestar.sources.http_pages import page_count, read_pages


def made_up_api():
    """A fetch function for a made-up API: indicator A has 2 pages; B's page 2 answers 502."""

    def body(page, pages_total, records):
        return json.dumps([{"page": page, "pages": pages_total, "per_page": "2", "total": 3}, records])

    rec = [{"country": {"id": "AA", "value": "Alpha"}, "date": "2001", "value": 1.5}]
    served = {
        ("A", 1): (200, body(1, 2, rec * 2)),
        ("A", 2): (200, body(2, 2, rec)),
        ("B", 1): (200, body(1, 2, rec * 2)),
        ("B", 2): (502, "<html>bad gateway</html>"),
    }

    def fetch(url, timeout):
        indicator = url.split("/indicator/")[1].split("?")[0]
        page = int(url.rsplit("page=", 1)[1])
        return served.get((indicator, page), (404, "not found"))

    return fetch


def test_page_count():
    assert page_count(json.dumps([{"pages": 3}, []])) == 3
    assert page_count(json.dumps([{"message": "x"}])) is None
    assert page_count("[{") is None


def test_reads_every_page_in_parallel_partitions(spark):
    responses = read_pages(spark, "https://api.invalid/v2", ["A", "B"], "2026-07-01", per_page=2, fetch=made_up_api())
    rows = responses.collect()
    assert sorted((r["indicator_id"], r["page"], r["http_status"]) for r in rows) == [
        ("A", 1, 200), ("A", 2, 200), ("B", 1, 200), ("B", 2, 502)]
    assert all("format=json&per_page=2&page=" in r["request_url"] for r in rows)
    outcomes = {r["indicator_id"]: (r["succeeded"], r["first_failed_page"]) for r in pages.extraction_outcomes(responses).collect()}
    assert outcomes == {"A": (True, None), "B": (False, 2)}
    assert pages.page_records(responses).where("indicator_id = 'A'").count() == 3
