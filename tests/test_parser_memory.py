"""The strict parser holds few texts as Python objects, however many a batch has. All texts are made up for the tests."""

from __future__ import annotations

import json
import tracemalloc

import pyarrow as pa

from vintagestar.functions.json_text import record_texts, response_parts

RECORDS = [{"date": str(year), "value": year * 1.5} for year in range(2000)]


def parsed_and_peak(parser, text: str, copies: int) -> tuple[list, int]:
    """What becomes of some copies of a text in one batch, and the most bytes that Python held meanwhile."""
    batch = pa.array([text] * copies)
    tracemalloc.start()
    n_records = []
    for piece in parser.func(iter([batch])):
        n_records += [len(row["records"] if isinstance(row, dict) else row) for row in (value.as_py() for value in piece)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return n_records, peak


def test_responses_are_parsed_in_bounded_memory():
    body = json.dumps([{"page": 1, "pages": 1}, RECORDS])
    n_records, peak = parsed_and_peak(response_parts, body, 300)
    assert n_records == [len(RECORDS)] * 300
    assert peak < len(body) * 300 / 2


def test_snapshot_files_are_parsed_in_bounded_memory():
    content = json.dumps(RECORDS)
    n_records, peak = parsed_and_peak(record_texts, content, 300)
    assert n_records == [len(RECORDS)] * 300
    assert peak < len(content) * 300 / 2
