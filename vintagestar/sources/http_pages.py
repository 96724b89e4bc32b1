"""Reading a paged REST API as a Spark data source.

The indicator API serves ``{base}/country/all/indicator/{id}?format=json&per_page=P&page=N`` and
answers ``[metadata, records]``; page 1's metadata gives the page count. Planning fetches page 1
of each requested indicator (one request per indicator, on the driver) and plans one input
partition per remaining page, so executors fetch pages in parallel, bounded by the number of
tasks Spark runs at once. Each row is one response, shaped like the stored ``api_pages`` table,
so the envelope, page-selection and landing operators of ``sources.pages`` apply unchanged.

A request is repeated until its response is valid, at most three times, with a wait in between. If
all attempts fail, the last one becomes a row with its HTTP status (or 599 for a network error) and the
error text as body, instead of aborting the read; the extraction job then refuses to land an
extraction with a failed page.

Every evaluation of the result fetches again, so land the responses (write them as a table)
before deriving several outputs from them; ``plans.extract`` then works on the landed table.

The fetch function is pluggable (``fetch(url, timeout) -> (status, body)``), which is how tests
serve pages without a network; the default uses ``urllib`` with the given timeout.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vintagestar.functions.json_text import parse_response
from vintagestar.sources.pages import MOST_ATTEMPTS

# Code here runs in executors' Python workers; pickling it by value means the workers do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[str, float], tuple[int, str]]

RESPONSE_SCHEMA = (
    "indicator_id string, page int, per_page int, snapshot_date date, fetched_at timestamp, "
    "http_status int, request_url string, body string"
)


def fetch_url(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body). Network errors give status 599."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return 599, str(err)


def page_url(base: str, indicator: str, page: int, per_page: int) -> str:
    return f"{base.rstrip('/')}/country/all/indicator/{indicator}?format=json&per_page={per_page}&page={page}"


def page_count(body: str) -> int | None:
    """``pages`` of a valid ``[metadata, records]`` body, else None."""
    parts = parse_response(body)
    if not is_valid_body(parts):
        return None
    try:
        return int(json.loads(parts["metadata"]).get("pages"))
    except (TypeError, ValueError):
        return None


def is_valid_body(parts: dict | None) -> bool:
    """Whether a parsed body is an object followed by records, as ``sources.pages.is_valid`` asks."""
    return bool(parts) and parts["elements"] == 2 and None not in (parts["metadata"], parts["records"])


class _Page(InputPartition):
    def __init__(self, indicator: str, page: int, first: tuple | None = None):
        super().__init__((indicator, page))
        self.indicator = indicator
        self.page = page
        self.first = first


def paged_api_source(fetch: Fetch = fetch_url) -> type[DataSource]:
    """A data source class (format ``paged_api``) that fetches pages with ``fetch``.

    Options: ``base_url``, ``indicators`` (comma-separated), ``per_page`` (default 1000),
    ``timeout`` seconds (default 60), ``attempts`` for each page (default 3), ``wait`` seconds between them
    (default 1), ``snapshot_date`` (default: today, UTC).
    """

    class PagedApiReader(DataSourceReader):
        def __init__(self, options: dict[str, str]):
            self.base = options["base_url"]
            self.indicators = [i.strip() for i in options["indicators"].split(",") if i.strip()]
            self.per_page = int(options.get("per_page", "1000"))
            self.timeout = float(options.get("timeout", "60"))
            self.attempts = int(options.get("attempts", MOST_ATTEMPTS))
            self.wait = float(options.get("wait", "1"))
            day = options.get("snapshot_date") or dt.datetime.now(dt.timezone.utc).date().isoformat()
            self.snapshot_date = dt.date.fromisoformat(day)

        def _response(self, indicator: str, page: int) -> tuple:
            url = page_url(self.base, indicator, page, self.per_page)
            for attempt in range(self.attempts):
                if attempt:
                    time.sleep(self.wait)
                status, body = fetch(url, self.timeout)
                if status == 200 and is_valid_body(parse_response(body)):
                    break
            fetched = dt.datetime.now(dt.timezone.utc)
            return (indicator, page, self.per_page, self.snapshot_date, fetched, status, url, body)

        def partitions(self):
            planned = []
            for indicator in self.indicators:
                first = self._response(indicator, 1)
                planned.append(_Page(indicator, 1, first))
                n = page_count(first[-1]) if first[5] == 200 else None
                planned.extend(_Page(indicator, p) for p in range(2, (n or 1) + 1))
            return planned

        def read(self, partition: _Page):
            if partition.first is not None:
                yield partition.first
            else:
                yield self._response(partition.indicator, partition.page)

    class PagedApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema):
            return PagedApiReader(self.options)

    return PagedApiSource


def read_pages(
    spark: SparkSession,
    base_url: str,
    indicators: list[str],
    snapshot_date: dt.date | str,
    per_page: int = 1000,
    timeout: float = 60.0,
    fetch: Fetch = fetch_url,
    attempts: int = MOST_ATTEMPTS,
    wait: float = 1.0,
) -> DataFrame:
    """Fetch every page of every indicator; one row per response, with a ``fetch_id``."""
    spark.dataSource.register(paged_api_source(fetch))
    day = snapshot_date if isinstance(snapshot_date, str) else snapshot_date.isoformat()
    responses = (
        spark.read.format("paged_api")
        .option("base_url", base_url)
        .option("indicators", ",".join(indicators))
        .option("per_page", str(per_page))
        .option("timeout", str(timeout))
        .option("attempts", str(attempts))
        .option("wait", str(wait))
        .option("snapshot_date", day)
        .load()
    )
    return responses.withColumn("fetch_id", F.monotonically_increasing_id())
