"""Paged API responses: envelopes, used responses, served pages and their records.

Each API response body is ``[metadata, records]``: page 1's metadata says how many pages the
extraction has (``pages``) and how many records it advertises (``total``). An *extraction* is
all responses of one (snapshot_date, indicator_id). Pages can be fetched more than once. A log of
finished extractions uses the response fetched last (ties: the larger fetch id); an extraction that
is still asking takes the first valid response within its attempts (``requested_pages``).

Everything here is a DataFrame transformation over a table of responses (``api_pages``); the
only Python is the Arrow-batched strict parser (``response_parts``), which decides whether a body is
valid and cuts out its records in one pass. Per-page choices are aggregations (partially aggregated
before the shuffle); per-extraction facts (page count, total) are one row per extraction and join back to
the pages on the extraction key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagestar.functions.json_text import response_parts

EXTRACTION = ["snapshot_date", "indicator_id"]
#: A request and its repetitions after invalid responses.
MOST_ATTEMPTS = 3


def is_valid(status: Column, parts: Column) -> Column:
    """Status 200 and an array of two elements: an object, then an array of records or null."""
    whole = (parts["elements"] == 2) & parts["metadata"].isNotNull() & parts["records"].isNotNull()
    return F.coalesce((status == 200) & whole, F.lit(False))


def _metadata_int(parts: Column, field: str, kind: str) -> Column:
    return F.get_json_object(parts["metadata"], f"$.{field}").try_cast(kind)


def unpack_envelope(pages: DataFrame) -> DataFrame:
    """Every response split into metadata and one row per record, or one row naming its problem.

    Columns: fetch_id, position (0-based), record (JSON text), pages, total, problem. A response
    whose records are null or empty gives no rows. Problems: ``http_error`` (status not 200),
    ``not_json`` (body does not parse), ``one_element`` (an array of one element), ``bad_shape``.
    """
    parsed = pages.select("fetch_id", "http_status", response_parts("body").alias("parts"))
    parts = F.col("parts")
    valid = is_valid(F.col("http_status"), parts)
    problem = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(parts.isNull(), "not_json")
        .when(parts["elements"] == 1, "one_element")
        .otherwise("bad_shape")
    )
    good = parsed.where(valid).select(
        "fetch_id",
        _metadata_int(parts, "pages", "int").alias("pages"),
        _metadata_int(parts, "total", "bigint").alias("total"),
        F.posexplode(parts["records"]).alias("position", "record"),
    )
    bad = parsed.where(~valid).select(
        "fetch_id",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("record"),
        F.lit(None).cast("int").alias("pages"),
        F.lit(None).cast("bigint").alias("total"),
        problem.alias("problem"),
    )
    good = good.select(
        "fetch_id",
        F.col("position").cast("int"),
        "record",
        "pages",
        "total",
        F.lit(None).cast("string").alias("problem"),
    )
    return good.unionByName(bad)


def written_used_responses(spark, pages: DataFrame, path: str) -> DataFrame:
    """``used_responses`` without the bodies, written once to ``path`` and read back, for jobs that derive
    several outputs from it: every body is shuffled and parsed once."""
    used_responses(pages).drop("body").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def used_responses(pages: DataFrame) -> DataFrame:
    """The response used for each (extraction, page): the latest fetch, ties to the larger id.

    Adds ``parts`` (the parsed body) and ``valid``. One aggregation; retries of a page
    are few, and partial aggregation keeps only one candidate per page per task.
    """
    return _judged(_latest_responses(pages))


def _latest_responses(pages: DataFrame) -> DataFrame:
    latest = F.max(F.struct("fetched_at", "fetch_id", "http_status", "body")).alias("r")
    return pages.groupBy(*EXTRACTION, "page").agg(latest).select(*EXTRACTION, "page", "r.fetch_id", "r.http_status", "r.body")


def _judged(responses: DataFrame) -> DataFrame:
    parsed = responses.withColumn("parts", response_parts("body"))
    return parsed.withColumn("valid", is_valid(F.col("http_status"), F.col("parts")))


def extraction_sizes(used: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Per extraction: whether page 1's used response is valid, its page count N and total.

    An extraction whose page 1 was never fetched counts as one without a valid page 1. With ``first``, the
    used responses of all pages 1, ``used`` only names the extractions.
    """
    first = used.where(F.col("page") == 1) if first is None else first
    first = used.select(*EXTRACTION).distinct().join(first, EXTRACTION, "left")
    return first.select(
        *EXTRACTION,
        F.coalesce("valid", F.lit(False)).alias("first_valid"),
        F.when(F.col("valid"), _metadata_int(F.col("parts"), "pages", "int")).alias("n_pages"),
        F.when(F.col("valid"), _metadata_int(F.col("parts"), "total", "bigint")).alias("total"),
    )


def _page_numbers(n_pages: Column) -> Column:
    return F.when(n_pages >= 1, F.sequence(F.lit(1), n_pages)).otherwise(F.array().cast("array<int>"))


def _wanted_pages(used: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Pages 1..N of every extraction, or page 1 alone where that is not valid."""
    first_only = F.array(F.lit(1))
    pages = F.when(F.col("first_valid"), _page_numbers(F.col("n_pages"))).otherwise(first_only)
    return extraction_sizes(used, first).select(*EXTRACTION, F.explode(pages).alias("page"))


def served_pages(pages: DataFrame) -> DataFrame:
    """Pages 1..N of every extraction with the response used for each (null if never fetched).

    An extraction whose page 1 is not valid gives only its page 1 row. Only the bodies of pages 1 are parsed,
    as no other page says how many there are.
    """
    first = _judged(_latest_responses(pages.where(F.col("page") == 1)))
    return _wanted_pages(pages, first).join(_latest_responses(pages), [*EXTRACTION, "page"], "left")


def page_records(pages: DataFrame, used: DataFrame | None = None) -> DataFrame:
    """Records of the used valid responses of pages 1..N, one row each, repeats kept.

    Columns: snapshot_date, indicator_id, page, position (0-based), record (JSON text). ``used`` may pass
    ``used_responses(pages)`` already computed and written, here and below.
    """
    used = used_responses(pages) if used is None else used
    sizes = extraction_sizes(used).where(F.col("first_valid"))
    in_range = used.where("valid").join(sizes.select(*EXTRACTION, "n_pages"), EXTRACTION).where(
        F.col("page").between(F.lit(1), F.col("n_pages"))
    )
    return in_range.select(
        *EXTRACTION,
        "page",
        F.posexplode("parts.records").alias("position", "record"),
    ).select(*EXTRACTION, "page", F.col("position").cast("int"), "record")


def reconcile_totals(pages: DataFrame, used: DataFrame | None = None) -> DataFrame:
    """Per extraction with a valid page 1: pages N, advertised total, records served, pages missing."""
    used = used_responses(pages) if used is None else used
    sizes = extraction_sizes(used).where(F.col("first_valid"))
    counted = used.where("valid").select(
        *EXTRACTION,
        "page",
        F.size("parts.records").alias("n"),
    )
    per_extraction = (
        counted.join(sizes.select(*EXTRACTION, "n_pages"), EXTRACTION)
        .where(F.col("page").between(F.lit(1), F.col("n_pages")))
        .groupBy(*EXTRACTION)
        .agg(F.sum("n").cast("long").alias("served"), F.count("*").alias("valid_pages"))
    )
    out = sizes.join(per_extraction, EXTRACTION, "left").select(
        *EXTRACTION,
        F.col("n_pages").alias("pages"),
        "total",
        F.coalesce("served", F.lit(0)).cast("long").alias("served"),
        (F.greatest(F.coalesce("n_pages", F.lit(0)), F.lit(0)) - F.coalesce("valid_pages", F.lit(0)))
        .cast("int")
        .alias("missing_pages"),
    )
    return out.withColumn(
        "complete",
        F.coalesce((F.col("served") == F.col("total")) & (F.col("missing_pages") == 0), F.lit(False)),
    )


def extraction_outcomes(pages: DataFrame, used: DataFrame | None = None) -> DataFrame:
    """Per extraction: first_failed_page, succeeded (page 1 and every page 1..N valid) and its records."""
    used = used_responses(pages) if used is None else used
    judged = used.select(*EXTRACTION, "page", "valid", F.size("parts.records").alias("n"))
    wanted = _wanted_pages(used).join(judged, [*EXTRACTION, "page"], "left")
    return _outcomes(wanted, F.coalesce("valid", F.lit(False)))


def _outcomes(wanted: DataFrame, served: Column) -> DataFrame:
    found = wanted.groupBy(*EXTRACTION).agg(
        F.min(F.when(~served, F.col("page"))).alias("first_failed_page"),
        F.coalesce(F.sum(F.when(served, F.col("n"))), F.lit(0)).alias("records"),
    )
    return found.withColumn("succeeded", F.col("first_failed_page").isNull())


def requested_pages(responses: DataFrame, most_attempts: int = MOST_ATTEMPTS) -> DataFrame:
    """The requests of extractions that repeat a page until its response is valid.

    ``responses`` play the API: a page's rows, by fetched_at then fetch_id, answer its successive requests, and
    the last one answers again when they run out; a page without rows always fails. Page 1 comes first and says
    how many pages follow; if it fails, none does. One row for each page asked for: attempts, fetch_id (the accepted
    response, null if all attempts failed), n (its records) and complete (every page of the extraction accepted).

    Bodies are parsed where they are read; only ids and counts are shuffled.
    """
    parts = F.col("parts")
    judged = responses.select(*EXTRACTION, "page", "fetched_at", "fetch_id", "http_status", response_parts("body").alias("parts")).select(
        *EXTRACTION,
        "page",
        "fetched_at",
        "fetch_id",
        is_valid(F.col("http_status"), parts).alias("valid"),
        _metadata_int(parts, "pages", "int").alias("n_pages"),
        F.size(parts["records"]).alias("n"),
    )
    in_turn = Window.partitionBy(*EXTRACTION, "page").orderBy("fetched_at", "fetch_id")
    tried = judged.withColumn("attempt", F.row_number().over(in_turn)).where(F.col("attempt") <= most_attempts)
    outcome = F.min(F.when(F.col("valid"), F.struct("attempt", "fetch_id", "n_pages", "n")))
    answered = tried.groupBy(*EXTRACTION, "page").agg(outcome.alias("a")).select(*EXTRACTION, "page", "a.*")
    first = answered.groupBy(*EXTRACTION).agg(F.max(F.when(F.col("page") == 1, F.col("n_pages"))).alias("n_pages"))
    last_page = F.greatest(F.coalesce("n_pages", F.lit(1)), F.lit(1))
    asked = first.select(*EXTRACTION, F.explode(F.sequence(F.lit(1), last_page)).alias("page"))
    extraction = Window.partitionBy(*EXTRACTION)
    return asked.join(answered, [*EXTRACTION, "page"], "left").select(
        *EXTRACTION,
        "page",
        F.coalesce("attempt", F.lit(most_attempts)).alias("attempts"),
        "fetch_id",
        "n",
        F.min(F.col("fetch_id").isNotNull()).over(extraction).alias("complete"),
    )


def requested_outcomes(requests: DataFrame) -> DataFrame:
    """``extraction_outcomes`` of the extractions in ``requested_pages``."""
    return _outcomes(requests, F.col("fetch_id").isNotNull())


def accepted_records(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Records of the accepted responses of complete extractions, as ``page_records`` gives them."""
    accepted = requests.where(F.col("complete") & F.col("fetch_id").isNotNull()).select(*EXTRACTION, "page", "fetch_id")
    bodies = responses.join(accepted, [*EXTRACTION, "page", "fetch_id"], "left_semi")
    parsed = bodies.select(*EXTRACTION, "page", response_parts("body").alias("parts"))
    return parsed.select(*EXTRACTION, "page", F.posexplode("parts.records").alias("position", "record"))
