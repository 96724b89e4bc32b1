"""vintagestar: dated snapshots of indicator observations turned into analysis-ready tables.

The library reads raw landed records (entity x indicator x year x value, one copy per daily
snapshot), cleans them, summarises and ranks them per country, and maintains a star schema
(country, indicator and time dimensions plus one fact) with idempotent upserts, stable surrogate
keys, constraint audits and all-or-nothing publishing. Everything runs as Spark DataFrame jobs.

Sub-packages:

* ``functions``  - column expressions (year and measure parsing, decade and era buckets, paths)
* ``sources``    - readers and writers (tables, raw snapshot files, API pages, dated layers, staging)
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, conforming, merges, checks)
* ``plans``      - whole jobs composed from operators (analytics, star load, daily run, replay)
* ``streaming``  - Structured Streaming versions of landing, summary and incremental star load
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
