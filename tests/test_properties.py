"""Property tests: parsing agrees with Python on generated texts; loads are idempotent and order-free."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_bag, spark_rows
from vintagestar import schemas
from vintagestar.functions import parse_measure, parse_year
from vintagestar.operators import cleaning, conform, merge

numbers = st.builds(
    lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
    st.sampled_from(["", "-", "+"]),
    st.integers(0, 10**15).map(str),
    st.one_of(st.just(""), st.integers(0, 10**6).map(lambda f: f".{f}")),
    st.one_of(st.just(""), st.integers(-300, 300).map(lambda e: f"e{e:+d}"), st.integers(0, 20).map(lambda e: f"E{e}")),
    st.sampled_from(["", " ", "\t"]),
)
junk = st.text(alphabet="0123456789.eE+-xna/ Q", max_size=8)


# The measure grammar: decimal or exponent notation with an optional sign, white space around it.
MEASURE = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(numbers, junk), min_size=1, max_size=200))
def test_measure_matches_python_float(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(
        "value", parse_measure("value").alias("v")
    ).collect()
    for r in rows:
        expected = float(r["value"].strip()) if MEASURE.match(r["value"]) else None
        assert (r["v"] is None) == (expected is None), (r["value"], r["v"])
        if expected is not None:
            assert r["v"] == expected, (r["value"], r["v"], expected)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(-10**10, 10**10), min_size=1, max_size=100))
def test_year_parsing_matches_int(spark, values):
    texts = [f" {v}" if i % 2 else f"{v}.0" for i, v in enumerate(values)]
    rows = spark.createDataFrame([(t,) for t in texts], "date string").select("date", parse_year("date").alias("y")).collect()
    for r in rows:
        v = int(float(r["date"].strip()))
        assert r["y"] == (v if -(2**31) <= v < 2**31 else None)


def _raw(spark, rows):
    day = dt.date(2026, 7, 1)
    landed = dt.datetime(2026, 7, 1, 6)
    data = [(day, landed, ("I", "I"), (c, n), "", d, v, "", "", 0) for c, n, d, v in rows]
    return spark.createDataFrame(data, schemas.OBSERVATIONS_RAW)


codes = st.sampled_from(["AA", "BB", "CC"])
row = st.tuples(codes, st.sampled_from(["x", "y", None]), st.sampled_from(["2001", "2002", "2003Q1"]),
                st.sampled_from(["1", "2.5", "-3", None, "n/a", "NaN"]))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40), st.randoms())
def test_upsert_is_idempotent_and_order_free(spark, rows, rnd):
    run_ts = "2027-01-01 06:30:00"
    empty = spark.createDataFrame([], schemas.FACT)
    candidates = conform.dedupe_measurements(cleaning.clean_observations(_raw(spark, rows)))
    once = merge.upsert_fact(empty, candidates, run_ts).drop("action")
    once_rows = once.collect()
    twice = merge.upsert_fact(spark.createDataFrame(once_rows, schemas.FACT), candidates, run_ts).drop("action")
    columns = [f.name for f in schemas.FACT.fields]
    assert_same_bag(spark_rows(twice, columns), spark_rows(once, columns), "upsert twice")
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    again = conform.dedupe_measurements(cleaning.clean_observations(_raw(spark, shuffled)).repartition(3))
    def key(r):
        return (r["country_key"], r["time_key"], r["indicator_key"])

    a = {key(r): r["gdp_usd"] for r in candidates.collect()}
    b = {key(r): r["gdp_usd"] for r in again.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == b[k] or (math.isnan(a[k]) and math.isnan(b[k]))
    ids = [r["measurement_id"] for r in once_rows]
    assert sorted(ids) == list(range(1, len(ids) + 1))
