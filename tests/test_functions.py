"""Year and measure parsing, decade and era buckets, on small rows built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vintagestar.functions import decade_of, era_of, parse_measure, parse_year


def test_year_parsing(spark):
    cases = {
        "2020": 2020,
        " 2019": 2019,
        "2019.0": 2019,
        "2020.7": 2020,
        "2020.": 2020,
        "+2019": 2019,
        "2019Q1": None,
        "2019M03": None,
        "1e3": None,
        ".5": None,
        ".": None,
        "": None,
        "99999999999": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "date string")
    got = {r["date"]: r["year"] for r in df.select("date", parse_year("date").alias("year")).collect()}
    assert got == cases


def test_measure_parsing(spark):
    cases = {
        "12.5": 12.5,
        " 7 ": 7.0,
        "1.2E+12": 1.2e12,
        "2.03e+13": 2.03e13,
        "-3.5": -3.5,
        "0": 0.0,
        "n/a": None,
        "": None,
        "1.5d": None,
        "0x10": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in list(cases) + ["NaN"]], "value string")
    got = {r["value"]: r["v"] for r in df.select("value", parse_measure("value").alias("v")).collect()}
    assert math.isnan(got.pop("NaN"))
    assert got == cases


def test_decade_and_era_bounds(spark):
    years = [-15, 1989, 1990, 1999, 2000, 2009, 2010, 2019, 2020, 2035]
    df = spark.createDataFrame([(y,) for y in years], "year int")
    rows = df.select("year", decade_of("year").alias("d"), era_of("year").alias("e")).collect()
    got = {r["year"]: (r["d"], r["e"]) for r in rows}
    assert got == {
        -15: (-10, "Pre-1990"),
        1989: (1980, "Pre-1990"),
        1990: (1990, "1990s"),
        1999: (1990, "1990s"),
        2000: (2000, "2000s"),
        2009: (2000, "2000s"),
        2010: (2010, "2010s"),
        2019: (2010, "2010s"),
        2020: (2020, "2020s"),
        2035: (2030, "2020s"),
    }
    assert df.select(decade_of(F.col("year"))).schema.fields[0].dataType.simpleString() == "int"
