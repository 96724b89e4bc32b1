"""Parsing of the two text fields every raw record carries: the observation year and the measure.

Both stay JVM-side (regular expressions and ``try_cast``), so they run inside whole-stage codegen
and work with ANSI mode on. A bare ``try_cast`` is not enough for either field: ``'2020.0'``
would be lost as a year, and Java's number parser would accept texts such as ``'1.5d'`` or
``'0x1p3'`` as measures. A pattern decides what is a number first; the cast then reads it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain year: optional sign, digits, optionally '.' and any digits; white space around it.
YEAR_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# A measure: decimal or exponent notation with optional sign, or NaN; white space around it.
MEASURE_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_year(date_text: Column | str) -> Column:
    """Integer year of a date text, null unless it is a plain year that fits an int."""
    return F.regexp_extract(_col(date_text), YEAR_PATTERN, 1).try_cast("int")


def measure_is_number(value_text: Column | str) -> Column:
    """True when the measure text reads as a double (NaN included); null text gives false."""
    return F.coalesce(_col(value_text).rlike(MEASURE_PATTERN), F.lit(False))


def parse_measure(value_text: Column | str) -> Column:
    """The measure text read as the nearest double; null when it is not a number."""
    c = _col(value_text)
    return F.when(
        c.rlike(MEASURE_PATTERN), F.regexp_replace(c, _EDGE_SPACE, "").try_cast("double")
    )
