"""Time-dimension buckets derived from an integer year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Era labels of the time dimension: years below the first bound get the first label; each
# (first year, last year, label) range is inclusive; every other year gets the final label.
ERA_BEFORE = "Pre-1990"
ERA_RANGES = ((1990, 1999, "1990s"), (2000, 2009, "2000s"), (2010, 2019, "2010s"))
ERA_OTHERWISE = "2020s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade_of(year: Column | str) -> Column:
    """Decade of a year by truncating integer division: 1995 -> 1990, -15 -> -10."""
    y = _col(year).cast("int")
    return (y / 10).cast("int") * 10


def era_of(
    year: Column | str,
    before: str = ERA_BEFORE,
    ranges: Sequence[tuple[int, int, str]] = ERA_RANGES,
    otherwise: str = ERA_OTHERWISE,
) -> Column:
    """Era label of a year; years past the last range (and null) fall into ``otherwise``."""
    y = _col(year)
    expr = F.when(y < ranges[0][0], F.lit(before))
    for low, high, label in ranges:
        expr = expr.when(y.between(low, high), F.lit(label))
    return expr.otherwise(F.lit(otherwise))
