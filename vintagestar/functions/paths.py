"""Dated folder layout: run dates as Hive-style partition folders, and the legacy year/month/day parts.

Every layer (raw, processed, analytics, quarantine) is addressed by one run date. We write it as a
``run_date=YYYY-MM-DD`` (or ``snapshot_date=...``) folder so Spark's partition discovery turns it
into a typed date column and a filter on it prunes folders. Older landings use
``year=YYYY/month=MM/day=DD``; ``path_date_parts`` recovers and checks the date from such a path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dated_folder(root: str, run_date: dt.date | str, column: str = "run_date") -> str:
    """Folder of one run date inside a dated layer."""
    day = run_date if isinstance(run_date, str) else run_date.isoformat()
    dt.date.fromisoformat(day)  # a bad date raises here, before anything is written
    return f"{root.rstrip('/')}/{column}={day}"


def path_part(path: Column | str, name: str) -> Column:
    """Text after ``name=`` in a path, up to the next '/'; null when the part is absent."""
    p = _col(path)
    return F.when(
        p.contains(f"{name}="), F.regexp_extract(p, f"(?:^|/){name}=([^/]*)", 1)
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date named by year, month and day texts; null if they do not form a valid date."""
    valid = year.rlike(r"^\d{4}$") & month.rlike(r"^\d{1,2}$") & day.rlike(r"^\d{1,2}$")
    return F.when(
        valid, F.try_to_date(F.concat_ws("-", year, month, day), "y-M-d")
    )
