"""Column expressions used across the jobs. All are built-in Spark functions (no Python UDFs)."""

from vintagestar.functions.buckets import decade_of, era_of
from vintagestar.functions.json_text import json_elements, keep_measure_text, parse_record_array
from vintagestar.functions.parsing import measure_is_number, parse_measure, parse_year
from vintagestar.functions.paths import date_from_parts, dated_folder, path_part

__all__ = [
    "date_from_parts",
    "dated_folder",
    "decade_of",
    "era_of",
    "json_elements",
    "keep_measure_text",
    "measure_is_number",
    "parse_measure",
    "parse_record_array",
    "parse_year",
    "path_part",
]
