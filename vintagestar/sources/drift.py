"""Which fields landed snapshot files carry, with which JSON types and since when."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagestar.functions.json_text import array_texts

# Code here runs in executors' Python workers; pickling it by value means the workers do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
_FIELD_COUNTS = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("json_type", T.StringType()), T.StructField("records", T.LongType())])
)


def field_counts(content: str | None) -> list[dict] | None:
    """How many records of one file have each field and type; the field null stands for all records.

    Fields of an object directly inside a record are named outer.inner. None if the file isn't a JSON array.
    """
    texts = array_texts(content)
    if texts is None:
        return None
    counts: dict[tuple, int] = {(None, None): 0}
    for text in texts:
        record = json.loads(text)
        if not isinstance(record, dict):
            continue
        counts[None, None] += 1
        fields = record | {f"{outer}.{name}": value for outer, inner in record.items() if isinstance(inner, dict) for name, value in inner.items()}
        for name, value in fields.items():
            key = (name, _JSON_TYPES[type(value)])
            counts[key] = counts.get(key, 0) + 1
    return [{"field": f, "json_type": t, "records": n} for (f, t), n in counts.items()]


@F.arrow_udf(_FIELD_COUNTS)
def _field_counts(contents: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("field", pa.string()), ("json_type", pa.string()), ("records", pa.int64())]))
    return pa.array([field_counts(c) for c in contents.to_pylist()], kind)


def schema_drift_report(files: DataFrame) -> DataFrame:
    """One row for each field and JSON type that some record has, ``absent`` where records lack the field.

    ``files`` has snapshot_date and content. Columns: field, json_type, records, files, first_date, last_date. Files
    are counted up where they are read, so only a few rows of each are shuffled. Files that aren't JSON arrays and
    elements that aren't objects are left out.
    """
    counted = files.select(F.monotonically_increasing_id().alias("file"), "snapshot_date", _field_counts("content").alias("counts"))
    counted = counted.select("file", "snapshot_date", F.inline("counts")).checkpoint()
    found = counted.where("field IS NOT NULL")
    # One array with the names of all fields, as many as the feed's schema has.
    names = found.agg(F.collect_set("field").alias("names")).first()["names"]
    having = found.groupBy("file", "field").agg(F.sum("records").alias("having"))
    whole = counted.where("field IS NULL").select("file", "snapshot_date", F.col("records").alias("all"), F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("field"))
    lacking = whole.join(having, ["file", "field"], "left").select(
        "file", "snapshot_date", "field", F.lit("absent").alias("json_type"), (F.col("all") - F.coalesce("having", F.lit(0))).alias("records")
    )
    every = found.select(*lacking.columns).unionByName(lacking.where("records > 0"))
    return every.groupBy("field", "json_type").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("files"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )
