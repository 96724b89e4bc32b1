"""JSON helpers for raw snapshot files and API response bodies.

Spark's JSON reader rewrites a number it hands back as text (``1.2E+12`` becomes ``1.2E12``). The
measure must keep the text the source wrote, so before parsing a record we wrap a bare numeric
``"value"`` in quotes; the declared schema then reads it as the exact string. The pattern only
touches a number that directly follows a ``"value":`` key, so the nested ``"value"`` names of the
country and indicator objects (which are strings already) are left alone.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code here runs in executors' Python workers; pickling it by value means the workers do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BARE_NUMERIC_VALUE = r'("value"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}\]])'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_measure_text(json_text: Column | str) -> Column:
    """The JSON text with every bare numeric ``"value"`` turned into a string of the same text."""
    return F.regexp_replace(_col(json_text), _BARE_NUMERIC_VALUE, '$1"$2"')


def parse_record_array(
    json_text: Column | str, record_schema: T.StructType, strict: bool = False
) -> Column:
    """Parse a JSON array of records with a declared schema; null when the text does not parse.

    With ``strict`` the query fails on the first text that does not parse instead.
    """
    options = {"mode": "FAILFAST"} if strict else {"mode": "PERMISSIVE"}
    return F.from_json(keep_measure_text(json_text), T.ArrayType(record_schema), options)


def json_elements(json_text: Column | str) -> Column:
    """Top-level elements of a JSON array as JSON texts; null when the text is not an array."""
    return F.from_json(_col(json_text), T.ArrayType(T.StringType()))


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _skip_space(text: str, i: int) -> int:
    while i < len(text) and text[i] in " \t\r\n":
        i += 1
    return i


def _value_parser() -> Callable[[str, int], int]:
    """A function from where a JSON value begins in a text to where it ends.

    Python's parser would let NaN and Infinity pass. A decoder can't be pickled, hence a new one.
    """
    decoder = json.JSONDecoder(parse_constant=_no_constant)
    return lambda text, i: decoder.raw_decode(text, i)[1]


def _array_spans(text: str, start: int, value_end: Callable[[str, int], int]) -> tuple[list[tuple[int, int]], int]:
    """(start, end) of each element of the JSON array opening at ``text[start]``, and its end."""
    spans = []
    i = _skip_space(text, start + 1)
    if text[i : i + 1] == "]":
        return spans, i + 1
    while True:
        end = value_end(text, i)
        spans.append((i, end))
        i = _skip_space(text, end)
        if text[i : i + 1] == ",":
            i = _skip_space(text, i + 1)
        elif text[i : i + 1] == "]":
            return spans, i + 1
        else:
            raise ValueError("unterminated array")


def array_texts(text: str | None) -> list[str] | None:
    """Exact texts of the elements of a JSON array; None if the text is anything but one whole array."""
    try:
        start = _skip_space(text or "", 0)
        if not text or text[start : start + 1] != "[":
            return None
        spans, end = _array_spans(text, start, _value_parser())
        return [text[s:e] for s, e in spans] if _skip_space(text, end) == len(text) else None
    except (ValueError, RecursionError):
        return None


def parse_response(body: str | None) -> dict | None:
    """A response body cut up by a strict JSON parser, each part exactly as the source wrote it.

    ``elements``: how many elements the array has, None if the body is another kind of JSON;
    ``metadata``: the first element if it is an object; ``records``: the elements of the second element, none
    if that is null. A body that isn't JSON from its first to its last character gives None.
    """
    inner = {}
    plain_end = _value_parser()

    def value_end(text: str, i: int) -> int:
        if text[i : i + 1] != "[":
            return plain_end(text, i)
        inner[i], end = _array_spans(text, i, plain_end)
        return end

    try:
        start = _skip_space(body or "", 0)
        if not body:
            return None
        is_array = body[start : start + 1] == "["
        spans, end = _array_spans(body, start, value_end) if is_array else ([], plain_end(body, start))
        if _skip_space(body, end) != len(body):
            return None
    except (ValueError, RecursionError):
        return None
    parts = {"elements": len(spans) if is_array else None, "metadata": None, "records": None}
    if spans and body[spans[0][0]] == "{":
        parts["metadata"] = body[slice(*spans[0])]
    if len(spans) > 1:
        second = spans[1]
        if second[0] in inner:
            parts["records"] = [body[s:e] for s, e in inner[second[0]]]
        elif body[slice(*second)] == "null":
            parts["records"] = []
    return parts


RESPONSE_PARTS = T.StructType(
    [
        T.StructField("elements", T.IntegerType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("records", T.ArrayType(T.StringType())),
    ]
)


#: Characters of texts that are held as Python objects at once, besides one text.
PIECE_CHARS = 1_000_000


def _in_pieces(batches: Iterator[pa.Array], parse: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """``parse`` of every text in order. What is parsed is handed on piece by piece, never a batch at once."""
    for batch in batches:
        parsed, held = [], 0
        for text in batch:
            text = text.as_py()
            parsed.append(parse(text))
            held += len(text or "")
            if held >= PIECE_CHARS:
                yield pa.array(parsed, kind)
                parsed, held = [], 0
        if parsed:
            yield pa.array(parsed, kind)


@F.arrow_udf(RESPONSE_PARTS)
def response_parts(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Arrow-batched ``parse_response``: Spark's own JSON functions let broken bodies pass and rewrite
    numbers (``1.2E+12`` comes back as ``1.2E12``)."""
    kind = pa.struct([("elements", pa.int32()), ("metadata", pa.string()), ("records", pa.list_(pa.string()))])
    return _in_pieces(bodies, parse_response, kind)


# Otherwise a filter on the parts would move below the parser and parse every body again.
response_parts = response_parts.asNondeterministic()


@F.arrow_udf(T.ArrayType(T.StringType()))
def record_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Arrow-batched ``array_texts``."""
    return _in_pieces(texts, array_texts, pa.list_(pa.string()))
