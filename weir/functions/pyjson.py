"""JSON read the way the Python producers read it.

Producers parse bodies and frames with Python's ``json`` module and turn every
field into text with ``str()``. Spark's JSON readers differ on exactly the
dirty cases that matter here (repeated keys, trailing text, ``NaN``), and
``str()`` of floats and nested values is Python notation, so these two small
per-row helpers run as Arrow-batched UDFs. All grouping, exploding and
routing around them is done by Spark.
"""

from __future__ import annotations

import json

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Return types are objects, not DDL text: these modules are also imported in
# Python workers, where no session exists to parse DDL.
ITEMS_TYPE = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("is_array", T.BooleanType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
TEXT_MAP_TYPE = T.MapType(T.StringType(), T.StringType())


def _canonical(value) -> str:
    return json.dumps(value, ensure_ascii=True, allow_nan=True)


def json_items_of(text):
    """(ok, is_array, items) for one text: items are canonical JSON texts."""
    if text is None:
        return (False, False, None)
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        return (False, False, None)
    if isinstance(value, list):
        return (True, True, [_canonical(v) for v in value])
    return (True, False, [_canonical(value)])


# Texts that are parsed at a time: their Python objects take many times the texts' own size.
PART_ROWS = 500


def _in_parts(work, texts: pa.Array, kind: T.DataType) -> pa.Array:
    """``work`` on every text, a part of the batch at a time, as an Arrow array of a Spark type."""
    target = to_arrow_type(kind)
    parts = [texts.slice(i, PART_ROWS) for i in range(0, len(texts), PART_ROWS)]
    return pa.concat_arrays([pa.array([], target), *(pa.array([work(t) for t in p.to_pylist()], target) for p in parts)])


@F.arrow_udf(ITEMS_TYPE)
def json_items(texts: pa.Array) -> pa.Array:
    """Parse JSON text as Python does; split a top-level array into its elements.

    ``ok`` is false when the text is null or does not parse; ``items`` holds one
    canonical JSON text per array element, or the whole value otherwise.
    Canonical text keeps ``NaN`` and ``Infinity`` as bare tokens.
    """
    return _in_parts(json_items_of, texts, ITEMS_TYPE)


def json_canonical_of(text):
    """Canonical JSON text of one JSON text, or None when it does not parse."""
    if text is None:
        return None
    try:
        return _canonical(json.loads(text))
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(T.StringType())
def json_canonical(texts: pd.Series) -> pd.Series:
    """Parse JSON text as Python does and write it back canonically (null if invalid)."""
    return texts.map(json_canonical_of)


def valid_text(text):
    """``text`` with half surrogate pairs, which no UTF-8 text can hold, as U+FFFD."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def python_str_fields_of(text):
    """Map of every top-level key of a JSON object to ``str()`` of its value."""
    if text is None:
        return None
    value = json.loads(text)
    return {valid_text(str(k)): valid_text(str(v)) for k, v in value.items()}


@F.arrow_udf(TEXT_MAP_TYPE)
def python_str_fields(texts: pa.Array) -> pa.Array:
    """Stringify the fields of canonical JSON objects as the producer does."""
    return _in_parts(lambda t: None if t is None else list(python_str_fields_of(t).items()), texts, TEXT_MAP_TYPE)


EVENT_TYPE = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("payload", TEXT_MAP_TYPE),
    ]
)


def json_object_of(data):
    """The JSON object in UTF-8 bytes, or None."""
    try:
        value = json.loads(data.decode("utf-8"))
    except (AttributeError, ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _is_text(value) -> bool:
    """Whether a value is text that UTF-8 can hold (no half surrogate pairs)."""
    return isinstance(value, str) and valid_text(value) == value


def json_event_of(data):
    """(event_id, source, timestamp, payload) of a JSON event with text in every place, or Nones."""
    value = json_object_of(data) or {}
    payload = value.get("payload")
    texts = [value.get(k) for k in ("event_id", "source", "timestamp")]
    if not isinstance(payload, dict) or not all(map(_is_text, [*texts, *payload, *payload.values()])):
        return (None, None, None, None)
    return (*texts, payload)


@F.pandas_udf(EVENT_TYPE)
def json_event(data: pd.Series) -> pd.DataFrame:
    """The event in UTF-8 JSON bytes, if its fields and payload values are all text."""
    return pd.DataFrame([json_event_of(d) for d in data], columns=EVENT_TYPE.fieldNames())


@F.pandas_udf(T.StringType())
def json_source(data: pd.Series) -> pd.Series:
    """The text under ``source`` of a UTF-8 JSON object, else null."""
    found = [(json_object_of(d) or {}).get("source") for d in data]
    return pd.Series([s if _is_text(s) else None for s in found], dtype=object)
