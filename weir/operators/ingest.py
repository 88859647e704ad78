"""Ingest normalisation: landed REST bodies and socket frames to events.

Producers read JSON with Python's ``json`` module, so parsing goes through the
``json_items`` helper; Spark does the rest (filtering, exploding arrays with
their positions, wrapping, building the variant data point, ids and times).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.functions.clock import iso_utc_text
from weir.functions.pyjson import json_canonical, json_items, python_str_fields
from weir.schemas import SOURCE_TYPES


def _point(item):
    """(wrapped, point_json) for one canonical JSON item: objects stay, the rest is wrapped."""
    wrapped = ~item.startswith("{")
    point = F.when(wrapped, F.concat(F.lit('{"value": '), item, F.lit("}"))).otherwise(item)
    return wrapped, point


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``items``, their data points as JSON texts, and ``reason``.

    A response that gives no data points, because its status is not 2xx or its
    body does not parse, has null items and the reason for its quarantine.
    """
    ok_status = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    reason = F.when(~ok_status, F.lit("HTTP_STATUS")).when(~F.col("_parsed.ok"), F.lit("UNPARSEABLE_BODY"))
    parsed = responses.withColumn("_parsed", json_items(F.when(ok_status, F.col("body"))))
    return parsed.select(*responses.columns, F.col("_parsed.items").alias("items"), reason.alias("reason"))


def rest_data_points(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One data point per array element (position 0..n-1), or one for another body.

    ``responses`` may come from ``parse_responses`` already. Columns:
    ``response_id``, ``position``, ``wrapped``, ``point_json`` (the data point as
    canonical JSON text), and ``keep`` columns.
    """
    parsed = responses if "items" in responses.columns else parse_responses(responses)
    # The outer form, as Spark would parse every body again to filter before a plain posexplode.
    exploded = parsed.select("response_id", *keep, F.posexplode_outer("items").alias("position", "item"))
    exploded = exploded.where("position IS NOT NULL")
    wrapped, point = _point(F.col("item"))
    return exploded.select(
        "response_id", *keep, F.col("position").cast("int").alias("position"),
        wrapped.alias("wrapped"), point.alias("point_json"),
    )


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses that give no data point: non-2xx, or a body that does not parse."""
    parsed = responses if "items" in responses.columns else parse_responses(responses)
    return parsed.where("reason IS NOT NULL").drop("items")


def flatten_rest_bodies(responses: DataFrame) -> DataFrame:
    """Data points of landed REST bodies as variants."""
    points = rest_data_points(responses)
    return points.select(
        "response_id", "position", "wrapped", F.from_json("point_json", "variant").alias("data")
    )


def distinct_frames(frames: DataFrame) -> DataFrame:
    """Frames landed twice (same ``frame_id``) count once."""
    return frames.dropDuplicates(["frame_id"])


def socket_data_points(frames: DataFrame, keep: tuple[str, ...] = (), distinct: bool = True) -> DataFrame:
    """Exactly one data point per frame; arrays are not exploded.

    Columns: ``frame_id``, ``wrapped``, ``parsed`` (the frame is JSON),
    ``point_json``, and ``keep`` columns. ``distinct=False`` is for input
    whose repeated frames were already dropped (a stream drops them itself).
    """
    if distinct:
        frames = distinct_frames(frames)
    parsed = frames.withColumn("_json", json_canonical(F.col("frame")))
    text_value = F.to_json(F.struct(F.col("frame").alias("value")))
    wrapped, point = _point(F.col("_json"))
    return parsed.select(
        "frame_id", *keep,
        F.coalesce(wrapped, F.lit(True)).alias("wrapped"),
        F.col("_json").isNotNull().alias("parsed"),
        F.coalesce(point, text_value).alias("point_json"),
    )


def normalise_socket_frames(frames: DataFrame) -> DataFrame:
    """Data points of landed socket frames as variants."""
    points = socket_data_points(frames)
    return points.select("frame_id", "wrapped", F.from_json("point_json", "variant").alias("data"))


def stringify(points: DataFrame) -> DataFrame:
    """Add ``payload``: every top-level field as Python ``str()`` text."""
    return points.withColumn("payload", python_str_fields(F.col("point_json")))


def all_data_points(responses: DataFrame, frames: DataFrame) -> DataFrame:
    """Data points of both origins with (origin, id, position) and the landing time."""
    rest = rest_data_points(responses, keep=("fetched_at",)).select(
        F.lit("rest_api").alias("origin"), F.col("response_id").alias("id"), "position",
        F.col("fetched_at").alias("landed_at"), "point_json",
    )
    sock = socket_data_points(frames, keep=("received_at",)).select(
        F.lit("websocket").alias("origin"), F.col("frame_id").alias("id"), F.lit(0).alias("position"),
        F.col("received_at").alias("landed_at"), "point_json",
    )
    return rest.unionByName(sock)


def stable_event_id(origin, ident, position):
    """A UUID-shaped id hashed from the data point's origin and position.

    It is unique per data point and the same on every rerun or replay, unlike
    a random id drawn at publish time.
    """
    h = F.sha2(F.concat_ws("/", origin, ident.cast("string"), position.cast("string")), 256)
    nibble = F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1
    variant = F.substring(F.lit("89ab"), nibble, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def build_envelopes(points: DataFrame) -> DataFrame:
    """Wrap stringified data points as events routed to the topic of their source type.

    ``points`` has ``origin`` (the source type), ``id``, ``position``,
    ``landed_at`` and ``payload``. An unknown source type fails the job.
    """
    known = F.col("origin").isin(*SOURCE_TYPES)
    source = F.when(known, F.col("origin")).otherwise(
        F.raise_error(F.concat(F.lit("unknown source type: "), F.coalesce(F.col("origin"), F.lit("null"))))
    )
    return points.select(
        "origin", "id", "position",
        stable_event_id(F.col("origin"), F.col("id"), F.col("position")).alias("event_id"),
        source.alias("source"),
        iso_utc_text(F.col("landed_at")).alias("timestamp"),
        "payload",
        source.alias("topic"),
    )
