"""Message operators: framing, decoding, dead letters and encoding.

A message value is a headerless Avro Event, or the same preceded by a 5-byte
registry frame (0x00 then a big-endian schema id). The frame is a guess: a
value longer than 5 bytes whose first byte is 0x00 loses 5 bytes, which also
happens to an unframed event whose id is empty. Every non-null message ends in
exactly one of two outputs: a decoded event, or a dead letter that keeps the
original position and the untouched bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weir.functions import avro, avro_records
from weir.functions.pyjson import json_event

POSITION = ("topic", "partition", "offset")

DECODED_FIELDS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("payload", T.MapType(T.StringType(), T.StringType())),
        T.StructField("version", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def frame_columns(value: str = "value"):
    """(framed, body, schema_id) expressions for a message value column."""
    v = F.col(value)
    framed = (F.octet_length(v) > 5) & (F.substring(v, 1, 1) == F.lit(b"\x00"))
    unsigned = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned).cast("int")
    body = F.when(framed, F.substring(v, 6, 2**31 - 1)).otherwise(v)
    return F.coalesce(framed, F.lit(False)), body, F.when(framed, signed)


def strip_frame_header(messages: DataFrame) -> DataFrame:
    """Position, ``body`` without any frame, ``framed`` and the frame's ``schema_id``."""
    framed, body, schema_id = frame_columns()
    return messages.where(F.col("value").isNotNull()).select(
        *POSITION, body.alias("body"), framed.alias("framed"), schema_id.alias("schema_id")
    )


def decode_bodies(df: DataFrame, passthrough: list[str], writer_col: str | None = None) -> DataFrame:
    """Decode the frame-less ``body`` column of ``df`` as Avro Events.

    ``passthrough`` columns are kept; ``writer_col`` optionally names the writer
    layout per row (1 Event, 2 Event with version, other values are errors).
    """
    schema = T.StructType([df.schema[c] for c in passthrough] + DECODED_FIELDS.fields)
    return df.mapInArrow(
        lambda batches: avro.decode_batches(batches, passthrough, "body", writer_col), schema
    )


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = (), use_writer_schema: bool = False) -> DataFrame:
    """Decode every non-null message into event fields or an error.

    Columns: the position, ``keep`` columns (the broker ``timestamp`` is
    renamed ``broker_time``, as the event has its own), ``framed``, the event fields
    (``event_id``, ``source``, ``timestamp``, ``payload``, ``version``) and
    ``error_type`` / ``error_message`` (null for a readable message).

    By default every body is read as an Event whatever the frame says, as the
    stream job does. With ``use_writer_schema`` the frame's schema id picks the
    writer schema: 2 adds the optional ``version`` field, 1 or no frame is the
    plain Event, and any other id is an error.
    """
    framed, body, schema_id = frame_columns()
    position = [c for c in POSITION if c in messages.columns]
    cols = [F.col(c).alias("broker_time" if c == "timestamp" else c) for c in dict.fromkeys([*position, *keep, "value"])]
    staged = messages.where(F.col("value").isNotNull()).select(
        *cols, framed.alias("framed"), body.alias("body"), schema_id.alias("schema_id")
    )
    passthrough = [c for c in staged.columns if c not in ("body",)]
    decoded = decode_bodies(staged, passthrough, "schema_id" if use_writer_schema else None)
    return decoded.drop("schema_id")


EVENT_FIELDS = ("event_id", "source", "timestamp", "payload")


def migrate_messages(messages: DataFrame, registry: dict[str, avro_records.TopicSchemas]) -> DataFrame:
    """Every non-null message rewritten under its topic's newest schema, or an error.

    Columns: the position, ``schema_id`` (the newest), the event fields, ``value`` (the
    new framed message; the untouched one of an unreadable message), ``error_type`` and
    ``error_message``. Fields are carried over by name; added ones take their default.
    """
    fields = [f for f in DECODED_FIELDS if f.name != "version"]
    schema = T.StructType([messages.schema[c] for c in POSITION] + [T.StructField("schema_id", T.IntegerType())]
                          + fields + [T.StructField("value", T.BinaryType())])

    def rewrite(topic: str, value: bytes) -> tuple:
        schemas = registry.get(topic)
        try:
            record = avro_records.carry_over(avro_records.read_value(value, schemas), schemas.newest if schemas else {})
        except avro.AvroReadError as err:
            return (None, None, None, None, None, err.code, str(err), value)
        frame = b"\x00" + schemas.newest_id.to_bytes(4, "big", signed=True)
        event = [record.get(name) for name in EVENT_FIELDS]
        event[3] = None if event[3] is None else list(event[3].items())
        return (schemas.newest_id, *event, None, None, frame + avro_records.write_record(schemas.newest, record))

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            rows = [rewrite(t, v) for t, v in zip(batch["topic"].to_pylist(), batch["value"].to_pylist())]
            made = [pa.array(c, target.field(i + 3).type) for i, c in enumerate(zip(*rows))] if rows else []
            if made:
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in POSITION), *made], names=target.names)

    return messages.where(F.col("value").isNotNull()).select(*POSITION, "value").mapInArrow(run, schema)


def read_records(messages: DataFrame, registry: dict[str, avro_records.TopicSchemas], reader_json: str) -> DataFrame:
    """The readable messages under the schema ``reader_json``: their position and a typed column per field."""
    reader = avro_records.parse_schema(reader_json)
    fields = avro_records.spark_type(reader)
    schema = T.StructType([messages.schema[c] for c in POSITION] + fields.fields)

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(fields)
        for batch in batches:
            kept, rows = [], []
            for i, (topic, value) in enumerate(zip(batch["topic"].to_pylist(), batch["value"].to_pylist())):
                try:
                    record = avro_records.carry_over(avro_records.read_value(value, registry.get(topic)), reader)
                except avro.AvroReadError:
                    continue
                kept.append(i)
                rows.append(avro_records.arrow_value(fields, record))
            found = batch.take(pa.array(kept, pa.int64()))
            made = [pa.array([r[f.name] for r in rows], f.type) for f in target]
            yield pa.RecordBatch.from_arrays([*(found[c] for c in POSITION), *made], names=[*POSITION, *target.names])

    return messages.where(F.col("value").isNotNull()).select(*POSITION, "value").mapInArrow(run, schema)


def recover_events(letters: DataFrame) -> DataFrame:
    """Dead letters with the event their ``raw_bytes`` hold, if they hold a whole one.

    The bytes are read as a message, and failing that as a JSON event. All columns of
    ``letters`` stay; the event fields are null where nothing can be recovered.
    """
    # Reading the bytes gives an error of its own beside the one the letter carries.
    own = {"error_type": "_letter_type", "error_message": "_letter_message"}
    letters = letters.withColumnsRenamed(own)
    keys = [c for c in letters.columns if c != "raw_bytes"]
    _, body, _ = frame_columns("raw_bytes")
    decoded = decode_bodies(letters.withColumn("body", F.coalesce(body, F.lit(b""))), [*keys, "raw_bytes"])
    unread = F.when(F.col("error_type").isNotNull(), F.col("raw_bytes"))
    read = decoded.withColumn("_json", json_event(unread))
    pick = lambda name: F.coalesce(F.when(F.col("error_type").isNull(), F.col(name)), F.col(f"_json.{name}")).alias(name)
    read = read.select(*keys, "raw_bytes", *[pick(name) for name in EVENT_FIELDS])
    return read.withColumnsRenamed({new: old for old, new in own.items()})


def good_events(decoded: DataFrame) -> DataFrame:
    """Decoded messages that are events (no error)."""
    return decoded.where(F.col("error_type").isNull())


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Dead-letter rows: original position, error and the whole value with its frame.

    Input without a broker position (no ``partition`` / ``offset`` columns)
    gets partition and offset -1.
    """
    cols = set(decoded.columns)
    partition = F.col("partition") if "partition" in cols else F.lit(-1)
    offset = F.col("offset") if "offset" in cols else F.lit(-1)
    return decoded.where(F.col("error_type").isNotNull()).select(
        F.col("topic").alias("original_topic"),
        partition.cast("int").alias("original_partition"),
        offset.cast("bigint").alias("original_offset"),
        "error_type",
        "error_message",
        F.col("value").alias("raw_bytes"),
    )


# --- producer side ----------------------------------------------------------

def publishable():
    """True for an envelope row that satisfies the Event schema (no null field or map value)."""
    return (
        F.col("event_id").isNotNull()
        & F.col("source").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("payload").isNotNull()
        & F.coalesce(~F.exists(F.map_values("payload"), lambda v: v.isNull()), F.lit(True))
    )


def violation_code():
    """Stable code of the first Event-schema violation of an envelope row."""
    return (
        F.when(F.col("event_id").isNull(), F.lit("NULL_EVENT_ID"))
        .when(F.col("source").isNull(), F.lit("NULL_SOURCE"))
        .when(F.col("timestamp").isNull(), F.lit("NULL_TIMESTAMP"))
        .when(F.col("payload").isNull(), F.lit("NULL_PAYLOAD"))
        .when(F.exists(F.map_values("payload"), lambda v: v.isNull()), F.lit("NULL_PAYLOAD_VALUE"))
    )


def encode_events(envelopes: DataFrame) -> DataFrame:
    """Headerless Avro messages of the envelopes that satisfy the Event schema."""
    return envelopes.where(publishable()).select("topic", "event_id", avro.encode_event().alias("value"))


def wrap_rejected_events(envelopes: DataFrame) -> DataFrame:
    """Dead-letter records, for the topic's ``.dlq``, of envelopes that cannot be encoded.

    The bytes are the envelope as a UTF-8 JSON object (nulls kept as JSON null).
    """
    rejected = envelopes.where(~publishable())
    as_json = F.to_json(
        F.struct("event_id", "source", "timestamp", "payload"), {"ignoreNullFields": "false"}
    )
    code = violation_code()
    return rejected.select(
        F.concat(F.col("topic"), F.lit(".dlq")).alias("dlq_topic"),
        F.col("topic").alias("original_topic"),
        F.lit(0).cast("int").alias("original_partition"),
        F.lit(-1).cast("bigint").alias("original_offset"),
        code.alias("error_type"),
        F.concat(F.lit("event violates the Event schema: "), F.lower(code)).alias("error_message"),
        F.encode(as_json, "UTF-8").alias("raw_bytes"),
    )


def encode_dead_letters(letters: DataFrame) -> DataFrame:
    """Avro DeadLetter messages routed to ``<original_topic>.dlq``."""
    return letters.select(
        F.concat(F.col("original_topic"), F.lit(".dlq")).alias("topic"),
        "original_partition",
        "original_offset",
        avro.encode_dead_letter().alias("value"),
    )
