"""Avro binary encoding of the wire records, and the message decoder.

Encoding is built from Spark SQL expressions (zig-zag varints, length-prefixed
strings and bytes, one map block), so it runs in the JVM next to the scan.

Decoding has no built-in equivalent in this image (the Avro connector is not
installed), so it runs in ``mapInArrow`` on Arrow batches: a small reader for
exactly the three record layouts of this pipeline. Every length is checked
against the bytes left, so garbage cannot force a large allocation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zigzag_sql(expr: str) -> str:
    return f"(shiftleft(CAST({expr} AS BIGINT), 1) ^ shiftright(CAST({expr} AS BIGINT), 63))"


def _varint_sql(zz: str) -> str:
    """Bytes of an unsigned base-128 varint of the BIGINT expression ``zz``.

    ``zz`` is bound once to a lambda variable, so the expression tree stays
    small however often the value is used.
    """
    more = "(i < 9 AND shiftrightunsigned(z, 7 * (i + 1)) != 0)"
    byte = f"((shiftrightunsigned(z, 7 * i) & 127) | CASE WHEN {more} THEN 128 ELSE 0 END)"
    groups = "filter(sequence(0, 9), i -> i = 0 OR shiftrightunsigned(z, 7 * i) != 0)"
    general = f"unhex(concat_ws('', transform({groups}, i -> lpad(hex({byte}), 2, '0'))))"
    # one and two bytes (values below 16384) are the common case: short strings and maps
    one = "unhex(lpad(hex(z), 2, '0'))"
    two = "unhex(concat(hex((z & 127) | 128), lpad(hex(shiftright(z, 7)), 2, '0')))"
    encode = f"CASE WHEN z >= 0 AND z < 128 THEN {one} WHEN z >= 0 AND z < 16384 THEN {two} ELSE {general} END"
    return f"element_at(transform(array({zz}), z -> {encode}), 1)"


def avro_long_sql(expr: str) -> str:
    """Avro ``int``/``long`` encoding (zig-zag varint) of an integer SQL expression."""
    return _varint_sql(_zigzag_sql(expr))


def avro_bytes_sql(expr: str) -> str:
    """Avro ``bytes``: length then the bytes."""
    return f"element_at(transform(array({expr}), b -> concat({avro_long_sql('octet_length(b)')}, b)), 1)"


def avro_string_sql(expr: str) -> str:
    """Avro ``string``: byte length then UTF-8 bytes."""
    return avro_bytes_sql(f"CAST({expr} AS BINARY)")


def avro_string_map_sql(expr: str) -> str:
    """Avro ``map<string>`` as one block of all entries, then the 0 terminator."""
    entry = f"concat({avro_string_sql('e.key')}, {avro_string_sql('e.value')})"
    entries = f"aggregate(map_entries({expr}), X'', (acc, e) -> concat(acc, {entry}))"
    return (
        f"CASE WHEN size({expr}) = 0 THEN X'00' "
        f"ELSE concat({avro_long_sql(f'size({expr})')}, {entries}, X'00') END"
    )


def encode_event(event_id: str = "event_id", source: str = "source", timestamp: str = "`timestamp`",
                 payload: str = "payload") -> Column:
    """Headerless Avro binary of an Event record from four column expressions."""
    return F.expr(
        "concat("
        + ", ".join(
            [avro_string_sql(event_id), avro_string_sql(source), avro_string_sql(timestamp), avro_string_map_sql(payload)]
        )
        + ")"
    )


def encode_optional_string(expr: str = "version") -> Column:
    """Avro ``["null", "string"]`` union: branch 0 for null, else branch 1 and the string."""
    return F.expr(f"CASE WHEN {expr} IS NULL THEN X'00' ELSE concat(X'02', {avro_string_sql(expr)}) END")


def encode_dead_letter() -> Column:
    """Avro binary of a DeadLetter record from the dead-letter columns."""
    return F.expr(
        "concat("
        + ", ".join(
            [
                avro_string_sql("original_topic"),
                avro_long_sql("original_partition"),
                avro_long_sql("original_offset"),
                avro_string_sql("error_type"),
                avro_string_sql("error_message"),
                avro_bytes_sql("raw_bytes"),
            ]
        )
        + ")"
    )


# ---------------------------------------------------------------------------
# Decoding (runs inside Python workers, one Arrow batch at a time)


class AvroReadError(Exception):
    """A value that cannot be read; ``code`` names the failure class."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


# Stable failure codes of the decoder.
EMPTY_MESSAGE = "EMPTY_MESSAGE"
TRUNCATED = "TRUNCATED_RECORD"
NEGATIVE_LENGTH = "NEGATIVE_LENGTH"
BAD_VARINT = "MALFORMED_VARINT"
BAD_UNION = "BAD_UNION_INDEX"
UNKNOWN_SCHEMA = "UNKNOWN_SCHEMA_ID"


class Reader:
    """Reads Avro values from bytes; every length is checked against the bytes left."""

    __slots__ = ("buf", "pos", "end")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0
        self.end = len(buf)

    def long(self) -> int:
        acc = 0
        shift = 0
        while True:
            if self.pos >= self.end:
                raise AvroReadError(TRUNCATED, f"varint runs past the end at byte {self.pos}")
            b = self.buf[self.pos]
            self.pos += 1
            acc |= (b & 0x7F) << shift
            if not b & 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroReadError(BAD_VARINT, f"varint longer than 10 bytes at byte {self.pos}")
        return (acc >> 1) ^ -(acc & 1)

    def raw(self) -> bytes:
        n = self.long()
        if n < 0:
            raise AvroReadError(NEGATIVE_LENGTH, f"negative length {n} at byte {self.pos}")
        return self.take(n)

    def take(self, n: int) -> bytes:
        if n > self.end - self.pos:
            raise AvroReadError(TRUNCATED, f"length {n} exceeds the {self.end - self.pos} bytes left")
        start = self.pos
        self.pos += n
        return self.buf[start:self.pos]

    def string(self) -> str:
        return self.raw().decode("utf-8", errors="replace")

    def entries(self, least: int):
        """One step per entry of a map or array, each at least ``least`` bytes long."""
        while True:
            count = self.long()
            if count == 0:
                return
            if count < 0:
                count = -count
                size = self.long()
                if size < 0:
                    raise AvroReadError(NEGATIVE_LENGTH, f"negative block size {size}")
            if count > (self.end - self.pos) // least:
                raise AvroReadError(TRUNCATED, f"block of {count} entries exceeds the bytes left")
            yield from range(count)

    def string_map(self) -> dict[str, str]:
        out: dict[str, str] = {}
        for _ in self.entries(2):  # an entry needs at least two bytes (two empty strings)
            key = self.string()
            out[key] = self.string()
        return out

    def optional_string(self) -> str | None:
        branch = self.long()
        if branch == 0:
            return None
        if branch == 1:
            return self.string()
        raise AvroReadError(BAD_UNION, f"union branch {branch} of [null, string]")


def read_event(body: bytes, with_version: bool = False) -> tuple:
    """(event_id, source, timestamp, payload[, version]) of one Event body."""
    if len(body) == 0:
        raise AvroReadError(EMPTY_MESSAGE, "message has no bytes")
    r = Reader(body)
    fields = (r.string(), r.string(), r.string(), r.string_map())
    if with_version:
        return fields + (r.optional_string(),)
    return fields


def read_dead_letter(body: bytes) -> tuple:
    """(topic, partition, offset, error_type, error_message, raw_bytes) of one DeadLetter."""
    r = Reader(body)
    return (r.string(), r.long(), r.long(), r.string(), r.string(), r.raw())


def decode_batches(batches, passthrough: list[str], body_col: str = "body", writer_col: str | None = None):
    """``mapInArrow`` body: decode the Event in ``body_col`` of every row.

    ``writer_col`` optionally names an int column with the writer schema id:
    null or 1 reads an Event, 2 an Event with a trailing optional version; any
    other id is an error. Rows with a null body pass through with null fields.
    """
    import pyarrow as pa

    map_type = pa.map_(pa.string(), pa.string())
    for batch in batches:
        bodies = batch.column(body_col).to_pylist()
        writers = batch.column(writer_col).to_pylist() if writer_col else [None] * len(bodies)
        ids, sources, times, payloads, versions, codes, messages = [], [], [], [], [], [], []
        for body, writer in zip(bodies, writers):
            fields = (None, None, None, None, None)
            code = message = None
            if body is not None:
                try:
                    if writer not in (None, 1, 2):
                        raise AvroReadError(UNKNOWN_SCHEMA, f"schema id {writer} is not an Event schema")
                    fields = read_event(body, with_version=writer == 2)
                    if len(fields) == 4:
                        fields = fields + (None,)
                except AvroReadError as err:
                    code, message = err.code, str(err)
            ids.append(fields[0])
            sources.append(fields[1])
            times.append(fields[2])
            payloads.append(list(fields[3].items()) if fields[3] is not None else None)
            versions.append(fields[4])
            codes.append(code)
            messages.append(message)
        columns = [batch.column(name) for name in passthrough]
        columns += [
            pa.array(ids, pa.string()),
            pa.array(sources, pa.string()),
            pa.array(times, pa.string()),
            pa.array(payloads, map_type),
            pa.array(versions, pa.string()),
            pa.array(codes, pa.string()),
            pa.array(messages, pa.string()),
        ]
        names = list(passthrough) + [
            "event_id", "source", "timestamp", "payload", "version", "error_type", "error_message"
        ]
        yield pa.RecordBatch.from_arrays(columns, names=names)
