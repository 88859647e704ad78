"""Reading the landed tables and the message topic, in batch or as a stream.

Every read names its schema explicitly: nothing is inferred, a ``date``
partition column stays text, and a stream can start on an empty folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of a landed table: ``<root>/<name>.parquet`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one landed table ``<root>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether there is a file or folder (or, if asked, a folder) at ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and (not folder or fs.getFileStatus(hpath).isDirectory())


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a landed table; new files become new micro-batches.

    A table stored as a folder of files is read as that folder; a table stored
    as a single file is read from its parent folder with a file-name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if exists(spark, path, folder=True):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def topic_scan(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The topic as a broker source delivers it, plus ``keep`` columns: null (tombstone) values skipped."""
    return messages.where(F.col("value").isNotNull()).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", *keep
    )


def read_topic(
    spark: SparkSession,
    root: str | None = None,
    *,
    stream: bool = False,
    kafka_servers: str | None = None,
    topics: str | None = None,
    max_files_per_trigger: int | None = None,
    tombstones: bool = False,
    landing_time: bool = False,
) -> DataFrame:
    """Read the message topic with the broker source schema.

    With ``kafka_servers`` the Kafka source is used (it needs the connector on
    the classpath); a batch starts at the earliest offsets, a stream starts at
    the offsets its checkpoint committed, or else at the earliest. Without a
    broker, the landed ``topic_messages`` table under ``root`` stands in.
    Records with a null value are skipped unless ``tombstones`` asks for them.
    ``landing_time`` adds ``landed_at`` to a stream: when the record's file landed,
    or the broker time of a broker's record.
    """
    if kafka_servers:
        reader = spark.readStream if stream else spark.read
        records = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topics or "iot_simulator,rest_api,websocket")
            .option("startingOffsets", "earliest")
            .load()
        )
    elif stream:
        records = read_table_stream(spark, root, "topic_messages", max_files_per_trigger)
    else:
        records = read_table(spark, root, "topic_messages")
    if landing_time:
        clock = "timestamp" if kafka_servers else "_metadata.file_modification_time"
        records = records.withColumn("landed_at", F.col(clock))
    return records if tombstones else topic_scan(records, ("landed_at",) if landing_time else ())
