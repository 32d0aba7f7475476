"""Streaming sources for post messages.

Production reads a Kafka topic; replays and tests read a folder of message
files with the same record schema.  Either way the schema is declared, never
inferred, and intake per trigger is capped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags import schemas
from phototags.functions import times
from phototags.sources.tables import table_path

CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
CHECKPOINTING = "org.apache.spark.sql.execution.streaming.checkpointing"


def intake_cap(partitions: int, interval_seconds: int, per_second: int = 1) -> int:
    """Records allowed per trigger: ``per_second`` per partition over one interval."""
    return max(1, partitions * interval_seconds * per_second)


def session_for_small_triggers(spark: SparkSession) -> SparkSession:
    """A session whose streams spend little on each trigger, for replays that take very many of them.

    By default the file source rewrites its list of all files read so far every 10 triggers, which grows with the square
    of the log, and checkpoints go through Hadoop's FileContext, which starts several processes per file on local disks.
    A checkpoint file manager that the deployment has chosen is kept.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "1000")
    if not session.conf.get(CHECKPOINT_FILES, ""):
        session.conf.set(CHECKPOINT_FILES, f"{CHECKPOINTING}.FileSystemBasedCheckpointFileManager")
    return session


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic; a checkpoint, when present, decides where to resume.

    Needs the Kafka connector on the classpath.  ``starting_offsets`` only
    applies to a query with no checkpoint yet.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*schemas.MESSAGE_RECORD.fieldNames())


def read_message_files(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Stream message records from files in ``path`` (one record per row)."""
    reader = spark.readStream.format(fmt).schema(schemas.MESSAGE_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path)


def read_stored_log_as_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = 64) -> DataFrame:
    """The stored message log (``post_messages``) of a folder, read as a stream.

    The log may be one file or a folder of part files; a trigger takes ``max_files_per_trigger`` of them, or all.
    """
    # The file source takes a plain path for a folder; a pattern may match either.
    pattern = table_path(base_dir, "post_message[s]")
    return read_message_files(spark, pattern, max_files_per_trigger=max_files_per_trigger)


def read_stored_fetches_as_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored download log (``media_fetches``) of a folder, read as a stream."""
    pattern = table_path(base_dir, "media_fetche[s]")
    return spark.readStream.schema(schemas.MEDIA_FETCH).parquet(pattern)


def land_messages(messages: DataFrame, path: str, records_per_file: int) -> None:
    """Export a stored message log as a replayable file stream.

    Rows are grouped by stream partition and written in offset order, at
    most ``records_per_file`` per file, so a file source reading
    ``partitions`` files per trigger never takes more than
    ``partitions * records_per_file`` records in one trigger.
    """
    (
        messages.repartition("partition")
        .sortWithinPartitions("partition", "offset")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", str(records_per_file))
        .parquet(path)
    )


def land_for_replay(messages: DataFrame, path: str, records_per_file: int, files_per_trigger: int = 4, triggers: int = 12) -> int:
    """Export a stored message log as files to stream again; returns how many of them a trigger should take.

    A trigger costs some seconds whatever it reads. So a log that would need more than ``triggers`` of them gets larger
    files, and more per trigger once files hold 250,000 records.
    """
    records = messages.count()
    files = max(1, min(math.ceil(records / records_per_file), files_per_trigger * triggers), math.ceil(records / 250_000))
    messages.repartitionByRange(files, "offset", "partition").write.mode("errorifexists").parquet(path)
    return max(files_per_trigger, math.ceil(files / triggers))


def land_by_day(records: DataFrame, path: str) -> DataFrame:
    """Store records by broker day and read them back with ``day``, its first second (UTC).

    Whoever filters by ``day`` opens the files of that day alone.
    """
    dated = records.withColumn("day", F.unix_seconds(times.floor_to(F.col("timestamp"), 86400)))
    dated.write.mode("errorifexists").partitionBy("day").parquet(path)
    return records.sparkSession.read.schema(dated.schema).parquet(path)


def decoded_records(records: DataFrame) -> DataFrame:
    """Record key and value as text, invalid UTF-8 replaced with U+FFFD."""
    from phototags.functions import text as tx

    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        tx.utf8_text(F.col("key")).alias("key_text"),
        tx.utf8_text(F.col("value")).alias("value_text"),
    )
