"""Readers for the stored inputs of the service.

A folder holds one Parquet dataset per input: ``post_messages`` (the message
log), ``media_fetches`` (the photo download log), ``detector_candidates``
(full-model boxes), ``head_outputs`` (tiny-model grid rows), ``class_lines``,
``anchor_lines``, ``reply_log`` and ``stored_tags``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phototags import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored message log with the stream's declared record schema."""
    return spark.read.schema(schemas.MESSAGE_RECORD).parquet(table_path(base_dir, "post_messages"))


def read_post_files(spark: SparkSession, path: str) -> DataFrame:
    """One-line JSON posts from text files, shaped like stream records.

    Used for backfills from exported files: each line becomes a record whose
    ``value`` is the line's bytes; topic, partition and offset come from the
    file name and line position so that records stay addressable.
    """
    from pyspark.sql import functions as F

    lines = spark.read.text(path).withColumn("file", F.input_file_name())
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("file").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def read_image_files(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Photos stored as files, decoded by Spark's ``image`` source (batch or stream).

    Returns origin, width, height, channels and error: ``bad_image`` for a
    file the source could not decode (it reports width -1).  The source
    yields BGR pixel bytes in ``image.data`` for callers that need them.
    """
    from pyspark.sql import functions as F

    if stream:
        from pyspark.sql import types as T

        frame = spark.readStream.format("image").schema(T.StructType([T.StructField("image", schemas.IMAGE)])).load(path)
    else:
        frame = spark.read.format("image").option("dropInvalid", "false").load(path)
    img = F.col("image")
    ok = img["width"] >= 0
    return frame.select(
        img["origin"].alias("origin"),
        F.when(ok, img["width"]).alias("width"),
        F.when(ok, img["height"]).alias("height"),
        F.when(ok, img["nChannels"]).alias("channels"),
        F.when(~ok, F.lit("bad_image")).alias("error"),
    )
