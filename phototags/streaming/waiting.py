"""Posts that wait for their photo: messages and downloads are two streams, joined in event time.

Waiting posts are kept in the state of the join, so a restart finds them in the checkpoint. A matched post is stored
and tagged in the batch that brings its photo. One that waited in vain goes to quarantine, from where
``service.retry_quarantined`` fetches it if the photo comes later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags.operators import media
from phototags.operators import posts as po
from phototags.operators import sinks
from phototags.streaming import service
from phototags.streaming.outputs import ServiceTables

WAITS_SCHEMA = "topic string, partition int, offset long, key string, media_url string, photo_at timestamp"


def await_photos(posts: DataFrame, photos: DataFrame, seconds: int = 30, late: str = "10 minutes", shares: int = 8) -> DataFrame:
    """Streamed posts with ``photo_at``, the time of a photo that came at most ``seconds`` after them, or null.

    A post gets a row for each such photo, or one with null once none can come any more. ``late`` says how far records of
    either stream may lag behind its newest. Of photos, only URL and time are kept, for good, since a photo may be much
    older than the post. The posts of one URL are dealt over ``shares`` tasks.
    """
    waiting = posts.withColumn("_share", F.pmod(F.xxhash64(*po.RECORD_ID), F.lit(shares)).cast("int")).withWatermark("timestamp", late)
    arrived = photos.withWatermark("fetched_at", late).select(
        F.col("media_url").alias("_url"), F.col("fetched_at").alias("photo_at"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("_to"))
    in_time = F.col("photo_at") <= F.col("timestamp") + F.expr(f"INTERVAL {int(seconds)} SECONDS")
    return waiting.join(arrived, (F.col("media_url") == F.col("_url")) & (F.col("_share") == F.col("_to")) & in_time, "left").select(*posts.columns, "photo_at")


def _settle(rows: DataFrame, batch_id: int, side: service.SideInputs, no_photos: service.SideInputs, out: ServiceTables) -> None:
    """Store and tag the matched posts of a batch, quarantine the others, and note how long each waited."""
    rows = rows.persist()
    try:
        # A batch of the join becomes two of the stores: posts with and without a photo.
        for n, (found, inputs) in enumerate(((F.col("photo_at").isNotNull(), side), (F.col("photo_at").isNull(), no_photos))):
            part = rows.filter(found).drop("photo_at").dropDuplicates(po.RECORD_ID)
            if not part.isEmpty():
                service.fan_out(part, 2 * batch_id + n, inputs, out, live=False)
        waits = rows.groupBy(*po.RECORD_ID, "key", "media_url").agg(F.min("photo_at").alias("photo_at"))
        sinks.write_batch_unless_empty(waits, f"{out.root}/waits", batch_id)
    finally:
        rows.unpersist()


def run_to_end(records: DataFrame, fetches: DataFrame, side: service.SideInputs, no_photos: service.SideInputs, out: ServiceTables,
               log_ended: bool = True, **options) -> None:
    """Run the service on everything that both streams hold, each post waiting for its photo.

    ``no_photos`` are the side inputs of posts that waited in vain. Posts still waiting at the end stay in the checkpoint
    for the next run, unless ``log_ended``: then no photo can come for them, and they go to quarantine as well.
    """
    parsed = po.parse_posts(records, keep_value=True)
    posts = po.valid_posts(parsed).filter(F.col("media_url").isNotNull())
    photos = media.decode_bodies(fetches).filter(F.col("error").isNull()).select("media_url", "fetched_at")
    query = (
        await_photos(posts, photos, **options)
        .writeStream.foreachBatch(lambda rows, batch_id: _settle(rows, batch_id, side, no_photos, out))
        .option("checkpointLocation", out.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if log_ended:
        spark = records.sparkSession
        last = spark.read.format("state-metadata").load(out.checkpoint).agg(F.max("maxBatchId")).first()[0]
        if last is not None:
            left = still_waiting(spark, out).select(*parsed.columns, F.lit(None).cast("timestamp").alias("photo_at"))
            # Numbered apart from the stream's own batches, so that a later run replaces none of these rows.
            _settle(left, service.FIRST_RETRY // 2 + last + 1, side, no_photos, out)


def still_waiting(spark: SparkSession, out: ServiceTables) -> DataFrame:
    """The posts that the stopped stream still holds, without those that have their photo."""
    held = spark.read.format("statestore").option("joinSide", "left").load(out.checkpoint).select("value.*")
    # It doesn't matter here how often a record was settled, so the log of all waits isn't grouped.
    settled = sinks.read_dataset(spark, f"{out.root}/waits", WAITS_SCHEMA)
    return held.join(settled, po.RECORD_ID, "left_anti")


def read_waits(spark: SparkSession, out: ServiceTables) -> DataFrame:
    """Each settled record once, with the time of its first photo in time, or null."""
    rows = sinks.read_dataset(spark, f"{out.root}/waits", WAITS_SCHEMA)
    return rows.groupBy(*po.RECORD_ID, "key", "media_url").agg(F.min("photo_at").alias("photo_at"))
