"""The photo-tagging service as a Structured Streaming job.

Messages stream in (Kafka, or files for replays).  Each micro-batch is
parsed, enriched once, persisted, and fanned out to the outputs in a fixed
order: tags, then posts, then the quarantine of rejected records, and the
reply outbox last (live runs only).  Writes are idempotent per batch (see
``operators.sinks``), and the stream's checkpoint records what was read, so
a restart neither skips nor duplicates records.

Enrichment looks photos up in side inputs: the fetch log (which URLs have a
decodable download) and the detector's output (kept boxes per image).  Both
are per-URL tables computed once per service start and persisted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phototags.operators import classes as cl
from phototags.operators import detections as det
from phototags.operators import inference as inf
from phototags.operators import media
from phototags.operators import photofiles
from phototags.operators import pixels
from phototags.operators import posts as po
from phototags.operators import replies as rp
from phototags.operators import sinks
from phototags.sources import tables
from phototags.streaming import outputs, windows, workdir
from phototags.streaming.outputs import ServiceTables, read_outbox, read_posts, read_tags

POST_FIELDS = ["topic", "id", "text", "screen_name", "user_id", "media_count", "media_url"]


def version_cols() -> list:
    """The record's version (broker timestamp, partition, offset) as stored columns."""
    return [
        F.col("timestamp").alias("v_timestamp"),
        F.col("partition").alias("v_partition"),
        F.col("offset").alias("v_offset"),
    ]


class SideInputs:
    """Per-URL lookups the enrichment joins against.

    ``fetch_status``: media_url, any_ok, any_image.
    ``image_boxes``: media_url, boxes (kept, named, in tag order), bad_class.
    ``photos(accepted)``: original and annotated PNG per URL, when rendering.
    """

    def __init__(
        self,
        fetches: DataFrame,
        candidates: DataFrame,
        class_lines: DataFrame,
        reply_log: DataFrame | None = None,
        render: bool = True,
    ):
        self.fetches = fetches
        self.class_lines = class_lines
        self.render = render
        self.colors = cl.palette_dict(class_lines) if render else {}
        self.fetch_status = media.fetch_status(fetches)
        self.image_boxes = det.kept_boxes_per_image(candidates, cl.class_names(class_lines)).select(
            "media_url", "boxes", "bad_class"
        )
        self.reply_log = reply_log
        self._cached: list[DataFrame] = []

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str, render: bool = True) -> "SideInputs":
        return cls(
            tables.read_table(spark, base_dir, "media_fetches"),
            tables.read_table(spark, base_dir, "detector_candidates"),
            tables.read_table(spark, base_dir, "class_lines"),
            tables.read_table(spark, base_dir, "reply_log"),
            render=render,
        )

    def photos(self, accepted: DataFrame) -> DataFrame:
        """Original and annotated PNG per photo URL of ``accepted`` posts, drawn once per URL.

        Only the batch's URLs are looked up in the fetch log, so bodies of
        other photos are neither decoded nor moved.
        """
        per_url = accepted.select("media_url", "boxes").dropDuplicates(["media_url"])
        bodies = media.image_bodies(self.fetches.join(per_url.select("media_url"), "media_url", "left_semi"))
        return pixels.render_photos(per_url.join(bodies.select("media_url", "body"), "media_url"), self.colors)

    def url_facts(self, urls: DataFrame) -> DataFrame:
        """Per URL of the batch: any_ok, any_image, boxes, bad_class (nulls when unknown)."""
        return urls.join(self.fetch_status, "media_url", "left").join(self.image_boxes, "media_url", "left")

    def end_batch(self) -> None:
        """Nothing is held per batch when photos come from a stored log."""

    def persist(self) -> "SideInputs":
        for df in (self.fetch_status, self.image_boxes):
            df.persist(StorageLevel.MEMORY_AND_DISK)
            self._cached.append(df)
        return self

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def answered(self) -> DataFrame | None:
        return None if self.reply_log is None else rp.answered_posts(self.reply_log)


class LiveSideInputs:
    """Side inputs of the live service: each batch's photos are downloaded and scored.

    Per micro-batch, the distinct photo URLs are fetched once on the executors
    (behind the URL rules, with the fetcher's timeout and size cap), decoded,
    run through the caller's detector and reduced to kept, named boxes.  The
    downloads are persisted for the batch, so scoring and drawing share them,
    and released when the batch ends.
    """

    def __init__(
        self,
        class_lines: DataFrame,
        anchor_lines: DataFrame,
        spec: inf.ModelSpec,
        fetcher=None,
        reply_log: DataFrame | None = None,
        render: bool = True,
    ):
        self.class_list = cl.class_names(class_lines)
        self.anchors = cl.parse_anchor_lines(anchor_lines).filter(
            (F.col("model") == spec.name) & F.col("error").isNull()
        )
        self.spec = spec
        self.fetcher = fetcher
        self.reply_log = reply_log
        self.render = render
        self.colors = cl.palette_dict(class_lines) if render else {}
        self._batch: list[DataFrame] = []
        self._bodies: DataFrame | None = None
        self._folder: str | None = None  # this batch's own, for photos on their way to PNG

    def url_facts(self, urls: DataFrame) -> DataFrame:
        fetched = media.fetch_media(urls, self.fetcher).persist(StorageLevel.MEMORY_AND_DISK)
        images = media.image_bodies(fetched).persist(StorageLevel.MEMORY_AND_DISK)
        self._folder = workdir.new_run_dir(urls.sparkSession, "photos")
        bodies = photofiles.as_png(images, self._folder).persist(StorageLevel.MEMORY_AND_DISK)
        self._batch += [fetched, images, bodies]
        self._bodies = bodies
        status = fetched.groupBy("media_url").agg(F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("any_ok"))
        found = inf.detect(bodies, self.spec, self.anchors, self.class_list).select("media_url", "boxes", "bad_class")
        known = bodies.select("media_url", F.lit(True).alias("any_image"))
        return (
            urls.join(status, "media_url", "left")
            .join(known, "media_url", "left")
            .join(found, "media_url", "left")
        )

    def photos(self, accepted: DataFrame) -> DataFrame:
        per_url = accepted.select("media_url", "boxes").dropDuplicates(["media_url"])
        return pixels.render_photos(per_url.join(self._bodies.select("media_url", "body"), "media_url"), self.colors)

    def end_batch(self) -> None:
        for df in self._batch:
            df.unpersist()
        self._batch.clear()
        if self._bodies is not None:
            spark = self._bodies.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._bodies = self._folder = None

    def answered(self) -> DataFrame | None:
        return None if self.reply_log is None else rp.answered_posts(self.reply_log)


@dataclass
class BatchOutputs:
    """What one micro-batch produces, before writing."""

    photos: DataFrame
    tags: DataFrame
    posts: DataFrame
    versions: DataFrame
    replies: DataFrame
    rejects: DataFrame
    held: list[DataFrame]  # persisted for the batch; to be released after the writes


def enrich(parsed: DataFrame, side: SideInputs) -> BatchOutputs:
    """Everything a batch of parsed records contributes to the outputs.

    ``parsed`` is the output of ``parse_posts(..., keep_value=True)``.
    """
    valid = po.valid_posts(parsed)
    latest = po.latest_versions(valid, POST_FIELDS)
    if side.render:
        # Read twice: for the photos to draw, and for the posts that name these photos.
        latest = latest.persist(StorageLevel.MEMORY_AND_DISK)
    urls = valid.select("media_url").filter(F.col("media_url").isNotNull()).distinct()
    facts = side.url_facts(urls).persist(StorageLevel.MEMORY_AND_DISK)
    boxes_type = facts.schema["boxes"].dataType
    looked_up = latest.join(facts, "media_url", "left").select(
        *latest.columns,
        F.coalesce("any_ok", F.lit(False)).alias("any_ok"),
        F.coalesce("any_image", F.lit(False)).alias("has_image"),
        F.coalesce("boxes", F.array().cast(boxes_type)).alias("boxes"),
        F.coalesce("bad_class", F.lit(False)).alias("bad_class"),
    )
    accepted = looked_up.filter(F.col("has_image") & ~F.col("bad_class"))
    if side.render:
        photos = side.photos(accepted)
    else:
        photos = accepted.select(
            "media_url", F.lit(None).cast("binary").alias("original_image"), F.lit(None).cast("binary").alias("result_image")
        ).limit(0)
    photos = photos.withColumn("photo_id", F.sha2(F.concat("original_image", "result_image"), 256)).persist(StorageLevel.MEMORY_AND_DISK)
    # Everything below reads this one enriched frame, so it is computed once
    # per batch and shared by every output; ``fan_out`` releases it.
    looked_up = looked_up.join(photos.select("media_url", "photo_id"), "media_url", "left").persist(StorageLevel.MEMORY_AND_DISK)
    accepted = looked_up.filter(F.col("has_image") & ~F.col("bad_class"))

    versions = looked_up.select("key", F.col("user_id").cast("string").alias("user_id"), *version_cols(), "has_image")
    posts = looked_up.filter("has_image").select(
        "key",
        *version_cols(),
        F.lit("twitter").alias("source"),
        F.col("screen_name").alias("user"),
        F.col("text").alias("message"),
        "media_url",
        (~F.col("bad_class")).alias("accepted"),
        F.size("boxes").alias("tag_count"),
        "photo_id",
    )
    exploded = det.explode_boxes(
        accepted.select(F.col("key").alias("post_key"), *version_cols(), "boxes"),
        ["post_key", "v_timestamp", "v_partition", "v_offset"],
    )
    tags = exploded.select(
        F.concat_ws("-", "post_key", F.col("n").cast("string")).alias("key"),
        "post_key",
        "n",
        "class",
        F.col("score").cast("double").alias("score"),
        "x1",
        "y1",
        "x2",
        "y2",
        "v_timestamp",
        "v_partition",
        "v_offset",
    )
    replies = rp.outbox_replies(accepted).join(
        accepted.select(F.col("key").alias("in_reply_to"), *version_cols(), "photo_id"),
        "in_reply_to",
    )
    answered = side.answered()
    if answered is not None:
        replies = replies.join(answered, "in_reply_to", "left_anti")

    failed = parsed.filter(~(po.is_valid_post() & F.col("media_url").isNotNull())).withColumn("reason", F.col("error"))
    photo_error = F.when(~F.coalesce("any_ok", F.lit(False)), F.lit(po.FETCH_FAILED)).when(
        ~F.coalesce("any_image", F.lit(False)), F.lit(po.BAD_IMAGE))
    unnamed = looked_up.filter(F.col("has_image") & F.col("bad_class")).select(*po.RECORD_ID, F.lit("bad_class").alias("_unnamed"))
    # Only records that name a photo meet the lookups; the others have no URL, and would all meet in one task.
    tried = parsed.filter(po.is_valid_post() & F.col("media_url").isNotNull()).join(
        facts.select("media_url", "any_ok", "any_image"), "media_url", "left"
    ).join(unnamed, po.RECORD_ID, "left").withColumn("reason", F.coalesce(photo_error, "_unnamed"))
    rejects = failed.select(*parsed.columns, "reason").unionByName(tried.select(*parsed.columns, "reason")).filter(
        F.col("reason").isNotNull()
    ).select(*po.RECORD_ID, "timestamp", "key", F.col("user_id").cast("string").alias("user_id"), "media_url", "value", "reason",
             F.current_timestamp().alias("tried_at"))
    return BatchOutputs(photos, tags, posts, versions, replies, rejects, [looked_up, facts, photos, latest])


Sender = Callable[[str, str, bytes | None], tuple[str, int | None]]


def deliver(replies: DataFrame, sender: Sender, log_path: str, batch_id: int) -> None:
    """Send each reply from the executors and log every outcome.

    ``sender(in_reply_to, status, image)`` returns (outcome, reply_id).  The
    log only ever grows: a retried batch keeps what its first attempt logged
    and sends the rest; replies carry the post key so a
    receiver can drop duplicates.
    """
    import pandas as pd

    def send(batches):
        for pdf in batches:
            out = []
            for key, status, image in zip(pdf["in_reply_to"], pdf["status"], pdf["image"]):
                try:
                    outcome, reply_id = sender(key, status, image)
                except Exception:
                    outcome, reply_id = "failed", None
                out.append((key, pd.Timestamp.now(tz="UTC"), 1, outcome, reply_id))
            yield pd.DataFrame(out, columns=["in_reply_to", "sent_at", "attempt", "outcome", "reply_id"])

    logged = replies.select("in_reply_to", "status", "image").mapInPandas(
        send, "in_reply_to string, sent_at timestamp, attempt int, outcome string, reply_id bigint"
    )
    sinks.append_batch(logged, log_path, batch_id)


def fan_out(
    parsed_batch: DataFrame,
    batch_id: int,
    side: SideInputs,
    out: ServiceTables,
    live: bool = True,
    sender: Sender | None = None,
    skip_empty: bool = True,
    observer: Callable[[str, int], None] | None = None,
) -> None:
    """Enrich one micro-batch once and write tags, posts, rejects, then replies."""
    spark = parsed_batch.sparkSession
    batch = outputs.without_taken_down(parsed_batch, outputs.takedowns(spark, out)).persist(StorageLevel.MEMORY_AND_DISK)
    result = None
    try:
        # Several stages start on the batch at the same time. If it isn't stored by then, each executor parses it anew.
        batch.count()
        result = enrich(batch, side)
        sinks.write_batch_unless_empty(outputs.new_photos(result.photos, out, batch_id), out.photos, batch_id)
        order = [
            ("tags", result.tags, out.tags),
            ("posts", result.posts, out.posts),
            ("versions", result.versions, out.versions),  # from here on, readers see the batch
            ("rejects", result.rejects, out.quarantine),
        ]
        if live:
            order.append(("replies", result.replies, out.outbox))
        for name, df, path in order:
            if skip_empty:
                wrote = sinks.write_batch_unless_empty(df, path, batch_id)
            else:
                sinks.write_batch(df, path, batch_id)
                wrote = True
            if observer is not None and wrote:
                observer(name, batch_id)
        if live and sender is not None:
            sent = sinks.read_dataset(spark, out.delivery_log, outputs.DELIVERY_SCHEMA)
            pending = read_outbox(spark, out).join(rp.answered_posts(sent), "in_reply_to", "left_anti")
            with_images = outputs.with_photos(pending, out).withColumnRenamed("result_image", "image")
            deliver(with_images, sender, out.delivery_log, batch_id)
    finally:
        for held in result.held if result is not None else []:
            held.unpersist()
        side.end_batch()
        batch.unpersist()


def start(
    records: DataFrame,
    side: SideInputs,
    out: ServiceTables,
    live: bool = True,
    trigger_interval: str | None = "30 seconds",
    sender: Sender | None = None,
    observer: Callable[[str, int], None] | None = None,
    redelivery_hours: int | None = None,
) -> StreamingQuery:
    """Start the service on a stream of message records.

    ``trigger_interval=None`` processes everything available and stops
    (backfills and replays); otherwise batches run on a processing-time
    trigger.  A replay (``live=False``) fills the tables but never replies.
    With ``redelivery_hours``, a post that comes again so soon is dropped before its photo is fetched and scored; edits
    within that time are dropped too.
    """
    parsed = po.parse_posts(records, keep_value=True)
    if redelivery_hours is not None:
        parsed = windows.drop_redelivered(parsed, redelivery_hours)
    writer = (
        parsed.writeStream.option("checkpointLocation", out.checkpoint)
        .foreachBatch(lambda df, bid: fan_out(df, bid, side, out, live, sender, True, observer))
    )
    writer = writer.trigger(availableNow=True) if trigger_interval is None else writer.trigger(
        processingTime=trigger_interval
    )
    return writer.start()


def run_to_end(records: DataFrame, side: SideInputs, out: ServiceTables, live: bool = True, **kw) -> None:
    """Process all available records, then stop."""
    query = start(records, side, out, live=live, trigger_interval=None, **kw)
    query.awaitTermination()


#: Batches of retried records are numbered from here on, apart from the stream's own. Folder names are read as 32-bit numbers.
FIRST_RETRY = 1 << 30


def retry_quarantined(
    spark: SparkSession,
    side: SideInputs | LiveSideInputs,
    out: ServiceTables,
    now: Column | None = None,
    first_wait_seconds: int = 60,
    per_host: int = 1000,
    live: bool = False,
    sender: Sender | None = None,
) -> int:
    """Run quarantined posts whose photo is due for another try through the service; returns how many records those are.

    Posts whose photo is there now are stored with their tags, and so leave quarantine. The others stay, and wait twice
    as long. Only one writer may work on the tables at a time, so call this between batches or with the stream stopped.
    """
    due = outputs.due_for_retry(spark, out, media.host_of(F.col("media_url")), now if now is not None else F.current_timestamp(), first_wait_seconds, per_host)
    records = due.select(*po.RECORD_ID, "timestamp", F.lit(None).cast("binary").alias("key"), "value").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = records.count()
        if n:
            last = sinks.read_dataset(spark, out.versions, outputs.VERSIONS_SCHEMA).agg(F.max("batch_id")).first()[0]
            fan_out(po.parse_posts(records, keep_value=True), max(FIRST_RETRY, (last or 0) + 1), side, out, live, sender)
    finally:
        records.unpersist()
    return n


def merge_small_batches(spark: SparkSession, out: ServiceTables) -> list[str]:
    """Merge the stores' batches into few files, all but the newest; returns the stores in which there were any.

    The newest batch of the stream, and that of the retries, may be written again after a failure. Only one writer may
    work on the tables at a time, so call this between batches or with the stream stopped.
    """
    number = F.col("batch_id")
    log = sinks.read_dataset(spark, out.versions, outputs.VERSIONS_SCHEMA)
    stream, retries = log.agg(F.max(F.when(number < FIRST_RETRY, number)), F.max(F.when(number >= FIRST_RETRY, number))).first()
    closed = [(0, stream or 0), (FIRST_RETRY, retries or FIRST_RETRY)]
    stores = ("photos", "tags", "posts", "versions", "quarantine", "outbox")
    return [name for name in stores if sinks.merge_batches(spark, getattr(out, name), closed)]
