"""The service's stores: which rows are current, and how rows leave again.

Every store is Parquet in folders by batch (see ``operators.sinks``). The version log, written after a batch's tags
and posts, decides what is current: per post the greatest version, and among the batches that wrote this version one
whose photo was there. So a replay during an outage can't blank a good post. Photos are stored once; posts and replies
name them by a digest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags.operators import posts as po
from phototags.operators import sinks

VERSION = "v_timestamp timestamp, v_partition int, v_offset bigint"
VERSIONS_SCHEMA = f"key string, user_id string, {VERSION}, has_image boolean"
POSTS_SCHEMA = f"key string, {VERSION}, source string, user string, message string, media_url string, accepted boolean, tag_count int, photo_id string"
TAGS_SCHEMA = f"key string, post_key string, n int, class string, score double, x1 int, y1 int, x2 int, y2 int, {VERSION}"
PHOTOS_SCHEMA = "photo_id string, original_image binary, result_image binary"
OUTBOX_SCHEMA = f"in_reply_to string, status string, {VERSION}, photo_id string"
DELIVERY_SCHEMA = "in_reply_to string, sent_at timestamp, attempt int, outcome string, reply_id bigint"
QUARANTINE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key string, user_id string, media_url string, "
    "value binary, reason string, tried_at timestamp"
)
TAKEDOWNS_SCHEMA = "notice_id bigint, kind string, subject string, received_at timestamp, erased_at timestamp"
#: Reasons that a later download may settle.
NO_PHOTO = (po.FETCH_FAILED, po.BAD_IMAGE)


@dataclass
class ServiceTables:
    """Output locations of one deployment of the service."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("versions", "posts", "tags", "photos", "outbox", "quarantine", "delivery_log", "takedowns"):
            return f"{self.root}/{name}"
        raise AttributeError(name)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def current_versions(spark: SparkSession, out: ServiceTables) -> DataFrame:
    """Per post ``key, user_id``, its current version, ``has_image`` and the batch whose rows count. Reads the version log only."""
    rows = sinks.read_dataset(spark, out.versions, VERSIONS_SCHEMA)
    latest = rows.groupBy("key").agg(F.max(F.struct(*sinks.VERSION, "has_image", "batch_id", "user_id")).alias("_r"))
    return without_taken_down(latest.select("key", "_r.*"), takedowns(spark, out))


def _rows_of_current(rows: DataFrame, key: str, spark: SparkSession, out: ServiceTables) -> DataFrame:
    now = current_versions(spark, out).filter("has_image").withColumnRenamed("key", key)
    return rows.join(now, [key, *sinks.VERSION, "batch_id"], "left_semi").drop("batch_id")


def read_posts(spark: SparkSession, out: ServiceTables) -> DataFrame:
    """The current row of every post with a photo. ``accepted`` is false if a box of it has no known class."""
    return _rows_of_current(sinks.read_dataset(spark, out.posts, POSTS_SCHEMA), "key", spark, out)


def read_tags(spark: SparkSession, out: ServiceTables) -> DataFrame:
    """The tags of every post's current version, as the batch that counts wrote them."""
    return _rows_of_current(sinks.read_dataset(spark, out.tags, TAGS_SCHEMA), "post_key", spark, out)


def read_outbox(spark: SparkSession, out: ServiceTables) -> DataFrame:
    """One reply per post, from its greatest version."""
    outbox = sinks.read_dataset(spark, out.outbox, OUTBOX_SCHEMA)
    now = outbox.join(sinks.current_versions(outbox, "in_reply_to"), ["in_reply_to", *sinks.VERSION, "batch_id"], "left_semi")
    return without_taken_down(now.select("in_reply_to", "status", "photo_id"), takedowns(spark, out), key="in_reply_to", user_id=None)


def with_photos(rows: DataFrame, out: ServiceTables) -> DataFrame:
    """Rows with the photo that they name and its annotated copy."""
    photos = sinks.read_dataset(rows.sparkSession, out.photos, PHOTOS_SCHEMA).drop("batch_id")
    return rows.join(photos, "photo_id", "left")


def new_photos(photos: DataFrame, out: ServiceTables, batch_id: int) -> DataFrame:
    """One row per photo that no other batch has stored; of the store, only ids are read."""
    stored = sinks.read_dataset(photos.sparkSession, out.photos, PHOTOS_SCHEMA).filter(F.col("batch_id") != batch_id)
    return photos.select("photo_id", "original_image", "result_image").join(stored.select("photo_id"), "photo_id", "left_anti").dropDuplicates(["photo_id"])


def read_quarantine(spark: SparkSession, out: ServiceTables) -> DataFrame:
    """Each rejected record once. One without a photo leaves when its post has a later version, or has the photo after all."""
    rows = sinks.read_dataset(spark, out.quarantine, QUARANTINE_SCHEMA)
    last = rows.groupBy(*po.RECORD_ID).agg(F.max("batch_id").alias("batch_id"))
    rows = rows.join(last, [*po.RECORD_ID, "batch_id"], "left_semi").dropDuplicates(po.RECORD_ID)
    waiting = F.col("reason").isin(*NO_PHOTO)
    now = current_versions(spark, out).select("key", F.struct(*sinks.VERSION, "has_image").alias("_now"))
    own = F.struct(F.col("timestamp").alias("v_timestamp"), F.col("partition").alias("v_partition"), F.col("offset").alias("v_offset"), F.lit(False).alias("has_image"))
    still = rows.filter(waiting).join(now, "key", "left").filter(F.col("_now").isNull() | (F.col("_now") <= own)).select(rows.columns)
    return rows.filter(~waiting).unionByName(still).drop("batch_id")


def takedowns(spark: SparkSession, out: ServiceTables) -> DataFrame:
    """The log of takedown notices that have been carried out."""
    return sinks.read_dataset(spark, out.takedowns, TAKEDOWNS_SCHEMA)


def without_taken_down(rows: DataFrame, notices: DataFrame, key: str = "key", user_id: str | None = "user_id") -> DataFrame:
    """Rows of posts and accounts that no notice names. Rows without a key or account stay."""
    for kind, column in (("post", key), ("account", user_id)):
        if column:
            subjects = notices.filter(F.col("kind") == kind).select("subject").distinct()
            rows = rows.join(subjects, F.col(column).cast("string") == subjects["subject"], "left_anti")
    return rows


def erase(spark: SparkSession, out: ServiceTables, notices: DataFrame) -> DataFrame:
    """Carry out takedown notices ``(notice_id, kind, subject, received_at)`` and return the whole log of them.

    First the notices are logged: from then on readers leave the posts out and the service turns redeliveries away.
    Then the rows are removed from every store, and photos that nothing names any more go as well. A run that stopped
    half-way is finished by the next one, since every run removes what any logged notice names.
    """
    known = takedowns(spark, out)
    fresh = notices.filter(F.col("kind").isin("post", "account") & F.col("subject").isNotNull()).dropDuplicates(["notice_id"]).join(
        known.select("notice_id"), "notice_id", "left_anti")
    run = (known.agg(F.max("batch_id")).first()[0] or 0) + 1
    sinks.write_batch_unless_empty(fresh.select("notice_id", "kind", "subject", "received_at", F.current_timestamp().alias("erased_at")), out.takedowns, run)
    log = takedowns(spark, out)
    named = {kind: log.filter(F.col("kind") == kind).select(F.col("subject").alias("_gone")).distinct() for kind in ("post", "account")}
    seen = sinks.read_dataset(spark, out.versions, VERSIONS_SCHEMA).select("key", "user_id").unionByName(
        sinks.read_dataset(spark, out.quarantine, QUARANTINE_SCHEMA).select("key", "user_id"))
    by_account = seen.join(named["account"], seen["user_id"] == F.col("_gone"), "left_semi").select(F.col("key").alias("_gone"))

    def noted(keys: DataFrame, name: str) -> DataFrame:
        """The keys, written apart, since the stores that they come from change below."""
        folder = f"{out.root}/_erasing/run-{run}-{name}"
        keys.write.mode("overwrite").parquet(folder)
        return spark.read.schema("_gone string").parquet(folder)

    gone = noted(named["post"].union(by_account).distinct(), "posts")
    for path, key in ((out.tags, "post_key"), (out.posts, "key"), (out.outbox, "in_reply_to"), (out.delivery_log, "in_reply_to"),
                      (out.quarantine, "key"), (out.versions, "key")):
        sinks.remove_rows(spark, path, key, gone)
    used = sinks.read_dataset(spark, out.posts, POSTS_SCHEMA).select("photo_id").unionByName(
        sinks.read_dataset(spark, out.outbox, OUTBOX_SCHEMA).select("photo_id"))
    photos = sinks.read_dataset(spark, out.photos, PHOTOS_SCHEMA).select(F.col("photo_id").alias("_gone"))
    sinks.remove_rows(spark, out.photos, "photo_id", noted(photos.join(used, photos["_gone"] == used["photo_id"], "left_anti").distinct(), "photos"))
    return log.drop("batch_id")


def due_for_retry(spark: SparkSession, out: ServiceTables, host: Column, now: Column, first_wait_seconds: int, per_host: int) -> DataFrame:
    """Quarantined records whose photo should be tried again.

    The wait doubles with each try of a URL. A host gets at most ``per_host`` URLs in one run, the longest due first.
    """
    from pyspark.sql import Window

    tries = sinks.read_dataset(spark, out.quarantine, QUARANTINE_SCHEMA).filter(F.col("reason").isin(*NO_PHOTO)).groupBy("media_url").agg(
        F.count_distinct("batch_id").alias("tries"), F.max("tried_at").alias("last"))
    wait = F.lit(first_wait_seconds) * F.pow(F.lit(2), F.least(F.col("tries"), F.lit(30)) - 1)
    waiting = read_quarantine(spark, out).filter(F.col("reason").isin(*NO_PHOTO))
    urls = tries.join(waiting.select("media_url").distinct(), "media_url").select(
        "media_url", host.alias("_host"), F.timestamp_seconds(F.unix_seconds("last") + wait).alias("due")).filter(F.col("due") <= now)
    turn = F.row_number().over(Window.partitionBy("_host").orderBy("due", "media_url"))
    chosen = urls.withColumn("_turn", turn).filter(F.col("_turn") <= per_host)
    return waiting.join(chosen, "media_url", "left_semi")
