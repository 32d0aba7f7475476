"""Keeping the service's tables right after the fact: late photos, takedowns, exports, detector choice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags.operators import erasure, evaluation, gridmodels, media, stores
from phototags.operators import posts as po
from phototags.plans.inputs import PhotoInputs
from phototags.streaming import service, workdir

#: A photo that arrives within one batch of its post is in time.
BATCH_SECONDS = 30


def late_photo_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts whose photo was not there in time but arrived later, taken out of quarantine by the service.

    First the service meets the posts without their photos and quarantines them; then it retries them with the whole
    fetch log. Returned are the posts that it has stored, with the time of their first good download.
    """
    inputs = PhotoInputs(spark, base_dir)
    good = media.decode_bodies(inputs.fetches).where("error is null").groupBy("media_url").agg(F.min("fetched_at").alias("recovered_at"))
    tries = inputs.fetches.select("media_url", "fetched_at").distinct()
    photos = tries.join(good, "media_url").groupBy("media_url", "recovered_at").agg(F.count_if(F.col("fetched_at") < F.col("recovered_at")).alias("failed_attempts"))
    in_time = F.col("recovered_at") <= F.col("timestamp") + F.make_dt_interval(secs=F.lit(BATCH_SECONDS))
    parsed = po.parse_posts(inputs.messages, keep_value=True)
    waiting = inputs.latest.filter("media_url is not null").join(good, "media_url", "left").where(~F.coalesce(in_time, F.lit(False)))
    missed = parsed.join(waiting.select("key", "timestamp", "partition", "offset"), ["key", "timestamp", "partition", "offset"], "left_semi").select(parsed.columns)

    out = service.ServiceTables(workdir.new_run_dir(spark, "late_photos"))
    tables = [inputs.candidates, inputs.table("class_lines")]
    service.fan_out(missed, 0, service.SideInputs(inputs.fetches.limit(0), *tables, render=False), out, live=False)
    side = service.SideInputs(inputs.fetches, *tables, render=False)
    tomorrow = F.current_timestamp() + F.make_dt_interval(days=F.lit(1))
    service.retry_quarantined(spark, side, out, tomorrow, per_host=2**31 - 1)
    return service.read_posts(spark, out).join(photos, "media_url").select("key", "user", "message", "recovered_at", "failed_attempts")


def takedown_erasure(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Carry out the takedown notices: what was erased from posts, tags, replies and photos.

    The stores without these rows, and a log of the notices, go to ``folder`` or a new one among the session's work
    folders. Photos that another post shows stay.
    """
    inputs = PhotoInputs(spark, base_dir)
    notices, tags, replies = (inputs.table(name) for name in ("takedown_notices", "stored_tags", "reply_log"))
    work, folder = workdir.new_run_dir(spark, "takedown"), folder or workdir.new_run_dir(spark, "stores")
    # Four stores start from the marked posts, so the messages are parsed once and the marks stored.
    erasure.mark_posts(po.valid_posts(po.parse_posts(inputs.messages, all_media=True)), notices).write.parquet(f"{work}/marks")
    marked = spark.read.parquet(f"{work}/marks")
    erasure.items_to_erase(marked, notices, inputs.fetches, tags, replies).write.parquet(f"{work}/items")
    items = spark.read.parquet(f"{work}/items")
    posts = po.to_post_records(inputs.latest)
    stores = {"posts": (posts, "key"), "tags": (tags, "key"), "replies": (replies, "in_reply_to"), "photos": (inputs.fetches, "media_url")}
    erasure.write_remaining(stores, items, notices, folder)
    return items


def tables_in_chosen_format(spark: SparkSession, base_dir: str, formats: tuple[str, ...] = stores.FORMATS) -> DataFrame:
    """The posts table with photos as downloaded, written in each format and read back from there."""
    inputs = PhotoInputs(spark, base_dir)
    photos = media.image_bodies(inputs.fetches).select("media_url", F.col("body").alias("photo"))
    posts = inputs.latest.join(photos, "media_url").select(
        "key", F.lit("twitter").alias("source"), F.col("screen_name").alias("user"), F.col("text").alias("message"), "photo")
    folder = workdir.new_run_dir(spark, "posts")
    first, *others = formats
    stores.write_table(posts, f"{folder}/{first}", first)
    for fmt in others:  # from the first store, so that the posts are worked out once
        stores.write_table(stores.read_table(spark, f"{folder}/{first}", first, posts.schema), f"{folder}/{fmt}", fmt)
    return reduce(DataFrame.union, [
        stores.read_table(spark, f"{folder}/{fmt}", fmt, posts.schema).select(F.lit(fmt).alias("format"), "key", "source", "user", "message", "photo")
        for fmt in formats])


def custom_detector_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boxes that the callers' own detectors find in every downloaded photo; models of the wrong depth are refused."""
    inputs = PhotoInputs(spark, base_dir)
    return gridmodels.run_models(media.image_bodies(inputs.fetches), inputs.table("grid_models"), inputs.table("class_lines").count())


def detector_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average precision per detector and class against the boxes that people marked."""
    inputs = PhotoInputs(spark, base_dir)
    return evaluation.average_precision(inputs.table("eval_detections"), inputs.table("labelled_boxes"))


def score_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score threshold per detector and class that agrees best with the boxes that people marked."""
    inputs = PhotoInputs(spark, base_dir)
    return evaluation.best_thresholds(inputs.table("eval_detections"), inputs.table("labelled_boxes"))


def detector_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the detectors disagree on each photo, to choose what people label next."""
    inputs = PhotoInputs(spark, base_dir)
    return evaluation.disagreement(inputs.table("eval_detections"), inputs.table("labelled_boxes"))
