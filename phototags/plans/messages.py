"""Queries about the message stream itself: quality, delivery and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags import schemas
from phototags.functions import times
from phototags.operators import jsonfields
from phototags.operators import media
from phototags.operators import posts as po
from phototags.operators.sequences import value_changes
from phototags.plans.inputs import PhotoInputs
from phototags.streaming.workdir import new_run_dir


def record_rejects(inputs: PhotoInputs) -> DataFrame:
    """Every distinct record with its final reason, or null when accepted.

    After the message checks, a post's first photo must have a status-200
    download (``fetch_failed``) whose body decodes (``bad_image``).
    """
    records = po.distinct_records(inputs.parsed)
    status = media.fetch_status(inputs.fetches)
    joined = records.join(status, "media_url", "left")
    reason = F.coalesce(
        F.col("error"),
        F.when(~F.coalesce(F.col("any_ok"), F.lit(False)), F.lit(po.FETCH_FAILED)).when(
            ~F.coalesce(F.col("any_image"), F.lit(False)), F.lit(po.BAD_IMAGE)
        ),
    )
    return joined.select(*po.RECORD_ID, "timestamp", "key", "media_url", reason.alias("error"))


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per reason."""
    rejects = record_rejects(PhotoInputs(spark, base_dir)).filter(F.col("error").isNotNull())
    return rejects.groupBy(F.col("error").alias("reason")).agg(F.count("*").alias("records"))


def quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records with the first reason that applies.

    Each reject is written, raw value included, to a quarantine table under
    the work folder; the result is read back from it.
    """
    inputs = PhotoInputs(spark, base_dir)
    rejects = record_rejects(inputs).filter(F.col("error").isNotNull())
    raw = inputs.messages.select(*po.RECORD_ID, "value").dropDuplicates(po.RECORD_ID)
    path = f"{new_run_dir(spark, 'message_quarantine')}/quarantine"
    rejects.join(raw, po.RECORD_ID).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*po.RECORD_ID, "error")


def parse_post_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct record parsed with the fixed post schema, with its parse error."""
    parsed = po.distinct_records(PhotoInputs(spark, base_dir).parsed)
    ok = F.col("error").isNull()

    def field(name):
        return F.when(ok, F.col(name)).alias(name)

    return parsed.select(
        *po.RECORD_ID,
        field("id"),
        field("id_str"),
        field("text"),
        field("screen_name"),
        field("media_count"),
        "error",
    )


def first_media_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """First attached photo URL of each valid post record (null without one)."""
    valid = po.distinct_records(PhotoInputs(spark, base_dir).valid)
    return valid.select("partition", "offset", "key", "media_url")


def hourly_post_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker hour: distinct records, valid posts among them, and those with an image."""
    inputs = PhotoInputs(spark, base_dir)
    records = po.distinct_records(inputs.parsed)
    urls = inputs.image_urls.select("media_url", F.lit(True).alias("_img"))
    joined = records.join(urls, "media_url", "left")
    valid = po.is_valid_post()
    return joined.groupBy(times.hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count("*").alias("records"),
        F.count(F.when(valid, True)).alias("valid"),
        F.count(F.when(valid & F.col("_img").isNotNull(), True)).alias("with_image"),
    )


def _delays(inputs: PhotoInputs) -> DataFrame:
    valid = po.distinct_records(inputs.valid)
    return valid.select(
        "partition",
        "offset",
        "key",
        "timestamp",
        F.col("created_at").alias("created"),
        times.seconds_between(F.col("timestamp"), F.col("created_at")).alias("delay_seconds"),
    )


def late_arrival_report(spark: SparkSession, base_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Delay from creation to broker time per valid record, flagging late ones."""
    delays = _delays(PhotoInputs(spark, base_dir))
    return delays.select(
        "partition",
        "offset",
        "key",
        "created",
        "delay_seconds",
        (F.col("delay_seconds") > late_after_seconds).alias("late"),
    )


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of delivery delay per broker hour."""
    delays = _delays(PhotoInputs(spark, base_dir))
    q = F.percentile_approx("delay_seconds", [0.5, 0.95, 0.99], 10000)
    return delays.groupBy(times.hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count("*").alias("records"), q.alias("_q")
    ).select(
        "hour",
        "records",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post keys delivered more than once, and whether the copies were edited.

    Values are compared through a SHA-256 digest, so only digests shuffle.
    """
    inputs = PhotoInputs(spark, base_dir)
    digests = inputs.messages.select(*po.RECORD_ID, F.sha2(F.col("value"), 256).alias("value_sha256"))
    rows = inputs.valid.select(*po.RECORD_ID, "key").join(digests.dropDuplicates(po.RECORD_ID), po.RECORD_ID)
    per_key = rows.groupBy("key").agg(
        F.count("*").alias("_rows"),
        F.count_distinct("topic", "partition", "offset").alias("deliveries"),
        F.count_distinct("value_sha256").alias("distinct_values"),
    )
    # Identical replays are the rows beyond the first per (topic, partition, offset).
    return per_key.filter(F.col("deliveries") >= 2).select(
        "key",
        "deliveries",
        (F.col("_rows") - F.col("deliveries")).alias("replays"),
        "distinct_values",
        (F.col("distinct_values") > 1).alias("edited"),
    )


def latest_post_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version of each post key, with the number of versions seen."""
    valid = PhotoInputs(spark, base_dir).valid
    latest = po.latest_versions(valid, ["text", "screen_name"], count_versions=True)
    return latest.select("key", "text", "screen_name", "versions", "timestamp")


def stream_offset_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records read, offset range, restart position and gaps."""
    msgs = PhotoInputs(spark, base_dir).messages
    per = msgs.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return per.select(
        "topic",
        "partition",
        "records",
        "first_offset",
        "last_offset",
        (F.col("last_offset") + 1).alias("next_offset"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
    )


def unsafe_media_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct first photo URLs of valid posts that must not be fetched, with why."""
    urls = PhotoInputs(spark, base_dir).valid.select("media_url").filter(F.col("media_url").isNotNull()).distinct()
    return urls.select("media_url", media.unsafe_reason(F.col("media_url")).alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def approx_heavy_accounts(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Accounts sending at least ``min_share`` of all valid post records.

    Per-account counts aggregate map-side, so the busiest account costs no
    more than any other; the total is a scalar subquery, not a join.
    """
    records = po.distinct_records(PhotoInputs(spark, base_dir).valid)
    counts = records.groupBy("user_id").agg(F.count("*").alias("records"))
    total = records.select(F.count("*")).scalar()
    return counts.select("user_id", "records", (F.col("records") / total).alias("share")).filter(
        F.col("share") >= min_share
    )


def approx_distinct_media_per_hour(spark: SparkSession, base_dir: str, lg_k: int = 12) -> DataFrame:
    """Distinct first photo URLs per broker hour, from mergeable HLL sketches."""
    valid = PhotoInputs(spark, base_dir).valid
    # The sketch skips empty strings, but '' is a URL text to count; a 64-bit
    # hash of the text keeps it (nulls stay null and are skipped).
    url = F.when(F.col("media_url").isNotNull(), F.xxhash64("media_url"))
    return valid.groupBy(times.hour_of(F.col("timestamp")).alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(url, lg_k)).alias("urls")
    )


def account_rename_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screen-name changes per account in broker order, case-only changes included."""
    valid = PhotoInputs(spark, base_dir).valid
    changes = value_changes(
        valid.select("user_id", "screen_name", "timestamp", "partition", "offset"),
        key="user_id",
        order=["timestamp", "partition", "offset"],
        value="screen_name",
        bucket=times.hour_of(F.col("timestamp")),
    )
    return changes.select("user_id", "screen_name", F.col("timestamp").alias("first_seen"))


def hot_image_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Photo URLs shared by two or more posts: posts, distinct authors, first seen."""
    latest = PhotoInputs(spark, base_dir).latest.filter(F.col("media_url").isNotNull())
    per_url = latest.groupBy("media_url").agg(
        F.count("*").alias("posts"),
        F.count_distinct("user_id").alias("users"),
        F.min("timestamp").alias("first_seen"),
    )
    return per_url.filter(F.col("posts") >= 2)


def message_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field that messages hold, by JSON type: in how many records, and since and until when."""
    records = PhotoInputs(spark, base_dir).messages.select(*po.RECORD_ID, "timestamp", "value")
    return jsonfields.profile_fields(po.distinct_records(records))


def message_schema_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that come in another type than the service expects, so that a change of the format is noticed."""
    return jsonfields.schema_departures(message_field_profile(spark, base_dir), schemas.POST_ID_AND_FIELDS)
