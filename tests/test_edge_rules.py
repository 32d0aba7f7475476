"""Rules at the edges of what the inputs allow; all rows here are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from phototags.functions import boxes as bx
from phototags.operators import posts as po
from phototags.operators import sinks
from phototags.streaming import service as svc

POST = '{"id": 7, "id_str": "7", "text": "x", "user": {"screen_name": "a"}}'
VERSIONED = "key string, v_timestamp timestamp, v_partition int, v_offset bigint"


@pytest.mark.parametrize(
    ("value", "error"),
    [(POST, "no_media"), (POST + " \r\n", "no_media"), (POST.replace('"', "'"), "bad_json"), (POST + "}", "bad_json"), (POST + POST, "bad_json"), (POST + ", {}", "bad_json"), (POST + "]", "bad_json")],
)
def test_only_strict_json_objects_are_posts(spark, value, error):
    row = spark.createDataFrame([("t", 0, 1)], "topic string, partition int, offset bigint").select(
        "*", F.lit(None).cast("binary").alias("key"), F.lit(value).cast("binary").alias("value"), F.timestamp_seconds(F.lit(0)).alias("timestamp"))
    assert po.parse_posts(row).first()["error"] == error


def test_far_corners_are_clamped(spark):
    row = spark.range(1).select(bx.snap_low(F.lit(1e12)).alias("low"), bx.snap_high(F.lit(1e12), F.lit(640)).alias("high"), bx.snap_low(F.lit(-1e12)).alias("zero"))
    assert tuple(row.first()) == (2**31 - 1, 640, 0)


def test_record_in_two_batches_has_its_tags_once(spark, scratch):
    out = svc.ServiceTables(os.path.join(scratch, "twice"))
    posts = spark.sql("select 'p' key, timestamp'2026-03-02' v_timestamp, 0 v_partition, 1L v_offset, 'u' user_id, true has_image, true accepted")
    tags = spark.sql("select 'p-0' key, 'p' post_key, timestamp'2026-03-02' v_timestamp, 0 v_partition, 1L v_offset")
    for batch in (0, 1):
        sinks.write_batch(posts, out.posts, batch)
        sinks.write_batch(posts, out.versions, batch)
        sinks.write_batch(tags, out.tags, batch)
    assert svc.read_tags(spark, out).count() == 1
    assert svc.read_posts(spark, out).count() == 1


def test_retry_without_rows_replaces_the_first_attempt(spark, scratch):
    path = os.path.join(scratch, "retry-empty")
    rows = spark.createDataFrame([("a",)], "key string")
    assert sinks.write_batch_unless_empty(rows, path, 3)
    assert not sinks.write_batch_unless_empty(rows.limit(0), path, 3)
    assert sinks.read_dataset(spark, path, "key string").count() == 0


def test_retried_delivery_keeps_what_was_logged(spark, scratch):
    path = os.path.join(scratch, "log")
    replies = spark.createDataFrame([("a", "hello", None), ("b", "hello", None)], "in_reply_to string, status string, image binary")
    svc.deliver(replies, lambda key, status, image: ("sent", 1) if key == "a" else ("failed", None), path, 5)
    svc.deliver(replies.filter("in_reply_to = 'b'"), lambda key, status, image: ("sent", 2), path, 5)
    sent = spark.read.parquet(path).filter("outcome = 'sent'")
    assert sorted(row["in_reply_to"] for row in sent.collect()) == ["a", "b"]
