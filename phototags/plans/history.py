"""Jobs that work on what has happened over time: table history, reply hand-outs and downloads after an outage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phototags.functions import times
from phototags.operators import media
from phototags.operators import posts as po
from phototags.plans.inputs import PhotoInputs
from phototags.streaming import workdir

HOUR = 3600
#: When the downloads that ``catch_up_downloads`` plans can start again.
BACK_AT = "2026-03-05 00:00:00 UTC"


def posts_table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state that each post's row has had: what the posts table held at t has ``valid_from <= t < valid_to``."""
    inputs = PhotoInputs(spark, base_dir)
    records = po.distinct_records(inputs.valid).join(inputs.image_urls.select("media_url"), "media_url", "left_semi")
    by_time = Window.partitionBy("key").orderBy("timestamp", "partition", "offset")
    content = F.struct("screen_name", "text")
    opened = records.select("key", "screen_name", "text", "timestamp", "partition", "offset", F.lag(content).over(by_time).alias("_before")).filter(
        F.col("_before").isNull() | ~content.eqNullSafe(F.col("_before")))
    return opened.select(
        "key", F.row_number().over(by_time).alias("version"), F.col("screen_name").alias("user"), F.col("text").alias("message"),
        F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(by_time).alias("valid_to"))


def _next_hour(time: Column) -> Column:
    return times.floor_to(time, HOUR) + F.make_dt_interval(hours=F.lit(1))


def reply_delivery_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a sender that comes every full hour is handed: replies that are new or failed since its last visit.

    The past is one row per reply and hour in which something happened to it, so a visit needs no earlier log rows.
    """
    inputs = PhotoInputs(spark, base_dir)
    tagged = inputs.table("stored_tags").select(F.col("post_key").alias("key")).distinct()
    arrived = inputs.valid.groupBy("key").agg(F.min("timestamp").alias("_t")).join(tagged, "key", "left_semi")
    sent = F.coalesce(F.col("outcome") == "sent", F.lit(False))
    log = inputs.table("reply_log").select(F.col("in_reply_to").alias("key"), _next_hour(F.col("sent_at")).alias("run_at"), (~sent).alias("due"), sent.alias("sent"), "attempt")
    news = arrived.select("key", _next_hour(F.col("_t")).alias("run_at"), F.lit(True).alias("due"), F.lit(False).alias("sent"), F.lit(None).cast("int").alias("attempt"))
    hours = news.unionByName(log.join(arrived, "key", "left_semi")).groupBy("key", "run_at").agg(*[F.max(c).alias(c) for c in ("due", "sent", "attempt")])
    so_far = Window.partitionBy("key").orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    visits = hours.select("run_at", F.col("key").alias("in_reply_to"), "due", F.max("sent").over(so_far).alias("_sent"), F.max("attempt").over(so_far).alias("_last"))
    return visits.filter(F.col("due") & ~F.col("_sent")).select("run_at", "in_reply_to", (F.coalesce("_last", F.lit(0)) + 1).cast("int").alias("attempt"))


def spread_starts(waiting: DataFrame, host: str, order: list[str], due: str, bucket: Column, seconds: int = 1) -> DataFrame:
    """Add ``start_at``: when due, but at least ``seconds`` after the one before it at the same host.

    The i-th start is the latest of due_j + (i - j) steps over all j up to i. So each bucket of a host is worked out
    apart, and buckets, which follow one another in ``order``, only pass on a count and a maximum; a busy host
    spreads over many tasks.
    """
    step = seconds * 1_000_000
    inside = Window.partitionBy(host, "_bucket").orderBy(*order)
    lead = F.unix_micros(due) - F.col("_k") * step
    rows = waiting.withColumn("_bucket", bucket).withColumn("_k", F.row_number().over(inside).cast("long") - 1)
    rows = rows.withColumn("_lead", F.max(lead).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    before = Window.partitionBy(host).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(host, "_bucket").agg(F.count("*").alias("_n"), F.max("_lead").alias("_top"))
    buckets = buckets.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    buckets = buckets.select(host, "_bucket", "_first", F.max(F.col("_top") - F.col("_first") * step).over(before).alias("_past"))
    place, own = F.col("_first") + F.col("_k"), F.col("_lead") - F.col("_first") * step
    starts = F.timestamp_micros(F.greatest(own, F.col("_past")) + place * step)
    return rows.join(buckets, [host, "_bucket"]).select(*waiting.columns, starts.alias("start_at"))


def catch_up_downloads(spark: SparkSession, base_dir: str, back_at: str = BACK_AT) -> DataFrame:
    """When to download each waiting photo after an outage, with one request a second to any host."""
    url = F.col("media_url")
    host = F.lower(F.regexp_extract(url, "://([^/:]*)", 1))
    seen = PhotoInputs(spark, base_dir).valid.filter(url.isNotNull()).groupBy("media_url").agg(F.min("timestamp").alias("_seen"))
    safe = url.rlike("^https?://") & ~url.rlike(r"^\s|\s$") & ~media.is_private_host(host)
    waiting = seen.filter(safe).select("media_url", host.alias("host"), F.greatest("_seen", F.lit(back_at).cast("timestamp")).alias("due"), "_seen")
    return spread_starts(waiting, "host", ["_seen", "media_url"], "due", times.floor_to(F.col("_seen"), HOUR)).drop("_seen")


def photo_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each photo that posts show once, as downloaded, with references from the posts; how many hold each.

    A photo is named by the digest of its bytes, so it is the same under any URL. Photos of no current post aren't stored.
    """
    inputs = PhotoInputs(spark, base_dir)
    folder = workdir.new_run_dir(spark, "photo_store")
    bodies = media.image_bodies(inputs.fetches).select("media_url", F.sha2("body", 256).alias("photo_id"), "body")
    bodies.join(inputs.latest.select("media_url"), "media_url", "left_semi").write.parquet(f"{folder}/incoming")
    incoming = spark.read.parquet(f"{folder}/incoming")
    inputs.latest.select("key", "media_url").join(incoming.select("media_url", "photo_id"), "media_url").write.parquet(f"{folder}/references")
    incoming.select("photo_id", "body").dropDuplicates(["photo_id"]).write.parquet(f"{folder}/photos")
    references = spark.read.parquet(f"{folder}/references").groupBy("photo_id").agg(F.count("*").alias("posts"), F.count_distinct("media_url").alias("urls"))
    photos = spark.read.parquet(f"{folder}/photos").select("photo_id", F.length("body").cast("long").alias("size"))
    return photos.join(references, "photo_id").select("photo_id", "size", "posts", "urls")
