"""Queries over downloaded photos and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags.operators import media
from phototags.operators import pixels
from phototags.plans.inputs import PhotoInputs


def decode_media_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and channels of each distinct downloaded body, or ``bad_image``."""
    return media.decoded_images(PhotoInputs(spark, base_dir).fetches)


def image_size_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many distinct photo URLs have each decoded width and height."""
    images = media.decoded_images(PhotoInputs(spark, base_dir).fetches).filter(F.col("error").isNull())
    return images.groupBy("width", "height").agg(F.count_distinct("media_url").alias("images")).select(
        "width",
        "height",
        "images",
        (F.col("width").cast("double") / F.col("height")).alias("aspect"),
        ((F.col("width") < 32) | (F.col("height") < 32)).alias("under_32"),
    )


def letterbox_geometry(spark: SparkSession, base_dir: str, size: int = 416) -> DataFrame:
    """How each decodable photo is scaled and padded into the detector input."""
    images = media.decoded_images(PhotoInputs(spark, base_dir).fetches).filter(F.col("error").isNull())
    return pixels.letterbox_geometry(images, size).select(
        "media_url",
        "width",
        "height",
        "scale",
        "new_w",
        "new_h",
        "pad_x",
        "pad_y",
        "rounded_w",
        "rounded_h",
        "too_small",
    )


def fetch_outcome_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Download outcomes per host: attempts, good images, HTTP errors, timeouts, URLs."""
    fetches = PhotoInputs(spark, base_dir).fetches
    decodes = F.when(
        (F.col("status") == 200) & F.col("body").isNotNull(), media.image_facts(F.col("body"))["width"].isNotNull()
    ).otherwise(F.lit(False))
    staged = fetches.select(media.host_of(F.col("media_url")).alias("host"), "media_url", "status", decodes.alias("_ok"))
    return staged.groupBy("host").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(F.col("_ok"), True)).alias("ok"),
        F.count(F.when(F.col("status") >= 400, True)).alias("http_errors"),
        F.count(F.when(F.col("status").isNull(), True)).alias("timeouts"),
        F.count_distinct("media_url").alias("urls"),
    )


def stage_media_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's first photo from the staged fetch log, or the failure."""
    inputs = PhotoInputs(spark, base_dir)
    return media.stage_media_fetches(inputs.latest, inputs.fetches)


def scored_image_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each decodable photo: runs of the full and the tiny detector."""
    inputs = PhotoInputs(spark, base_dir)
    urls = inputs.image_urls.select("media_url")
    full = inputs.candidates.groupBy("media_url").agg(F.count_distinct("scored_at").alias("full_runs"))
    tiny = inputs.table("head_outputs").groupBy("media_url").agg(F.count_distinct("scored_at").alias("tiny_runs"))
    joined = urls.join(full, "media_url", "left").join(tiny, "media_url", "left")
    return joined.select(
        "media_url",
        F.coalesce("full_runs", F.lit(0)).cast("long").alias("full_runs"),
        F.coalesce("tiny_runs", F.lit(0)).cast("long").alias("tiny_runs"),
    ).withColumn("scored", (F.col("full_runs") > 0) | (F.col("tiny_runs") > 0))
