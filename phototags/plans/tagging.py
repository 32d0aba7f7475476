"""Queries over the tags and posts tables the service produces.

Each public function takes (spark, base_dir) — a folder holding the input
tables — and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags.operators import detections as det
from phototags.operators import posts as po
from phototags.plans.inputs import PhotoInputs

def typed_tags(inputs: PhotoInputs) -> DataFrame:
    """The tags table in typed form: score as double, corners as int."""
    return inputs.tags.select(
        "key",
        "post_key",
        "class",
        F.col("score").cast("double").alias("score"),
        "x1",
        "y1",
        "x2",
        "y2",
    )


def post_object_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which objects are in each posted photo, and where: the tags table.

    Latest version of each valid post, first photo with a decodable download,
    the image's latest scoring run thresholded at 0.3, per-class suppression
    at IoU 0.5, named classes (a post with an unnamed kept class is dropped),
    snapped corners, tags numbered in reverse detector order.
    """
    return typed_tags(PhotoInputs(spark, base_dir))


def explode_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One tag row per detection of each post, keyed '<post key>-<n>'."""
    return typed_tags(PhotoInputs(spark, base_dir))


def tags_as_text(tags: DataFrame) -> DataFrame:
    """Tags in the stored all-text form.

    The score is the shortest decimal text of the single-precision score
    widened to double (0.9f is '0.8999999761581421').
    """
    return tags.select(
        "key",
        "post_key",
        "class",
        F.col("score").cast("double").cast("string").alias("score"),
        *[F.col(c).cast("string").alias(c) for c in ("x1", "y1", "x2", "y2")],
    )


def tags_as_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tags table in its stored all-text form."""
    return tags_as_text(PhotoInputs(spark, base_dir).tags)


def collect_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted post's detections list, in tag order; empty when nothing was kept."""
    posts = PhotoInputs(spark, base_dir).accepted_posts
    return posts.select("key", det.detections_array(F.col("boxes")).alias("detections"))


def posts_table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The posts table: one row per accepted post, with or without tags."""
    posts = PhotoInputs(spark, base_dir).accepted_posts
    return po.to_post_records(posts).withColumn("has_image", F.lit(True))


def post_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored post records for the latest version of each post with media."""
    latest = PhotoInputs(spark, base_dir).latest
    return po.to_post_records(latest.filter(F.col("media_count") > 0))


def posts_without_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts with a decodable photo where nothing was kept."""
    posts = PhotoInputs(spark, base_dir).tagged_posts
    return posts.filter(F.size("boxes") == 0).select("key", F.col("screen_name").alias("user"), "media_url")


def inverted_box_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags whose snapped box is inverted or empty after one-sided clamping."""
    tags = PhotoInputs(spark, base_dir).tags
    return tags.filter((F.col("x2") <= F.col("x1")) | (F.col("y2") <= F.col("y1"))).select("key", "x1", "y1", "x2", "y2")


def posts_with_all_classes(
    spark: SparkSession, base_dir: str, wanted: tuple[str, ...] = ("pedestrian", "phone")
) -> DataFrame:
    """Posts whose kept boxes include every class of ``wanted`` (exact names).

    ``matched`` counts the post's kept boxes in those classes.
    """
    posts = PhotoInputs(spark, base_dir).accepted_posts
    names = F.transform("boxes", lambda b: b["class"])
    want = F.array(*[F.lit(c) for c in wanted])
    return posts.filter(F.forall(want, lambda c: F.array_contains(names, c))).select(
        "key", F.size(F.filter(names, lambda n: F.array_contains(want, n))).cast("long").alias("matched")
    )


def annotation_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label text, font size, outline thickness and label origin per tag."""
    from phototags.operators import pixels

    tags = PhotoInputs(spark, base_dir).tags
    return pixels.layout_annotations(tags).select("post_key", "n", "label", "font_size", "thickness", "text_x", "text_y")
