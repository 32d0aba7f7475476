"""The shared front half of every query over a folder of stored inputs.

``PhotoInputs`` names the derived DataFrames that most queries start from
(parsed records, latest post versions, decodable photo URLs, kept boxes per
image, tags).  Each is built once per object and is a lazy plan; nothing is
computed until a query's result is.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags.operators import classes as cl
from phototags.operators import detections as det
from phototags.operators import media
from phototags.operators import posts as po
from phototags.sources import tables

# Post fields carried from the latest version of each post.
POST_FIELDS = [
    "id",
    "id_str",
    "text",
    "screen_name",
    "user_id",
    "media_count",
    "media_url",
    "created_at",
    "lang",
    "hashtags",
    "has_place",
    "country_code",
]


class PhotoInputs:
    """Lazily derived inputs for one folder of tables."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.base_dir, name)

    # -- messages --------------------------------------------------------

    @cached_property
    def messages(self) -> DataFrame:
        return tables.read_messages(self.spark, self.base_dir)

    @cached_property
    def parsed(self) -> DataFrame:
        """Every record, parsed, with its reject reason (duplicates included)."""
        return po.parse_posts(self.messages)

    @cached_property
    def valid(self) -> DataFrame:
        """Records that are valid posts, duplicates included."""
        return po.valid_posts(self.parsed)

    @cached_property
    def latest(self) -> DataFrame:
        """The latest version of every valid post key."""
        return po.latest_versions(self.valid, POST_FIELDS)

    # -- photos ----------------------------------------------------------

    @cached_property
    def fetches(self) -> DataFrame:
        """The fetch log."""
        return self.table("media_fetches")

    @cached_property
    def image_urls(self) -> DataFrame:
        """URLs with a status-200 body that decodes, with the image size."""
        return media.image_urls(self.fetches)

    @cached_property
    def posts_with_image(self) -> DataFrame:
        """Latest post versions whose first media URL has a decodable download."""
        urls = self.image_urls.select("media_url")
        return self.latest.join(urls, "media_url", "left_semi")

    # -- detections ------------------------------------------------------

    @cached_property
    def candidates(self) -> DataFrame:
        return self.table("detector_candidates")

    @cached_property
    def class_list(self) -> DataFrame:
        return cl.class_names(self.table("class_lines"))

    @cached_property
    def image_boxes(self) -> DataFrame:
        """Per image with a usable box in its latest run: kept boxes in tag order, names, bad_class."""
        return det.kept_boxes_per_image(self.candidates, self.class_list)

    @cached_property
    def tagged_posts(self) -> DataFrame:
        """Posts with an image, each with its image's kept boxes (possibly none).

        bad_class is true when a kept box has no class name; such posts are
        rejected by the tags and posts outputs.
        """
        boxes = self.image_boxes.select("media_url", "boxes", "bad_class")
        joined = self.posts_with_image.join(boxes, "media_url", "left")
        return joined.select(
            *self.posts_with_image.columns,
            F.coalesce("boxes", F.slice(F.array(F.lit(None).cast(boxes.schema["boxes"].dataType.elementType)), 1, 0)).alias(
                "boxes"
            ),
            F.coalesce("bad_class", F.lit(False)).alias("bad_class"),
        )

    @cached_property
    def accepted_posts(self) -> DataFrame:
        """Posts that the posts table stores: image present, every kept class named."""
        return self.tagged_posts.filter(~F.col("bad_class"))

    @cached_property
    def tags(self) -> DataFrame:
        """One row per kept box of an accepted post: post_key, n, class, score, corners."""
        rows = det.explode_boxes(self.accepted_posts.select(F.col("key").alias("post_key"), "boxes"), ["post_key"])
        return rows.withColumn("key", F.concat_ws("-", "post_key", F.col("n").cast("string")))

    @cached_property
    def kept_boxes(self) -> DataFrame:
        """Kept boxes of every post with an image, bad classes included (class may be null)."""
        rows = det.explode_boxes(self.tagged_posts.select(F.col("key").alias("post_key"), "boxes"), ["post_key"])
        return rows.withColumn("key", F.concat_ws("-", "post_key", F.col("n").cast("string")))
