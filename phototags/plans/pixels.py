"""Pixel-level queries: letterboxing, tensors, scoring, annotation, PNG encoding.

Each works on one decodable body per photo URL; pixels are decoded, changed
and re-encoded inside one Arrow-batched task, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phototags.operators import classes as cl
from phototags.operators import detections as det
from phototags.operators import inference as inf
from phototags.operators import media
from phototags.operators import pixels as px
from phototags.plans.inputs import PhotoInputs
from phototags.streaming import workdir

TINY_MODEL = "tiny-64"


def letterbox_pixels(spark: SparkSession, base_dir: str, size: int = 416) -> DataFrame:
    """Each photo resized into the size x size model input, aspect kept, grey padding (PNG)."""
    bodies = media.image_bodies(PhotoInputs(spark, base_dir).fetches)
    boxed = px.letterbox_pngs(bodies, size)
    return bodies.select("media_url", "width", "height").join(boxed, "media_url")


def image_tensors(spark: SparkSession, base_dir: str, size: int = 64) -> DataFrame:
    """Letterboxed photos as float32 tensors in 0..1 with a batch axis: shape [1, size, size, 3]."""
    bodies = media.image_bodies(PhotoInputs(spark, base_dir).fetches)
    return px.image_tensors(bodies, size)


def encode_png_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each photo's decoded pixels re-encoded as PNG (the posts table's original image)."""
    bodies = media.image_bodies(PhotoInputs(spark, base_dir).fetches)
    empty = F.array().cast(T.ArrayType(_DETECTION_STRUCT))
    encoded = px.annotate_and_encode(bodies.select(F.col("media_url").alias("key"), "body", empty.alias("detections")), {})
    return encoded.select(F.col("key").alias("media_url"), "original_image", F.length("original_image").alias("png_bytes"))


_DETECTION_STRUCT = T.StructType(
    [
        T.StructField("class_id", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("x1", T.IntegerType()),
        T.StructField("y1", T.IntegerType()),
        T.StructField("x2", T.IntegerType()),
        T.StructField("y2", T.IntegerType()),
    ]
)


def _palette(inputs: PhotoInputs, n: int | None = None) -> dict:
    return cl.palette_dict(inputs.table("class_lines"), n=n)


def _drawable(images: DataFrame) -> DataFrame:
    return images.withColumn("detections", px.drawable(F.col("boxes")))


def annotate_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored photo with its kept boxes and labels drawn, later tags over earlier."""
    inputs = PhotoInputs(spark, base_dir)
    bodies = media.image_bodies(inputs.fetches)
    drawable = _drawable(inputs.image_boxes.filter(~F.col("bad_class"))).select("media_url", "detections")
    joined = bodies.join(drawable, "media_url").select(F.col("media_url").alias("key"), "body", "detections")
    out = px.annotate_and_encode(joined, _palette(inputs))
    return out.select(F.col("key").alias("media_url"), "result_image", F.length("result_image").alias("png_bytes"))


def _model_spec(inputs: PhotoInputs) -> inf.ModelSpec:
    """The stand-in tiny detector, sized by the class list and the model's anchor line."""
    anchors = cl.parse_anchor_lines(inputs.table("anchor_lines")).filter(
        (F.col("model") == TINY_MODEL) & F.col("error").isNull()
    )
    pairs = tuple((r.w, r.h) for r in anchors.orderBy("anchor_id").collect())
    return inf.ModelSpec(
        kind="color_blob", num_classes=inputs.table("class_lines").count(), name=TINY_MODEL, anchors=pairs
    )


def score_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid head rows of the tiny detector for every decodable photo."""
    inputs = PhotoInputs(spark, base_dir)
    bodies = media.image_bodies(inputs.fetches)
    return inf.score_images(bodies, _model_spec(inputs))


def detect_objects_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole enrichment per post with a photo: stage, decode, letterbox, score with
    the caller's detector, decode boxes, threshold, suppress, name, snap, annotate, encode.

    Returns the enriched post: key, source, user, message, original_image,
    result_image and detections (class, score, x1, y1, x2, y2) in tag order.
    Photos are scored and drawn once per URL however many posts share them;
    a photo with an unnamed kept class rejects its posts.
    """
    inputs = PhotoInputs(spark, base_dir)
    spec = _model_spec(inputs)
    folder = workdir.new_run_dir(spark, "detect_objects_full")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """The rows, computed once and written, since several later steps read them."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    posts = stored(inputs.latest.filter(F.col("media_url").isNotNull()).select("key", "screen_name", "text", "media_url"), "posts")
    photos = stored(media.image_bodies(inputs.fetches.join(posts.select("media_url"), "media_url", "left_semi")), "photos")
    anchors = cl.parse_anchor_lines(inputs.table("anchor_lines")).filter(
        (F.col("model") == spec.name) & F.col("error").isNull()
    )
    found = stored(inf.detect(photos, spec, anchors, inputs.class_list).select("media_url", "boxes", "bad_class"), "found")
    empty_boxes = F.array().cast(found.schema["boxes"].dataType)
    per_photo = photos.join(found, "media_url", "left").select(
        "media_url",
        "body",
        F.coalesce("boxes", empty_boxes).alias("boxes"),
        F.coalesce("bad_class", F.lit(False)).alias("bad_class"),
    ).filter(~F.col("bad_class"))
    drawable = _drawable(per_photo)
    rendered = px.annotate_and_encode(
        drawable.select(F.col("media_url").alias("key"), "body", "detections"), _palette(inputs, spec.num_classes)
    ).withColumnRenamed("key", "media_url")
    photo_out = drawable.select("media_url", det.detections_array(F.col("boxes")).alias("detections")).join(
        rendered, "media_url"
    )
    enriched = posts.join(photo_out, "media_url")
    return enriched.select(
        "key",
        F.lit("twitter").alias("source"),
        F.col("screen_name").alias("user"),
        F.col("text").alias("message"),
        "original_image",
        "result_image",
        "detections",
    )
