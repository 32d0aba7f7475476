"""Operational reports for running the service: tag churn, detector drift, fetch retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phototags.functions import boxes as bx
from phototags.operators import detections as det
from phototags.plans.inputs import PhotoInputs


def tag_churn_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per re-processed post (one with a decodable photo): how a fresh run changes its stored tags.

    Columns: post_key, stored_tags, fresh_tags (row counts), added and removed
    (class names, sorted, distinct) and unchanged (same count and classes).
    Review this before merging fresh tags into the stored table.
    """
    inputs = PhotoInputs(spark, base_dir)
    posts = inputs.posts_with_image.select(F.col("key").alias("post_key"))
    stored = inputs.table("stored_tags").groupBy("post_key").agg(
        F.count("*").alias("stored_tags"), F.array_sort(F.collect_set("class")).alias("_old")
    )
    fresh = inputs.tags.groupBy("post_key").agg(
        F.count("*").alias("fresh_tags"), F.array_sort(F.collect_set("class")).alias("_new")
    )
    empty = F.array().cast("array<string>")
    joined = posts.join(stored, "post_key", "left").join(fresh, "post_key", "left").select(
        "post_key",
        F.coalesce("stored_tags", F.lit(0)).alias("stored_tags"),
        F.coalesce("fresh_tags", F.lit(0)).alias("fresh_tags"),
        F.coalesce("_old", empty).alias("_old"),
        F.coalesce("_new", empty).alias("_new"),
    )
    return joined.select(
        "post_key",
        "stored_tags",
        "fresh_tags",
        F.array_except("_new", "_old").alias("added"),
        F.array_except("_old", "_new").alias("removed"),
        ((F.col("stored_tags") == F.col("fresh_tags")) & (F.col("_old") == F.col("_new"))).alias("unchanged"),
    ).filter((F.col("stored_tags") > 0) | (F.col("fresh_tags") > 0))


def detector_run_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """For images scored more than once: kept boxes and classes of the latest vs the previous run.

    Each run is suppressed on its own (threshold 0.3, IoU 0.5 per class);
    runs are ranked per image with a rank filter, so only two run summaries
    per image survive the shuffle.
    """
    inputs = PhotoInputs(spark, base_dir)
    usable = bx.passes_threshold(F.col("score")) & ~bx.has_nan_corner(
        F.col("box_top"), F.col("box_left"), F.col("box_bottom"), F.col("box_right")
    )
    cands = inputs.candidates.join(inputs.class_list, "class_id", "left")
    runs = cands.groupBy("media_url", "scored_at").agg(
        F.collect_list(F.when(usable, det.candidate_struct(F.col("class")))).alias("_c")
    )
    kept = det.suppress_sorted(F.array_sort(F.col("_c")))
    summary = runs.select(
        "media_url",
        "scored_at",
        F.size(kept).alias("boxes"),
        F.array_sort(F.array_distinct(F.filter(F.transform(kept, lambda b: b["class"]), lambda c: c.isNotNull()))).alias(
            "classes"
        ),
    )
    w = Window.partitionBy("media_url").orderBy(F.col("scored_at").desc())
    ranked = summary.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= 2)
    latest = ranked.filter("_rank = 1").drop("_rank")
    previous = ranked.filter("_rank = 2").select(
        "media_url",
        F.col("scored_at").alias("previous_scored_at"),
        F.col("boxes").alias("previous_boxes"),
        F.col("classes").alias("_prev_classes"),
    )
    return latest.join(previous, "media_url").select(
        "media_url",
        "previous_scored_at",
        F.col("scored_at").alias("latest_scored_at"),
        "previous_boxes",
        F.col("boxes").alias("latest_boxes"),
        F.array_except("classes", "_prev_classes").alias("classes_added"),
        F.array_except("_prev_classes", "classes").alias("classes_removed"),
    )


def fetch_retry_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per photo URL: attempts, attempts before the first good body, and later failures.

    A good attempt has HTTP 200 and a body that decodes.  ``failed_after_good``
    counts attempts after the first good one that were not good, which shows
    flaky hosts and refetches that would have replaced a good photo.
    """
    from phototags.operators import media

    fetches = PhotoInputs(spark, base_dir).fetches
    good = F.when(
        (F.col("status") == 200) & F.col("body").isNotNull(), media.image_facts(F.col("body"))["width"].isNotNull()
    ).otherwise(F.lit(False))
    staged = fetches.select("media_url", "fetched_at", good.alias("_good"))
    first_good = staged.filter("_good").groupBy("media_url").agg(F.min("fetched_at").alias("first_good_at"))
    joined = staged.join(first_good, "media_url", "left")
    return joined.groupBy("media_url").agg(
        F.count("*").alias("attempts"),
        F.first("first_good_at", ignorenulls=True).alias("first_good_at"),
        F.count(F.when(F.col("first_good_at").isNull() | (F.col("fetched_at") < F.col("first_good_at")), True)).alias(
            "attempts_before_good"
        ),
        F.count(F.when((F.col("fetched_at") > F.col("first_good_at")) & ~F.col("_good"), True)).alias(
            "failed_after_good"
        ),
    )


def class_window_counts(spark: SparkSession, base_dir: str, minutes: int = 10) -> DataFrame:
    """Posts per (event-time window, class): first delivery of each key, named kept classes."""
    from phototags.operators import posts as po

    inputs = PhotoInputs(spark, base_dir)
    valid = inputs.valid.filter(F.col("media_count") > 0)
    first = po.first_delivery(valid.select("key", "timestamp", "partition", "offset", "media_url", "created_at"))
    boxes = det.explode_boxes(inputs.image_boxes.select("media_url", "boxes"), ["media_url"])
    classes = boxes.filter(F.col("class").isNotNull()).join(inputs.image_urls.select("media_url"), "media_url", "left_semi")
    per_post = first.join(classes.select("media_url", "class").distinct(), "media_url")
    return per_post.groupBy(F.window("created_at", f"{minutes} minutes").alias("w"), "class").agg(
        F.count("*").alias("posts")
    ).select(F.col("w.start").alias("window_start"), "class", "posts")


def class_alerts_by_window(
    spark: SparkSession, base_dir: str, factor: float = 3.0, min_posts: int = 3, minutes: int = 10, history_minutes: int = 60
) -> DataFrame:
    """Classes whose posts in a window jump above ``factor`` times their trailing mean.

    The trailing mean covers the ``history_minutes`` before the window, with
    windows in which the class did not appear counted as zero.  A window
    alerts when it has at least ``min_posts`` posts and more than ``factor``
    times that mean.  Each class's series has one row per window at most, so
    the per-class window function stays small whatever the data volume.
    """
    counts = class_window_counts(spark, base_dir, minutes)
    span = history_minutes * 60
    history = Window.partitionBy("class").orderBy(F.unix_seconds("window_start")).rangeBetween(-span, -1)
    slots = history_minutes // minutes
    trailing = F.coalesce(F.sum("posts").over(history), F.lit(0)) / F.lit(float(slots))
    scored = counts.withColumn("trailing_mean", trailing)
    return scored.filter(
        (F.col("posts") >= min_posts) & (F.col("posts") > F.lit(factor) * F.col("trailing_mean"))
    ).select("window_start", "class", "posts", "trailing_mean")
