"""From raw detector candidates to the kept, named, snapped boxes of each image.

The full detector writes one row per candidate box.  For each image the
service uses the latest scoring run, drops low or NaN scores, suppresses
overlapping boxes of the same class (non-maximum suppression), names the
classes and snaps the boxes to whole pixels.  Tags are numbered in the
reverse of the detector's order, which for our detector order
(class_id, score desc, det_index) means class_id desc, score asc, det_index
desc.

All of this is per image: the latest run per URL is a small aggregate,
usable rows of that run are grouped by URL once, and the suppression is a
JVM-side fold over the image's sorted candidate array.  One run of one image
is bounded by the detector's output size (one row per grid cell and anchor),
so no group can grow with the data, however often an image is re-scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototags.functions import boxes as bx

RUN_KEY = ["media_url", "scored_at"]


def latest_runs(candidates: DataFrame) -> DataFrame:
    """Per media_url: the latest scored_at and the number of distinct runs."""
    return candidates.groupBy("media_url").agg(
        F.max("scored_at").alias("scored_at"),
        F.count_distinct("scored_at").alias("runs"),
    )


def latest_run_rows(candidates: DataFrame) -> DataFrame:
    """Candidate rows of each URL's latest scoring run."""
    latest = candidates.groupBy("media_url").agg(F.max("scored_at").alias("scored_at"))
    return candidates.join(latest, RUN_KEY, "left_semi")


def threshold(candidates: DataFrame, score_threshold: float = bx.SCORE_THRESHOLD) -> DataFrame:
    return candidates.filter(bx.passes_threshold(F.col("score"), score_threshold))


def candidate_struct(cls: Column | None) -> Column:
    """A candidate box as a struct that sorts in detector order (class_id, score desc, det_index)."""
    fields = [
        F.col("class_id").alias("class_id"),
        F.negative(F.col("score")).alias("neg_score"),
        F.col("det_index").alias("det_index"),
        F.col("score").alias("score"),
        F.col("box_top").cast("double").alias("t"),
        F.col("box_left").cast("double").alias("l"),
        F.col("box_bottom").cast("double").alias("b"),
        F.col("box_right").cast("double").alias("r"),
        F.col("img_width").alias("img_width"),
        F.col("img_height").alias("img_height"),
    ]
    if cls is not None:
        fields.append(cls.alias("class"))
    return F.struct(*fields)


def suppress_sorted(cands: Column, iou: float = bx.IOU_THRESHOLD) -> Column:
    """Greedy NMS over an array already sorted by (class_id, score desc, det_index).

    A box is kept unless a box of its class that was already kept overlaps it
    beyond ``iou``; a suppressed box therefore suppresses nothing.
    """
    return F.aggregate(
        cands,
        F.slice(cands, 1, 0),
        lambda kept, b: F.when(
            F.exists(kept, lambda k: (k["class_id"] == b["class_id"]) & bx.overlaps_beyond(k, b, iou)),
            kept,
        ).otherwise(F.concat(kept, F.array(b))),
    )


def kept_boxes_per_image(
    candidates: DataFrame,
    classes: DataFrame | None = None,
    score_threshold: float = bx.SCORE_THRESHOLD,
    iou: float = bx.IOU_THRESHOLD,
) -> DataFrame:
    """One row per image whose latest run has a usable box: the run and its kept boxes in tag order.

    Columns: media_url, scored_at, boxes (array of struct with class_id,
    score, det_index, raw t/l/b/r, img_width, img_height and, when
    ``classes`` is given, the class name), bad_class (a kept box has no class
    name).  ``boxes`` is in tag order, so tag n is element n.

    ``classes`` is the parsed class list (class_id, class).  It is a small
    side file, so the planner broadcasts it by its size estimate
    (``spark.sql.autoBroadcastJoinThreshold``); a list past that limit would
    be shuffle-joined instead.
    """
    rows = candidates
    cls = None
    if classes is not None:
        names = classes.select("class_id", F.col("class").alias("_class_name"))
        rows = rows.join(names, "class_id", "left")
        cls = F.col("_class_name")
    usable = bx.passes_threshold(F.col("score"), score_threshold) & ~bx.has_nan_corner(
        F.col("box_top"), F.col("box_left"), F.col("box_bottom"), F.col("box_right")
    )
    # The latest run per image comes from every row (a run whose boxes all
    # fall below the threshold still counts); it is a tiny, map-side-combined
    # aggregate.  Only rows of that run enter the per-image group, so an image
    # scored many times never gathers more than one run's boxes.  The join is
    # keyed on the URL alone (the run is a join condition), so the grouping
    # below reuses its partitioning instead of shuffling again.
    latest = candidates.groupBy("media_url").agg(F.max("scored_at").alias("_latest"))
    kept_rows = rows.filter(usable).alias("c")
    in_run = kept_rows.join(
        latest.alias("r"),
        (F.col("c.media_url") == F.col("r.media_url")) & (F.col("c.scored_at") >= F.col("r._latest")),
        "left_semi",
    )
    grouped = in_run.groupBy("media_url").agg(
        F.max("scored_at").alias("scored_at"),
        F.collect_list(candidate_struct(cls)).alias("_cands"),
    )
    kept = F.reverse(suppress_sorted(F.array_sort(F.col("_cands")), iou))
    out = grouped.select("media_url", "scored_at", kept.alias("boxes"))
    if classes is not None:
        out = out.withColumn("bad_class", F.exists("boxes", lambda b: b["class"].isNull()))
    return out


def explode_boxes(images: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per kept box with its tag number ``n`` and snapped corners."""
    cols = keep or [c for c in images.columns if c != "boxes"]
    exploded = images.select(*cols, F.posexplode("boxes").alias("n", "b"))
    b = F.col("b")
    corners = bx.snapped_corners(b["t"], b["l"], b["b"], b["r"], b["img_width"], b["img_height"])
    extra = [b["class"].alias("class")] if "class" in exploded.schema["b"].dataType.names else []
    return exploded.select(
        *cols,
        F.col("n").cast("int").alias("n"),
        b["class_id"].alias("class_id"),
        *extra,
        b["det_index"].alias("det_index"),
        b["score"].alias("score"),
        b["t"].alias("box_top"),
        b["l"].alias("box_left"),
        b["b"].alias("box_bottom"),
        b["r"].alias("box_right"),
        b["img_width"].alias("img_width"),
        b["img_height"].alias("img_height"),
        *[v.alias(k) for k, v in corners.items()],
    )


def snap_boxes(candidates: DataFrame) -> DataFrame:
    """Whole-pixel corners for each candidate; rows with a NaN corner are left out."""
    ok = ~bx.has_nan_corner(F.col("box_top"), F.col("box_left"), F.col("box_bottom"), F.col("box_right"))
    corners = bx.snapped_corners(
        F.col("box_top"), F.col("box_left"), F.col("box_bottom"), F.col("box_right"), F.col("img_width"), F.col("img_height")
    )
    return candidates.filter(ok).select("media_url", "scored_at", "det_index", *[v.alias(k) for k, v in corners.items()])


def detections_array(boxes: Column) -> Column:
    """The enriched post's detections list: struct(class, score, x1, y1, x2, y2)."""

    def one(b):
        c = bx.snapped_corners(b["t"], b["l"], b["b"], b["r"], b["img_width"], b["img_height"])
        return F.struct(
            b["class"].alias("class"),
            b["score"].cast("double").alias("score"),
            c["x1"].alias("x1"),
            c["y1"].alias("y1"),
            c["x2"].alias("x2"),
            c["y2"].alias("y2"),
        )

    return F.transform(boxes, one)


def validate_candidates(candidates: DataFrame, classes: DataFrame) -> DataFrame:
    """Candidate rows that cannot become tags, with the first problem found.

    ``nan`` (score or a corner), ``bad_class`` (no class line), ``inverted``
    (bottom < top or right < left), ``outside`` (entirely outside the image).
    """
    names = classes.select("class_id").withColumn("_known", F.lit(True))
    rows = candidates.join(names, "class_id", "left")
    t, l, b, r = (F.col(c) for c in ("box_top", "box_left", "box_bottom", "box_right"))
    w, h = F.col("img_width"), F.col("img_height")
    problem = (
        F.when(F.isnan("score") | bx.has_nan_corner(t, l, b, r), F.lit("nan"))
        .when(F.col("_known").isNull(), F.lit("bad_class"))
        .when((b < t) | (r < l), F.lit("inverted"))
        .when((r < 0) | (l > w) | (b < 0) | (t > h), F.lit("outside"))
    )
    return rows.select(*candidates.columns, problem.alias("problem")).filter(F.col("problem").isNotNull())
