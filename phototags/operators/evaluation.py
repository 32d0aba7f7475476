"""Rating detectors against boxes that people marked.

Detections and labels meet per photo and class, in one array each, whose length a photo's content bounds.
The running precision over all photos is taken per range of scores first, so that no task has to
order all detections of a class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CORNERS = ["x1", "y1", "x2", "y2"]
#: Score ranges per unit of score in which detections are ordered side by side.
SCORE_RANGES = 1000


def class_name(column: str) -> Column:
    """A class as people and models write it, in lower case and without outer white space."""
    return F.lower(F.trim(F.col(column), F.lit(" \t\r\n")))


def iou(a: Column, b: Column) -> Column:
    """Intersection over union of two boxes; negative sides count as 0, and an empty union gives 0."""

    def area(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
        sides = [F.greatest(F.lit(0.0), high.cast("double") - low.cast("double")) for low, high in ((x1, x2), (y1, y2))]
        return sides[0] * sides[1]

    shared = area(F.greatest(a["x1"], b["x1"]), F.greatest(a["y1"], b["y1"]), F.least(a["x2"], b["x2"]), F.least(a["y2"], b["y2"]))
    union = area(*[a[c] for c in CORNERS]) + area(*[b[c] for c in CORNERS]) - shared
    return F.when(union > 0, shared / union).otherwise(F.lit(0.0))


def distinct_labels(labelled_boxes: DataFrame) -> DataFrame:
    """Each marked box once, under its smallest id."""
    return labelled_boxes.withColumn("class", class_name("class")).groupBy("media_url", "class", *CORNERS).agg(F.min("label_id").alias("label_id"))


def match_detections(detections: DataFrame, labels: DataFrame, least_iou: float = 0.5) -> DataFrame:
    """``model, class, score, det_id, hit`` of each detection on a photo with labels.

    Best scores choose first. Each takes the free label of its photo and class that it overlaps most, if
    by ``least_iou`` or more. Detections without a score (NaN) are left out.
    """
    of_photo = labels.groupBy("media_url", "class").agg(F.collect_list(F.struct("label_id", *CORNERS)).alias("labels"))
    found = (
        detections.where(~F.isnan("score")).withColumn("class", class_name("class"))
        .join(labels.select("media_url").distinct(), "media_url", "left_semi")
        .groupBy("model", "media_url", "class")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "det_id", *CORNERS))).alias("found"))
    )

    def choose(taken: Column, box: Column) -> Column:
        free = F.filter("labels", lambda label: ~F.array_contains(taken, label["label_id"]))
        best = F.array_max(F.transform(free, lambda label: F.struct(iou(label, box).alias("iou"), (-label["label_id"]).alias("id"))))
        # A miss is noted as -1, so that the list stays in step with the detections.
        return F.array_append(taken, F.when(best["iou"] >= least_iou, -best["id"]).otherwise(F.lit(-1).cast("long")))

    matched = found.join(of_photo, ["media_url", "class"], "left").withColumn(
        "taken", F.when(F.col("labels").isNull(), F.transform("found", lambda box: F.lit(-1).cast("long")))
        .otherwise(F.aggregate("found", F.array().cast("array<bigint>"), choose)))
    return matched.select("model", "class", F.explode(F.arrays_zip("found", "taken")).alias("one")).select(
        "model", "class", (-F.col("one.found.order")).alias("score"), F.col("one.found.det_id").alias("det_id"), (F.col("one.taken") != -1).alias("hit"))


def precision_sums(matched: DataFrame) -> DataFrame:
    """Per model and class: ``detections``, ``hits`` and, summed over the hits, the share of hits up to there."""
    key = ["model", "class"]
    limit = F.lit(float(SCORE_RANGES))
    ranged = matched.withColumn("range", F.floor(F.greatest(-limit, F.least(limit, F.col("score").cast("double") * limit))))
    inside = Window.partitionBy(*key, "range").orderBy(F.desc("score"), "det_id")
    before = Window.partitionBy(*key).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    hits = F.col("hit").cast("long")
    totals = ranged.groupBy(*key, "range").agg(F.count("*").alias("n"), F.sum(hits).alias("h")).select(
        *key, "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "h")])
    placed = ranged.withColumns({"n": F.row_number().over(inside), "h": F.sum(hits).over(inside.rowsBetween(Window.unboundedPreceding, 0))})
    share = (F.col("h_before") + F.col("h")) / (F.col("n_before") + F.col("n"))
    return placed.join(totals, [*key, "range"]).groupBy(*key).agg(
        F.count("*").alias("detections"), F.sum(hits).alias("hits"), F.sum(F.when(F.col("hit"), share).otherwise(0.0)).alias("precisions"))


def average_precision(detections: DataFrame, labelled_boxes: DataFrame) -> DataFrame:
    """``model, class, labels, detections, hits, average_precision`` for each model and labelled class."""
    labels = distinct_labels(labelled_boxes)
    # Both lists are as short as the report itself, which has a row for each of their pairs.
    pairs = detections.select("model").distinct().crossJoin(labels.groupBy("class").agg(F.count("*").alias("labels")))
    sums = precision_sums(match_detections(detections, labels))
    return pairs.join(sums, ["model", "class"], "left").select(
        "model", "class", "labels", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("detections", "hits")],
        (F.coalesce("precisions", F.lit(0.0)) / F.col("labels")).alias("average_precision"))


def best_thresholds(detections: DataFrame, labelled_boxes: DataFrame) -> DataFrame:
    """Per model and class with a hit, the score from which on its detections agree best with the labels.

    ``threshold`` has the greatest F1 (ties: the highest score), shown with the precision and recall there. Detections
    are counted per score, and the running counts taken per range of scores first, so a busy class spreads over tasks.
    """
    labels = distinct_labels(labelled_boxes)
    key = ["model", "class"]
    limit = F.lit(float(SCORE_RANGES))
    scores = match_detections(detections, labels).groupBy(*key, "score").agg(F.count("*").alias("n"), F.count_if("hit").alias("h"))
    scores = scores.withColumn("range", F.floor(F.greatest(-limit, F.least(limit, F.col("score").cast("double") * limit))))
    inside = Window.partitionBy(*key, "range").orderBy(F.desc("score"))
    before = Window.partitionBy(*key).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    above = scores.groupBy(*key, "range").agg(F.sum("n").alias("n"), F.sum("h").alias("h")).select(
        *key, "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_above") for c in ("n", "h")])
    counted = scores.select(*key, "range", "score", *[F.sum(c).over(inside).alias(c) for c in ("n", "h")]).join(above, [*key, "range"])
    per_class = labels.groupBy("class").agg(F.count("*").alias("labels"))
    found, hits = F.col("n") + F.col("n_above"), F.col("h") + F.col("h_above")
    rated = counted.join(per_class, "class").filter(hits > 0).select(*key, F.struct(
        (2 * hits / (found + F.col("labels"))).alias("f1"), F.col("score").cast("double").alias("threshold"),
        (hits / found).alias("precision"), (hits / F.col("labels")).alias("recall")).alias("at"))
    return rated.groupBy(*key).agg(F.max("at").alias("at")).select(*key, *[f"at.{c}" for c in ("threshold", "precision", "recall", "f1")])


def disagreement(detections: DataFrame, labelled_boxes: DataFrame, least_score: float = 0.3, least_iou: float = 0.5) -> DataFrame:
    """Per photo, the share of boxes that no other model confirms with an overlapping box of the same class.

    Boxes meet per photo and class, in one array, whose length a photo's content bounds. ``labels`` tells which photos
    people have marked already.
    """
    sure = detections.filter(~F.isnan("score") & (F.col("score").cast("float") >= F.lit(least_score).cast("float")))
    groups = sure.withColumn("class", class_name("class")).groupBy("media_url", "class").agg(F.collect_list(F.struct("model", *CORNERS)).alias("found"))

    def alone(box: Column) -> Column:
        return ~F.exists("found", lambda other: (other["model"] != box["model"]) & (iou(box, other) >= least_iou))

    photos = groups.select("media_url", F.size("found").alias("n"), F.size(F.filter("found", alone)).alias("alone")).groupBy("media_url").agg(
        F.sum("n").alias("boxes"), F.sum("alone").alias("unconfirmed"))
    labels = labelled_boxes.groupBy("media_url").agg(F.count("*").alias("labels"))
    return photos.join(labels, "media_url", "left").select(
        "media_url", "boxes", "unconfirmed", (F.col("unconfirmed") / F.col("boxes")).alias("disagreement"), F.coalesce("labels", F.lit(0)).cast("long").alias("labels"))
