"""Raw grid outputs of a YOLO-style detector head, turned into boxes.

Each head row is one grid cell and anchor: logits tx, ty, tw, th, an
objectness logit and one logit per class.  Decoding follows the YOLOv3
paper (Redmon & Farhadi, 2018): centre ((sigma(tx) + cx) * stride,
(sigma(ty) + cy) * stride), size (aw * e^tw, ah * e^th), class score
sigma(objectness) * sigma(class logit).  Boxes are then mapped from the
letterboxed model input back to original-image pixels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototags.functions import boxes as bx

RUN = ["media_url", "model", "scored_at"]


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x.cast("double")))


def letterbox_scale(size: Column, width: Column, height: Column) -> Column:
    return F.least(size.cast("double") / width.cast("double"), size.cast("double") / height.cast("double"))


def decode_boxes(
    head_rows: DataFrame, anchors: DataFrame, num_classes: int, score_threshold: float = bx.SCORE_THRESHOLD
) -> DataFrame:
    """One row per head row and class whose score reaches the threshold.

    ``anchors`` holds (anchor_id, w, h) for the model: a handful of rows that
    the planner broadcasts by its size estimate.  Rows whose logit array does
    not have ``num_classes`` entries give no boxes.
    """
    a = anchors.select("anchor_id", F.col("w").alias("_aw"), F.col("h").alias("_ah"))
    rows = head_rows.filter(F.size("class_logits") == num_classes).join(a, "anchor_id")
    s = F.col("stride").cast("double")
    scale = letterbox_scale(F.col("input_size"), F.col("img_width"), F.col("img_height"))
    new_w = F.floor(F.col("img_width") * scale)
    new_h = F.floor(F.col("img_height") * scale)
    pad_x = F.floor((F.col("input_size") - new_w) / 2)
    pad_y = F.floor((F.col("input_size") - new_h) / 2)
    centre_x = (sigmoid(F.col("tx")) + F.col("cx")) * s
    centre_y = (sigmoid(F.col("ty")) + F.col("cy")) * s
    half_w = F.col("_aw") * F.exp(F.col("tw").cast("double")) / 2
    half_h = F.col("_ah") * F.exp(F.col("th").cast("double")) / 2
    obj = sigmoid(F.col("objectness"))
    # score = sigmoid(objectness) * sigmoid(logit) <= sigmoid(objectness), so a
    # row below the threshold cannot yield a box; classes are filtered inside
    # the array so only passing (row, class) pairs are ever materialised.
    scored = F.filter(
        F.transform("class_logits", lambda x, i: F.struct(i.alias("class_id"), (obj * sigmoid(x)).alias("score"))),
        lambda c: ~F.isnan(c["score"]) & (c["score"] >= F.lit(score_threshold)),
    )
    staged = rows.filter(obj >= F.lit(score_threshold)).select(
        "media_url",
        "stride",
        "cx",
        "cy",
        "anchor_id",
        scale.alias("_scale"),
        pad_x.alias("_pad_x"),
        pad_y.alias("_pad_y"),
        centre_x.alias("_x"),
        centre_y.alias("_y"),
        half_w.alias("_hw"),
        half_h.alias("_hh"),
        F.explode(scored).alias("_c"),
    )

    def original(v, pad):
        return (v - F.col(pad)) / F.col("_scale")

    return staged.select(
        "media_url",
        "stride",
        "cx",
        "cy",
        "anchor_id",
        F.col("_c.class_id").cast("int").alias("class_id"),
        F.col("_c.score").alias("score"),
        original(F.col("_y") - F.col("_hh"), "_pad_y").alias("box_top"),
        original(F.col("_x") - F.col("_hw"), "_pad_x").alias("box_left"),
        original(F.col("_y") + F.col("_hh"), "_pad_y").alias("box_bottom"),
        original(F.col("_x") + F.col("_hw"), "_pad_x").alias("box_right"),
    )


def depth_validation(head_rows: DataFrame, class_lines: DataFrame) -> DataFrame:
    """Per scoring run: head rows, malformed rows (wrong logit count or NaN), ok."""
    n = class_lines.count()
    nan_logit = F.exists("class_logits", lambda v: F.isnan(v))
    nan_field = F.isnan("tx") | F.isnan("ty") | F.isnan("tw") | F.isnan("th") | F.isnan("objectness")
    bad = (F.size("class_logits") != n) | nan_field | nan_logit
    per_run = head_rows.groupBy(*RUN).agg(F.count("*").alias("rows"), F.count(F.when(bad, True)).alias("bad_rows"))
    return per_run.withColumn("ok", F.col("bad_rows") == 0)
