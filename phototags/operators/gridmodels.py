"""Callers' own grid detectors, given as rows of weights.

Python only picks the pixel at the centre of each grid cell. Everything after it is column arithmetic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototags.functions import imagecodec
from phototags.operators import pixels

#: Box channels of an anchor: x, y, width, height, objectness. One channel per class follows.
BOX_CHANNELS = 5
#: Weights of a channel: constant, red, green, blue.
CHANNEL_WEIGHTS = 4


def with_depths(models: DataFrame, classes: int) -> DataFrame:
    """Adds ``expected_depth``, which the anchors and the class list ask for, and ``found_depth``."""
    return models.withColumns({
        "expected_depth": F.col("anchors") * (BOX_CHANNELS + classes),
        "found_depth": F.size("weights") / CHANNEL_WEIGHTS,
    })


def refused_models(models: DataFrame, classes: int) -> DataFrame:
    """``model, expected_depth, found_depth`` of models made for another class list."""
    return with_depths(models, classes).where("not (expected_depth <=> found_depth)").select("model", "expected_depth", "found_depth")


def cell_colours(photos: DataFrame, grids: list[int]) -> DataFrame:
    """``media_url, width, height, grid, cx, cy, red, green, blue``: the colour (0 to 1) at each cell's centre."""

    @F.pandas_udf("array<struct<grid:int,colours:binary>>")
    def centres(bodies: pd.Series) -> pd.Series:
        found = []
        for body in bodies:
            try:
                rgb = pixels.to_rgb(imagecodec.decode_png(body))
            except imagecodec.ImageError:
                found.append([])
                continue
            height, width = rgb.shape[:2]
            at = [((2 * np.arange(n) + 1) * height // (2 * n), (2 * np.arange(n) + 1) * width // (2 * n)) for n in grids]
            found.append([{"grid": n, "colours": rgb[np.ix_(y, x)].tobytes()} for n, (y, x) in zip(grids, at, strict=True)])
        return pd.Series(found)

    cell = F.posexplode(F.sequence(F.lit(0), F.col("grid") * F.col("grid") - 1)).alias("cell", "_")

    def colour(channel: int) -> Column:
        return F.conv(F.hex(F.substring("colours", F.col("cell") * 3 + channel + 1, F.lit(1))), 16, 10).cast("double") / 255

    return (
        photos.select("media_url", "width", "height", F.inline(centres("body"))).select("*", cell)
        .select("media_url", "width", "height", "grid", (F.col("cell") % F.col("grid")).alias("cx"), F.floor(F.col("cell") / F.col("grid")).cast("int").alias("cy"),
                *[colour(channel).alias(name) for channel, name in enumerate(("red", "green", "blue"))])
    )


def run_models(photos: DataFrame, models: DataFrame, classes: int, threshold: float = 0.3) -> DataFrame:
    """Boxes that the accepted models find in the photos (``media_url, body, width, height``).

    One row per model, photo, cell, anchor and class whose score reaches the threshold. A refused
    model gives no rows; see ``refused_models``.
    """
    accepted = with_depths(models, classes).where("expected_depth <=> found_depth").select("model", "grid", "anchors", "weights")
    grids = [row.grid for row in accepted.select("grid").distinct().collect()]  # of models, not photos

    def channel(k: Column | int) -> Column:
        first = (F.col("anchor_id") * (BOX_CHANNELS + classes) + k) * CHANNEL_WEIGHTS
        w = [F.get("weights", (first + i).cast("int")) for i in range(CHANNEL_WEIGHTS)]
        return w[0] + w[1] * F.col("red") + w[2] * F.col("green") + w[3] * F.col("blue")

    def sigmoid(x: Column) -> Column:
        return 1 / (1 + F.exp(-x))

    anchors = cell_colours(photos, grids).join(accepted, "grid").select("*", F.explode(F.sequence(F.lit(0), F.col("anchors") - 1)).alias("anchor_id"))
    objects = anchors.withColumn("objectness", sigmoid(channel(4))).where(F.col("objectness") >= threshold)
    scored = objects.select("*", F.explode(F.sequence(F.lit(0), F.lit(classes - 1))).alias("class_id")).withColumn(
        "score", F.col("objectness") * sigmoid(channel(F.col("class_id") + BOX_CHANNELS))).where(F.col("score") >= threshold)
    step_x, step_y = F.col("width") / F.col("grid"), F.col("height") / F.col("grid")
    return scored.select(
        "model", "media_url", "cx", "cy", "anchor_id", "class_id", "score",
        ((sigmoid(channel(0)) + F.col("cx")) * step_x).alias("x"), ((sigmoid(channel(1)) + F.col("cy")) * step_y).alias("y"),
        (F.exp(channel(2)) * step_x).alias("w"), (F.exp(channel(3)) * step_y).alias("h"))
