"""The detector's side files: class list, anchors and drawing colours."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phototags.functions import text as tx

# Seed of the fixed colour shuffle, so a class keeps its colour across runs.
PALETTE_SEED = 10101


def parse_class_list(class_lines: DataFrame) -> DataFrame:
    """class_id = line number, class = the line without surrounding white space.

    A blank line keeps its id with class ''.  ``duplicate`` marks names that
    more than one line carries.
    """
    named = class_lines.select(F.col("line_no").alias("class_id"), tx.strip_space(F.col("line")).alias("class"))
    return named.withColumn("duplicate", F.count("*").over(Window.partitionBy("class")) > 1)


def class_names(class_lines: DataFrame) -> DataFrame:
    """(class_id, class) for joining onto detections."""
    return class_lines.select(F.col("line_no").alias("class_id"), tx.strip_space(F.col("line")).alias("class"))


def parse_anchor_lines(anchor_lines: DataFrame) -> DataFrame:
    """Numbered (w, h) pairs per model; malformed lines give one error row.

    Items are split on commas and trimmed; a final empty item is dropped.  An
    odd item count or an unreadable item marks the model ``bad_anchors``.
    """
    raw = F.transform(F.split(F.col("anchors"), ","), lambda x: tx.strip_space(x))
    items = F.when(F.element_at(raw, -1) == F.lit(""), F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)
    staged = anchor_lines.select("model", items.alias("_items")).withColumn(
        "_nums", F.transform("_items", lambda x: x.try_cast("double"))
    )
    bad = (F.size("_items") % 2 != 0) | (F.size("_items") == 0) | F.exists("_nums", lambda v: v.isNull())
    staged = staged.withColumn("_bad", bad)
    errors = staged.filter("_bad").select(
        "model",
        F.lit(None).cast("int").alias("anchor_id"),
        F.lit(None).cast("double").alias("w"),
        F.lit(None).cast("double").alias("h"),
        F.lit("bad_anchors").alias("error"),
    )
    pairs = (
        staged.filter(~F.col("_bad"))
        .select("model", "_nums", F.posexplode("_nums").alias("pos", "w"))
        .filter(F.col("pos") % 2 == 0)
        .select(
            "model",
            (F.col("pos") / 2).cast("int").alias("anchor_id"),
            "w",
            F.element_at("_nums", (F.col("pos") + 2).cast("int")).alias("h"),
            F.lit(None).cast("string").alias("error"),
        )
    )
    return pairs.unionByName(errors)


def shuffled_order(n: int, seed: int = PALETTE_SEED) -> list[int]:
    """Positions of ``n`` colours after Python's seeded ``random.shuffle``."""
    order = list(range(n))
    random.Random(seed).shuffle(order)
    return order


def _hsv_channel(h, k: int):
    """One RGB channel of HSV(h, 1, 1), as colorsys computes it, truncated to 0..255."""
    i = F.floor(h * 6.0)
    f = h * 6.0 - i
    sector = (i % 6).cast("int")
    # With s = v = 1: q = 1 - f and t = 1 - (1 - f), kept unsimplified so
    # the floating-point result equals colorsys's.
    fall = F.lit(1.0) - f
    rise = F.lit(1.0) - (F.lit(1.0) - f)
    one, zero = F.lit(1.0), F.lit(0.0)
    # Channel value per hue sector for r (k=0), g (k=1), b (k=2).
    table = {
        0: (one, fall, zero, zero, rise, one),
        1: (rise, one, one, fall, zero, zero),
        2: (zero, zero, rise, one, one, fall),
    }[k]
    value = F.when(sector == 0, table[0])
    for s in range(1, 6):
        value = value.when(sector == s, table[s])
    return (value * 255.0).cast("int")


def class_color_palette(class_lines: DataFrame, seed: int = PALETTE_SEED, n: int | None = None) -> DataFrame:
    """Drawing colour per class: hue i/n at full saturation and value, shuffled.

    Class line_no takes the colour at position line_no of the shuffled list.
    Only the permutation (n small integers, from the seeded shuffle) is
    computed on the driver; colours are column arithmetic.  ``n`` is the
    number of class lines, counted when not given.
    """
    n = class_lines.count() if n is None else n
    order = shuffled_order(n, seed)
    hue_index = F.element_at(F.array(*[F.lit(i) for i in order]), F.col("line_no") + 1)
    h = hue_index.cast("double") / F.lit(float(n))
    return class_lines.select(
        F.col("line_no").alias("class_id"),
        _hsv_channel(h, 0).alias("r"),
        _hsv_channel(h, 1).alias("g"),
        _hsv_channel(h, 2).alias("b"),
    )


def palette_dict(class_lines: DataFrame, n: int | None = None) -> dict:
    """class_id -> (r, g, b) for drawing; the class list is a small side file."""
    return {r.class_id: (r.r, r.g, r.b) for r in class_color_palette(class_lines, n=n).collect()}
