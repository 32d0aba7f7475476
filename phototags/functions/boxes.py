"""Box geometry as Column expressions.

Detector boxes arrive as (top, left, bottom, right) in original-image pixels.
Everything here is a built-in expression, so it stays inside whole-stage code
generation (or, inside array lambdas, inside the JVM).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_THRESHOLD = 0.3
IOU_THRESHOLD = 0.5
#: The largest pixel number stored; corners may be any finite number, and are clamped before the cast.
MAX_PIXEL = 2**31 - 1


def passes_threshold(score: Column, threshold: float = SCORE_THRESHOLD) -> Column:
    """True for a finite score at or above the threshold, compared in single precision.

    Spark orders NaN above every number, so NaN must be excluded explicitly.
    """
    limit = F.lit(threshold).cast("float")
    return score.isNotNull() & ~F.isnan(score) & (score.cast("float") >= limit)


def has_nan_corner(top: Column, left: Column, bottom: Column, right: Column) -> Column:
    return F.isnan(top) | F.isnan(left) | F.isnan(bottom) | F.isnan(right)


def snap_low(v: Column) -> Column:
    """Round half up to a whole pixel and raise below-zero values to 0."""
    return F.least(F.lit(float(MAX_PIXEL)), F.greatest(F.lit(0.0), F.floor(v.cast("double") + F.lit(0.5)).cast("double"))).cast("int")


def snap_high(v: Column, limit: Column) -> Column:
    """Round half up to a whole pixel and lower values past ``limit`` to it."""
    whole = F.floor(v.cast("double") + F.lit(0.5)).cast("double")
    return F.greatest(F.lit(float(-MAX_PIXEL)), F.least(limit.cast("double"), whole)).cast("int")


def snapped_corners(
    top: Column, left: Column, bottom: Column, right: Column, width: Column, height: Column
) -> dict:
    """x1, y1, x2, y2 after one-sided clamping; an inverted box stays inverted."""
    return {
        "x1": snap_low(left),
        "y1": snap_low(top),
        "x2": snap_high(right, width),
        "y2": snap_high(bottom, height),
    }


def box_area(top: Column, left: Column, bottom: Column, right: Column) -> Column:
    return F.greatest(F.lit(0.0), bottom - top) * F.greatest(F.lit(0.0), right - left)


def overlaps_beyond(a: Column, b: Column, iou: float = IOU_THRESHOLD) -> Column:
    """True when intersection > iou * union for two box structs.

    The structs carry double fields ``t, l, b, r``.  The product form never
    divides, so two zero-area boxes do not overlap.
    """
    iw = F.greatest(F.lit(0.0), F.least(a["r"], b["r"]) - F.greatest(a["l"], b["l"]))
    ih = F.greatest(F.lit(0.0), F.least(a["b"], b["b"]) - F.greatest(a["t"], b["t"]))
    inter = iw * ih
    union = box_area(a["t"], a["l"], a["b"], a["r"]) + box_area(b["t"], b["l"], b["b"], b["r"]) - inter
    return inter > F.lit(iou) * union
