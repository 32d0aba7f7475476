"""Overlapping boxes of photos that hold very many of them.

A grid of kept boxes, one layer per size of box, finds the few that a new one can overlap, so the work grows with the
number of boxes and not with its square. The boxes of one class in one photo are walked in one task, as rows of
numbers; other photos and classes spread over the cluster.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Box = tuple[float, float, float, float]


def of_union(shared: float, one: float, other: float) -> float:
    """The area by which two boxes' shared area is judged: that of both together."""
    return one + other - shared


def of_smaller(shared: float, one: float, other: float) -> float:
    """The area by which two boxes' shared area is judged: the smaller one's, so that pieces of a box go too."""
    return min(one, other)


def keep_boxes(boxes: Sequence[Box], share: float, of: Callable[[float, float, float], float], most: int | None = None) -> np.ndarray:
    """Which boxes ``(left, top, right, bottom)`` stay, visited in their order.

    A box goes if more than ``share`` of the area it has with a kept box, by ``of``, is shared; a box that went removes
    none. Boxes without an area share nothing. ``most`` ends the visit after so many kept boxes.
    """
    kept = np.zeros(len(boxes), bool)
    layers: dict[int, dict[tuple[int, int], list[Box]]] = defaultdict(lambda: defaultdict(list))
    n = 0

    def overlapped(box: Box, area: float) -> bool:
        left, top, right, bottom = box
        for level, cells in layers.items():
            size = 2.0**level
            x1, y1, x2, y2 = (math.floor(v / size) for v in box)
            if (x2 - x1 + 1) * (y2 - y1 + 1) <= len(cells):
                near = (cells[x, y] for x in range(x1, x2 + 1) for y in range(y1, y2 + 1) if (x, y) in cells)
            else:
                near = iter(cells.values())
            for cell in near:
                for a, b, c, d in cell:
                    shared = max(0.0, min(c, right) - max(a, left)) * max(0.0, min(d, bottom) - max(b, top))
                    if shared > 0 and shared > share * of(shared, area, (c - a) * (d - b)):
                        return True
        return False

    for i, box in enumerate(boxes):
        left, top, right, bottom = box
        if n == most:
            break
        if right > left and bottom > top:
            if overlapped(box, (right - left) * (bottom - top)):
                continue
            level = math.ceil(math.log2(max(right - left, bottom - top)))
            size = 2.0**level  # so a box lies in four cells of its layer at most
            for x in range(math.floor(left / size), math.floor(right / size) + 1):
                for y in range(math.floor(top / size), math.floor(bottom / size) + 1):
                    layers[level][x, y].append(box)
        kept[i] = True
        n += 1
    return kept


def suppress_crowds(
    boxes: DataFrame, keys: list[str], tie: str, share: float = 0.5, of: Callable[[float, float, float], float] = of_union, most: int | None = None
) -> DataFrame:
    """The rows that stay of ``boxes`` with ``score, left, top, right, bottom``, visited per ``keys`` by score, then ``tie``."""

    def keep(group: pa.Table) -> pa.Table:
        group = group.sort_by([("score", "descending"), (tie, "ascending")])
        corners = zip(*(group.column(c).to_pylist() for c in ("left", "top", "right", "bottom")), strict=True)
        return group.filter(pa.array(keep_boxes(list(corners), share, of, most)))

    return boxes.groupBy(*keys).applyInArrow(keep, boxes.schema)


def photo_boxes(tiles: DataFrame) -> DataFrame:
    """Boxes found in tiles of large photos, in double-precision pixels of the photo."""
    place = {"left": "tile_left", "top": "tile_top", "right": "tile_left", "bottom": "tile_top"}
    return tiles.select("box_id", "photo", "photo_width", "photo_height", "class_id", "score", *[
        (F.col(f"box_{side}").cast("double") + F.col(start)).alias(side) for side, start in place.items()])
