"""Image geometry and pixel jobs: letterbox, tensors, annotation, PNG encoding.

Geometry (letterbox sizes, label layout) is column arithmetic.  Pixel work
runs in Arrow-batched ``mapInPandas`` tasks over rows that Spark has already
partitioned; bodies are decoded, transformed and re-encoded inside one task,
so no decoded pixels ever enter a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototags.functions import boxes as bx
from phototags.functions import imagecodec
from phototags.functions import text as tx

GREY = 128
#: Photos whose pixels a task holds at once.
AT_ONCE = 64


def spread(rows: DataFrame, key: str = "media_url", partitions: int | None = None) -> DataFrame:
    """Hash-spread rows over tasks before CPU-heavy pixel work.

    Shuffle sizes are small next to the decode cost, so adaptive execution
    would otherwise coalesce them into a few tasks; an explicit count keeps
    every core busy.  Only compressed bodies move, never decoded pixels.
    """
    n = partitions or max(1, rows.sparkSession.sparkContext.defaultParallelism * 2)
    return rows.repartition(n, key)


def few_at_once(batches: Iterator[pd.DataFrame], size: int = AT_ONCE) -> Iterator[pd.DataFrame]:
    """The same rows in small batches: pixels take far more memory than the compressed bodies that Spark batches."""
    for pdf in batches:
        for start in range(0, len(pdf), size):
            yield pdf.iloc[start : start + size]


def letterbox_geometry(images: DataFrame, size: int = 416) -> DataFrame:
    """Scale and padding that fit (width, height) into a size x size input.

    Also the sizes used when no input size is fixed: each side rounded down
    to a multiple of 32 (``too_small`` when that leaves a side of 0).
    """
    w, h = F.col("width"), F.col("height")
    scale = F.least(F.lit(float(size)) / w.cast("double"), F.lit(float(size)) / h.cast("double"))
    new_w = F.floor(w * scale).cast("int")
    new_h = F.floor(h * scale).cast("int")
    rounded_w = (w - w % 32).cast("int")
    rounded_h = (h - h % 32).cast("int")
    return images.select(
        "*",
        scale.alias("scale"),
        new_w.alias("new_w"),
        new_h.alias("new_h"),
        F.floor((F.lit(size) - new_w) / 2).cast("int").alias("pad_x"),
        F.floor((F.lit(size) - new_h) / 2).cast("int").alias("pad_y"),
        rounded_w.alias("rounded_w"),
        rounded_h.alias("rounded_h"),
        ((rounded_w == 0) | (rounded_h == 0)).alias("too_small"),
    )


def font_size(height: Column) -> Column:
    return F.floor(F.lit(0.03) * height + F.lit(0.5)).cast("int")


def outline_thickness(width: Column, height: Column) -> Column:
    return F.floor((width + height) / F.lit(300)).cast("int")


def layout_annotations(tags: DataFrame, label_height: Column | None = None) -> DataFrame:
    """Label text, font size, outline thickness and label origin per tag.

    The label sits above the box when it fits (y1 - label height >= 0), else
    just inside it.  Without font metrics the label height is the font size.
    """
    fs = font_size(F.col("img_height"))
    lh = label_height if label_height is not None else fs
    return tags.select(
        "*",
        tx.score_label(F.col("class"), F.col("score")).alias("label"),
        fs.alias("font_size"),
        outline_thickness(F.col("img_width"), F.col("img_height")).alias("thickness"),
        F.col("x1").alias("text_x"),
        F.when(F.col("y1") - lh >= 0, F.col("y1") - lh).otherwise(F.col("y1") + 1).cast("int").alias("text_y"),
    )


# -- pixels ---------------------------------------------------------------


def target_size(width: int, height: int, size: int | tuple[int, int] | None) -> tuple[int, int]:
    """(target_w, target_h): a square side, an explicit (h, w), or each side rounded down to 32.

    Explicit sizes must be multiples of 32; with no size, a side under 32
    leaves nothing to fit and is rejected.
    """
    if size is None:
        tw, th = width - width % 32, height - height % 32
        if tw == 0 or th == 0:
            raise ValueError("image side under 32 pixels")
        return tw, th
    th, tw = (size, size) if isinstance(size, int) else size
    if tw % 32 or th % 32:
        raise ValueError("model input sides must be multiples of 32")
    return tw, th


def letterbox_array(pixels: np.ndarray, size: int | tuple[int, int] | None) -> np.ndarray:
    """Nearest-neighbour resize into a grey canvas of the target size, centred, aspect kept."""
    rgb = to_rgb(pixels)
    h, w = rgb.shape[:2]
    tw, th = target_size(w, h, size)
    scale = min(tw / w, th / h)
    nw, nh = max(1, int(np.floor(w * scale))), max(1, int(np.floor(h * scale)))
    ys = np.minimum((np.arange(nh) / scale).astype(np.int64), h - 1)
    xs = np.minimum((np.arange(nw) / scale).astype(np.int64), w - 1)
    canvas = np.full((th, tw, 3), GREY, dtype=np.uint8)
    px, py = (tw - nw) // 2, (th - nh) // 2
    canvas[py : py + nh, px : px + nw] = rgb.take(ys, axis=0).take(xs, axis=1)
    return canvas


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    if pixels.ndim == 2:
        pixels = pixels[..., None]
    channels = pixels.shape[2]
    if channels == 1:
        return np.repeat(pixels, 3, axis=2)
    if channels == 2:
        return np.repeat(pixels[..., :1], 3, axis=2)
    return pixels[..., :3]


def to_tensor(boxed: np.ndarray) -> np.ndarray:
    """float32 (1, H, W, 3) in 0..1."""
    return (boxed.astype(np.float32) / np.float32(255.0))[None, ...]


def letterbox_pngs(rows: DataFrame, size: int | tuple[int, int] | None = 416, level: int = 1) -> DataFrame:
    """media_url, body -> media_url, boxed (PNG of the model input; see ``target_size``).

    The boxed image is an intermediate, so it is compressed for speed (zlib
    level 1) rather than size.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in few_at_once(batches):
            out = []
            for body in pdf["body"]:
                try:
                    out.append(imagecodec.encode_png(letterbox_array(imagecodec.decode_png(body), size), level))
                except (imagecodec.ImageError, ValueError):
                    out.append(None)
            yield pd.DataFrame({"media_url": pdf["media_url"], "boxed": out})

    return spread(rows.select("media_url", "body")).mapInPandas(run, "media_url string, boxed binary")


def image_tensors(rows: DataFrame, size: int = 64) -> DataFrame:
    """media_url, body -> media_url, tensor (flat float32 in 0..1), shape [1, size, size, 3]."""

    def tensor(body: bytes) -> np.ndarray | None:
        try:
            return to_tensor(letterbox_array(imagecodec.decode_png(body), size))
        except (imagecodec.ImageError, ValueError):
            return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                urls, bodies = batch.slice(start, AT_ONCE).columns
                tensors = [tensor(body) for body in bodies.to_pylist()]
                flat = pa.array([None if t is None else t.reshape(-1) for t in tensors], pa.list_(pa.float32()))
                shapes = pa.array([None if t is None else t.shape for t in tensors], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([urls, flat, shapes], ["media_url", "tensor", "shape"])

    return spread(rows.select("media_url", "body")).mapInArrow(run, "media_url string, tensor array<float>, shape array<int>")


def draw_annotations(pixels: np.ndarray, detections, colors: dict) -> np.ndarray:
    """Draw boxes onto an RGB copy, in list order, later ones over earlier.

    Each detection is (class_id, label, x1, y1, x2, y2).  The outline is
    ``thickness`` rectangles stepping inward; the label box is filled with
    the class colour.  Glyphs are not drawn (no font rasteriser is assumed).
    """
    img = to_rgb(pixels).copy()
    h, w = img.shape[:2]
    thickness = (w + h) // 300
    fs = int(np.floor(0.03 * h + 0.5))
    for class_id, label, x1, y1, x2, y2 in detections:
        color = np.array(colors.get(class_id, (255, 0, 0)), dtype=np.uint8)
        for i in range(thickness):
            l, t, r, b = x1 + i, y1 + i, x2 - i, y2 - i
            if r < l or b < t:
                break
            cl, cr = max(l, 0), min(r, w - 1)
            ct, cb = max(t, 0), min(b, h - 1)
            if 0 <= t < h and cl <= cr:
                img[t, cl : cr + 1] = color
            if 0 <= b < h and cl <= cr:
                img[b, cl : cr + 1] = color
            if 0 <= l < w and ct <= cb:
                img[ct : cb + 1, l] = color
            if 0 <= r < w and ct <= cb:
                img[ct : cb + 1, r] = color
        label_w = max(1, int(0.6 * fs * len(label or "")))
        tx0 = x1
        ty0 = y1 - fs if y1 - fs >= 0 else y1 + 1
        ly0, ly1 = max(ty0, 0), min(ty0 + fs, h - 1)
        lx0, lx1 = max(tx0, 0), min(tx0 + label_w, w - 1)
        if ly0 <= ly1 and lx0 <= lx1:
            img[ly0 : ly1 + 1, lx0 : lx1 + 1] = color
    return img


def encode_both(pixels: np.ndarray, detections, colors: dict) -> tuple[bytes, bytes]:
    """The photo and its annotated copy as PNG; an RGB photo without boxes is its own copy and encoded once."""
    original = imagecodec.encode_png(pixels)
    if not detections and pixels.shape[2] == 3:
        return original, original
    return original, imagecodec.encode_png(draw_annotations(pixels, detections, colors))


def annotate_and_encode(posts: DataFrame, colors: dict) -> DataFrame:
    """key, body, detections -> key, original_image, result_image (both PNG).

    ``detections`` is an array of struct(class_id, label, x1, y1, x2, y2) in
    tag order.  The original is re-encoded from the decoded pixels.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in few_at_once(batches):
            originals, results = [], []
            for body, dets in zip(pdf["body"], pdf["detections"]):
                try:
                    pix = imagecodec.decode_png(body)
                except (imagecodec.ImageError, ValueError):
                    originals.append(None)
                    results.append(None)
                    continue
                items = [] if dets is None else [
                    (d["class_id"], d["label"], d["x1"], d["y1"], d["x2"], d["y2"]) for d in dets
                ]
                original, result = encode_both(pix, items, colors)
                originals.append(original)
                results.append(result)
            yield pd.DataFrame({"key": pdf["key"], "original_image": originals, "result_image": results})

    return spread(posts.select("key", "body", "detections"), "key").mapInPandas(
        run, "key string, original_image binary, result_image binary"
    )


def drawable(boxes: Column) -> Column:
    """Kept boxes (tag order) as struct(class_id, label, x1, y1, x2, y2) for drawing."""

    def one(b):
        c = bx.snapped_corners(b["t"], b["l"], b["b"], b["r"], b["img_width"], b["img_height"])
        return F.struct(
            b["class_id"].alias("class_id"),
            tx.score_label(F.coalesce(b["class"], F.lit("")), b["score"]).alias("label"),
            c["x1"].alias("x1"),
            c["y1"].alias("y1"),
            c["x2"].alias("x2"),
            c["y2"].alias("y2"),
        )

    return F.transform(boxes, one)


def render_photos(photos: DataFrame, colors: dict) -> DataFrame:
    """media_url, body, boxes -> media_url, original_image, result_image (PNG)."""
    rows = photos.select(F.col("media_url").alias("key"), "body", drawable(F.col("boxes")).alias("detections"))
    return annotate_and_encode(rows, colors).withColumnRenamed("key", "media_url")
