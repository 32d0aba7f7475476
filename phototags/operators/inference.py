"""Batched detector inference inside Spark tasks.

A detector maps a float32 batch (N, S, S, 3) in 0..1 to one head array per
output stride, shaped (N, S/stride, S/stride, anchors, 5 + classes): tx, ty,
tw, th, objectness, then one logit per class.  ``score_images`` runs the
model in ``mapInArrow``: each Python worker loads the model once (a module
cache keyed by the model spec), letterboxes a batch of decoded photos into
one tensor, runs it, and emits one row per grid cell and anchor — the same
shape as the stored ``head_outputs`` table, so ``heads.decode_boxes`` reads
either.

A caller's own model comes as a function in ``ModelSpec.kind``. Two kinds are built in:

- ``OnnxDetector(path)``: an ONNX file run with ONNX Runtime, for real
  weights; ship the file with ``SparkContext.addFile`` and pass its name.
- ``ColorBlobDetector``: a small deterministic NumPy model whose outputs
  depend on the pixels (each class answers to one hue; objectness to colour
  saturation).  It exists to exercise the pipeline end to end where no
  trained weights are available and says nothing about accuracy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from phototags.functions import imagecodec
from phototags.operators import pixels

HEAD_ROW_SCHEMA = (
    "media_url string, model string, img_width int, img_height int, input_size int, stride int, cx int, cy int, "
    "anchor_id int, tx float, ty float, tw float, th float, objectness float, class_logits array<float>"
)


@dataclass(frozen=True)
class ModelSpec:
    """How to build a detector inside a worker; hashable, so it keys the cache."""

    kind: str | Callable  # "onnx", "color_blob", or a function that builds the caller's detector from this spec
    num_classes: int
    input_size: int = 64
    strides: tuple[int, ...] = (32, 16)
    anchors_per_stride: int = 3
    path: str | None = None
    name: str = "tiny-64"
    anchors: tuple[tuple[float, float], ...] = ()


class ColorBlobDetector:
    """Stand-in grid detector: the nearest hue picks the class, saturation the objectness.

    Every anchor's size offsets make its box cover exactly its grid cell, so
    suppression keeps about one box per coloured cell and class, as a trained
    detector would keep one box per object.
    """

    def __init__(self, spec: ModelSpec):
        self.spec = spec
        hues = np.arange(spec.num_classes) / max(1, spec.num_classes)
        self.class_dirs = np.stack([np.cos(2 * np.pi * hues), np.sin(2 * np.pi * hues)], axis=1)

    def __call__(self, batch: np.ndarray) -> list[np.ndarray]:
        n, size = batch.shape[0], batch.shape[1]
        r, g, b = batch[..., 0], batch[..., 1], batch[..., 2]
        mx, mn = batch.max(axis=3), batch.min(axis=3)
        sat = mx - mn
        # Hue as a 2-d direction, from the opponent colour axes.
        hx = r - 0.5 * (g + b)
        hy = (np.sqrt(3) / 2) * (g - b)
        heads = []
        for stride in self.spec.strides:
            cells = size // stride
            shape = (n, cells, stride, cells, stride)
            s_cell = sat.reshape(shape).mean(axis=(2, 4))
            hx_cell = hx.reshape(shape).mean(axis=(2, 4))
            hy_cell = hy.reshape(shape).mean(axis=(2, 4))
            norm = np.sqrt(hx_cell**2 + hy_cell**2) + 1e-6
            direction = np.stack([hx_cell / norm, hy_cell / norm], axis=-1)
            # One class per cell: the hue's nearest class direction.
            best = np.argmax(direction @ self.class_dirs.T, axis=-1)
            logits = np.full(best.shape + (self.spec.num_classes,), -6.0, dtype=np.float32)
            np.put_along_axis(logits, best[..., None], 3.0, axis=-1)
            objectness = 12.0 * s_cell - 6.0
            a = self.spec.anchors_per_stride
            out = np.zeros((n, cells, cells, a, 5 + self.spec.num_classes), dtype=np.float32)
            base = (len(self.spec.strides) - 1 - self.spec.strides.index(stride)) * a
            for k in range(a):
                if len(self.spec.anchors) > base + k:
                    aw, ah = self.spec.anchors[base + k]
                    out[..., k, 2] = np.log(stride / aw)
                    out[..., k, 3] = np.log(stride / ah)
            out[..., 4] = objectness[..., None] - np.arange(a)[None, None, None, :]
            out[..., 5:] = logits[:, :, :, None, :]
            heads.append(out)
        return heads


class OnnxDetector:
    """An ONNX detector whose outputs are the head arrays, one per stride."""

    def __init__(self, spec: ModelSpec):
        import onnxruntime as ort

        from pyspark import SparkFiles

        path = spec.path
        try:
            path = SparkFiles.get(spec.path)
        except Exception:
            pass
        self.session = ort.InferenceSession(path, providers=["CPUExecutionProvider"])
        self.input_name = self.session.get_inputs()[0].name

    def __call__(self, batch: np.ndarray) -> list[np.ndarray]:
        return [np.asarray(o) for o in self.session.run(None, {self.input_name: batch.astype(np.float32)})]


_MODELS: dict[ModelSpec, object] = {}


def load_model(spec: ModelSpec):
    """The detector for ``spec``, built once per worker process."""
    model = _MODELS.get(spec)
    if model is None:
        _MODELS.clear()  # a worker holds one model at a time
        model = _MODELS[spec] = builder(spec)(spec)
    return model


def builder(spec: ModelSpec) -> Callable:
    """What builds the detector; an unknown kind is refused."""
    known = {"onnx": OnnxDetector, "color_blob": ColorBlobDetector}
    if not callable(spec.kind) and spec.kind not in known:
        raise ValueError(f"unknown detector kind {spec.kind!r}; give a function or one of {', '.join(known)}")
    return known.get(spec.kind, spec.kind)


def check_depth(heads: list[np.ndarray], spec: ModelSpec) -> None:
    """Refuse a model whose output doesn't fit the anchors and the class list."""
    expected = (spec.anchors_per_stride, 5 + spec.num_classes)
    for head in heads:
        if head.shape[3:] != expected:
            raise ValueError(f"detector {spec.name} gives {head.shape[3:]} anchors and channels per cell; the class list needs {expected}")


def _head_rows(photos: list[tuple[str, int, int]], spec: ModelSpec, heads: list[np.ndarray]) -> pa.RecordBatch:
    """The rows of a batch of photos (url, width, height): one per photo, grid cell and anchor."""
    cells, values = [], []
    for stride, head in zip(spec.strides, heads):
        # Anchors 0..a-1 belong to the finest stride, the next a to the next coarser one.
        base = (len(spec.strides) - 1 - spec.strides.index(stride)) * spec.anchors_per_stride
        cy, cx, anchor = (axis.ravel() for axis in np.indices(head.shape[1:4]))
        cells.append([np.full(len(cx), stride), cx, cy, base + anchor])
        values.append(head.reshape(len(photos), len(cx), -1))
    numbers = np.concatenate(values, axis=1).astype(np.float32)
    photo = np.repeat(np.arange(len(photos)), numbers.shape[1])
    numbers = numbers.reshape(len(photo), -1)
    urls, *sides = zip(*photos)
    ends = pa.array(np.arange(len(photo) + 1, dtype=np.int32) * (numbers.shape[1] - 5))
    columns = [
        pa.array(urls, pa.string()).take(pa.array(photo)),
        pa.array([spec.name] * len(photo), pa.string()),
        *[pa.array(np.array(side, np.int32)[photo]) for side in sides],
        pa.array(np.full(len(photo), spec.input_size, np.int32)),
        *[pa.array(column) for column in np.tile(np.concatenate(cells, axis=1).astype(np.int32), len(photos))],
        *[pa.array(column, from_pandas=True) for column in numbers[:, :5].T.copy()],  # NaN becomes null
        pa.ListArray.from_arrays(ends, pa.array(numbers[:, 5:].ravel(), from_pandas=True)),
    ]
    return pa.RecordBatch.from_arrays(columns, [f.split(" ")[0] for f in HEAD_ROW_SCHEMA.split(", ")])


def score_images(images: DataFrame, spec: ModelSpec, batch_size: int = 16) -> DataFrame:
    """Head rows for each (media_url, body) image, the model loaded once per worker.

    Images are letterboxed to the model's square input and run in batches of
    ``batch_size`` (equal shapes stack into one tensor).  Bodies that do not
    decode produce no rows.
    """

    builder(spec)  # fails here rather than in a task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                tensors, photos = [], []
                for url, body in zip(*(column.to_pylist() for column in batch.slice(start, batch_size).columns)):
                    try:
                        pix = imagecodec.decode_png(body)
                    except (imagecodec.ImageError, ValueError):
                        continue
                    tensors.append(pixels.to_tensor(pixels.letterbox_array(pix, spec.input_size))[0])
                    photos.append((url, pix.shape[1], pix.shape[0]))
                if not tensors:
                    continue
                heads = model(np.stack(tensors))
                check_depth(heads, spec)
                yield _head_rows(photos, spec, heads)

    return pixels.spread(images.select("media_url", "body")).mapInArrow(run, HEAD_ROW_SCHEMA)


def detect(bodies: DataFrame, spec: ModelSpec, anchors: DataFrame, class_list: DataFrame) -> DataFrame:
    """Kept, named boxes per photo from running the detector on ``bodies``.

    ``bodies`` holds media_url, body, width, height (one decodable body per
    URL).  The model's head rows are decoded with ``anchors`` (anchor_id, w,
    h), thresholded, suppressed per class and named; the result has one row
    per photo with a usable box: media_url, scored_at (the run's time), boxes, bad_class.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from phototags.operators import detections as det
    from phototags.operators import heads

    decoded = heads.decode_boxes(score_images(bodies, spec), anchors, spec.num_classes)
    order = Window.partitionBy("media_url").orderBy(F.col("stride").desc(), "cy", "cx", "anchor_id", "class_id")
    candidates = decoded.select(
        "media_url",
        F.current_timestamp().alias("scored_at"),
        (F.row_number().over(order) - 1).cast("int").alias("det_index"),
        "class_id",
        *[F.col(c).cast("float").alias(c) for c in ("score", "box_top", "box_left", "box_bottom", "box_right")],
    ).join(bodies.select("media_url", F.col("width").alias("img_width"), F.col("height").alias("img_height")), "media_url")
    return det.kept_boxes_per_image(candidates, class_list)
