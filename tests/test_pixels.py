"""Letterbox geometry and pixels, tensors, annotation, and the stand-in detector."""

import numpy as np
import pandas as pd
import pytest

from phototags.functions import imagecodec
from phototags.operators import inference as inf
from phototags.operators import pixels as px


def test_geometry_table(spark):
    rows = [(1024, 768), (480, 360), (360, 480), (100, 100)]
    df = spark.createDataFrame(rows, "width int, height int")
    got = {(r.width, r.height): r for r in px.letterbox_geometry(df, 416).collect()}
    assert (got[(1024, 768)].new_w, got[(1024, 768)].new_h, got[(1024, 768)].pad_x, got[(1024, 768)].pad_y) == (416, 312, 0, 52)
    assert (got[(480, 360)].rounded_w, got[(480, 360)].rounded_h) == (480, 352)
    assert (got[(360, 480)].pad_x, got[(360, 480)].pad_y) == (52, 0)
    assert (got[(100, 100)].new_w, got[(100, 100)].rounded_w, got[(100, 100)].too_small) == (416, 96, False)


def test_letterbox_pixels_keep_aspect_and_pad_grey():
    img = np.zeros((20, 40, 3), np.uint8)
    img[:, :, 0] = 255
    boxed = px.letterbox_array(img, 64)
    assert boxed.shape == (64, 64, 3)
    assert (boxed[0, 0] == px.GREY).all() and (boxed[-1, -1] == px.GREY).all()
    assert (boxed[32, 32] == [255, 0, 0]).all()
    assert px.letterbox_array(img, (32, 64)).shape == (32, 64, 3)
    assert px.letterbox_array(np.zeros((70, 100, 1), np.uint8), None).shape == (64, 96, 3)
    with pytest.raises(ValueError):
        px.letterbox_array(np.zeros((20, 40, 3), np.uint8), None)


def test_tensor_is_scaled_with_batch_axis():
    t = px.to_tensor(np.full((4, 4, 3), 255, np.uint8))
    assert t.shape == (1, 4, 4, 3) and t.dtype == np.float32 and float(t.max()) == 1.0


def test_annotation_draws_in_order_and_clips():
    img = np.zeros((60, 60, 3), np.uint8)
    out = px.draw_annotations(img, [(0, "a 0.50", 10, 10, 40, 40), (1, "b 0.90", 20, 20, 80, 80)], {0: (255, 0, 0), 1: (0, 255, 0)})
    assert (img == 0).all()
    assert (out[10, 15] == [255, 0, 0]).all()
    assert (out[20, 25] == [0, 255, 0]).all()
    assert out.shape == img.shape


def test_stand_in_detector_finds_a_planted_colour(spark):
    img = np.zeros((64, 64, 3), np.uint8)
    img[:32, :32] = [255, 0, 0]
    body = imagecodec.encode_png(img)
    spec = inf.ModelSpec(kind="color_blob", num_classes=6)
    rows = inf.score_images(spark.createDataFrame([("u", body)], "media_url string, body binary"), spec).collect()
    assert len(rows) == (2 * 2 + 4 * 4) * 3
    best = max(rows, key=lambda r: r.objectness)
    assert best.cx * best.stride < 32 and best.cy * best.stride < 32
    assert int(np.argmax(best.class_logits)) == 0


def test_tasks_hold_few_photos_at_once():
    bodies = pd.DataFrame({"media_url": [str(i) for i in range(150)]})
    parts = list(px.few_at_once(iter([bodies, bodies[:3]])))
    assert [len(part) for part in parts] == [64, 64, 22, 3]
    assert [url for part in parts[:3] for url in part["media_url"]] == list(bodies["media_url"])


def test_head_rows_follow_the_heads():
    spec = inf.ModelSpec(kind="color_blob", num_classes=2, anchors_per_stride=2)
    heads = [np.random.default_rng(cells).random((3, cells, cells, 2, 7), np.float32) for cells in (2, 4)]
    heads[0][0, 0, 0, 0, 1] = np.nan
    rows = inf._head_rows([("a", 9, 8), ("b", 7, 6), ("c", 5, 4)], spec, heads).to_pylist()
    want = [(url, spec.name, w, h, 64, stride, cx, cy, base + a, *head[i, cy, cx, a, :5].tolist(), head[i, cy, cx, a, 5:].tolist())
            for i, (url, w, h) in enumerate([("a", 9, 8), ("b", 7, 6), ("c", 5, 4)])
            for stride, base, head in ((32, 2, heads[0]), (16, 0, heads[1]))
            for cy in range(64 // stride) for cx in range(64 // stride) for a in range(2)]
    assert [tuple(None if x != x else x for x in row) for row in want] == [tuple(row.values()) for row in rows]


def test_photos_without_boxes_are_encoded_once():
    rgb = np.arange(48 * 40 * 3, dtype=np.uint8).reshape(48, 40, 3)
    original, result = px.encode_both(rgb, [], {})
    assert result is original and (imagecodec.decode_png(result) == rgb).all()
    with_alpha = np.dstack([rgb, np.full((48, 40), 7, np.uint8)])
    original, result = px.encode_both(with_alpha, [], {})
    assert imagecodec.decode_png(original).shape[2] == 4 and (imagecodec.decode_png(result) == rgb).all()
    _, drawn = px.encode_both(rgb, [(1, "dog", 3, 3, 20, 20)], {})
    assert drawn != px.encode_both(rgb, [], {})[1]
