"""Threshold, suppression, snapping and tag order on hand-made candidate boxes."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phototags.operators import detections as det

SCHEMA = (
    "media_url string, model string, scored_at timestamp, img_width int, img_height int, det_index int, "
    "class_id int, score float, box_top float, box_left float, box_bottom float, box_right float"
)
T0 = dt.datetime(2026, 3, 2)


def _cands(spark, boxes, url="u", when=T0, w=480, h=360):
    """boxes: (det_index, class_id, score, left, top, right, bottom)."""
    rows = [
        (url, "full-416", when, w, h, d, c, float(s), float(t), float(l), float(b), float(r))
        for d, c, s, l, t, r, b in boxes
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _kept(spark, boxes, **kw):
    images = det.kept_boxes_per_image(_cands(spark, boxes, **kw))
    return [(r["det_index"], r["n"]) for r in det.explode_boxes(images, ["media_url"]).orderBy("n").collect()]


def test_suppressed_box_suppresses_nothing(spark):
    kept = _kept(spark, [(0, 0, 0.9, 0, 0, 10, 10), (1, 0, 0.8, 3, 0, 13, 10), (2, 0, 0.7, 6, 0, 16, 10)])
    assert sorted(d for d, _ in kept) == [0, 2]


def test_iou_exactly_half_is_kept(spark):
    kept = _kept(spark, [(0, 0, 0.9, 0, 0, 10, 10), (1, 0, 0.8, 0, 0, 10, 5)])
    assert sorted(d for d, _ in kept) == [0, 1]


def test_zero_area_boxes_both_stay(spark):
    kept = _kept(spark, [(0, 0, 0.9, 5, 5, 5, 5), (1, 0, 0.9, 5, 5, 5, 5)])
    assert sorted(d for d, _ in kept) == [0, 1]


def test_classes_do_not_suppress_each_other_and_ties_keep_lower_index(spark):
    kept = _kept(spark, [(0, 0, 0.5, 0, 0, 10, 10), (1, 1, 0.5, 0, 0, 10, 10), (2, 1, 0.5, 0, 0, 10, 10)])
    assert sorted(d for d, _ in kept) == [0, 1]


def test_threshold_nan_and_latest_run(spark):
    old = _cands(spark, [(0, 0, 0.9, 0, 0, 10, 10)], when=T0)
    new = _cands(
        spark,
        [(0, 0, 0.3, 0, 0, 10, 10), (1, 0, 0.29999, 20, 20, 30, 30), (2, 0, float("nan"), 40, 40, 50, 50)],
        when=T0 + dt.timedelta(days=1),
    )
    images = det.kept_boxes_per_image(old.unionByName(new))
    rows = det.explode_boxes(images, ["media_url", "scored_at"]).collect()
    assert [(r["det_index"], r["scored_at"]) for r in rows] == [(0, T0 + dt.timedelta(days=1))]


def test_tag_order_is_class_desc_score_asc_index_desc(spark):
    boxes = [
        (0, 1, 0.9, 0, 0, 10, 10),
        (1, 1, 0.5, 100, 100, 110, 110),
        (2, 2, 0.4, 0, 0, 10, 10),
        (3, 1, 0.5, 200, 200, 210, 210),
    ]
    kept = _kept(spark, boxes)
    assert [d for d, _ in kept] == [2, 3, 1, 0]
    assert [n for _, n in kept] == [0, 1, 2, 3]


def test_snap_rounds_half_up_and_clamps_one_side(spark):
    rows = [(0, 0, 0.9, 10.5, 20.4, 99.5, 200.6), (1, 0, 0.9, -7.2, -0.6, 500, 360.5), (2, 0, 0.9, 490, -20, 520, -2.5)]
    snapped = det.snap_boxes(_cands(spark, rows)).orderBy("det_index").collect()
    assert [(r.x1, r.y1, r.x2, r.y2) for r in snapped] == [(11, 20, 100, 201), (0, 0, 480, 360), (490, 0, 480, -2)]


def _plain_nms(boxes):
    kept = []
    for d, c, s, l, t, r, b in sorted(boxes, key=lambda x: (x[1], -x[2], x[0])):
        def area(x):
            return max(0.0, x[6] - x[4]) * max(0.0, x[5] - x[3])

        ok = True
        for k in kept:
            if k[1] != c:
                continue
            iw = max(0.0, min(k[5], r) - max(k[3], l))
            ih = max(0.0, min(k[6], b) - max(k[4], t))
            inter = iw * ih
            if inter > 0.5 * (area(k) + area((d, c, s, l, t, r, b)) - inter):
                ok = False
                break
        if ok:
            kept.append((d, c, s, l, t, r, b))
    return sorted(k[0] for k in kept)


box = st.tuples(
    st.integers(0, 2),
    st.sampled_from([0.3, 0.5, 0.75, 0.875, 1.0]),
    st.integers(0, 40),
    st.integers(0, 40),
    st.integers(0, 30),
    st.integers(0, 30),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(box, min_size=1, max_size=12))
def test_suppression_matches_plain_loop(spark, raw):
    boxes = [(i, c, s, l / 2, t / 2, (l + w) / 2, (t + h) / 2) for i, (c, s, l, t, w, h) in enumerate(raw)]
    got = sorted(d for d, _ in _kept(spark, boxes))
    assert got == _plain_nms(boxes)
    shuffled = boxes[:]
    random.Random(1).shuffle(shuffled)
    assert sorted(d for d, _ in _kept(spark, shuffled)) == got


def test_classes_and_bad_class_flag(spark):
    classes = spark.createDataFrame([(0, "cat")], "class_id int, class string")
    images = det.kept_boxes_per_image(_cands(spark, [(0, 0, 0.9, 0, 0, 1, 1), (1, 5, 0.9, 0, 0, 1, 1)]), classes)
    row = images.collect()[0]
    assert row["bad_class"] is True
    names = images.select(F.transform("boxes", lambda b: b["class"]).alias("c")).collect()[0]["c"]
    assert sorted(names, key=str) == sorted(["cat", None], key=str)
