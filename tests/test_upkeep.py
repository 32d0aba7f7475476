"""Late photos, takedowns, exports and detector choice against plain-Python readings of the same tables."""

import collections
import datetime as dt
import json
import math
import os

import numpy as np
import pytest

from phototags.functions import imagecodec
from phototags.operators import evaluation, gridmodels, stores
from phototags.plans import upkeep
from tests import pyref
from tests.compare import normalized, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _latest(folder):
    latest = {}
    for r in sorted(pyref.valid(pyref.records(folder)), key=pyref.order):
        latest[r["key"]] = r
    return latest


def _good(fetch):
    return fetch["status"] == 200 and imagecodec.probe_image(fetch["body"]) is not None


def test_late_photos_are_those_that_came_more_than_a_batch_after_the_post(spark, folder):
    tries, good = collections.defaultdict(set), collections.defaultdict(set)
    for f in pyref.load(folder, "media_fetches"):
        tries[f["media_url"]].add(_utc(f["fetched_at"]))
        if _good(f):
            good[f["media_url"]].add(_utc(f["fetched_at"]))
    want = []
    for key, post in _latest(folder).items():
        first = min(good.get(post["media_url"], ()), default=None)
        if first and first > post["timestamp"] + dt.timedelta(seconds=30):
            want.append((key, post["screen_name"], post["text"], first, sum(t < first for t in tries[post["media_url"]])))
    assert want
    assert normalized(spark_rows(upkeep.late_photo_recovery(spark, folder))) == normalized(want)


def test_stores_no_longer_hold_what_was_taken_down(spark, folder, scratch):
    items = upkeep.takedown_erasure(spark, folder, f"{scratch}/stores").collect()
    before = {"posts": ("post_messages", None), "tags": ("stored_tags", "key"), "replies": ("reply_log", "in_reply_to"), "photos": ("media_fetches", "media_url")}
    for store, (table, key) in before.items():
        gone = {row["item"] for row in items if row["store"] == store}
        rows = [row[key] for row in pyref.load(folder, table)] if key else list(_latest(folder))
        left = [row[0] for row in spark.read.parquet(f"{scratch}/stores/{store}").select(key or "key").collect()]
        assert gone and collections.Counter(left) == collections.Counter(k for k in rows if k not in gone)
    logged = [row["notice_id"] for row in spark.read.parquet(f"{scratch}/stores/log").collect()]
    asked = [n["notice_id"] for n in pyref.load(folder, "takedown_notices") if n["kind"] in ("post", "account") and n["subject"] is not None]
    assert sorted(logged) == sorted(asked)


def test_takedown_erases_each_store_and_spares_photos_still_shown(spark, folder):
    notices = pyref.load(folder, "takedown_notices")
    posts, accounts = ({n["subject"] for n in notices if n["kind"] == kind} - {None} for kind in ("post", "account"))
    senders, shown = collections.defaultdict(set), collections.defaultdict(set)
    for raw in pyref.load(folder, "post_messages"):
        if pyref.parse(raw)["error"] not in (None, "no_media"):
            continue
        post = json.loads(raw["value"])
        senders[str(post["id"])].add(str(post["user"].get("id")))
        for medium in post.get("entities", {}).get("media") or []:
            shown[medium.get("media_url")].add(str(post["id"]))
    erased = posts | {key for key, users in senders.items() if users & accounts}
    want = {("posts", key) for key in erased & set(senders)}
    want |= {("tags", t["key"]) for t in pyref.load(folder, "stored_tags") if t["post_key"] in erased}
    want |= {("replies", r["in_reply_to"]) for r in pyref.load(folder, "reply_log") if r["in_reply_to"] in erased}
    want |= {("photos", f["media_url"]) for f in pyref.load(folder, "media_fetches") if shown[f["media_url"]] and shown[f["media_url"]] <= erased}
    assert {store for store, _ in want} == {"posts", "tags", "replies", "photos"}
    assert normalized(spark_rows(upkeep.takedown_erasure(spark, folder))) == normalized(want)


def test_every_format_returns_the_same_posts(spark, folder):
    photos = {}
    for f in pyref.load(folder, "media_fetches"):
        if _good(f):
            rank = (-f["fetched_at"].timestamp(), f["body"])
            photos[f["media_url"]] = min(photos.get(f["media_url"], rank), rank)
    want = [(key, "twitter", p["screen_name"], p["text"], photos[p["media_url"]][1]) for key, p in _latest(folder).items() if p["media_url"] in photos]
    got = collections.defaultdict(list)
    for fmt, *post in spark_rows(upkeep.tables_in_chosen_format(spark, folder)):
        got[fmt].append(tuple(post))
    assert set(got) == set(stores.FORMATS)
    for rows in got.values():
        assert normalized(rows) == normalized(want)


@pytest.mark.parametrize("fmt", stores.FORMATS)
def test_awkward_texts_survive_and_a_rewrite_replaces(spark, scratch, fmt):
    # Texts made up for the test.
    texts = [None, "", " ", "null", "\\N", '"', "\\", 'a\\"b', "a\r\nb\n", "\ta,b ", "\u2028x\x85", "😀", "é" * 100_000]
    df = spark.createDataFrame([(i, t, None if t is None else t.encode()) for i, t in enumerate(texts)], "id long, text string, photo binary")
    for _ in range(2):
        stores.write_table(df, f"{scratch}/{fmt}", fmt)
    assert normalized(spark_rows(stores.read_table(spark, f"{scratch}/{fmt}", fmt, df.schema))) == normalized(spark_rows(df))


def test_unknown_format_is_refused(spark, scratch):
    with pytest.raises(ValueError, match="unknown table format 'xlsx'"):
        stores.write_table(spark.range(1), scratch, "xlsx")


def test_custom_detectors_read_each_cells_centre(spark):
    rng = np.random.default_rng(5)
    photo, classes, grid, anchors = rng.integers(0, 256, (7, 10, 3), dtype=np.uint8), 2, 3, 2
    weights = rng.normal(0.5, 1, 4 * anchors * (5 + classes))
    models = spark.createDataFrame([("good", grid, anchors, weights.tolist()), ("short", grid, anchors, weights[:-4].tolist())],
                                   "model string, grid int, anchors int, weights array<double>")
    photos = spark.createDataFrame([("u", imagecodec.encode_png(photo), 10, 7)], "media_url string, body binary, width int, height int")

    def sigmoid(x):
        return 1 / (1 + math.exp(-x))

    want = []
    for cy in range(grid):
        for cx in range(grid):
            colour = photo[int((cy + 0.5) * 7 / grid), int((cx + 0.5) * 10 / grid)] / 255
            channels = weights.reshape(anchors, 5 + classes, 4) @ np.array([1, *colour])
            for a, (tx, ty, tw, th, objectness, *logits) in enumerate(channels):
                for k, logit in enumerate(logits):
                    if (score := sigmoid(objectness) * sigmoid(logit)) >= 0.3:
                        want.append(("good", "u", cx, cy, a, k, score, (sigmoid(tx) + cx) * 10 / grid, (sigmoid(ty) + cy) * 7 / grid,
                                     math.exp(tw) * 10 / grid, math.exp(th) * 7 / grid))
    assert want
    assert normalized(spark_rows(gridmodels.run_models(photos, models, classes))) == normalized(want)
    assert spark_rows(gridmodels.refused_models(models, classes)) == [("short", 14, 13.0)]


def test_average_precision_by_hand(spark):
    labels = spark.createDataFrame(
        [(1, "p", "Cat ", 0, 0, 10, 10), (2, "p", "cat", 0, 0, 10, 10), (3, "p", "cat", 20, 0, 30, 10), (4, "q", "dog", 0, 0, 4, 4)],
        "label_id long, media_url string, class string, x1 int, y1 int, x2 int, y2 int")
    found = spark.createDataFrame(
        [(1, "m", "p", "cat", 0.9, 0, 0, 10, 10), (2, "m", "p", "CAT", 0.8, 0, 0, 10, 10), (3, "m", "p", "cat", 0.7, 20, 0, 30, 5),
         (4, "m", "p", "cat", float("nan"), 20, 0, 30, 10), (5, "m", "unlabelled", "cat", 0.95, 0, 0, 1, 1), (6, "m", "p", "dog", 0.5, 9, 9, 0, 0)],
        "det_id long, model string, media_url string, class string, score float, x1 int, y1 int, x2 int, y2 int")
    # The second detection finds its label taken; the third one's overlap is exactly one half.
    assert normalized(spark_rows(evaluation.average_precision(found, labels))) == normalized(
        [("m", "cat", 2, 3, 2, (1 + 2 / 3) / 2), ("m", "dog", 1, 1, 0, 0.0)])


def _iou(a, b):
    def area(x1, y1, x2, y2):
        return max(0, x2 - x1) * max(0, y2 - y1)

    shared = area(max(a[0], b[0]), max(a[1], b[1]), min(a[2], b[2]), min(a[3], b[3]))
    union = area(*a) + area(*b) - shared
    return shared / union if union else 0


def _matched(folder):
    """Labels per class and, per model and class, (score, hit) of its detections from the best score down."""
    labels, ids = {}, collections.defaultdict(list)
    for r in pyref.load(folder, "labelled_boxes"):
        box = (r["media_url"], r["class"].strip(" \t\r\n").lower(), r["x1"], r["y1"], r["x2"], r["y2"])
        labels[box] = min(labels.get(box, r["label_id"]), r["label_id"])
    for (url, name, *corners), label_id in labels.items():
        ids[url, name].append((label_id, corners))
    photos, counts = {box[0] for box in labels}, collections.Counter(box[1] for box in labels)

    found = pyref.load(folder, "eval_detections")
    seen, taken = collections.defaultdict(list), set()
    for d in sorted((d for d in found if d["media_url"] in photos and not math.isnan(d["score"])), key=lambda d: (-d["score"], d["det_id"])):
        model, name = d["model"], d["class"].strip(" \t\r\n").lower()
        free = [(_iou(c, (d["x1"], d["y1"], d["x2"], d["y2"])), -i) for i, c in ids[d["media_url"], name] if (model, i) not in taken]
        best = max(free, default=(0, 0))
        if best[0] >= 0.5:
            taken.add((model, -best[1]))
        seen[model, name].append((d["score"], best[0] >= 0.5))
    return counts, seen


def test_detector_accuracy_equals_a_plain_loop(spark, folder):
    counts, seen = _matched(folder)
    want = []
    for model in {d["model"] for d in pyref.load(folder, "eval_detections")}:
        for name, n in counts.items():
            hits = [hit for _, hit in seen[model, name]]
            want.append((model, name, n, len(hits), sum(hits), sum(sum(hits[: i + 1]) / (i + 1) for i, hit in enumerate(hits) if hit) / n))
    assert normalized(spark_rows(upkeep.detector_accuracy(spark, folder))) == normalized(want)


def test_score_thresholds_equal_a_plain_loop(spark, folder):
    counts, seen = _matched(folder)
    want = []
    for (model, name), ranked in seen.items():
        rated = []
        for t in {score for score, _ in ranked}:
            found = [hit for score, hit in ranked if score >= t]
            if any(found):
                rated.append((2 * sum(found) / (len(found) + counts[name]), t, sum(found) / len(found), sum(found) / counts[name]))
        if rated:
            f1, *rest = max(rated)
            want.append((model, name, *rest, f1))
    assert want
    assert normalized(spark_rows(upkeep.score_thresholds(spark, folder))) == normalized(want)


def test_detector_disagreement_equals_a_plain_loop(spark, folder):
    photos, want = collections.defaultdict(list), []
    for d in pyref.load(folder, "eval_detections"):
        if d["score"] >= float(np.float32(0.3)):
            photos[d["media_url"]].append((d["model"], d["class"].strip(" \t\r\n").lower(), (d["x1"], d["y1"], d["x2"], d["y2"])))
    marked = collections.Counter(r["media_url"] for r in pyref.load(folder, "labelled_boxes"))
    for url, boxes in photos.items():
        alone = sum(not any(m != model and n == name and _iou(b, box) >= 0.5 for m, n, b in boxes) for model, name, box in boxes)
        want.append((url, len(boxes), alone, alone / len(boxes), marked[url]))
    assert normalized(spark_rows(upkeep.detector_disagreement(spark, folder))) == normalized(want)
