"""Table history, reply hand-outs, download plans, the photo store and tiled photos against plain-Python readings."""

import collections
import datetime as dt
import hashlib
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from phototags.functions import imagecodec
from phototags.operators import crowds
from phototags.plans import history
from tests import pyref
from tests.compare import normalized, spark_rows
from tests.conftest import data_root

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def valid(folder):
    return sorted(pyref.distinct(pyref.valid(pyref.records(folder))), key=pyref.order)


def utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def good_fetches(folder):
    return [f for f in pyref.load(folder, "media_fetches") if f["status"] == 200 and imagecodec.probe_image(f["body"]) is not None]


def test_posts_table_history(spark, folder, valid):
    images = {f["media_url"] for f in good_fetches(folder)}
    versions = collections.defaultdict(list)
    for r in valid:
        state = (r["screen_name"], r["text"])
        if r["media_url"] in images and (not versions[r["key"]] or versions[r["key"]][-1][1] != state or versions[r["key"]][-1][2] != state):
            versions[r["key"]].append((r["timestamp"], state, state))
    want = [(key, i + 1, *state, at, found[i + 1][0] if i + 1 < len(found) else None)
            for key, found in versions.items() for i, (at, state, _) in enumerate(found)]
    assert any(row[1] > 1 for row in want)
    assert normalized(spark_rows(history.posts_table_history(spark, folder))) == normalized(want)


def test_sender_is_handed_new_and_failed_replies_only(spark, folder, valid):
    tagged = {t["post_key"] for t in pyref.load(folder, "stored_tags")}
    first, log = {}, collections.defaultdict(list)
    for r in valid:
        first.setdefault(r["key"], r["timestamp"])
    for row in pyref.load(folder, "reply_log"):
        log[row["in_reply_to"]].append((utc(row["sent_at"]), row["attempt"], row["outcome"]))
    want = []
    for key in tagged & first.keys():
        events = {first[key], *(t for t, _, outcome in log[key] if outcome != "sent")}
        for run in {t.replace(minute=0, second=0, microsecond=0) + HOUR for t in events}:
            before = [(n, outcome) for t, n, outcome in log[key] if t < run]
            if all(outcome != "sent" for _, outcome in before):
                want.append((run, key, 1 + max((n for n, _ in before), default=0)))
    assert any(attempt > 1 for _, _, attempt in want)
    assert normalized(spark_rows(history.reply_delivery_runs(spark, folder))) == normalized(want)


@pytest.mark.parametrize("back_at", ["2026-03-05 00:00:00 UTC", "2026-01-01 00:00:00 UTC"])
def test_hosts_get_one_download_a_second(spark, folder, valid, back_at):
    back = dt.datetime.fromisoformat(back_at[:19])
    seen = {}
    for r in valid:
        if r["media_url"] is not None:
            seen.setdefault(r["media_url"], r["timestamp"])
    private = re.compile(r"localhost$|(10|127|169\.254|172\.(1[6-9]|2\d|3[01])|192\.168)(\.\d{1,3})+$")
    last, want = {}, []
    for url, at in sorted(seen.items(), key=lambda item: (item[1], item[0].encode())):
        host = re.match(r"https?://([^/:]*)", url)
        if host and url == url.strip() and not private.match(host[1].lower()):
            host, due = host[1].lower(), max(at, back)
            last[host] = max(due, last[host] + dt.timedelta(seconds=1)) if host in last else due
            want.append((url, host, due, last[host]))
    assert normalized(spark_rows(history.catch_up_downloads(spark, folder, back_at))) == normalized(want)


def test_photos_are_held_once(spark, folder, valid):
    best, latest = {}, {}
    for f in good_fetches(folder):
        best[f["media_url"]] = min(best.get(f["media_url"], (math.inf, b"")), (-f["fetched_at"].timestamp(), f["body"]))
    for r in valid:
        latest[r["key"]] = r["media_url"]
    held = collections.defaultdict(list)
    for url in latest.values():
        if url in best:
            held[best[url][1]].append(url)
    want = [(hashlib.sha256(body).hexdigest(), len(body), len(urls), len(set(urls))) for body, urls in held.items()]
    assert normalized(spark_rows(history.photo_store(spark, folder))) == normalized(want)


def plain_keep(boxes, share, of):
    kept = []
    area = lambda b: max(0.0, b[2] - b[0]) * max(0.0, b[3] - b[1])
    for i, b in enumerate(boxes):
        def beyond(k):
            shared = max(0.0, min(k[2], b[2]) - max(k[0], b[0])) * max(0.0, min(k[3], b[3]) - max(k[1], b[1]))
            return shared > share * of(shared, area(b), area(k))
        if not any(beyond(boxes[j]) for j in kept):
            kept.append(i)
    return kept


@pytest.mark.parametrize("of", [crowds.of_union, crowds.of_smaller])
def test_grid_keeps_what_a_plain_loop_keeps(of):
    draw = random.Random(5)
    boxes = []
    for _ in range(1500):
        x, y, w, h = draw.uniform(-50, 900), draw.uniform(-50, 900), 2 ** draw.uniform(-1, 9), 2 ** draw.uniform(-1, 9)
        boxes.append((x, y, x + w * draw.choice([1, 1, 1, 1, 0, -1]), y + h))
    boxes += boxes[:50] + [(-1e7, -1e7, 1e7, 1e7)]
    found = np.flatnonzero(crowds.keep_boxes(boxes, 0.5, of)).tolist()
    assert found == plain_keep(boxes, 0.5, of) and 50 < len(found) < len(boxes)
    assert np.flatnonzero(crowds.keep_boxes(boxes, 0.5, of, most=7)).tolist() == found[:7]


def test_a_crowd_takes_time_in_proportion():
    draw = np.random.default_rng(1)
    def seconds(n):
        corner = draw.uniform(0, 40 * math.sqrt(n), (n, 2))
        boxes = np.hstack([corner, corner + draw.uniform(10, 60, (n, 2))]).tolist()
        start = time.process_time()
        crowds.keep_boxes(boxes, 0.5, crowds.of_smaller)
        return time.process_time() - start
    assert seconds(100_000) < 30 * max(seconds(10_000), 0.05)


def test_thousands_of_downloads_wait_for_one_host_in_one_hour(spark):
    waiting = spark.range(3000).selectExpr("id", "'a' AS host", "timestamp_seconds(0) AS due")
    starts = history.spread_starts(waiting, "host", ["id"], "due", F.lit(0)).selectExpr("id", "unix_seconds(start_at) AS at")
    assert starts.where("id = at").count() == 3000
