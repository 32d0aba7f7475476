"""Operational reports against plain-Python readings of the same tables."""

import collections
import os

from phototags.functions import imagecodec
from phototags.plans import ops
from phototags.plans.inputs import PhotoInputs
from tests import pyref
from tests.compare import normalized, spark_rows
from tests.conftest import data_root


def _folder():
    return os.path.join(data_root(), "sf0.01")


def test_fetch_retry_outcomes(spark):
    by_url = collections.defaultdict(list)
    for r in pyref.load(_folder(), "media_fetches"):
        good = r["status"] == 200 and r["body"] is not None and imagecodec.probe_image(r["body"]) is not None
        by_url[r["media_url"]].append((r["fetched_at"].replace(tzinfo=None), good))
    want = []
    for url, rows in by_url.items():
        goods = [t for t, g in rows if g]
        first = min(goods) if goods else None
        before = sum(1 for t, _ in rows if first is None or t < first)
        after = sum(1 for t, g in rows if first is not None and t > first and not g)
        want.append((url, len(rows), first, before, after))
    assert normalized(spark_rows(ops.fetch_retry_outcomes(spark, _folder()))) == normalized(want)


def test_tag_churn_report(spark):
    folder = _folder()
    inputs = PhotoInputs(spark, folder)
    posts = {r.key for r in inputs.posts_with_image.select("key").collect()}
    fresh = collections.defaultdict(list)
    for r in inputs.tags.select("post_key", "class").collect():
        fresh[r.post_key].append(r["class"])
    stored = collections.defaultdict(list)
    for r in pyref.load(folder, "stored_tags"):
        stored[r["post_key"]].append(r["class"])
    want = []
    for p in posts:
        old, new = stored.get(p, []), fresh.get(p, [])
        if not old and not new:
            continue
        so, sn = set(old), set(new)
        want.append((p, len(old), len(new), sorted(sn - so), sorted(so - sn), len(old) == len(new) and so == sn))
    got = [(r.post_key, r.stored_tags, r.fresh_tags, sorted(r.added), sorted(r.removed), r.unchanged)
           for r in ops.tag_churn_report(spark, folder).collect()]
    assert normalized(got) == normalized(want)


def test_detector_run_drift_covers_rescored_images(spark):
    runs = collections.defaultdict(set)
    for r in pyref.load(_folder(), "detector_candidates"):
        runs[r["media_url"]].add(r["scored_at"])
    rescored = {u for u, s in runs.items() if len(s) > 1}
    got = ops.detector_run_drift(spark, _folder()).collect()
    assert {r.media_url for r in got} == rescored
    assert all(r.previous_scored_at < r.latest_scored_at for r in got)


def test_class_alerts_use_zero_filled_trailing_mean(spark):
    import datetime as dt

    folder = os.path.join(data_root(), "sf0.01")
    counts = {(r.window_start, r["class"]): r.posts for r in ops.class_window_counts(spark, folder).collect()}
    want = []
    for (start, cls), n in counts.items():
        history = sum(counts.get((start - dt.timedelta(minutes=10 * k), cls), 0) for k in range(1, 7))
        mean = history / 6
        if n >= 2 and n > 1.5 * mean:
            want.append((start, cls, n, mean))
    alerts = ops.class_alerts_by_window(spark, folder, factor=1.5, min_posts=2)
    got = [(r.window_start, r["class"], r.posts, r.trailing_mean) for r in alerts.collect()]
    assert want and normalized(got) == normalized(want)
