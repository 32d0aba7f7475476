"""Photo staging, live fetching behind the URL rules, decoding and sizes."""

import os

import numpy as np
from pyspark.sql import functions as F

from phototags.functions import imagecodec
from phototags.operators import media
from phototags.plans import photos
from tests import pyref
from tests.compare import normalized, spark_rows
from tests.conftest import data_root


def test_fetch_skips_unsafe_urls_and_keeps_results(spark):
    png = imagecodec.encode_png(np.full((4, 6, 3), 200, np.uint8))
    requested = []

    def fake_fetch(url):
        # Stands in for the HTTP client in this test; no request leaves the process.
        requested.append(url)
        if url.endswith("big.png"):
            return 200, "image/png", "99999999", None, "too_large"
        return 200, "image/png", str(len(png)), png, None

    urls = ["http://cdn.example/a.png", "file:///etc/passwd", "http://127.0.0.1/x.png", " http://x/y.png", "",
            "http://cdn.example/big.png", "http://cdn.example/a.png"]
    posts = spark.createDataFrame([(u,) for u in urls], "media_url string")
    # A local fetcher runs inside the Python workers, so record calls via the result instead.
    out = {r.media_url: r for r in media.fetch_media(posts, fake_fetch).collect()}
    assert len(out) == 6
    assert out["file:///etc/passwd"].error == "scheme" and out["file:///etc/passwd"].status is None
    assert out["http://127.0.0.1/x.png"].error == "private_host"
    assert out[" http://x/y.png"].error == "whitespace"
    assert out[""].error == "empty"
    assert out["http://cdn.example/big.png"].error == "too_large" and out["http://cdn.example/big.png"].body is None
    assert bytes(out["http://cdn.example/a.png"].body) == png
    decoded = media.decode_bodies(media.fetch_media(posts, fake_fetch)).collect()
    assert {(r.media_url, r.width, r.height, r.channels) for r in decoded} == {("http://cdn.example/a.png", 6, 4, 3)}


def test_decode_media_images_matches_python_probe(spark):
    folder = os.path.join(data_root(), "sf0.01")
    seen, want = set(), []
    import hashlib

    for r in pyref.load(folder, "media_fetches"):
        if r["status"] != 200 or r["body"] is None:
            continue
        k = (r["media_url"], hashlib.sha256(r["body"]).digest())
        if k in seen:
            continue
        seen.add(k)
        facts = imagecodec.probe_image(r["body"])
        if facts is None:
            want.append((r["media_url"], len(r["body"]), None, None, None, "bad_image"))
        else:
            want.append((r["media_url"], len(r["body"]), *facts, None))
    assert normalized(spark_rows(photos.decode_media_images(spark, folder))) == normalized(want)


def test_stage_media_fetches_picks_latest_good_attempt(spark):
    folder = os.path.join(data_root(), "sf0.01")
    staged = photos.stage_media_fetches(spark, folder)
    fetches = pyref.load(folder, "media_fetches")
    by_url = {}
    for r in fetches:
        if r["status"] == 200 and r["body"] is not None:
            cur = by_url.get(r["media_url"])
            if cur is None or (r["fetched_at"], [-b for b in r["body"]]) > (cur["fetched_at"], [-b for b in cur["body"]]):
                by_url[r["media_url"]] = r
    for row in staged.filter(F.col("ok")).limit(200).collect():
        assert bytes(row.body) == by_url[row.media_url]["body"]
    assert staged.filter(~F.col("ok") & F.col("body").isNotNull()).count() == 0


def test_fetch_outcome_by_host(spark):
    folder = os.path.join(data_root(), "sf0.01")
    agg = {}
    for r in pyref.load(folder, "media_fetches"):
        url = r["media_url"]
        host = url.split("://", 1)[1].split("/", 1)[0].lower() if "://" in url else ""
        a = agg.setdefault(host, [0, 0, 0, 0, set()])
        a[0] += 1
        a[1] += r["status"] == 200 and r["body"] is not None and imagecodec.probe_image(r["body"]) is not None
        a[2] += r["status"] is not None and r["status"] >= 400
        a[3] += r["status"] is None
        a[4].add(url)
    want = [(h, a[0], a[1], a[2], a[3], len(a[4])) for h, a in agg.items()]
    assert normalized(spark_rows(photos.fetch_outcome_by_host(spark, folder))) == normalized(want)
