"""The live service: photos fetched and scored per micro-batch."""

import datetime as dt
import json
import os

import numpy as np
from pyspark.sql import functions as F

from phototags import schemas
from phototags.functions import imagecodec
from phototags.operators import inference as inf
from phototags.sources import streams as src
from phototags.streaming import outputs
from phototags.streaming import service as svc
from tests.pictures import encoded


def _post(i, url):
    # A made-up post for the test.
    return json.dumps({
        "id": 1000000000000000000 + i, "id_str": str(1000000000000000000 + i), "text": f"photo {i}",
        "user": {"id": 7, "screen_name": "someone"}, "entities": {"media": [{"media_url": url}]},
    }).encode()


def test_live_service_fetches_scores_and_writes(spark, scratch):
    red = np.zeros((64, 64, 3), np.uint8)
    red[:32, :32] = [255, 0, 0]
    images = {
        "http://img.example/red.png": imagecodec.encode_png(red),
        "http://img.example/black.png": imagecodec.encode_png(np.zeros((64, 64, 3), np.uint8)),
        "http://img.example/red.jpg": encoded(spark, red, "jpg"),
        # Made up: the frame header of a JPEG without any pixels.
        "http://img.example/empty.jpg": b"\xff\xd8\xff\xc0\x00\x0b\x08\x00\x40\x00\x40\x01\x01\x11\x00\xff\xd9",
    }

    def fake_fetch(url):
        # Stands in for the HTTP client in this test; no request leaves the process.
        body = images.get(url)
        return (200, "image/png", None, body, None) if body else (404, "text/html", None, b"<html>", None)

    urls = ["http://img.example/red.png", "http://img.example/black.png", "file:///etc/hosts", "http://img.example/gone.png",
            "http://img.example/red.jpg", "http://img.example/empty.jpg"]
    ts = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [(None, _post(i, u), "photo-posts", 0, i, ts, 0) for i, u in enumerate(urls)]
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame(rows, schemas.MESSAGE_RECORD).write.parquet(landing)

    classes = spark.createDataFrame([(i, f"class{i}") for i in range(6)], "line_no int, line string")
    anchors = spark.createDataFrame([("tiny-64", "1,7, 2,30, 8,14, 36,10, 14,32, 21,23\n")], "model string, anchors string")
    spec = inf.ModelSpec(
        kind="color_blob", num_classes=6, anchors=((1, 7), (2, 30), (8, 14), (36, 10), (14, 32), (21, 23))
    )
    side = svc.LiveSideInputs(classes, anchors, spec, fetcher=fake_fetch)
    out = svc.ServiceTables(os.path.join(scratch, "live"))
    svc.run_to_end(src.read_message_files(spark, landing), side, out, live=True)

    posts = {r.key[-1]: r for r in outputs.with_photos(svc.read_posts(spark, out), out).collect()}
    assert posts["0"].accepted and posts["0"].tag_count > 0 and posts["0"].result_image is not None
    assert posts["1"].accepted and posts["1"].tag_count == 0
    assert "3" not in posts
    assert posts["4"].accepted and posts["4"].tag_count == posts["0"].tag_count
    assert all(image.startswith(imagecodec.PNG_SIGNATURE) for image in (posts["4"].original_image, posts["4"].result_image))
    assert "5" not in posts
    tags = svc.read_tags(spark, out)
    assert tags.filter(F.col("post_key").endswith("0")).count() == posts["0"].tag_count
    assert set(tags.select("class").distinct().toPandas()["class"]) == {"class0"}
    # One box per red cell: the stride-32 cell and the four stride-16 cells it covers.
    assert posts["0"].tag_count == 5
    reasons = {r.offset: r.reason for r in spark.read.parquet(out.quarantine).collect()}
    assert reasons == {2: "fetch_failed", 3: "fetch_failed", 5: "bad_image"}
