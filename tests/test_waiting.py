"""Posts that wait for their photo in the stream. All posts and photos of the small cases are made up."""

import datetime as dt
import json
import os

import pytest

from phototags import schemas
from phototags.sources import streams as src
from phototags.streaming import outputs, waiting
from phototags.streaming import service as svc
from tests.test_service_stores import CANDIDATES, photo

START = dt.datetime(2026, 3, 2, 10)
URLS = {name: f"http://one.example/{name}.png" for name in ("early", "soon", "late", "never", "last")}


@pytest.mark.parametrize("runs", [1, 3])
def test_waiting_posts_survive_restarts(spark, scratch, runs):
    def at(seconds):
        return START + dt.timedelta(seconds=seconds)

    def post(i, name, seconds):
        value = {"id": i, "id_str": str(i), "text": name, "user": {"id": 1, "screen_name": "u"}, "entities": {"media": [{"media_url": URLS[name]}]}}
        return (None, json.dumps(value).encode(), "t", 0, i, at(seconds), 0)

    def fetch(name, seconds, status=200):
        return (URLS[name], at(seconds), status, "image/png", None, photo(9) if status == 200 else None)

    # What each run finds: messages, downloads.
    parts = [
        ([post(1, "early", 0), post(2, "soon", 0), post(3, "late", 0), post(4, "never", 0)], [fetch("early", -5000), fetch("soon", 5, 503)]),
        ([post(2, "soon", 0), post(5, "late", 5)], [fetch("soon", 30), fetch("soon", 20), fetch("late", 31)]),
        ([post(6, "last", 9000)], [fetch("never", 9000)]),
    ]
    boxes = [(url, "m", START, 40, 40, 0, 0, 0.9, 1.0, 1.0, 12.0, 12.0) for url in URLS.values()]
    sides = [spark.createDataFrame(boxes, CANDIDATES), spark.createDataFrame([(0, "cat")], "line_no int, line string")]
    downloads = spark.createDataFrame([row for _, rows in parts for row in rows], schemas.MEDIA_FETCH)
    side, no_photos = (svc.SideInputs(frame, *sides, render=False) for frame in (downloads, downloads.limit(0)))
    out = svc.ServiceTables(os.path.join(scratch, "service"))
    for n, (messages, fetches) in enumerate(parts):
        spark.createDataFrame(messages, schemas.MESSAGE_RECORD).coalesce(1).write.parquet(f"{scratch}/messages/{n}")
        spark.createDataFrame(fetches, schemas.MEDIA_FETCH).coalesce(1).write.parquet(f"{scratch}/fetches/{n}")
        if runs == 3 or n == 2:
            fetched = spark.readStream.schema(schemas.MEDIA_FETCH).parquet(f"{scratch}/fetches/*")
            waiting.run_to_end(src.read_message_files(spark, f"{scratch}/messages/*"), fetched, side, no_photos, out, log_ended=n == 2, late="2 hours")
        if runs == 3 and n == 0:
            assert {r["offset"] for r in waiting.read_waits(spark, out).collect()} == {1}
            left = waiting.still_waiting(spark, out)
            assert {r["offset"] for r in left.collect()} == {2, 3, 4}
            assert "Aggregate" not in left._jdf.queryExecution().optimizedPlan().toString()
    found = {r["offset"]: r["photo_at"] for r in waiting.read_waits(spark, out).collect()}
    assert found == {1: at(-5000), 2: at(20), 3: None, 4: None, 5: at(31), 6: None}
    assert sorted(r["key"] for r in svc.read_tags(spark, out).collect()) == ["1-0", "2-0", "5-0"]
    assert {(r["key"], r["reason"]) for r in outputs.read_quarantine(spark, out).collect()} == {(k, "fetch_failed") for k in "346"}
