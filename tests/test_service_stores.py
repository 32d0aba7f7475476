"""What the service's stores keep and let go: outages, retries and takedowns. All posts and photos are made up."""

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from phototags import schemas
from phototags.functions import imagecodec
from phototags.operators import posts as po
from phototags.streaming import outputs
from phototags.streaming import service as svc

START = dt.datetime(2026, 3, 2, 10)
FETCHES = "media_url string, fetched_at timestamp, status int, content_type string, content_length bigint, body binary"
CANDIDATES = (
    "media_url string, model string, scored_at timestamp, img_width int, img_height int, det_index int, class_id int, "
    "score float, box_top float, box_left float, box_bottom float, box_right float"
)


def photo(value):
    return imagecodec.encode_png(np.full((40, 40, 3), value, np.uint8))


class Service:
    """A small deployment whose photos can be taken offline."""

    def __init__(self, spark, root):
        self.spark, self.out = spark, svc.ServiceTables(root)

    def side(self, bodies):
        fetches = [(url, START, 200 if body else 503, "image/png", None, body) for url, body in bodies.items()]
        boxes = [(url, "m", START, 40, 40, i, 0, 0.9, 1.0 + 15 * i, 1.0, 12.0 + 15 * i, 12.0) for url in bodies for i in range(2)]
        return svc.SideInputs(self.spark.createDataFrame(fetches, FETCHES), self.spark.createDataFrame(boxes, CANDIDATES),
                              self.spark.createDataFrame([(0, "cat")], "line_no int, line string"))

    def run(self, batch_id, posts, bodies, live=False):
        """``posts``: (id, user id, url, text, offset)."""
        rows = [(None, json.dumps({
            "id": i, "id_str": str(i), "text": text, "user": {"id": user, "screen_name": f"u{user}"}, "entities": {"media": [{"media_url": url}]},
        }).encode(), "t", 0, offset, START + dt.timedelta(seconds=offset), 0) for i, user, url, text, offset in posts]
        parsed = po.parse_posts(self.spark.createDataFrame(rows, schemas.MESSAGE_RECORD), keep_value=True)
        svc.fan_out(parsed, batch_id, self.side(bodies), self.out, live=live)

    def state(self):
        posts = {r["key"]: r["message"] for r in svc.read_posts(self.spark, self.out).collect()}
        tags = sorted(r["key"] for r in svc.read_tags(self.spark, self.out).collect())
        return posts, tags, sorted(r["key"] for r in outputs.read_quarantine(self.spark, self.out).collect())


@pytest.fixture
def service(spark, scratch):
    return Service(spark, os.path.join(scratch, "service"))


A, B = "http://one.example/a.png", "http://two.example/b.png"
POSTS = [(1, 7, A, "first", 0), (2, 8, A, "same photo", 1), (3, 8, B, "other", 2)]


def test_replay_during_an_outage_keeps_posts_and_tags(service):
    service.run(0, POSTS, {A: photo(10), B: photo(20)})
    before = service.state()
    assert before == ({"1": "first", "2": "same photo", "3": "other"}, ["1-0", "1-1", "2-0", "2-1", "3-0", "3-1"], [])
    service.run(1, POSTS, {A: None, B: None})
    assert service.state() == before
    service.run(2, [(1, 7, A, "edited", 9)], {A: photo(10)})
    assert service.state()[0]["1"] == "edited"
    service.run(3, [(3, 8, B, "gone", 10)], {B: None})  # a newer version without a photo takes the old one's place
    assert service.state() == ({"1": "edited", "2": "same photo"}, ["1-0", "1-1", "2-0", "2-1"], ["3"])


def test_a_batch_is_stored_before_its_stages_start(service, spark, monkeypatch):
    stored, enrich = [], svc.enrich

    def noted(*args):
        stored.append(len(spark._jsc.sc().getRDDStorageInfo()))
        return enrich(*args)

    monkeypatch.setattr(svc, "enrich", noted)
    before = len(spark._jsc.sc().getRDDStorageInfo())
    # A post that comes twice and one without a photo.
    service.run(0, [(1, 7, A, "first", 0), (1, 7, A, "first", 0), (2, 8, None, "no photo", 2)], {A: photo(10)})
    assert stored == [before + 1]
    assert service.state() == ({"1": "first"}, ["1-0", "1-1"], [])


def test_latest_versions_are_found_once_per_batch(service, spark, monkeypatch):
    found, latest_versions, enrich = [], po.latest_versions, svc.enrich

    def noted(*args):
        found.append(latest_versions(*args))
        return found[-1]

    def checked(*args):
        result = enrich(*args)
        assert [frame.storageLevel.useDisk for frame in found] == [True]
        return result

    monkeypatch.setattr(po, "latest_versions", noted)
    monkeypatch.setattr(svc, "enrich", checked)
    # The first post was edited and came twice; the photo of its old version isn't stored.
    service.run(0, [(1, 7, A, "first", 0), (1, 7, B, "edited", 1), (1, 7, B, "edited", 1), (2, 8, None, "no photo", 2)], {A: photo(10), B: photo(20)})
    assert not found[0].storageLevel.useDisk
    assert service.state() == ({"1": "edited"}, ["1-0", "1-1"], [])
    assert spark.read.parquet(service.out.photos).count() == 1


def test_photos_are_stored_once(service, spark):
    service.run(0, POSTS, {A: photo(10), B: photo(20)})
    service.run(1, [(4, 9, A, "again", 5)], {A: photo(10)})
    service.run(1, [(4, 9, A, "again", 5)], {A: photo(10)})  # a retried batch
    stored = spark.read.parquet(service.out.photos).where("photo_id is not null")
    assert stored.count() == stored.select("photo_id").distinct().count() == 2
    shown = outputs.with_photos(svc.read_posts(spark, service.out), service.out).where("original_image is not null and result_image is not null")
    assert shown.count() == 4


def test_quarantined_posts_recover_once(service, spark):
    service.run(0, POSTS, {A: None, B: None})
    assert service.state() == ({}, [], ["1", "2", "3"])
    later = lambda minutes: F.current_timestamp() + F.make_dt_interval(mins=F.lit(minutes))
    retry = lambda minutes, bodies, **options: svc.retry_quarantined(spark, service.side(bodies), service.out, later(minutes), **options)
    assert retry(0, {A: photo(10)}) == 0  # not due yet
    assert retry(2, {A: None, B: None}) == 3
    assert retry(1, {A: photo(10)}) == 0  # the second wait is twice as long
    assert retry(3, {A: photo(10), B: None}) == 3
    recovered = service.state()
    assert recovered == ({"1": "first", "2": "same photo"}, ["1-0", "1-1", "2-0", "2-1"], ["3"])
    assert retry(60, {A: photo(10), B: None}) == 1
    assert service.state() == recovered


def test_a_host_gets_few_retries_in_one_run(service, spark):
    urls = [f"http://{'slow' if i < 4 else 'other'}.example/{i}.png" for i in range(6)]
    service.run(0, [(i, 7, url, "x", i) for i, url in enumerate(urls)], dict.fromkeys(urls))
    now = F.current_timestamp() + F.make_dt_interval(mins=F.lit(5))
    assert svc.retry_quarantined(spark, service.side({url: photo(3) for url in urls}), service.out, now, per_host=2) == 4
    assert service.state()[2] == ["2", "3"]


def test_takedowns_leave_nothing_behind(service, spark):
    service.run(0, [*POSTS, (5, 8, "http://x.example/none.png", "no photo", 4)], {A: photo(10), B: photo(20)}, live=True)
    notices = spark.createDataFrame(
        [(1, "post", "1", START), (2, "account", "8", START), (2, "account", "8", START), (3, "spam", "2", START), (4, "post", None, START), (5, "post", "999", START)],
        "notice_id long, kind string, subject string, received_at timestamp")
    log = outputs.erase(spark, service.out, notices.where("notice_id < 2"))
    assert [r["notice_id"] for r in log.collect()] == [1]
    assert service.state()[0] == {"2": "same photo", "3": "other"}
    assert spark.read.parquet(service.out.photos).where("photo_id is not null").count() == 2  # post 2 still shows photo A
    for _ in range(2):
        log = outputs.erase(spark, service.out, notices)
        assert sorted(r["notice_id"] for r in log.collect()) == [1, 2, 5]
        assert service.state() == ({}, [], [])
    for path, key in ((service.out.posts, "key"), (service.out.tags, "key"), (service.out.outbox, "in_reply_to"), (service.out.photos, "photo_id"),
                      (service.out.quarantine, "value"), (service.out.versions, "key")):
        assert spark.read.parquet(path).where(F.col(key).isNotNull()).count() == 0, path
    service.run(1, [(1, 7, A, "redelivered", 20), (6, 8, B, "new post of the account", 21), (7, 9, B, "someone else", 22)], {A: photo(10), B: photo(20)}, live=True)
    assert service.state() == ({"7": "someone else"}, ["7-0", "7-1"], [])
