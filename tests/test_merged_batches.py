"""Many small batches merged into few files, with readers and erasure none the wiser. All posts and photos are made up."""

import os

import pytest
from pyspark.sql import functions as F

from phototags.operators import sinks
from phototags.streaming import outputs
from phototags.streaming import service as svc
from tests.test_service_stores import A, B, POSTS, START, Service, photo

SCHEMA = "k long, batch_id long"


def rows_and_files(spark, path):
    rows = sinks.read_dataset(spark, path, SCHEMA)
    return sorted(tuple(r) for r in rows.select("k", "batch_id").collect()), rows.select(F.input_file_name()).distinct().count()


def test_many_batches_are_read_from_few_files(spark, scratch):
    path, want = os.path.join(scratch, "rows"), []
    for batch in range(20):
        sinks.write_batch(spark.range(batch, batch + 2).coalesce(1).withColumnRenamed("id", "k"), path, batch)
        want += [(batch, batch), (batch + 1, batch)]
        if batch % 2:
            assert sinks.merge_batches(spark, path, [(0, batch)], fan_in=3)
    found, files = rows_and_files(spark, path)
    assert found == sorted(want)
    assert files <= 7  # two merges on each of three levels, and the open batch
    assert not sinks.merge_batches(spark, path, [(0, 19)], fan_in=3)
    sinks.write_batch(spark.range(1).withColumnRenamed("id", "k"), path, 19)  # the open batch, retried
    assert rows_and_files(spark, path)[0] == sorted([*want[:-2], (0, 19)])


def test_a_merge_that_stops_changes_nothing(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "rows")
    for batch in range(4):
        sinks.write_batch(spark.range(3).coalesce(1).withColumnRenamed("id", "k"), path, batch)
    before = rows_and_files(spark, path)

    def stop(*_):
        raise OSError("the merge stops here")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_log_merge", stop)
        with pytest.raises(OSError):
            sinks.merge_batches(spark, path, [(0, 3)])
    assert rows_and_files(spark, path) == before
    assert sinks.merge_batches(spark, path, [(0, 3)])
    assert rows_and_files(spark, path) == (before[0], 2)


def test_service_goes_on_after_a_merge(spark, scratch):
    service = Service(spark, os.path.join(scratch, "service"))
    assert svc.merge_small_batches(spark, service.out) == []
    for n, post in enumerate(POSTS):
        service.run(n, [post], {A: photo(10), B: None})
    before = service.state()
    assert before == ({"1": "first", "2": "same photo"}, ["1-0", "1-1", "2-0", "2-1"], ["3"])
    assert svc.merge_small_batches(spark, service.out) == ["photos", "tags", "posts", "versions"]
    assert service.state() == before
    later = F.current_timestamp() + F.make_dt_interval(mins=F.lit(5))
    assert svc.retry_quarantined(spark, service.side({B: photo(20)}), service.out, later) == 1
    service.run(3, [(1, 7, A, "edited", 9)], {A: photo(10)})
    assert service.state() == ({"1": "edited", "2": "same photo", "3": "other"}, ["1-0", "1-1", "2-0", "2-1", "3-0", "3-1"], [])
    notices = spark.createDataFrame([(1, "post", "1", START), (2, "account", "8", START)], "notice_id long, kind string, subject string, received_at timestamp")
    outputs.erase(spark, service.out, notices)
    assert service.state() == ({}, [], [])
    for path, key in ((service.out.posts, "key"), (service.out.tags, "key"), (service.out.photos, "photo_id"), (service.out.versions, "key")):
        for folder in (path, f"{path}/{sinks.MERGED}/rows"):
            assert spark.read.parquet(folder).where(F.col(key).isNotNull()).count() == 0, folder
