"""Backfill inputs: JSON-line post files, and the text-tag merge."""

import os

from phototags.operators import posts as po
from phototags.operators import sinks
from phototags.sources import streams, tables


def test_read_post_files(spark, scratch):
    path = os.path.join(scratch, "posts.json")
    with open(path, "w") as f:
        # Made-up posts for the test.
        f.write('{"id":1000000000000000001,"id_str":"1000000000000000001","text":"a","user":{"screen_name":"u"},'
                '"entities":{"media":[{"media_url":"http://x/1.png"}]}}\n')
        f.write('{"id":"2","text":"b"}\n')
    parsed = po.parse_posts(tables.read_post_files(spark, path)).orderBy("offset").collect()
    assert [r.error for r in parsed] == [None, "bad_json"]
    assert parsed[0].media_url == "http://x/1.png"


def test_image_files_read_by_spark_source(spark, scratch):
    import numpy as np

    from phototags.functions import imagecodec

    folder = os.path.join(scratch, "photos")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.png"), "wb") as f:
        f.write(imagecodec.encode_png(np.full((5, 7, 3), 9, np.uint8)))
    with open(os.path.join(folder, "b.png"), "wb") as f:
        f.write(imagecodec.encode_png(np.full((5, 7, 3), 9, np.uint8))[:40])
    rows = {os.path.basename(r.origin): r for r in tables.read_image_files(spark, folder).collect()}
    assert (rows["a.png"].width, rows["a.png"].height, rows["a.png"].channels) == (7, 5, 3)
    assert rows["b.png"].error == "bad_image"


def test_sink_writes_other_formats(spark, scratch):
    df = spark.createDataFrame([("k", 1)], "key string, n int")
    path = os.path.join(scratch, "json_sink")
    sinks.write_batch(df, path, 3, fmt="json")
    sinks.write_batch(df, path, 3, fmt="json")
    assert spark.read.json(path).count() == 1


def test_long_logs_are_replayed_in_few_triggers(spark, scratch):
    log = spark.range(3000).selectExpr("CAST(NULL AS binary) AS key", "encode(string(id), 'utf-8') AS value", "'t' AS topic",
                                       "CAST(id % 4 AS int) AS partition", "id AS offset", "current_timestamp() AS timestamp", "0 AS timestampType")
    files, sizes = streams.land_for_replay(log, f"{scratch}/log", records_per_file=10), []
    query = streams.read_message_files(spark, f"{scratch}/log", max_files_per_trigger=files).writeStream.foreachBatch(
        lambda batch, _: sizes.append(batch.select("offset").distinct().count())).option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()
    query.awaitTermination()
    assert 4 < len(sizes) <= 12 and sum(sizes) == 3000
