"""Posts that are delivered again: dropped by state, however the stream is cut into batches. All posts are made up."""

import datetime as dt
import json
import os

import pytest

from phototags import schemas
from phototags.operators import posts as po
from phototags.sources import streams as src
from phototags.streaming import windows

START = dt.datetime(2026, 3, 2)
HOURS = [0, 7, 8, 13, 13.5, 20]


def record(offset, hours, value):
    return (None, value, "t", 0, offset, START + dt.timedelta(hours=hours), 0)


@pytest.mark.parametrize("cuts", [[6], [1, 1, 1, 1, 1, 1], [2, 4]])
def test_kept_deliveries_are_hours_apart(spark, scratch, cuts):
    post = json.dumps({"id": 2**60 + 1, "id_str": "x", "text": None, "user": {"id": 2**60 + 3, "screen_name": "a"}}).encode()
    nameless = json.dumps({"id": 5, "id_str": "5", "text": "", "user": {"screen_name": "b"}}).encode()
    rows = [record(i, h, post) for i, h in enumerate(HOURS)]
    landing = os.path.join(scratch, "landing")
    done, written = 0, []
    for n, size in enumerate(cuts):
        part = rows[done : done + size][::-1]  # within a batch, in any order
        done += size
        part += [record(100 + n, 0, b"not json"), record(200 + n, n, nameless), *part[:1]]
        spark.createDataFrame(part, schemas.MESSAGE_RECORD).coalesce(1).write.parquet(f"{landing}/{n}")
        kept = windows.drop_redelivered(po.parse_posts(src.read_message_files(spark, f"{landing}/*"), keep_value=True))
        query = kept.writeStream.foreachBatch(lambda batch, _: written.extend(batch.collect())).option(
            "checkpointLocation", os.path.join(scratch, "checkpoint")).trigger(availableNow=True).start()
        query.awaitTermination()  # and on from the checkpoint with the next part
    posts = sorted(row["offset"] for row in written if row["offset"] < 100)
    assert posts == [0, 1, 4, 5]
    assert {row["user_id"] for row in written if row["offset"] < 100} == {2**60 + 3}
    assert {row["id"] for row in written if row["offset"] < 100} == {2**60 + 1}
    assert [row["error"] for row in written if 100 <= row["offset"] < 200] == ["bad_json"] * len(cuts)
    assert [row["offset"] for row in written if row["offset"] >= 200] == [200]


def test_posts_share_the_state_of_their_group(spark, scratch):
    value = '{"id": %d, "id_str": "x", "text": null, "user": {"id": 1, "screen_name": "a"}}'
    rows = [record(100 * hours + n, hours, (value % n).encode()) for hours in (0, 5, 7) for n in range(50)]
    spark.createDataFrame(rows, schemas.MESSAGE_RECORD).write.parquet(f"{scratch}/landing")
    kept, written = windows.drop_redelivered(po.parse_posts(src.read_message_files(spark, f"{scratch}/landing")), groups=4), []
    query = kept.writeStream.foreachBatch(lambda batch, _: written.extend(batch.collect())).option(
        "checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(row["offset"] for row in written) == [*range(50), *range(700, 750)]
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
