"""Message validation: each reject reason, and what valid posts carry."""

from pyspark.sql import functions as F

from phototags import schemas
from phototags.operators import posts as po


def _records(spark, values):
    rows = [
        (None, v if isinstance(v, bytes) or v is None else v.encode("utf-8"), "t", 0, i, None, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.MESSAGE_RECORD)


# Made-up posts for the test; ids are above 2^53 like real ones.
GOOD = '{"id":1000000000000000001,"id_str":"1000000000000000001","text":"hi","user":{"id":7,"screen_name":"a"},"entities":{"media":[{"media_url":"http://x/1.png"},{"media_url":"http://x/2.png"}]}}'


def _errors(spark, values):
    out = po.parse_posts(_records(spark, values)).orderBy("offset").collect()
    return [r["error"] for r in out], out


def test_reject_reasons_in_order(spark):
    values = [
        GOOD,
        '{"id":1,"te',  # truncated
        "not json",
        "",
        "null",
        "[]",
        '{"id": 1,}',  # trailing comma is not JSON
        '{"id":"12","id_str":"12","text":"x","user":{"screen_name":"a"}}',  # quoted id
        '{"id":1.5,"id_str":"1","text":"x","user":{"screen_name":"a"}}',
        '{"id":null,"id_str":"1","text":"x","user":{"screen_name":"a"}}',
        '{"id_str":"1","text":"x","user":{"screen_name":"a"}}',
        '{"id":1,"text":"x","user":{"screen_name":"a"}}',
        '{"id":1,"id_str":"1","user":{"screen_name":"a"}}',
        '{"id":1,"id_str":"1","text":"x","user":{"name":"a"}}',
        '{"id":1,"id_str":"1","text":"x","user":{"screen_name":null}}',
        '{"id":1,"id_str":"1","text":null,"user":{"screen_name":"a"},"entities":{"media":[]}}',
        '{"id":1,"id_str":"1","text":"x","user":{"screen_name":"a"}}',
        b'{"id":1,"id_str":"1","text":"\xff","user":{"screen_name":"a"}}',  # invalid UTF-8
    ]
    errors, _ = _errors(spark, values)
    assert errors == [
        None,
        "bad_json",
        "bad_json",
        "bad_json",
        "bad_json",
        "bad_json",
        "bad_json",
        "bad_json",
        "bad_json",
        "missing_field",
        "missing_field",
        "missing_field",
        "missing_field",
        "missing_field",
        "missing_field",
        "no_media",
        "no_media",
        "bad_json",
    ]


def test_valid_post_fields(spark):
    values = [
        GOOD,
        '{"id":1000000000000000003,"id_str":1000000000000000003,"text":null,"user":{"id":9,"screen_name":" B "},'
        '"entities":{"media":[{"media_url":" HTTP://X/Y "}]}}',
    ]
    _, rows = _errors(spark, values)
    assert rows[0]["key"] == "1000000000000000001"
    assert rows[0]["id"] == 1000000000000000001
    assert rows[0]["media_url"] == "http://x/1.png"
    assert rows[0]["media_count"] == 2
    assert rows[1]["id_str"] == "1000000000000000003"
    assert rows[1]["text"] is None
    assert rows[1]["screen_name"] == " B "
    assert rows[1]["media_url"] == " HTTP://X/Y "


def test_latest_version_wins_and_replays_collapse(spark):
    base = '{"id":5,"id_str":"5","text":"%s","user":{"id":1,"screen_name":"u"},"entities":{"media":[{"media_url":"m"}]}}'
    rows = [
        (None, (base % "old").encode(), "t", 0, 1, None, 0),
        (None, (base % "new").encode(), "t", 1, 1, None, 0),
        (None, (base % "new").encode(), "t", 1, 1, None, 0),  # identical replay
    ]
    import datetime as dt

    ts = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [r[:5] + (ts,) + r[6:] for r in rows]
    df = spark.createDataFrame(rows, schemas.MESSAGE_RECORD)
    parsed = po.parse_posts(df)
    latest = po.latest_versions(po.valid_posts(parsed), ["text"], count_versions=True).collect()
    assert len(latest) == 1
    assert latest[0]["text"] == "new"
    assert latest[0]["versions"] == 2
    assert po.distinct_records(parsed).count() == 2


def test_parse_runs_once_per_message(spark):
    df = _records(spark, [GOOD])
    plan = po.valid_posts(po.parse_posts(df)).select("key")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") <= 1 or "Generate" in plan
    assert po.valid_posts(po.parse_posts(df)).filter(F.col("key").isNotNull()).count() == 1
