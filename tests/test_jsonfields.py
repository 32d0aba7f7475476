"""The profile of message fields. All messages of the small cases are made up, some of them corrupted on purpose."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from phototags import schemas
from phototags.operators import jsonfields
from phototags.plans import messages
from tests.conftest import data_root

START = dt.datetime(2026, 3, 2)
VALUES = [
    b'{"id": 1, "text": "a", "entities": {"media": [{"media_url": "u"}, {"media_url": null}]}, "score": 1.0}',
    b'{"id": "1", "id": 123456789012345678901234567890, "text": {}, "entities": {"media": [[], [true]]}, "score": 1e400}',
    b' {"\\u0069d": 7, "Id ": 1, "a.b": [], "": {"": 2}, "odd": "\\ud800", "\\ud800": 1}\n',
    b'{"id": 1} {"id": 2}', b'{"id": NaN}', b'[{"id": 1}]', b'{"id": "\xff"}', b"", b"7", None, b"{}", b'{"deep": ' + b"[" * 200_000 + b"]" * 200_000 + b"}",
]
WANT = {
    ("id", "integer"): (3, 0, 2), ("text", "string"): (1, 0, 0), ("text", "object"): (1, 1, 1), ("entities", "object"): (2, 0, 1),
    ("entities.media", "array"): (2, 0, 1), ("entities.media[]", "object"): (1, 0, 0), ("entities.media[].media_url", "string"): (1, 0, 0),
    ("entities.media[].media_url", "null"): (1, 0, 0), ("entities.media[]", "array"): (1, 1, 1), ("entities.media[][]", "boolean"): (1, 1, 1),
    ("score", "decimal"): (2, 0, 1), ("Id ", "integer"): (1, 2, 2), ("a.b", "array"): (1, 2, 2), ("", "object"): (1, 2, 2), (".", "integer"): (1, 2, 2),
    ("odd", "string"): (1, 2, 2), ("?", "integer"): (1, 2, 2),
}


def profile(spark, values):
    rows = [(None, value, "t", 0, i, START + dt.timedelta(seconds=i), 0) for i, value in enumerate(values)]
    return jsonfields.profile_fields(spark.createDataFrame(rows, schemas.MESSAGE_RECORD))


def test_fields_of_odd_messages(spark):
    found = {(r["path"], r["type"]): (r["records"], r["first_seen"].second, r["last_seen"].second) for r in profile(spark, VALUES).collect()}
    assert found == WANT
    assert profile(spark, []).count() == 0


def test_departures_from_the_declared_schema(spark):
    departures = jsonfields.schema_departures(profile(spark, VALUES), schemas.POST_ID_AND_FIELDS)
    assert {(r["path"], r["declared"], r["type"]) for r in departures.collect()} == {("text", "string", "object"), ("entities.media[]", "object", "array")}


def test_stored_messages_have_the_fields_that_another_engine_finds(spark):
    folder = os.path.join(data_root(), "sf0.01")
    con = duckdb.connect()
    con.execute(f"""CREATE TABLE posts AS SELECT DISTINCT ON (topic, partition, "offset") value.decode() AS v
        FROM read_parquet('{folder}/post_messages.parquet') WHERE try(value.decode()) IS NOT NULL""")
    want = dict(con.sql("""SELECT name, count(*) FROM (SELECT DISTINCT rowid, unnest(json_keys(v)) AS name FROM posts
        WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND NOT regexp_matches(v, ',\\s*}')) GROUP BY name""").fetchall())
    top = messages.message_field_profile(spark, folder).filter(~F.col("path").rlike(r"[.\[]")).groupBy("path").agg(F.sum("records"))
    assert {path: n for path, n in top.collect()} == want
