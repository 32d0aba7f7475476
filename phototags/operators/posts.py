"""Parsing and validating post messages.

A message is a valid post when its value is a UTF-8 JSON object whose ``id`` is
an integer, whose ``id_str`` and ``user.screen_name`` are non-null and which
has a ``text`` key (a null text is allowed).  The post key is the id in
decimal.  Rejects carry the first reason that applies:

- ``bad_json``: not UTF-8, not a JSON object, or ``id`` is not an integer;
- ``missing_field``: ``id`` null or absent, ``id_str``/``text``/
  ``user.screen_name`` absent, or ``id_str``/``screen_name`` null;
- ``no_media``: ``entities.media`` absent or empty (the post itself is valid).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototags import schemas
from phototags.functions import text as tx
from phototags.functions import times

BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
NO_MEDIA = "no_media"
FETCH_FAILED = "fetch_failed"
BAD_IMAGE = "bad_image"

RECORD_ID = ["topic", "partition", "offset"]


def is_one_json_value(value: Column) -> Column:
    """True for strict JSON that ends with its object; white space may follow, and keys may repeat.

    By itself, ``from_json`` ignores whatever comes after the object. As the first of two elements of an array,
    text with anything before or after its object doesn't parse, or gives another number of elements.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(F.concat(F.lit("["), value, F.lit(",0]")), "array<string>", strict)
    return F.rtrim(value, F.lit(" \t\r\n")).endswith("}") & F.coalesce(F.size(elements) == 2, F.lit(False))


def parse_posts(records: DataFrame, keep_value: bool = False, all_media: bool = False) -> DataFrame:
    """Parse stream records into post fields plus an ``error`` column.

    Keeps the record columns (topic, partition, offset, timestamp) and adds
    id, key, id_str, text, screen_name, user_id, media_count, media_url,
    created_at, lang, hashtags, country_code and error.  Fields are null for
    rejected records except ``no_media`` ones, which are valid posts.
    With ``keep_value`` the raw ``value`` bytes are kept too (for quarantine),
    with ``all_media`` the URLs of all of a post's media, as ``media_urls``.
    """
    value = F.col("value").cast("string")
    raw = ["value"] if keep_value else []
    # One pass per message: the whole post is parsed once here, and the
    # one-row generator below stops later filters and field references from
    # being rewritten into extra parses of the same text.
    staged = records.select(
        *RECORD_ID,
        "timestamp",
        F.col("key").alias("record_key"),
        "value",
        F.from_json(value, schemas.POST_ID_AND_FIELDS).alias("_p"),
        F.json_object_keys(value).alias("_keys"),
        F.coalesce(tx.is_utf8(F.col("value")), F.lit(False)).alias("_utf8"),
        is_one_json_value(value).alias("_closed"),
    )
    p, keys = F.col("_p"), F.col("_keys")
    id_present = F.array_contains(keys, "id")
    # A null parsed id with a non-null raw value means the id was not an
    # integer (quoted, fractional or out of range).
    id_not_integer = id_present & p["id"].isNull() & F.get_json_object(value, "$.id").isNotNull()
    error = (
        F.when(~F.col("_utf8") | keys.isNull() | ~F.col("_closed") | id_not_integer, F.lit(BAD_JSON))
        .when(
            p["id"].isNull()
            | p["id_str"].isNull()
            | ~F.array_contains(keys, "text")
            | p["user"]["screen_name"].isNull(),
            F.lit(MISSING_FIELD),
        )
        .when(F.coalesce(F.size(p["entities"]["media"]), F.lit(0)) <= 0, F.lit(NO_MEDIA))
    )
    media = p["entities"]["media"]
    parsed = F.struct(
        error.alias("error"),
        p["id"].alias("id"),
        p["id_str"].alias("id_str"),
        p["text"].alias("text"),
        p["user"]["screen_name"].alias("screen_name"),
        p["user"]["id"].alias("user_id"),
        F.coalesce(F.size(media), F.lit(0)).alias("media_count"),
        F.get(media, 0)["media_url"].alias("media_url"),
        p["created_at"].alias("created_at_text"),
        times.parse_created_at(p["created_at"]).alias("created_at"),
        p["lang"].alias("lang"),
        F.transform(p["entities"]["hashtags"], lambda h: h["text"]).alias("hashtags"),
        p["place"].isNotNull().alias("has_place"),
        p["place"]["country_code"].alias("country_code"),
        *([F.transform(media, lambda m: m["media_url"]).alias("media_urls")] if all_media else []),
    )
    staged = staged.select(
        *RECORD_ID, "timestamp", "record_key", *raw, F.inline(F.array(parsed))
    )
    valid = F.col("error").isNull() | (F.col("error") == F.lit(NO_MEDIA))

    def keep(name):
        return F.when(valid, F.col(name)).alias(name)

    fields = ["id", "id_str", "text", "screen_name", "user_id", "media_count", "media_url", "created_at_text",
              "created_at", "lang", "hashtags", "has_place", "country_code", *(["media_urls"] if all_media else [])]
    return staged.select(
        *RECORD_ID,
        "timestamp",
        "record_key",
        *raw,
        keep("id"),
        F.when(valid, F.col("id").cast("string")).alias("key"),
        *[keep(c) for c in fields[1:]],
        "error",
    )


def is_valid_post() -> Column:
    return F.col("error").isNull() | (F.col("error") == F.lit(NO_MEDIA))


def valid_posts(parsed: DataFrame) -> DataFrame:
    """Records that are valid posts (with or without media)."""
    return parsed.filter(is_valid_post())


def distinct_records(parsed: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): identical replays collapse."""
    return parsed.dropDuplicates(RECORD_ID)


_VERSION_ORDER = ["timestamp", "partition", "offset"]


def latest_versions(valid: DataFrame, columns: list[str] | None = None, count_versions: bool = False) -> DataFrame:
    """The latest record of every post key (broker time, then partition, offset).

    A max over a struct that leads with the ordering fields: partial
    aggregation runs map-side, so a busy key never ships all of its records
    to one task, and replays of one record are identical anyway.
    """
    payload = columns or [c for c in valid.columns if c not in ("key", *_VERSION_ORDER)]
    aggs = [F.max(F.struct(*_VERSION_ORDER, *payload)).alias("_v")]
    if count_versions:
        aggs.append(F.count_distinct("topic", "partition", "offset").alias("versions"))
    latest = valid.groupBy("key").agg(*aggs)
    extra = ["versions"] if count_versions else []
    return latest.select("key", *extra, *[F.col("_v")[c].alias(c) for c in _VERSION_ORDER + payload])


def first_delivery(valid: DataFrame) -> DataFrame:
    """The first record of every post key (broker time, then partition, offset)."""
    payload = [c for c in valid.columns if c not in ("key", *_VERSION_ORDER)]
    first = valid.groupBy("key").agg(F.min(F.struct(*_VERSION_ORDER, *payload)).alias("_v"))
    return first.select("key", *[F.col("_v")[c].alias(c) for c in _VERSION_ORDER + payload])


def to_post_records(posts: DataFrame, source: str = "twitter") -> DataFrame:
    """The stored post record: key, constant source, screen name and text."""
    return posts.select(
        "key",
        F.lit(source).alias("source"),
        F.col("screen_name").alias("user"),
        F.col("text").alias("message"),
    )


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) by the ``error`` column; together they are the input."""
    return parsed.filter(F.col("error").isNull()), parsed.filter(F.col("error").isNotNull())
