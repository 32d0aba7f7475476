"""Downloaded photos: decodability, sizes, staging and URL safety.

Decoding runs where the bytes already are.  The probe is an Arrow-batched
pandas UDF applied before any shuffle, so bodies never cross the network;
only the small (url, width, height, channels) facts do.
"""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phototags.functions import imagecodec
from phototags.functions import text as tx

IMAGE_FACTS = T.StructType(
    [
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
    ]
)


@F.pandas_udf(IMAGE_FACTS)
def _image_facts(bodies: pd.Series) -> pd.DataFrame:
    widths, heights, channels = [], [], []
    for body in bodies:
        facts = imagecodec.probe_image(body)
        if facts is None:
            widths.append(None)
            heights.append(None)
            channels.append(None)
        else:
            widths.append(facts[0])
            heights.append(facts[1])
            channels.append(facts[2])
    return pd.DataFrame(
        {
            "width": pd.array(widths, dtype="Int32"),
            "height": pd.array(heights, dtype="Int32"),
            "channels": pd.array(channels, dtype="Int32"),
        }
    )


def image_facts(body: Column) -> Column:
    """struct<width, height, channels>, all null when the body is not a complete image."""
    return _image_facts(body)


def ok_bodies(fetches: DataFrame) -> DataFrame:
    """Fetch rows that returned a body with HTTP 200."""
    return fetches.filter((F.col("status") == 200) & F.col("body").isNotNull())


def decode_bodies(fetches: DataFrame) -> DataFrame:
    """One row per fetch of status 200 with a body, plus width, height, channels, error.

    ``error`` is ``bad_image`` for truncated or non-image bodies, whatever the
    content type claims.  A SHA-256 of the body identifies copies, so callers
    can de-duplicate on it without shuffling the bytes themselves.
    """
    staged = ok_bodies(fetches).select(
        "media_url",
        "fetched_at",
        "body",
        F.length("body").alias("body_length"),
        F.sha2(F.col("body"), 256).alias("body_sha256"),
        image_facts(F.col("body")).alias("_f"),
    )
    return staged.select(
        "media_url",
        "fetched_at",
        "body",
        "body_length",
        "body_sha256",
        F.col("_f.width").alias("width"),
        F.col("_f.height").alias("height"),
        F.col("_f.channels").alias("channels"),
        F.when(F.col("_f.width").isNull(), F.lit("bad_image")).alias("error"),
    )


def decoded_images(fetches: DataFrame) -> DataFrame:
    """One row per distinct (media_url, body) of the fetch log, without the bytes."""
    return (
        decode_bodies(fetches)
        .drop("body", "fetched_at")
        .dropDuplicates(["media_url", "body_sha256"])
        .select("media_url", "body_length", "width", "height", "channels", "error")
    )


def image_urls(fetches: DataFrame) -> DataFrame:
    """URLs with at least one status-200 body that decodes: media_url, width, height.

    When different good bodies were fetched for one URL, the size of the
    smallest decodable one (by width, height) is reported.
    """
    good = decode_bodies(fetches).filter(F.col("error").isNull())
    return good.groupBy("media_url").agg(
        F.min(F.struct("width", "height", "channels")).alias("_s")
    ).select("media_url", F.col("_s.width").alias("width"), F.col("_s.height").alias("height"),
             F.col("_s.channels").alias("channels"))


def image_bodies(fetches: DataFrame) -> DataFrame:
    """One decodable body per URL (the latest good download; ties: smallest body).

    Only bodies that decode take part, so a truncated retry never hides an
    earlier good download.  Columns: media_url, fetched_at, body, width, height.
    """
    good = decode_bodies(fetches).filter(F.col("error").isNull())
    best = good.groupBy("media_url").agg(
        F.min(
            F.struct(
                F.negative(F.unix_micros("fetched_at")).alias("_t"), "body", "fetched_at", "width", "height"
            )
        ).alias("_w")
    )
    return best.select("media_url", *[F.col("_w")[c].alias(c) for c in ("fetched_at", "body", "width", "height")])


def fetch_status(fetches: DataFrame) -> DataFrame:
    """Per URL: whether any attempt got status 200, and whether any such body decodes."""
    staged = fetches.select(
        "media_url",
        (F.col("status") == 200).alias("_ok"),
        F.when((F.col("status") == 200) & F.col("body").isNotNull(), image_facts(F.col("body"))["width"].isNotNull())
        .otherwise(F.lit(False))
        .alias("_decodes"),
    )
    return staged.groupBy("media_url").agg(
        F.max(F.coalesce(F.col("_ok"), F.lit(False))).alias("any_ok"),
        F.max("_decodes").alias("any_image"),
    )


def stage_media_fetches(posts: DataFrame, fetches: DataFrame) -> DataFrame:
    """Attach to each post with a first media URL the staged download, or a failure.

    The latest status-200 attempt with a body wins (ties: the smallest body in
    byte order).  Bodies move once, in the join to posts, and only the winning
    body per URL does.
    """
    # Latest fetched_at first, then the smallest body: a min over
    # (-fetched_at, body), aggregated map-side before the shuffle.
    winners = ok_bodies(fetches).groupBy("media_url").agg(
        F.min(F.struct(F.negative(F.unix_micros("fetched_at")).alias("_t"), F.col("body"), F.col("fetched_at"))).alias("_w")
    ).select("media_url", F.col("_w.fetched_at").alias("fetched_at"), F.col("_w.body").alias("body"))
    with_url = posts.filter(F.col("media_url").isNotNull())
    return with_url.join(winners, "media_url", "left").select(
        "key",
        "media_url",
        F.col("body").isNotNull().alias("ok"),
        "fetched_at",
        "body",
    )


_PRIVATE_V4 = (
    r"^(10\.\d{1,3}\.\d{1,3}\.\d{1,3}"
    r"|127\.\d{1,3}\.\d{1,3}\.\d{1,3}"
    r"|169\.254\.\d{1,3}\.\d{1,3}"
    r"|172\.(1[6-9]|2\d|3[01])\.\d{1,3}\.\d{1,3}"
    r"|192\.168\.\d{1,3}\.\d{1,3})$"
)


def _host_without_port(url: Column) -> Column:
    after = tx.after_scheme(url)
    authority = F.substring_index(F.substring_index(F.substring_index(after, "/", 1), "?", 1), "#", 1)
    hostport = F.substring_index(authority, "@", -1)
    return F.lower(F.regexp_replace(hostport, r":\d*$", ""))


def is_private_host(host: Column) -> Column:
    """True for localhost and private, loopback or link-local IPv4 addresses."""
    return (host == F.lit("localhost")) | host.rlike(_PRIVATE_V4)


def unsafe_reason(url: Column) -> Column:
    """Why a photo URL must not be fetched, or null when it is safe.

    In order: ``empty``, ``whitespace`` (leading or trailing), ``scheme``
    (not http:// or https://, case-sensitive), ``private_host`` (localhost or
    a private, loopback or link-local IPv4 address).
    """
    host = _host_without_port(url)
    return (
        F.when(url == F.lit(""), F.lit("empty"))
        .when(url.rlike(r"^\s|\s$"), F.lit("whitespace"))
        .when(~(url.startswith("http://") | url.startswith("https://")), F.lit("scheme"))
        .when(is_private_host(host), F.lit("private_host"))
    )


def host_of(url: Column) -> Column:
    return tx.url_host(url)



FETCH_SCHEMA = (
    "media_url string, fetched_at timestamp, status int, content_type string, content_length bigint, "
    "body binary, error string"
)


def http_fetcher(timeout_seconds: float = 10.0, max_bytes: int = 20 * 1024 * 1024):
    """A fetcher for ``fetch_media``: one GET with a limit on its whole time and on the body's size.

    Redirects aren't followed: they could lead from a public URL to a private host. They come back with
    their own status. Returns (status, content_type, content_length, body, error); a body past
    ``max_bytes`` is dropped with error ``too_large``.
    """

    def fetch(url: str):
        import requests

        deadline = time.monotonic() + timeout_seconds
        try:
            with requests.get(url, timeout=timeout_seconds, stream=True, allow_redirects=False) as resp:
                declared = resp.headers.get("Content-Length")
                chunks, size = [], 0
                for chunk in resp.iter_content(64 * 1024):
                    size += len(chunk)
                    if size > max_bytes:
                        return resp.status_code, resp.headers.get("Content-Type"), declared, None, "too_large"
                    if time.monotonic() > deadline:
                        return None, None, None, None, "timeout"
                    chunks.append(chunk)
                return resp.status_code, resp.headers.get("Content-Type"), declared, b"".join(chunks), None
        except requests.Timeout:
            return None, None, None, None, "timeout"
        except requests.RequestException:
            return None, None, None, None, "refused"

    return fetch


def fetch_media(posts: DataFrame, fetcher=None) -> DataFrame:
    """Download each distinct photo URL of ``posts`` once, on the executors.

    URLs that fail the safety rules (see ``unsafe_reason``) are never
    requested and come back with that reason as the error.  The result has
    the fetch-log columns, so it feeds the same decode and tagging steps as a
    stored log.  ``fetcher(url)`` returns (status, content_type,
    content_length, body, error); the default is ``http_fetcher()``.
    """
    import pandas as pd

    fetch = fetcher or http_fetcher()
    urls = posts.select("media_url").filter(F.col("media_url").isNotNull()).distinct()
    # A few bytes per URL would be merged into one task; the downloads need many.
    urls = urls.repartition(4 * posts.sparkSession.sparkContext.defaultParallelism, "media_url")
    checked = urls.select("media_url", unsafe_reason(F.col("media_url")).alias("_unsafe"))

    def run(batches):
        for url, unsafe in (pair for pdf in batches for pair in zip(pdf["media_url"], pdf["_unsafe"])):
            now = pd.Timestamp.now(tz="UTC")
            # One body at a time, so that a task never holds more.
            status, ctype, length, body, error = (None, None, None, None, unsafe) if unsafe is not None else fetch(url)
            row = (url, now, status, ctype, None if length is None else int(length), body, error)
            yield pd.DataFrame([row], columns=[c.split(" ")[0] for c in FETCH_SCHEMA.split(", ")])

    return checked.mapInPandas(run, FETCH_SCHEMA)
