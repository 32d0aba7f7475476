"""Event-time aggregates over the post stream: windows, sessions, de-duplication.

Windowed counts run as streaming aggregations with a watermark in update
mode; each micro-batch's updated rows are written keyed by window, and the
latest written row per key is the current count.  Update mode (rather than
append) means a bounded replay still reports its last, still-open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from phototags.operators import sinks


def first_delivery_stream(valid_posts: DataFrame, event_time: str, watermark: str) -> DataFrame:
    """Drop redelivered copies of a post key while the watermark still covers them."""
    return valid_posts.withWatermark(event_time, watermark).dropDuplicatesWithinWatermark(["key"])


def drop_redelivered(posts: DataFrame, hours: int = 6, late: str = "2 days", groups: int = 1024) -> DataFrame:
    """A stream of parsed records without those that come up to ``hours`` after the last kept one of their post.

    The state of a post is the time of its last kept record. Records of one batch are taken in order of broker time,
    partition and offset; the batch may hold them in any order. Records that aren't valid posts pass. A post's
    state goes once no record can come that it would drop; ``late`` says how far behind the newest records may be.
    Posts are dealt into ``groups`` that keep their states together: a call per post would cost far more than its work.
    A checkpoint fits one number of groups only.
    """
    order = ["timestamp", "partition", "offset"]
    # Rows pass through pandas, where a null among account ids would turn the others into inexact floats.
    staged = posts.withColumns({
        "user_id": F.col("user_id").cast("string"),
        "_group": F.pmod(F.xxhash64(F.coalesce("key", F.concat_ws("/", "topic", "partition", "offset"))), F.lit(groups)),
        "_valid": F.col("key").isNotNull(),
        "_micros": F.unix_micros("timestamp"),
    })
    gap = hours * 3_600_000_000

    def expiry(last: int) -> int:
        return (last + gap) // 1000 + 1000

    def keep(group: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = dict(zip(*state.get)) if state.exists else {}
        rows = None
        if not state.hasTimedOut:
            rows, kept = pd.concat(list(frames)).sort_values(order), []
            for valid, post, micros in zip(rows["_valid"].tolist(), rows["key"].tolist(), rows["_micros"].tolist()):
                kept.append(not valid or post not in last or micros - last[post] > gap)
                if valid and kept[-1]:
                    last[post] = micros
            rows = rows[kept]
        now = state.getCurrentWatermarkMs()
        last = {post: micros for post, micros in last.items() if expiry(micros) > now}
        if last:
            state.update((list(last), list(last.values())))
            state.setTimeoutTimestamp(expiry(max(last.values())))
        elif state.exists:
            state.remove()
        if rows is not None:
            yield rows

    once = staged.withWatermark("timestamp", late).groupBy("_group").applyInPandasWithState(
        keep, staged.schema, "posts array<string>, last array<long>", "append", GroupStateTimeout.EventTimeTimeout)
    return once.withColumn("user_id", F.col("user_id").cast("long")).select(posts.columns)


def write_updates(updates: DataFrame, path: str, batch_id: int) -> None:
    sinks.write_batch_unless_empty(updates, path, batch_id)


def current_rows(written: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode output: the row of the greatest batch per key."""
    payload = [c for c in written.columns if c not in (*keys, "batch_id")]
    latest = written.groupBy(*keys).agg(F.max(F.struct("batch_id", *payload)).alias("_r"))
    return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in payload])


def sessionize(
    events: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 86400, count_col: str = "n"
) -> DataFrame:
    """Sessions per key: runs of events with gaps of at most ``gap_seconds``.

    Returns key, session_start (first event), last_event and n (events).
    Events are first sessionized within (key, time bucket), which keeps a busy
    key spread over many tasks; the partial sessions (far fewer than events)
    are then chained across bucket edges per key.
    """
    gap = F.lit(gap_seconds)
    staged = events.select(
        F.col(key).alias("_k"),
        F.col(ts).alias("_t"),
        F.floor(F.unix_seconds(F.col(ts)) / F.lit(bucket_seconds)).alias("_b"),
    )
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t")
    marked = staged.withColumn(
        "_new",
        F.coalesce((F.unix_seconds("_t") - F.unix_seconds(F.lag("_t").over(in_bucket))) > gap, F.lit(True)).cast("int"),
    ).withColumn("_s", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    partial = marked.groupBy("_k", "_b", "_s").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_last"), F.count("*").alias("_n")
    )
    per_key = Window.partitionBy("_k").orderBy("_start")
    chained = partial.withColumn(
        "_new",
        F.coalesce(
            (F.unix_seconds("_start") - F.unix_seconds(F.lag("_last").over(per_key))) > gap, F.lit(True)
        ).cast("int"),
    ).withColumn("_sid", F.sum("_new").over(per_key.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy("_k", "_sid").agg(
        F.min("_start").alias("session_start"), F.max("_last").alias("last_event"), F.sum("_n").alias(count_col)
    ).select(F.col("_k").alias(key), "session_start", "last_event", count_col)
