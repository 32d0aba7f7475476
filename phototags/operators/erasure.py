"""What has to go when posts and accounts are taken down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_posts(valid: DataFrame, notices: DataFrame) -> DataFrame:
    """``key, media_urls, erased`` per post: whether a notice names it or an account that sent any of its records."""
    subjects = notices.where("subject is not null").select("kind", "subject").distinct().withColumn("named", F.lit(True))
    posts, accounts = (subjects.where(F.col("kind") == kind) for kind in ("post", "account"))
    sent = valid.groupBy("key", F.col("user_id").cast("string").alias("user_id")).agg(F.collect_set("media_urls").alias("media_urls"))
    return (
        sent.join(accounts.select(F.col("subject").alias("user_id"), F.col("named").alias("by_account")), "user_id", "left")
        .groupBy("key").agg(F.array_distinct(F.flatten(F.flatten(F.collect_list("media_urls")))).alias("media_urls"), F.max("by_account").alias("by_account"))
        .join(posts.select(F.col("subject").alias("key"), F.col("named").alias("by_key")), "key", "left")
        .select("key", "media_urls", F.coalesce("by_account", "by_key", F.lit(False)).alias("erased"))
    )


def items_to_erase(marked: DataFrame, notices: DataFrame, fetches: DataFrame, stored_tags: DataFrame, reply_log: DataFrame) -> DataFrame:
    """``store, item`` for everything held on erased posts.

    Tags and replies go even if the post itself was never seen. A photo goes only if no post that stays
    shows it.
    """
    known = marked.where("erased").select("key")
    erased = known.union(notices.where("kind = 'post' and subject is not null").select("subject")).distinct()
    photos = marked.select("erased", F.explode("media_urls").alias("media_url")).groupBy("media_url").agg(F.min("erased").alias("erased")).where("erased")
    found = {
        "posts": known,
        "tags": stored_tags.join(erased, stored_tags["post_key"] == erased["key"], "left_semi").select("key"),
        "replies": reply_log.join(erased, reply_log["in_reply_to"] == erased["key"], "left_semi").select("in_reply_to"),
        "photos": fetches.select("media_url").join(photos, "media_url", "left_semi"),
    }
    parts = [items.toDF("item").distinct().select(F.lit(store).alias("store"), "item") for store, items in found.items()]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def write_remaining(stores: dict[str, tuple[DataFrame, str]], items: DataFrame, notices: DataFrame, folder: str) -> None:
    """Write each store's next generation to ``folder``, without the rows that ``items (store, item)`` names.

    ``stores`` maps a store's name to its table and key column. Every notice that asks for an erasure is logged once in
    ``log``, written last: where it exists, all stores are complete.
    """
    for name, (table, key) in stores.items():
        gone = items.where(F.col("store") == name).select("item")
        table.join(gone, table[key] == gone["item"], "left_anti").write.parquet(f"{folder}/{name}")
    asked = notices.where("kind in ('post', 'account') and subject is not null").dropDuplicates(["notice_id"])
    asked.select("notice_id", "kind", "subject", "received_at", F.current_timestamp().alias("erased_at")).write.parquet(f"{folder}/log")
