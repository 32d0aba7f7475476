"""Exact duplicates, found without gathering a group of copies in one task.

Copies are first merged within each task, then within groups of (digest, salt), then over the salts.
Every merge groups by the whole normalised text, so two texts never meet by digest alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phototags.llm.shared import SPACES, salt_of

SALTS = 64


def without_spaces(text: Column) -> Column:
    """The text without any white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per document: which of its copies stays, and how many copies there are.

    Texts are equal when they differ in white space only. The longest original text stays; of equal
    lengths, the smallest id. Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Null texts
    equal empty ones. A null id loses to any other, and repeated rows share one result. An empty
    table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).select(
        "doc_id",
        without_spaces(F.col("text")).alias("body"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
        salt_of("doc_id", salts).alias("salt"),
    ).withColumn("digest", F.sha2("body", 256))
    best = F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("order"), F.col("doc_id"))

    salted = rows.groupBy("digest", "salt", "body").agg(F.count("*").alias("n"), F.max(best).alias("best"))
    merged = salted.repartition("digest").groupBy("digest", "body").agg(
        F.sum("n").alias("group_size"), F.max("best").alias("best"), F.collect_set("salt").alias("salts"))
    texts_of_digest = F.count("*").over(Window.partitionBy("digest"))
    winners = merged.withColumn("texts", texts_of_digest).select(
        "digest",
        F.explode("salts").alias("salt"),
        F.col("best.doc_id").alias("keep_id"),
        F.when(F.col("texts") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long")).alias("group_size"),
    )
    return rows.select("doc_id", "digest", "salt").join(winners, ["digest", "salt"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, columns unchanged; repeated rows go too."""
    keep = label_copies(docs).where("kept").select(
        F.col("doc_id").alias("__keep_id"), F.col("text_sha256").alias("__keep_sha")).distinct()
    marked = docs.withColumn("__sha", F.sha2(without_spaces(F.col("text")), 256))
    same = marked["doc_id"].eqNullSafe(keep["__keep_id"]) & (marked["__sha"] == keep["__keep_sha"])
    return marked.join(keep, same, "left_semi").dropDuplicates(["doc_id", "__sha"]).drop("__sha")
