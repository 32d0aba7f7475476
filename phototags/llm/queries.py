"""The text operators applied to whole tables, with their production settings.

Every query is a function of a session and a folder of Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags.llm import byte_bpe, exact_dedup, fill_middle, importance, language_model, mixing, near_dedup, nearest, page_text, personal_data, toxicity, url_filter, word_pieces

#: Which hosts and paths are decided beforehand.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
RANK_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The token ranks, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all vectors."""
    return nearest.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 1, 2, 3 takes."""
    return mixing.plan_mix(table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the text decoded from them."""
    return byte_bpe.encode_documents(spark, table(spark, folder, "documents"), rank_file())


def distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each document's exact copies stays."""
    return exact_dedup.label_copies(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy longest-match token counts of every document."""
    return word_pieces.count_tokens(spark, table(spark, folder, "documents"), rank_file())


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are at least 75 % alike."""
    return near_dedup.group_near_copies(table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of the documents."""
    docs = table(spark, folder, "documents")
    tagger = toxicity.train_on_labels(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.score_documents(spark, docs, tagger).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted", "spans")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by its path template."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every document."""
    docs = table(spark, folder, "documents")
    return personal_data.find_personal_data(spark, docs, personal_data.train_on_sample(docs))


def middle_filled(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    return fill_middle.digests(fill_middle.fill_in_middle(fill_middle.pack_texts(table(spark, folder, "documents"))))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the 5 % that a draw by likeness takes."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model trained on six of seven documents."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return language_model.score_texts(table(spark, folder, "documents"), ~held).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
