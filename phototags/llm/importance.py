"""Documents drawn so that together they resemble a target collection.

Hashed runs of one to three words are counted in all documents and in the target. A bucket's gain is the log of how
much likelier it is in the target; the sum over a document's features is its weight. Gumbel noise, drawn from a
hash of the id, makes the highest scores a weighted sample without replacement. The cutoff between drawn and
undrawn documents is found by counting scores on either side of a threshold, again and again, never by a global sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototags.llm.shared import stored, word_lists

BUCKETS = 10_000
#: Counts travel in rows of this many buckets.
STRIP = 100
#: Thresholds tried in one job, as many as five halvings in turn would need.
MARKS = 31
#: Words are digits, lower-case letters and all beyond ASCII; upper-case letters are lowered and the rest separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WEIGHED = "doc_id long, n_words long, n_features long, weight long"


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of a text, its words and the buckets of the runs of one to three words that end in it.

    The checksum of a run goes on from that of the run without its last word, so no run is ever put together.
    """
    before: list[bytes] = []
    for words in word_lists(text.translate(WORD_BYTES)):
        known, words = len(before), before + words
        spaced = [b" " + word for word in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        new = one[known:] + two[max(0, known - 1) :] + three[max(0, known - 2) :]
        yield len(words) - known, np.array(new, np.int64) % buckets
        before = words[-2:]


def _texts(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, [text or b"" for text in part.column("text").to_pylist()]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts. Every task adds up an array, and Spark sums these strip by strip."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, part in _texts(batches):
            for text in part:
                for _, found in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets) if len(found) > buckets else 0
                    if len(found) <= buckets:
                        np.add.at(total, found, 1)
        strips = np.pad(total, (0, -buckets % STRIP)).reshape(-1, STRIP)
        yield pa.RecordBatch.from_pydict({"strip": pa.array(range(len(strips)), pa.int32()), "counts": pa.array(strips.tolist(), pa.list_(pa.int64()))})

    strips = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "strip int, counts array<long>")
    sums = strips.groupBy("strip").agg(*[F.sum(F.col("counts")[i]).alias(f"n{i}") for i in range(STRIP)]).collect()
    total = np.zeros(-(-buckets // STRIP) * STRIP, np.int64)
    for strip, *counts in sums:
        total[strip * STRIP : (strip + 1) * STRIP] = counts
    return total[:buckets]


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, with one more of everything, rounded down."""
    everything, wanted, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (everything + n) / ((s + 1.0) * (wanted + n)))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the sum of the gains of all features of each whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _texts(batches):
            rows = []
            for text in texts:
                words = features = weight = 0
                for n, found in feature_buckets(text, len(gains)):
                    words, features, weight = words + n, features + len(found), weight + int(gains[found].sum())
                rows.append((words, features, weight))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(score, WEIGHED)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """-1000 ln(-ln u), rounded down, for the u between 0 and 1 that seed and id give."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    u = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(u)))


def cutoff(rows: DataFrame, key: str, k: int) -> tuple[int, int, int]:
    """The ``k``-th smallest key, how many rows are smaller, and how many are no greater, by repeated exact counts."""
    low, high, below, upto = rows.agg(F.min(key), F.max(key), F.lit(0), F.count("*")).first()
    while low < high:
        marks = sorted({low + (high - low) * i // (MARKS + 1) for i in range(1, MARKS + 1)})
        counts = rows.agg(*[F.count_if(F.col(key) <= mark) for mark in marks]).first()
        for mark, count in zip(marks, counts, strict=True):
            if count >= k:
                high, upto = mark, count
                break
            low, below = mark + 1, count
    return low, below, upto


def first_rows(rows: DataFrame, keys: list[str], k: int) -> Column:
    """Which rows are the first ``k`` in the order of some whole-number keys; a later key decides among ties only."""
    if k <= 0:
        return F.lit(False)
    chosen, tied = F.lit(False), F.lit(True)
    for key in keys:
        value, below, upto = cutoff(rows.where(tied), key, k)
        chosen, tied = chosen | (tied & (F.col(key) < value)), tied & (F.col(key) == value)
        k -= below
        if upto - below == k:
            break
    return chosen | tied


def with_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with their ``rank`` from 1 in the order of ``keys``: ranges are sorted apart, and each adds the sizes of those before it."""
    ordered = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "ranges")
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = sorted(ordered.groupBy(part.alias("part")).count().collect())
    starts = accumulate([0, *(n for _, n in sizes)])
    table = ordered.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, starts, strict=False)], "part long, start long")
    return ordered.join(table, part == table["part"]).withColumn("rank", F.col("start") + within + 1).drop("place", "part", "start")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents, the likelier the more they resemble the ``text`` column of ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row; ``rank`` counts the drawn ones from 1 and is null for
    the rest. Documents with fewer than ``least_words`` words are never drawn. Equal scores go to the smaller id; a null id
    comes last, and repeated rows are told apart by an arbitrary but stored number. Null and empty texts have no features
    and weigh 0. Texts of any length are read whole, in stretches. An empty table gives an empty result, an empty
    target a weight for rarity alone; other columns are ignored. The scores are kept in the shared checkpoint folder.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = stored(
        weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).select(
            "doc_id", "n_words", "n_features", "weight", "score", (-F.col("score")).alias("order"),
            F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("tie"), F.monotonically_increasing_id().alias("row")), "scores")
    eligible = scored.where(F.col("n_words") >= least_words)
    keys = ["order", "tie", "row"]
    drawn = (F.col("n_words") >= least_words) & first_rows(eligible, keys, eligible.count() * percent // 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = with_ranks(scored.where(drawn), keys).select(*columns, "rank")
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
