"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phototags.llm.shared import WORD, durable

#: Most sources whose totals are sent to every task; beyond it the totals are joined by shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weigh the sources 1, 2, ... ``cycle``, 1, 2, ... in the order of their names, null last.

    The order is found by range partitions: each task numbers its own sources, and only the sizes of
    the partitions meet in the driver.
    """
    ordered = durable(sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()))
    before, offsets = 0, []
    for part, n in sorted(ordered.groupBy("part").count().collect()):
        offsets += [F.lit(part), F.lit(before)]
        before += n
    if not offsets:
        return sources.withColumn("weight", F.lit(1.0))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1
    number = place + F.create_map(*offsets)[F.col("part")]
    return ordered.withColumn("weight", (number % cycle + 1).cast("double")).drop("part")


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``source, size, weight``: shares of the total size by weight.

    No target exceeds ``most`` times its source's size; what a full source can't take is shared out
    again by weight among the others.
    """
    total, weights = sources.agg(F.sum("size"), F.sum("weight")).first()
    level, full = (total or 0) / (weights or 1), 0
    cap = F.col("size") * F.lit(most)
    while True:
        is_full = cap <= F.col("weight") * F.lit(level)
        now, taken, left = sources.agg(
            F.count(F.when(is_full, 1)), F.sum(F.when(is_full, cap)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if now == full or not left:
            break
        level, full = (total - (taken or 0)) / left, now
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def with_copies(docs: DataFrame, most: float = 3.0, seed: int = 17) -> DataFrame:
    """Each document, whole in the column ``doc``, with the number of copies that the mix takes."""
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    sources = durable(sized.groupBy("source").agg(F.sum("size").alias("size")))
    targets = source_targets(cyclic_weights(sources), most).select(
        F.col("source").alias("of_source"), F.col("size").alias("source_size"), "target")
    if sources.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(most), F.col("target") / F.col("source_size"))).otherwise(F.lit(1.0))
    draw = F.pmod(F.xxhash64("doc_id", "source", "size", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))
    )


def plan_mix(docs: DataFrame) -> DataFrame:
    """How much the mix takes of each document: ``doc_id, size, source_size, target, taken`` and ``copies``.

    ``size`` is the document's number of words. A source's rate is its target over its size. Each of
    its documents is taken floor(rate) times, and once more with the remaining probability, drawn from
    a hash of the document, so that reruns agree. Null texts have no words; a null source is a source
    of its own; documents of a source without any words are taken once. Repeated rows are separate
    documents with equal draws. An empty table gives an empty plan. Other columns are ignored.
    """
    return with_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document repeated as ``plan_mix`` says, columns unchanged."""
    return with_copies(docs).where("copies > 0").select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("doc.*")
