"""Keyed outputs on plain Parquet: idempotent batch writes, read-time upsert.

Parquet has no upsert, so each output is an append-only dataset partitioned
by ``batch_id``.  A batch is written with dynamic partition overwrite, so a
retried batch replaces exactly its own partition and leaves the rest alone.
Readers resolve the current state: of each key, the rows of its greatest version (broker timestamp, partition,
offset), whatever the batching.  ``merge_batches`` keeps the number of files to open small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

VERSION = ["v_timestamp", "v_partition", "v_offset"]


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one micro-batch; re-running the same batch id replaces it.

    Any file format Spark writes with dynamic partition overwrite works
    (Parquet by default, ORC, JSON, ...); ``options`` go to the writer.
    """
    writer = (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(fmt)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def write_batch_unless_empty(df: DataFrame, path: str, batch_id: int) -> bool:
    """Write the batch unless it has no rows; True when something was written.

    If an earlier attempt at this batch did write rows, one row of nulls takes their place. Readers
    leave it out.
    """
    if df.isEmpty():
        if _exists(df.sparkSession, f"{path}/batch_id={int(batch_id)}"):
            blank = df.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema])
            write_batch(blank, path, batch_id)
        return False
    write_batch(df, path, batch_id)
    return True


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Add rows to a batch, whatever earlier attempts at it have written."""
    df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("append").partitionBy("batch_id").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_dataset(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The dataset at ``path``, or an empty frame with ``schema`` when none was written.

    The schema's first column is never null in a stored row. Of merged batches, only the merged files are opened.
    """
    if _exists(spark, path):
        rows, merged = spark.read.parquet(path), _last_merge(spark, path)
        if merged is not None:
            live = [run for run, _ in merged["live"]]
            files = spark.read.parquet(f"{path}/{MERGED}/rows").filter(F.col("merge_run").isin(live)).drop("merge_run")
            rows = rows.filter(~_among(merged["closed"])).unionByName(files)
        return rows.filter(F.col(schema.split()[0]).isNotNull())
    # Spark plans a limit of 0 as no rows at all, and drops joins with it instead of shuffling their other side.
    empty = spark.createDataFrame([], schema).limit(0)
    return empty if "batch_id" in empty.columns else empty.withColumn("batch_id", F.lit(None).cast("long"))


#: Where a dataset keeps its merged batches; folders with such names are skipped when the dataset itself is read.
MERGED = "_merged"


def _among(ranges: list) -> Column:
    """Whether ``batch_id`` lies in one of the ranges (first, end), end exclusive."""
    inside = F.lit(False)
    for first, end in ranges:
        inside = inside | ((F.col("batch_id") >= first) & (F.col("batch_id") < end))
    return inside


def _last_merge(spark: SparkSession, path: str) -> Row | None:
    """The last finished merge: its number ``merge_run``, the ranges of batches ``closed``, and (run, level) of the ``live`` files."""
    log = f"{path}/{MERGED}/log"
    return spark.read.parquet(log).orderBy(F.desc("merge_run")).first() if _exists(spark, log) else None


def _log_merge(spark: SparkSession, path: str, run: int, closed: list, live: list) -> None:
    entry = spark.createDataFrame([(run, closed, live)], "merge_run long, closed array<array<long>>, live array<array<long>>")
    entry.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("merge_run").parquet(f"{path}/{MERGED}/log")


def merge_batches(spark: SparkSession, path: str, closed: list[tuple[int, int]], fan_in: int = 8) -> bool:
    """Copy the batches in the ranges ``closed`` into few large files; True when there was something to merge.

    Closed batches are never written again, except by ``remove_rows``; each call's ranges contain those of the call
    before. Readers change over when the merge is logged, in one step, so one that stops half-way changes nothing, and
    the next takes its place. ``fan_in`` merges of one level become one of the next: a dataset of n batches is
    read from about ``fan_in`` x log(n) merges, and no row is copied more than log(n) times. Replaced files stay, for
    readers that have started; the storage's own rules may remove them after some days.
    """
    if not _exists(spark, path):
        return False
    last = _last_merge(spark, path)
    done, live, run = (last["closed"], [list(one) for one in last["live"]], last["merge_run"] + 1) if last else ([], [], 1)
    rows = spark.read.parquet(path).filter(_among(closed) & ~_among(done))
    rows = rows.filter(F.col(rows.columns[0]).isNotNull())
    if rows.isEmpty():
        return False
    level = 0
    while len(full := [one for one in live if one[1] == level]) >= fan_in - 1:
        older = spark.read.parquet(f"{path}/{MERGED}/rows").filter(F.col("merge_run").isin([one[0] for one in full]))
        rows = rows.unionByName(older.drop("merge_run").filter(F.col(rows.columns[0]).isNotNull()))
        live = [one for one in live if one[1] != level]
        level += 1
    # Spark sizes the files when it rebalances the rows.
    rows.hint("rebalance").withColumn("merge_run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "merge_run").parquet(f"{path}/{MERGED}/rows")
    _log_merge(spark, path, run, [list(one) for one in closed], [*live, [run, level]])
    return True


def current_versions(rows: DataFrame, key: str) -> DataFrame:
    """The greatest version of each key and the last batch that wrote it; reads those columns only."""
    latest = rows.groupBy(key).agg(F.max(F.struct(*VERSION, "batch_id")).alias("_r"))
    return latest.select(key, "_r.*")


def remove_rows(spark: SparkSession, path: str, key: str, gone: DataFrame) -> None:
    """Delete the rows whose ``key`` is in the only column of ``gone``; only batches and merges that hold one are rewritten.

    A row of nulls is left in each of them, so that a batch that loses all its rows is replaced too.
    """
    for folder, part in ((path, "batch_id"), (f"{path}/{MERGED}/rows", "merge_run")):
        if not _exists(spark, folder):
            continue
        rows = spark.read.parquet(folder).filter(F.col(key).isNotNull())
        named = rows[key] == gone[gone.columns[0]]
        parts = rows.join(gone, named, "left_semi").select(part).distinct()
        rest = rows.join(gone, named, "left_anti").join(parts, part, "left_semi")
        blanks = parts.select(*[(F.col(part) if f.name == part else F.lit(None).cast(f.dataType)).alias(f.name) for f in rows.schema])
        rest.unionByName(blanks).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(folder)


def merge_text_tags(stored: DataFrame, new_tags: DataFrame, reprocessed_posts: DataFrame) -> DataFrame:
    """Replace the stored all-text tags of every re-processed post with its new set.

    ``reprocessed_posts`` has one column, ``post_key``.  Stored rows of other
    posts stay as they are; running the merge again on its own output gives
    the same table.
    """
    keep = stored.join(reprocessed_posts, "post_key", "left_anti")
    return keep.select(*new_tags.columns).unionByName(new_tags)
