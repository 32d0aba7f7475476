"""Order-dependent operators that stay parallel under key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_changes(df: DataFrame, key: str, order: list[str], value: str, bucket: Column) -> DataFrame:
    """Rows where ``value`` differs from the previous row of the same ``key``.

    The first row of a key always counts as a change.  To keep one busy key
    from landing in a single task, rows are windowed per (key, bucket), where
    ``bucket`` is a coarse function of the order (for example the hour).  The
    first row of each bucket is then compared with the last row of the
    key's previous non-empty bucket, found from a small per-bucket summary.
    """
    ordered = F.struct(*[F.col(c) for c in order])
    staged = df.withColumn("_bucket", bucket).withColumn("_ord", ordered)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_ord")
    with_prev = staged.withColumn("_prev", F.lag(value).over(in_bucket)).withColumn(
        "_first", F.row_number().over(in_bucket) == 1
    )
    summary = staged.groupBy(key, "_bucket").agg(F.max(F.struct(F.col("_ord"), F.col(value).alias("v"))).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    boundary = summary.select(
        key, "_bucket", F.lag(F.col("_last")["v"]).over(across).alias("_bucket_prev"),
        F.lag(F.lit(1)).over(across).isNotNull().alias("_has_prev"),
    )
    joined = with_prev.join(boundary, [key, "_bucket"], "left")
    prev = F.when(F.col("_first"), F.col("_bucket_prev")).otherwise(F.col("_prev"))
    had_prev = F.when(F.col("_first"), F.col("_has_prev")).otherwise(F.lit(True))
    changed = ~had_prev | ~F.col(value).eqNullSafe(prev)
    return joined.filter(changed).drop("_bucket", "_ord", "_prev", "_first", "_bucket_prev", "_has_prev")
