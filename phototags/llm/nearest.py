"""Exact top-k search by inner product, through histograms of all scores.

Every query is scored against every vector, block by block. Only histograms leave the blocks. Summed up,
they show in which score range a query's k-th best lies; the next pass looks into that range alone, until
it is one score wide. The last pass returns the vectors that reach it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phototags.llm.shared import durable

#: Rows of a query block and of a block of vectors: 32 MB of scores at a time.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 4096
BINS = 256


def scaled_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id, vector``: floor(scale * x) of every component; vectors that aren't finite throughout, and empty ones, are left out."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    return table.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & finite).groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(F.min(whole).alias("vector"))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _scores(queries: pa.Table, vectors: pa.Table) -> np.ndarray:
    """All inner products, exactly; a query's own row gets no score (the least number)."""
    one, other = _matrix(queries), _matrix(vectors)
    reach = math.sqrt((one * one).sum(axis=1).max()) * math.sqrt((other * other).sum(axis=1).max())
    if reach >= 1 << 52:  # doubles might round: whole numbers are slower, but don't
        one, other = one.astype(np.int64), other.astype(np.int64)
    scores = (one @ other.T).astype(np.int64)
    same = queries.column("vec_id").to_numpy()[:, None] == vectors.column("vec_id").to_numpy()[None, :]
    scores[same] = np.iinfo(np.int64).min
    return scores


def _count_ranges(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each query of a block, the number of scores in each bin of its current range, from the top down.

    Bins below the block's own k-th best score can't matter and are left out.
    """

    def count(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "bin": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
        scores = _scores(queries, vectors)
        low, width = (queries.column(c).to_numpy()[:, None] for c in ("low", "width"))
        inside = (scores >= low) & (scores < np.where(width < 1 << 54, low + width * BINS, np.iinfo(np.int64).max))
        row = np.broadcast_to(np.arange(len(scores))[:, None], scores.shape)[inside]
        bins = ((scores - low) // width)[inside]
        counts = np.bincount(row * BINS + bins, minlength=len(scores) * BINS).reshape(-1, BINS)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        row, bins = np.nonzero((counts > 0) & (above < k))
        return pa.table({"query_id": queries.column("vec_id").to_numpy()[row], "bin": bins.astype(np.int32), "n": counts[row, bins]})

    return count


def _best(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The vectors of a block that reach a query's k-th best score, k at most, ties to smaller ids."""

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        vectors = vectors.sort_by("vec_id")
        scores = _scores(queries, vectors)
        row, column = np.nonzero((scores >= queries.column("low").to_numpy()[:, None]) & (scores > np.iinfo(np.int64).min))
        score = scores[row, column]
        order = np.lexsort((column, -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, column, score = (x[place < k] for x in (row, column, score))
        return pa.table({"query_id": queries.column("vec_id").to_numpy()[row], "vec_id": vectors.column("vec_id").to_numpy()[column], "score": score})

    return best


def top_k(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's k best rows by integer inner product: ``query_id, rank, vec_id, score``.

    ``is_query`` picks the queries among the rows; a query isn't its own match. Equal scores go to the
    smaller id. Rows without an id, and vectors that are null or empty or hold a null or non-finite
    component, take no part. Of rows that repeat an id the smallest vector counts. Vectors meet only
    those of their own length. Fewer than k candidates: all of them. Inner products are exact; vectors
    whose products a long can't hold are refused.
    """
    vectors = durable(scaled_vectors(table, id_col, vector_col, scale))
    queries = vectors.join(table.where(is_query).select(F.col(id_col).cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, n_vectors = vectors.agg(F.max(norm), F.count("*")).first()
    reach = math.ceil(longest or 0) + 1  # no inner product is larger than the longest vector's with itself
    if reach >= 1 << 62:
        raise ValueError(f"inner products up to {reach} are too large for a long")
    rows, columns = (math.ceil(max(n, 1) / block) for n, block in ((queries.count(), QUERY_BLOCK), (n_vectors, VECTOR_BLOCK)))
    cell = ["length", "row", "column"]

    def dealt(side: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each row of one side, once for every block of the other side."""
        return side.withColumns({
            "length": F.size("vector"),
            own: F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))),
        })

    against = dealt(vectors.select(*[F.col(c).alias(c) for c in vectors.columns]), "column", columns, "row", rows)

    def scored(side: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return dealt(side, "row", rows, "column", columns).groupBy(cell).cogroup(against.groupBy(cell)).applyInArrow(work, schema)

    width = BINS ** max(0, math.ceil(math.log(2 * reach + 1, BINS)) - 1)
    state = queries.withColumns({"low": F.lit(-reach).cast("long"), "width": F.lit(width).cast("long"), "wanted": F.lit(k).cast("long")})
    downwards = Window.partitionBy("query_id").orderBy(F.col("bin").desc())
    while width:
        counts = scored(state, _count_ranges(k), "query_id long, bin int, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        reached = (
            counts.withColumn("upto", F.sum("n").over(downwards))
            .join(state.select(F.col("vec_id").alias("query_id"), "wanted"), "query_id")
            .where((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("n") < F.col("wanted")))
            .select(F.col("query_id").alias("vec_id"), "bin", (F.col("upto") - F.col("n")).alias("above"))
        )
        width //= BINS
        # A query with fewer than k candidates reaches no bin: it keeps its lowest bound, and all of them.
        state = durable(state.join(reached, "vec_id", "left").select(
            "vec_id", "vector",
            (F.col("low") + F.coalesce(F.col("bin"), F.lit(0)) * F.col("width")).alias("low"),
            F.lit(max(width, 1)).cast("long").alias("width"),
            (F.col("wanted") - F.coalesce(F.col("above"), F.lit(0))).alias("wanted"),
        ))
    found = scored(state, _best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
