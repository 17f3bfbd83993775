"""Exact top-k search by inner product, with a uniform threshold in three phases.

Each vector's dimensions fall into two lists of partial scores. Phase one gathers, per block of
candidates, the entries that lead either list, and their exact scores give every query a safe
cutoff: the k-th best score found so far. An inner product that reaches the cutoff reaches half of
it in at least one list, so phase two collects only the entries at or above half the cutoff, and
phase three resolves their exact scores and ranks them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.frames import stored

#: Vectors per block; a task compares one block of queries with one block of candidates.
BLOCK = 4096


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, shorter ones filled with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat, sizes = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows: in floating point while that is exact."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _searched(k: int, final: bool):
    """Compare a block of queries with a block of candidates; emit each query's best entries."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            width = max(int(max(t.column("v").combine_chunks().value_lengths().to_numpy())) for t in (queries, rows))
            q, c = _matrix(queries.column("v"), width), _matrix(rows.column("v"), width)
            q_ids, ids = queries.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
            cutoffs = queries.column("cutoff").to_pylist()
            for at in range(0, len(q), 256):
                part = q[at : at + 256]
                lists = [_product(part[:, s], c[:, s]) for s in (slice(0, width // 2), slice(width // 2, None))]
                scores = lists[0] + lists[1]
                for i in range(len(part)):
                    cutoff = cutoffs[at + i]
                    if final and cutoff is not None:
                        near = np.flatnonzero((2 * lists[0][i] >= cutoff) | (2 * lists[1][i] >= cutoff))
                        near = near[scores[i][near] >= cutoff]
                    elif final or len(c) <= k + 1:
                        near = np.arange(len(c))
                    else:
                        near = np.unique(np.concatenate([np.argpartition(-x[i], k)[: k + 1] for x in lists]))
                    near = near[ids[near] != q_ids[at + i]]
                    best = near[np.lexsort((ids[near], -scores[i][near]))[:k]]
                    out["query_id"].append(np.full(len(best), q_ids[at + i]))
                    out["vec_id"].append(ids[best])
                    out["score"].append(scores[i][best])
        return pa.table({c: pa.array(np.concatenate(x) if x else [], pa.int64()) for c, x in out.items()})
    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` rows with the largest inner products for every query row: ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id, and all rows come if fewer than k.

    Components are first turned into ``floor(scale * x)``. Vectors that are null, or hold a null or
    non-finite component, and rows without an id take no part; shorter vectors count as filled with
    zeros. A query never meets rows with its own id; repeated query rows are searched once, repeated
    candidates rank side by side. Other columns are ignored.
    """
    x = F.col(vector_col)
    whole = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    rows = vectors.filter(F.col(id_col).isNotNull() & x.isNotNull()).filter(F.forall(x, whole)).select(
        F.col(id_col).cast("long").alias("vec_id"), is_query.alias("asks"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))
    rows = stored(rows, "vectors")
    asked = stored(rows.filter("asks").select("vec_id", "v").distinct(), "queries")
    n, m = (-(-max(df.count(), 1) // BLOCK) for df in (rows, asked))
    # Every pair of blocks meets once: either side is copied to the blocks of the other.
    block = lambda of: F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    candidates = rows.select("vec_id", "v", block(n).alias("c"), every(m).alias("q"))

    def search(cutoffs: DataFrame | None) -> DataFrame:
        queries = asked.withColumn("cutoff", F.lit(None).cast("long")) if cutoffs is None else asked.join(cutoffs, "vec_id", "left")
        queries = queries.select("vec_id", "v", "cutoff", block(m).alias("q"), every(n).alias("c"))
        return queries.groupBy("c", "q").cogroup(candidates.groupBy("c", "q")).applyInArrow(
            _searched(k, cutoffs is not None), "query_id long, vec_id long, score long")

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    cutoffs = search(None).withColumn("rank", place).filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    return search(cutoffs).withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_inner_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_inner_products(vectors, is_query=F.col("vec_id") % 20 == 0)
