"""Nearest neighbours by cosine with a block matrix join.

Queries and vectors are dealt into tiles; every pair of tiles is one product of
int8 matrices. Quantisation leaves a known error per vector, so each product is
an interval that holds the true cosine. Only vectors whose interval reaches a
query's k-th best lower end are computed again in double precision. Heaps keep
the k best of a tile, and the tiles' bests are ranked once more. The result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import table

QUERY_TILE, VECTOR_TILE = 1024, 4096


def _quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, their scales, and the lengths of the quantised rows and of the errors."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    near = whole * scale[:, None]
    return whole, scale, np.linalg.norm(near, axis=1), np.linalg.norm(unit - near, axis=1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer product; single precision holds sums of up to 1000 int8 products."""
    total = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], 1000):
        total += a[:, i:i + 1000].astype(np.float32) @ b[:, i:i + 1000].astype(np.float32).T
    return total


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query, the query's own id left out."""
    length_q, length_v = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    q, qs, qn, qe = _quantise(queries / length_q[:, None])
    v, vs, vn, ve = _quantise(vectors / length_v[:, None])
    rows = []
    for a in range(0, len(q), 256):
        near = _product(q[a:a + 256], v) * qs[a:a + 256, None] * vs
        error = qe[a:a + 256, None] + qn[a:a + 256, None] * ve + 1e-9
        own = query_ids[a:a + 256, None] == ids
        low = np.where(own, -np.inf, near - error)
        limit = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -np.inf)
        for i, survivors in enumerate((near + error >= limit[:, None]) & ~own, a):
            at = np.flatnonzero(survivors)
            score = (vectors[at] * queries[i]).sum(axis=1) / (length_v[at] * length_q[i])
            best = heapq.nsmallest(k, zip((-score).tolist(), ids[at].tolist(), strict=True))
            rows += [(int(query_ids[i]), other, -s) for s, other in best]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, query_tile: int = QUERY_TILE,
            vector_tile: int = VECTOR_TILE) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` (vec_id, embedding) with the largest cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id. Null or zero vectors, vectors with a null or non-finite
    component and rows with a null id take no part. Vectors are compared with
    those of the same length only. An id names one vector: of rows that repeat
    it, the smallest vector counts. Other columns are ignored.
    """
    def sound(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return (rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
                .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))

    queries, vectors = sound(queries), sound(vectors)
    n_queries, n_vectors = (max(1, -(-x.count() // size)) for x, size in ((queries, query_tile), (vectors, vector_tile)))
    tile = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (queries.withColumn("q", tile(n_queries)).withColumn("v", every(n_vectors)).withColumn("asks", F.lit(True))
             .unionByName(vectors.withColumn("v", tile(n_vectors)).withColumn("q", every(n_queries)).withColumn("asks", F.lit(False))))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("vec_id")
        asks = pdf["asks"].to_numpy(bool)
        if not asks.any() or asks.all():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, data = pdf["vec_id"].to_numpy(np.int64), np.stack(pdf["embedding"].to_numpy())
        return best_of_tile(ids[asks], data[asks], ids[~asks], data[~asks], k)

    best = (dealt.groupBy("q", "v", F.size("embedding").alias("__length"))
            .applyInPandas(lambda pdf: run(pdf), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of ``embeddings``."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors)
