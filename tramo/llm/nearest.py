"""Exact nearest neighbours by inner product, as a join of vector blocks.

Queries and candidates are dealt into blocks; every pair of blocks is one tile.
In a tile the vectors are rounded to 8-bit integers, whose products are cheap.
The rounding errors bound how far each product can be off, so a pair that cannot
reach a query's k best is dropped without loss.  The rest is computed again in
double precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramo.tables import read_table

#: Vectors of one block; a tile needs about 60 MB.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors and their scales, the norms of the rounded vectors, the norms of the errors."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    small = np.rint(vectors / scale).astype(np.int8)
    back = small * scale
    return (small, scale[:, 0]), np.linalg.norm(back, axis=1), np.linalg.norm(vectors - back, axis=1)


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_in_tile(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, float]]:
    """(query, candidate, product) of each query's k best in one pair of blocks."""
    # Equal vectors tie; only the smallest ids can be among the k best.
    order = np.lexsort((ids, *vectors.T))
    new = np.r_[True, (vectors[order][1:] != vectors[order][:-1]).any(axis=1)]
    starts = np.flatnonzero(new)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    keep = order[rank <= k]  # one more than k, as the query itself may be among them
    ids, vectors = ids[keep], vectors[keep]
    (q8, q_scale), q_norm, q_error = _rounded(queries)
    (c8, c_scale), c_norm, c_error = _rounded(vectors)
    # Products of 8-bit integers are exact in float32 up to 1,000 dimensions at a time.
    about = np.zeros((len(queries), len(vectors)))
    for at in range(0, queries.shape[1], 1000):
        about += q8[:, at : at + 1000].astype(np.float32) @ c8[:, at : at + 1000].astype(np.float32).T
    about *= q_scale[:, None] * c_scale
    error = (q_norm[:, None] * c_error + q_error[:, None] * (c_norm + c_error)) * (1 + 1e-9) + 1e-300
    best = []
    for i, query in enumerate(query_ids.tolist()):
        other = np.flatnonzero(ids != query)
        if not len(other):
            continue
        low = about[i, other] - error[i, other]
        needed = np.partition(low, -k)[-k] if len(low) > k else -np.inf
        left = other[about[i, other] + error[i, other] >= needed]
        exact = (vectors[left] * queries[i]).sum(axis=1)
        top = heapq.nsmallest(k, zip((-exact).tolist(), ids[left].tolist()))
        best += [(query, candidate, -product) for product, candidate in top]
    return best


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The k rows with the largest inner product for every row that ``is_query`` selects.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1), vec_id
    and score; ties go to the smaller id, and a query never finds itself.  Vectors
    that are null, zero or hold null or non-finite components take no part, and
    vectors of different length are not compared.  Repeated ids are compared as
    separate rows.  Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    )
    usable = usable.select("vec_id", "embedding", F.size("embedding").alias("dimensions"), is_query.alias("asks"))
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    rows, columns = max(1, -(-asking // QUERY_BLOCK)), max(1, -(-total // CANDIDATE_BLOCK))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Give each vector a block, and a copy for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        )

    def compare(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            found = nearest_in_tile(
                queries["vec_id"].to_numpy(), _stacked(queries["embedding"]),
                candidates["vec_id"].to_numpy(), _stacked(candidates["embedding"]), k,
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    tile = ["dimensions", "row", "column"]
    queries = dealt(usable.where("asks"), "row", rows, "column", columns).groupBy(*tile)
    candidates = dealt(usable, "column", columns, "row", rows).groupBy(*tile)
    found = queries.cogroup(candidates).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
