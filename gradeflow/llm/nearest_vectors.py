"""Exact top-k inner products with multi-resolution segment statistics.

A vector is cut into segments, and each segment is known by its mean and its
deviation from it. Means and deviations bound the inner product of two vectors
from above, which bounds their distance from below: first with one segment for
the whole vector, then with finer ones. Only pairs that no bound rules out are
computed in full, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Segments per component, coarse to fine. Where components are independent, only fine segments tell vectors apart.
RESOLUTIONS = (1 / 8, 1 / 2, 3 / 4)
BLOCK_VECTORS = 4_096
BLOCK_QUERIES = 2_048
QUERY_STEP = 128


def segment_statistics(values: np.ndarray, segments: int) -> np.ndarray:
    """Per vector, its segment means and deviations, scaled so that products add up."""
    parts = np.array_split(values, min(segments, values.shape[1]), axis=1)
    mean = np.stack([p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    spread = np.stack([np.sqrt(np.square(p - p.mean(axis=1, keepdims=True)).sum(axis=1)) for p in parts], axis=1)
    return np.concatenate([mean, spread], axis=1)


def promising_pairs(query_ids, queries, of_queries, ids, vectors, of_vectors, k: int) -> np.ndarray:
    """Which vectors can still be among each query's ``k`` best, as a matrix of booleans.

    ``of_queries`` and ``of_vectors`` are the segment statistics per resolution. At
    each, the vectors with the best bounds are computed in full, which raises the
    score that all others must be able to reach.
    """
    left = ids != query_ids[:, None]
    need = np.full((len(queries), 1), -np.inf)
    for of_query, of_vector in zip(of_queries, of_vectors):
        bound = np.where(left, of_query @ of_vector.T, -np.inf)
        first = np.argpartition(-bound, min(4 * k, len(ids)) - 1, axis=1)[:, : 4 * k]
        scores = np.einsum("qd,qnd->qn", queries, vectors[first]).astype(float)
        scores[~np.take_along_axis(left, first, axis=1)] = -np.inf
        if first.shape[1] >= k:
            need = np.maximum(need, np.sort(scores, axis=1)[:, -k, None])
        left &= bound >= need - 1e-9 * (1 + np.abs(need))
    return left


def best_matches(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best vectors, its own id left out."""
    size = queries.shape[1]
    if not size:
        return [(q, i, 0) for q in query_ids for i in sorted(ids[ids != q])[:k]]
    levels = sorted({max(1, round(size * share)) for share in RESOLUTIONS})
    of_queries, of_vectors = ([segment_statistics(v.astype(float), n) for n in levels] for v in (queries, vectors))
    # Doubles hold these products exactly up to 2**53, and multiply much faster.
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * size
    if largest < 2**53:
        queries, vectors = queries.astype(float), vectors.astype(float)
    result = []
    for start in range(0, len(queries), QUERY_STEP):
        step = slice(start, start + QUERY_STEP)
        left = promising_pairs(query_ids[step], queries[step], [s[step] for s in of_queries], ids, vectors, of_vectors, k)
        for name, own, row in zip(query_ids[step], queries[step], left):
            to = np.flatnonzero(row)
            exact = vectors[to] @ own
            best = np.lexsort((ids[to], -exact))[:k]
            result += [(int(name), int(ids[to[b]]), int(exact[b])) for b in best]
    return result


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both inputs have ``vec_id`` and ``values`` (whole numbers). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the
    smaller ``vec_id``, a query with fewer candidates gets them all, and a vector
    is no match of its own id.

    Rows with a null id, null values or a null component take no part, vectors
    are compared with those of equal length, repeated rows count once, and
    other columns are ignored. Queries and vectors meet in blocks of bounded
    size, and each block returns ``k`` matches per query at most.
    """
    def blocks(df: DataFrame, rows: int) -> tuple[DataFrame, int]:
        valid = df.select(F.col("vec_id").cast("long"), F.col("values").cast("array<long>")).filter(
            "vec_id is not null and values is not null and not exists(values, x -> x is null)"
        )
        count = max(1, -(-valid.count() // rows))
        return valid.withColumns({"size": F.size("values"), "own": F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")}), count

    left, left_blocks = blocks(queries, BLOCK_QUERIES)
    right, right_blocks = blocks(vectors, BLOCK_VECTORS)
    left = left.withColumnsRenamed({"own": "q"}).withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1))))
    right = right.withColumnsRenamed({"own": "v"}).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1))))
    key = ["size", "q", "v"]

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
        flat = table.column("values").combine_chunks().flatten().to_numpy()
        return ids, flat.reshape(table.num_rows, -1)[first] if len(flat) else np.zeros((len(ids), 0), np.int64)

    def run(some: pa.Table, against: pa.Table) -> pa.Table:
        rows = best_matches(*arrays(some), *arrays(against), k) if some.num_rows and against.num_rows else []
        columns = list(zip(*rows)) or [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
