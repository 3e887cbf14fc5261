"""Exact search for the vectors with the largest inner products.

Queries and candidates meet in blocks of bounded size, each pair of blocks in
one task. There, every vector is summed up by the mean and the deviation of its
segments. These bound the distance of two vectors from below, and so their
inner product from above: first over few long segments, then over short ones.
Only candidates whose bound still reaches the best found so far are compared in
full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import materialize
from fleetlens.llm.vectors import is_finite, matrix

#: Vectors in a block of queries or candidates.
BLOCK = 8192
#: Numbers of segments, coarse to fine.
SEGMENTS = (4, 16)
#: Largest score of vectors of integers.
LARGEST = 2**63 - 1


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled by the root of their
    length. The distance of two such rows is never above that of the vectors,
    and their inner product never below."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    deviations = [p.std(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    return np.stack([*means, *deviations], axis=1)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of the rows with ``query``, exact for integers. Those
    beyond 64 bits become the nearest number within."""
    scores = vectors @ query
    if vectors.dtype == np.int64:
        # No inner product is above the product of the lengths.
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1) * np.linalg.norm(query.astype(np.float64))
        large = lengths >= 2.0**62
        if large.any():
            scores[large] = [max(-LARGEST, min(LARGEST, s)) for s in vectors[large].astype(object) @ query.astype(object)]
    return scores


def best_of_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, place: np.ndarray, ids: np.ndarray, k: int):
    """Yield (query, candidates, scores): the ``k`` best of a block for each
    query, equal scores by id. ``own`` is the place of the query's own row."""
    rounded = queries.astype(np.float64), vectors.astype(np.float64)
    levels = [tuple(segment_statistics(v, s) for v in rounded) for s in SEGMENTS]
    lengths, longest = np.linalg.norm(rounded[0], axis=1), np.linalg.norm(rounded[1], axis=1).max()
    for i, query in enumerate(queries):
        slack = 1e-9 * (1 + longest * lengths[i])  # for rounding
        coarse = levels[0][1] @ levels[0][0][i]
        coarse[place == own[i]] = -np.inf
        first = np.argpartition(-coarse, min(8 * k, len(coarse) - 1))[: 8 * k]
        first = first[coarse[first] > -np.inf]
        scores = np.sort(inner_products(vectors[first], query))
        least = scores[-k] if len(scores) >= k and scores[-k] > -LARGEST else -np.inf
        left = np.flatnonzero((coarse >= least - slack) & (coarse > -np.inf))
        for of_query, of_vectors in levels[1:]:
            left = left[of_vectors[left] @ of_query[i] >= least - slack]
        scores = inner_products(vectors[left], query)
        best = np.lexsort((ids[left], -scores))[:k]
        yield i, left[best], scores[best]


def largest_inner_products(vectors: DataFrame, queries, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``queries`` is a condition (a boolean column) that marks the rows of
    ``vectors`` to search for; candidates are all rows but the query's own.
    Returns query_id, rank int from 1, vec_id and score; equal scores are
    ranked by the smaller key. A query with fewer candidates gets all of
    them. Vectors that are null, empty or hold null or non-finite components
    take no part, and vectors of different lengths never meet. Rows with the
    same key are rows of their own. Vectors of integers have exact scores of
    type long, where those beyond its range count as its nearest end; all
    others have double scores.
    """
    whole = vectors.schema[vector].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    number, score = (np.int64, "long") if whole else (np.float64, "double")
    known = vectors.where(is_finite(F.col(vector).cast("array<double>")))
    known = known.select(F.col(key).alias("id"), F.col(vector).cast(f"array<{score}>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("place"))
    known = materialize(known, "vectors").withColumn("length", F.size("vector"))
    counts = known.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    slices, blocks = (max(1, -(-n // BLOCK)) for n in counts)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64("place"), F.lit(parts))
        return rows.withColumns({own: part, other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))}).groupBy("length", "block", "slice")

    asking = dealt(known.where("asks").select("id", "vector", "place", "length"), "block", blocks, "slice", slices)
    asked = dealt(known.select("id", "vector", "place", "length"), "slice", slices, "block", blocks)
    kind = known.schema["id"].dataType.simpleString()

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = right.column("id").combine_chunks()
        rows: list[tuple[int, int, float | int]] = []
        if len(left) and len(right):
            order = np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"), kind="stable") if ids.null_count == 0 else np.arange(len(ids))
            places = [t.column("place").to_numpy() for t in (left, right)]
            for i, found, scores in best_of_block(matrix(left.column("vector"), number), places[0], matrix(right.column("vector"), number), places[1], order, k):
                rows += zip([i] * len(found), found.tolist(), scores.tolist())
        query, found = (pa.array([r[c] for r in rows], pa.int64()) for c in (0, 1))
        return pa.table(
            {"query": left.column("place").take(query), "query_id": left.column("id").take(query), "vec_id": ids.take(found), "score": pa.array([r[2] for r in rows], pa.from_numpy_dtype(number))}
        )

    found = asking.cogroup(asked).applyInArrow(search, f"query long, query_id {kind}, vec_id {kind}, score {score}")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
