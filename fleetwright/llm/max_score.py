"""Exact top-k search by integer inner product, with MaxScore (Turtle and Flood, 1995).

Each dimension is a term, and its postings are the vectors' components, stored densely. Within an index segment,
a term's upper bound is its maximum contribution to a query's score. Terms whose cumulative upper bound is below
the query's current k-th best score are non-essential: alone they cannot put a vector in the top k. Only the
essential postings are traversed. The others are probed, highest bound first, until the candidate is pruned or
fully scored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fleetwright.llm.frames import (
    deduplicate_by_key,
    partition_count,
    checkpoint_with_metrics,
    task_records,
)
from fleetwright.llm.vectors import dense_matrix, is_finite

# Segments double in size up to this limit, so that each query gets a pruning threshold early.
_MAX_SEGMENT_SIZE = 1024
_QUERY_BATCH_SIZE = 256
# Size of an index shard or query block, as a multiple of the usual records per task. Each shard is replicated
# per block and vice versa, so larger tiles reduce shuffle volume.
_TILE_FACTOR = 4
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector_col: str, scale: int = 1024) -> Column:
    """Quantize each component x to ``floor(scale * x)``; null if the vector is null or any result is not an int64."""
    return F.when(
        is_finite(vector_col, 2.0**63 / scale),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)),
    )


def _score_essential_terms(
    queries: np.ndarray, postings: np.ndarray, is_essential: np.ndarray
) -> np.ndarray:
    """Compute every vector's partial score per query, reading only the postings of essential terms."""
    partial_scores = np.zeros((len(queries), postings.shape[1]), queries.dtype)
    for query_idx in np.flatnonzero(is_essential.any(axis=1)):
        terms = np.flatnonzero(is_essential[query_idx])
        partial_scores[query_idx] = queries[query_idx, terms] @ postings[terms]
    return partial_scores


def find_competitive_hits(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query indices, vector indices and scores of all pairs that meet their query's threshold.

    ``postings`` has a row for each term and a column for each vector.
    """
    upper_bounds = np.maximum(
        np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1)), 0
    )
    terms = np.argsort(upper_bounds, axis=1)
    # Column n holds the sum of each query's n smallest upper bounds.
    cum_bounds = np.cumsum(
        np.insert(np.take_along_axis(upper_bounds, terms, axis=1), 0, 0, axis=1), axis=1
    )
    n_non_essential = (cum_bounds[:, 1:] < thresholds[:, None]).sum(axis=1)
    is_essential = np.argsort(terms, axis=1) >= n_non_essential[:, None]

    partial_scores = _score_essential_terms(queries, postings, is_essential)
    max_scores = (
        partial_scores + cum_bounds[np.arange(len(queries)), n_non_essential][:, None]
    )
    query_idx, vector_idx = np.nonzero(max_scores >= thresholds[:, None])
    scores = partial_scores[query_idx, vector_idx]
    n_remaining = n_non_essential[query_idx]
    hits = []
    while True:
        is_complete = n_remaining == 0
        hits.append(
            (query_idx[is_complete], vector_idx[is_complete], scores[is_complete])
        )
        if is_complete.all():
            return tuple(map(np.concatenate, zip(*hits, strict=True)))
        n_remaining = n_remaining - 1
        term_idx = terms[query_idx, n_remaining]
        scores = scores + queries[query_idx, term_idx] * postings[term_idx, vector_idx]
        competitive = np.flatnonzero(
            ~is_complete
            & (scores + cum_bounds[query_idx, n_remaining] >= thresholds[query_idx])
        )
        query_idx = query_idx[competitive]
        vector_idx = vector_idx[competitive]
        scores = scores[competitive]
        n_remaining = n_remaining[competitive]


def _search(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    postings: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the top ``k`` hits for each query. ``vector_ids`` must be sorted in ascending order."""
    thresholds = np.full(len(queries), -math.inf, queries.dtype)
    top_hits = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype)
    start = 0
    while start < len(vector_ids):
        stop = start + min(max(start, 2 * k), _MAX_SEGMENT_SIZE)
        query_idx, vector_idx, scores = find_competitive_hits(
            queries, postings[:, start:stop], thresholds
        )
        is_not_self = vector_ids[vector_idx + start] != query_ids[query_idx]
        new_hits = (
            query_idx[is_not_self],
            vector_idx[is_not_self] + start,
            scores[is_not_self],
        )
        query_idx, vector_idx, scores = map(
            np.concatenate, zip(top_hits, new_hits, strict=True)
        )
        order = np.lexsort((vector_idx, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_idx = order[rank < k]
        kth_idx = order[rank == k - 1]
        top_hits = (query_idx[top_idx], vector_idx[top_idx], scores[top_idx])
        start = stop
        # Later vectors have larger ids and lose every tie, so duplicates of the k-th hit can be pruned too.
        thresholds[query_idx[kth_idx]] = scores[kth_idx] + 1
    limits = np.iinfo(np.int64)
    clipped_scores = np.clip(top_hits[2], limits.min, limits.max).astype(np.int64)
    return pa.table(
        {
            "query_id": query_ids[top_hits[0]],
            "vec_id": vector_ids[top_hits[1]],
            "score": clipped_scores,
        }
    )


def _search_shard(queries: pa.Table, shard: pa.Table, n_dims: int, k: int) -> pa.Table:
    shard = shard.sort_by("id")
    weights, vectors = (
        dense_matrix(table["vector"].combine_chunks(), n_dims, np.int64)
        for table in (queries, shard)
    )
    # Doubles represent integers exactly below 2 ** 53. Fall back to Python integers for larger scores.
    score_bound = n_dims * math.prod(
        np.abs(matrix.astype(float)).max(initial=1) for matrix in (weights, vectors)
    )
    exact_dtype = np.float64 if score_bound < 2**52 else object
    weights, postings = weights.astype(exact_dtype), np.ascontiguousarray(
        vectors.T, exact_dtype
    )
    query_ids = queries["id"].to_numpy()
    vector_ids = shard["id"].to_numpy()
    batches = (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(weights) or 1, _QUERY_BATCH_SIZE)
    )
    return pa.concat_tables(
        _search(query_ids[batch], weights[batch], vector_ids, postings, k)
        for batch in batches
    )


def _checkpoint_vectors(df: DataFrame, id_col: str) -> tuple[DataFrame, dict[str, int]]:
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    valid_df = deduplicate_by_key(vectors_df, "id", "vector").filter(
        is_finite("vector")
    )
    return checkpoint_with_metrics(
        valid_df, count=F.count("*"), width=F.max(F.size("vector"))
    )


def top_k(queries_df: DataFrame, index_df: DataFrame, k: int = 10) -> DataFrame:
    """Find the top ``k`` rows of ``index_df`` (``vec_id``, ``vector``) for each query (``query_id``, ``vector``).

    Vectors hold integers; see :func:`quantize`. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``,
    the inner product. Ties go to the smaller id, and the row with the query's own id is excluded. Every query
    block searches every index shard, and the per-shard results are merged.

    Vectors that are null or have a null component are dropped, and short vectors are zero-padded. Scores are
    clipped to the int64 range. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    greatest vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = index_df.sparkSession
    (queries_df, query_metrics), (index_df, index_metrics) = _checkpoint_vectors(
        queries_df, "query_id"
    ), _checkpoint_vectors(index_df, "vec_id")
    n_dims = max(query_metrics["width"], index_metrics["width"], 1)
    tile_rows = math.ceil(_TILE_FACTOR * task_records(spark) / n_dims)
    n_blocks = max(math.ceil(query_metrics["count"] / tile_rows), 1)
    target_parallelism = min(
        spark.sparkContext.defaultParallelism,
        index_metrics["count"] // _MAX_SEGMENT_SIZE,
    )
    n_shards = max(math.ceil(index_metrics["count"] / tile_rows), target_parallelism, 1)

    def hash_to_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_buckets))

    def replicate_to_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_buckets - 1)))

    def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        # Tiles are small but expensive to search, so their partitions must not be coalesced by size.
        tiled_df = df.select("*", block.alias("block"), shard.alias("shard"))
        return tiled_df.repartition(partition_count(spark), "block", "shard").groupBy(
            "block", "shard"
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, n_dims, k)

    tiles = group_by_tile(
        queries_df, hash_to_bucket(n_blocks), replicate_to_buckets(n_shards)
    ).cogroup(
        group_by_tile(
            index_df, replicate_to_buckets(n_blocks), hash_to_bucket(n_shards)
        )
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        tiles.applyInArrow(search_shard, _HITS_SCHEMA)
        .select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
    )
