"""Near-duplicate embedding detection using an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, and projection never
increases that distance. Vectors are sorted by their cell in an epsilon-width grid on the leading principal axes.
Intervals of the sorted sequence are then joined recursively, pruning any pair whose bounding boxes are more than
epsilon apart. Spark handles the recursion from full sequences to blocks, and each task continues down to the leaves.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.arrays import list_array, struct_array
from fleetwright.llm.components import (
    connected_components,
    union_components,
    with_component,
)
from fleetwright.llm.frames import (
    map_tiles,
    deduplicate_by_key,
    checkpoint,
    checkpoint_with_metrics,
    salted_join,
    task_records,
    with_computed,
)
from fleetwright.llm.vectors import dense_matrix, is_finite
from fleetwright.operators.ordered import number_rows

_LEAF_ROWS = 256
# Spark splits an interval into 2 ** _LEVEL_BITS subintervals at each level.
_LEVEL_BITS = 3
# Added to the squared distance so that rounding error in the projection cannot prune a pair at the threshold.
_ROUNDING_TOLERANCE = 1e-9
_LINKED_VECTORS_SCHEMA = "class_id long, component long, partners long"


def _scale_vectors(embeddings: pa.Array, width: int | None = None) -> np.ndarray:
    """Scale each vector losslessly by a power of two to avoid overflow or underflow when squaring."""
    matrix = dense_matrix(embeddings, width)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _project(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return (
        vectors
        @ axes[: vectors.shape[1]]
        / np.linalg.norm(vectors, axis=1, keepdims=True)
    )


def _principal_axes(
    vectors: DataFrame, count: int, width: int, dimensions: int, sample_rows: int
) -> np.ndarray:
    """Run PCA on at most ``sample_rows`` normalized vectors and return the leading orthonormal axes as columns."""
    sample_df = vectors.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(count)) < sample_rows
    ).limit(sample_rows)
    sample = _scale_vectors(
        sample_df.select("embedding").toArrow()[0].combine_chunks(), width
    )
    if not len(sample):
        return np.eye(width, min(width, dimensions))
    unit_vectors = np.unique(
        sample / np.linalg.norm(sample, axis=1, keepdims=True), axis=0
    )
    return np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)[
        2
    ][:dimensions].T


def _interval(sequence: Column, index: Column) -> Column:
    return F.struct(sequence.alias("sequence"), index.alias("number"))


def _with_point(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add each vector's projection onto ``axes`` as ``point``. It is cheaper to recompute than to store and shuffle."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            points = _project(_scale_vectors(batch["embedding"]), axes).ravel()
            yield struct_array(
                point=list_array(np.arange(len(batch) + 1) * axes.shape[1], points)
            )

    return with_computed(vectors, [F.col("embedding")], project, "point array<double>")


def _with_cell(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    # The rounding tolerance keeps even the finest grid below 2 ** 15 cells on either side of the origin.
    cell = F.transform("point", lambda x: F.floor(x / epsilon).cast("short"))
    return _with_point(vectors, axes).withColumn("cell", cell).drop("point")


def _order_by_grid(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Replace each vector's ``cell`` with its row number within the sequence (``place``) and its ``block``."""
    numbered = number_rows(vectors, ["sequence"], ["cell", "class_id"], "place").drop(
        "cell"
    )
    return numbered.withColumn(
        "block",
        _interval(F.col("sequence"), F.floor((F.col("place") - 1) / block_rows)),
    )


def _compute_bounding_boxes(
    df: DataFrame, interval: Column, low_col: str, high_col: str, dimensions: int
) -> DataFrame:
    bounds = (
        F.array(
            *(F.expr(f"{agg_func}({column}[{axis}])") for axis in range(dimensions))
        ).alias(name)
        for agg_func, column, name in (
            ("min", low_col, "low"),
            ("max", high_col, "high"),
        )
    )
    return df.groupBy(interval.alias("interval")).agg(*bounds)


def _find_candidate_block_pairs(
    ordered: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) that pass the bounding-box distance check at every level."""
    sequence = F.col("interval.sequence")
    index = F.col("interval.number")
    blocks, metrics = checkpoint_with_metrics(
        _compute_bounding_boxes(ordered, F.col("block"), "point", "point", dimensions),
        last=F.max(index),
    )
    gaps = (
        F.zip_with(
            f"{low_side}_low",
            f"{high_side}_high",
            lambda low, high: F.greatest(low - high, F.lit(0.0)),
        )
        for low_side, high_side in (("left", "right"), ("right", "left"))
    )
    is_near = (
        F.aggregate(F.concat(*gaps), F.lit(0.0), lambda acc, gap: acc + gap * gap)
        <= epsilon**2
    )

    pairs = blocks.filter(index == 0).select(
        F.col("interval").alias("left"), F.col("interval").alias("right")
    )
    for shift in reversed(range(0, metrics["last"].bit_length(), _LEVEL_BITS)):
        boxes = _compute_bounding_boxes(
            blocks,
            _interval(sequence, F.shiftright(index, shift)),
            "low",
            "high",
            dimensions,
        )
        for side in ("left", "right"):
            first_child = F.shiftleft(f"{side}.number", _LEVEL_BITS)
            children = (
                _interval(F.col(f"{side}.sequence"), first_child + i)
                for i in range(2**_LEVEL_BITS)
            )
            pairs = pairs.withColumn(side, F.explode(F.array(*children)))
            pairs = pairs.join(boxes.toDF(side, f"{side}_low", f"{side}_high"), side)
        pairs = checkpoint(
            pairs.filter(
                (F.col("left.number") <= F.col("right.number")) & is_near
            ).select("left", "right")
        )
    return pairs


def _split_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= _LEAF_ROWS
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, middle), slice(middle, interval.stop)]
    )


def find_candidate_leaf_pairs(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf interval pairs that may contain a match. ``left`` and ``right`` must be identical or disjoint."""
    left_pts, right_pts = points[left], points[right]
    gaps = np.maximum(
        left_pts.min(axis=0) - right_pts.max(axis=0),
        right_pts.min(axis=0) - left_pts.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(left_pts), len(right_pts)) <= _LEAF_ROWS:
        yield left, right
        return
    for left_half in _split_interval(left):
        for right_half in _split_interval(right):
            if left_half.start <= right_half.start:
                yield from find_candidate_leaf_pairs(
                    points, left_half, right_half, epsilon
                )


def _join_blocks(
    batch: pa.RecordBatch,
    split: int,
    axes: np.ndarray,
    epsilon: float,
    threshold: float,
) -> pa.Table:
    """Return the match count and local component (first connected vector) of each matched vector in the tile."""
    ids = batch["class_id"].to_numpy()
    counts = batch["copies"].to_numpy()
    vectors = _scale_vectors(batch["embedding"])
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    labels = np.arange(len(ids))
    match_counts = np.zeros(len(ids), np.int64)
    points = np.asfortranarray(_project(vectors, axes))
    for left, right in find_candidate_leaf_pairs(
        points, slice(0, split or len(ids)), slice(split, len(ids)), epsilon
    ):
        is_match = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            >= threshold
        )
        if is_match.any():
            left_idx, right_idx = np.nonzero(
                np.triu(is_match, 1) if left == right else is_match
            )
            left_idx = left_idx + left.start
            right_idx = right_idx + right.start
            np.add.at(match_counts, left_idx, counts[right_idx])
            np.add.at(match_counts, right_idx, counts[left_idx])
            labels = union_components(labels, left_idx, right_idx)
    return pa.table(
        {"class_id": ids, "component": ids[labels], "partners": match_counts}
    ).filter(match_counts > 0)


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    grid_dimensions: int = 16,
    sample_rows: int = 2048,
) -> DataFrame:
    """Match vectors (``vec_id``, ``embedding``) with the same ``label`` and cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other vectors matched directly), ``component_id`` (the smallest
    id in the connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``). The join is exact in
    double precision. The ``grid_dimensions`` axes are fitted on at most ``sample_rows`` vectors and affect only
    pruning efficiency.

    A vector has no matches if its label is null, or if it is null, empty, all zeros, or has a null or non-finite
    element. Vectors of different lengths never match. Identical vectors are joined once but counted individually.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest row. Other columns
    are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    epsilon = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
    selected = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    is_valid = (
        F.col("label").isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )
    vectors = deduplicate_by_key(selected, "vec_id", "embedding", "label").withColumn(
        "digest", F.when(is_valid, digest)
    )
    length = F.array_size("embedding").alias("length")
    vector_digests = vectors.select("vec_id", "digest", length)
    max_length = F.max(F.when(F.col("digest").isNotNull(), F.col("length")))
    vector_digests, metrics = checkpoint_with_metrics(
        vector_digests, count=F.count("digest"), width=max_length
    )
    count = max(metrics["count"], 1)
    width = max(metrics["width"], 1)
    axes = _principal_axes(
        vectors.filter(is_valid), count, width, grid_dimensions, sample_rows
    )

    grouped = vectors.filter(is_valid).groupBy(
        "digest", F.struct("label", length).alias("sequence")
    )
    distinct_vectors = grouped.agg(
        F.min("vec_id").alias("class_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    classes = checkpoint(_with_cell(distinct_vectors, axes, epsilon))
    block_rows = math.ceil(task_records(embeddings.sparkSession) / width / 2)
    ordered = checkpoint(_order_by_grid(classes.drop("digest"), block_rows))

    def join_blocks(batch: pa.RecordBatch, split: int) -> pa.Table:
        return _join_blocks(batch, split, axes, epsilon, threshold)

    block_pairs = _find_candidate_block_pairs(
        _with_point(ordered, axes), axes.shape[1], epsilon
    )
    matches = checkpoint(
        map_tiles(
            ordered.drop("sequence"),
            block_pairs,
            join_blocks,
            _LINKED_VECTORS_SCHEMA,
            "place",
        )
    )
    components = connected_components(matches.select("class_id", "component"))
    match_counts = matches.groupBy("class_id").agg(F.sum("partners").alias("partners"))
    class_stats = with_component(
        classes.join(match_counts, "class_id", "left"),
        "class_id",
        components,
        "component_id",
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    class_stats = class_stats.select("digest", n_links.alias("n_links"), "component_id")

    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        vector_digests.drop("length"), class_stats, "digest", "vec_id", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
