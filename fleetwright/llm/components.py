"""Connected components for arbitrarily large graphs using iterative local contraction.

Each iteration relabels every node with the id that has the lowest hash among itself and its neighbours. This
shrinks both chains and stars by a constant factor (Łącki, Mirrokni and Włodarczyk, 2018). Once the remaining
edges fit within the per-task record limit, a single task resolves them with union-find.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.frames import (
    checkpoint,
    checkpoint_with_metrics,
    salted_join,
    task_records,
)

FOREST_SCHEMA = "node long, component long"


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return ``labels`` after adding the ``left``-``right`` edges. A label is the smallest index in its component."""
    labels = labels.copy()
    while (needs_union := labels[left] != labels[right]).any():
        left = labels[left[needs_union]]
        right = labels[right[needs_union]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return a minimal edge set with the same connectivity, linking each node to its component's smallest node."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        union_components(
            np.arange(len(nodes)), indices[: len(left)], indices[len(left) :]
        )
    ]
    return pa.table({"node": nodes, "component": roots}).filter(nodes != roots)


def _compute_local_components(links: pa.Table) -> pa.Table:
    return spanning_forest(links["left"].to_numpy(), links["right"].to_numpy())


def _relabel_nodes(
    df: DataFrame, node_col: str, salt_col: str, mapping: DataFrame
) -> DataFrame:
    joined = salted_join(df, mapping.toDF(node_col, "name"), node_col, salt_col, "left")
    return joined.withColumn(node_col, F.coalesce("name", node_col)).select(df.columns)


def _select_min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    left_hash, right_hash = (
        F.xxhash64(F.lit(seed), side) for side in ("left", "right")
    )
    min_hash_node = F.when(left_hash <= right_hash, F.col("left")).otherwise(
        F.col("right")
    )
    candidates = links.select(
        F.explode(F.array("left", "right")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("component")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the smallest reachable id.

    The smallest node of each component is omitted from the result.
    """
    links, mappings = links.toDF("left", "right"), []
    while True:
        links, metrics = checkpoint_with_metrics(
            links.filter(F.col("left") != F.col("right")), count=F.count("*")
        )
        if metrics["count"] <= task_records(links.sparkSession):
            break
        mapping = checkpoint(_select_min_hash_neighbours(links, len(mappings)))
        mappings.append(mapping)
        contracted = _relabel_nodes(
            checkpoint(_relabel_nodes(links, "left", "right", mapping)),
            "right",
            "left",
            mapping,
        )
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        links = contracted.select(*endpoints).distinct()

    labels = checkpoint(
        links.coalesce(1)
        .groupBy()
        .applyInArrow(_compute_local_components, FOREST_SCHEMA)
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = checkpoint(_relabel_nodes(mapping, "component", "node", labels))
    roots = labels.groupBy("component").agg(F.min("node"))
    return checkpoint(
        _relabel_nodes(labels, "component", "node", roots).filter(
            F.col("node") != F.col("component")
        )
    )


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component id as ``output_col``. Values in ``node_col`` must be unique."""
    return df.join(components.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
