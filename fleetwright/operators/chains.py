"""Resolve chains of links, such as redirects or post parents, using pointer jumping.

Each pass advances every unresolved node to its target's current target. The distance covered at least
doubles, so a chain of length n takes at most about log2(n) passes. Chain length is unbounded, and the algorithm
also terminates on cycles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import or_zero, sum_or_zero
from fleetwright.operators.skew import Lookup, estimate_row_bytes
from fleetwright.sources.storage import materialize_with_metrics

# Once the nodes are broadcast, further jumps in the same pass need no shuffle.
_JUMPS_PER_BROADCAST = 3
# Plan size estimates multiply with every join until computing them dominates runtime. Writing a table resets them.
_PASSES_PER_TABLE = 5


def _jump_pointers(
    state: DataFrame, node_lookup: Lookup, keep_dead_ends: bool
) -> DataFrame:
    """Advance each unresolved node to its target's target. A target missing from the lookup is a dead end."""
    target_state = F.when(~F.col("ended"), F.col("ahead"))
    joined = node_lookup.join(state, "left", identity=["node"])
    updates = {
        "target": F.coalesce(target_state["target"], "target"),
        "hops": F.col("hops") + or_zero(target_state["hops"]),
        "ended": F.coalesce(target_state["ended"], F.lit(True)),
    }
    filtered = (
        joined
        if keep_dead_ends
        else joined.filter(F.col("ended") | F.col("ahead").isNotNull())
    )
    return filtered.withColumns(updates).drop("ahead")


def _run_jump_pass(
    state: DataFrame, keys: Sequence[str], size_bytes: int, keep_dead_ends: bool
) -> DataFrame:
    pointers = state.select(
        *keys,
        F.col("node").alias("target"),
        F.struct("target", "hops", "ended").alias("ahead"),
    )
    node_lookup = Lookup(pointers, [*keys, "target"], size_bytes)
    if not node_lookup.fits_broadcast:
        return _jump_pointers(
            state.filter(~F.col("ended")), node_lookup, keep_dead_ends
        ).unionByName(state.filter("ended"))
    for _ in range(_JUMPS_PER_BROADCAST):
        state = _jump_pointers(state, node_lookup, keep_dead_ends)
    return state


def _jump_until_converged(
    state: DataFrame, keys: Sequence[str], keep_dead_ends: bool
) -> DataFrame:
    metric_exprs = {
        "unfinished": F.count_if(~F.col("ended")),
        "size": sum_or_zero(estimate_row_bytes(state)),
    }
    passes, prev_unfinished = 0, None
    while True:
        passes += 1
        state, metrics = materialize_with_metrics(
            state, as_table=passes % _PASSES_PER_TABLE == 0, **metric_exprs
        )
        # An acyclic chain resolves at least one node per pass, so no progress means only cyclic chains remain.
        if metrics["unfinished"] in (0, prev_unfinished):
            return state
        state = _run_jump_pass(state, keys, metrics["size"], keep_dead_ends)
        prev_unfinished = metrics["unfinished"]


def _first_hop(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    hops = F.lit(1).cast("long")
    return links.select(
        *keys, "node", "target", hops.alias("hops"), F.lit(False).alias("ended")
    )


def follow_links(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve each ``node`` to a ``target`` with no outgoing link, within each group of ``keys``.

    ``links`` must have one row per node, with a non-null target. The result has the node's final ``target``,
    ``hops`` and ``loops``; target and hops are null for a node that is in a cycle or leads into one.
    """
    ended = F.col("ended")
    return _jump_until_converged(
        _first_hop(links, keys), keys, keep_dead_ends=True
    ).select(
        *keys,
        "node",
        F.when(ended, F.col("target")).alias("target"),
        F.when(ended, F.col("hops")).alias("hops"),
        (~ended).alias("loops"),
    )


def descendants(links: DataFrame, keys: Sequence[str], is_root_col: str) -> DataFrame:
    """Return the nodes that reach a root, with the nearest ``root`` and the number of ``hops`` to it.

    ``is_root_col`` names a non-null boolean column of ``links``. A root is its own root, at 0 hops. Chains that
    end at a non-root are pruned as soon as they are detected, so the data shrinks quickly between passes.
    """
    is_root = F.col(is_root_col)
    state = links.select(
        *keys,
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("target")).alias("target"),
        (~is_root).cast("long").alias("hops"),
        is_root.alias("ended"),
    )
    resolved = _jump_until_converged(state, keys, keep_dead_ends=False).filter("ended")
    return resolved.select(*keys, "node", F.col("target").alias("root"), "hops")
