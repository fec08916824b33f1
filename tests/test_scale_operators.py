"""Check that salted joins, sliced windows and graph traversal match naive implementations and distribute the work."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwright.operators.chains import descendants, follow_links
from fleetwright.operators.ordered import (
    as_of_join,
    forward_fill,
    number_rows,
    rank_by_count,
    top_n_per_group,
)
from fleetwright.operators.skew import BROADCAST_BYTES, HOT_KEY_ROWS, HotKeys, Lookup
from tests.support import as_multiset, session_settings

ROW_COUNT = 3000


@pytest.fixture
def skewed(spark):
    """Skewed data: half the rows share one key and a sixth have a null key. Times often tie and most values are null."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 3 > 0, row_id % 97)
    value = F.when(row_id % 211 < 2, row_id)
    settings = {
        HOT_KEY_ROWS: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark.range(ROW_COUNT).select(
            "id",
            key.alias("key"),
            (row_id * 7 % 50).alias("time"),
            value.alias("value"),
        )


def get_max_hot_key_share(df):
    rows = df.select(F.spark_partition_id().alias("task"), "*").collect()
    partition_ids = [row.task for row in rows if row.key == 0]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_only_high_frequency_keys_are_marked_hot(skewed):
    splits_by_key = dict(
        HotKeys(skewed, ["key"]).mark(skewed.select("key").distinct()).collect()
    )
    assert {key for key, count in splits_by_key.items() if count > 1} == {0, None}
    assert not HotKeys(skewed, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(60).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("found")
    )
    with session_settings(spark, {BROADCAST_BYTES: "100"}):
        lookup = Lookup(lookup_df, ["key"])
        joined_df = lookup.join(skewed, how)
    assert not lookup.fits_broadcast
    assert as_multiset(joined_df) == as_multiset(
        skewed.join(lookup_df, "key", how).select(joined_df.columns)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, at_scale, skewed):
    joined_df = Lookup(spark.range(100).toDF("key"), ["key"]).keep(skewed)
    assert get_max_hot_key_share(joined_df) < 0.6


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with session_settings(spark, {BROADCAST_BYTES: "5000"}):
        assert Lookup(spark.range(100), ["id"]).fits_broadcast
        assert not Lookup(
            spark.range(1).withColumn("long", F.array(F.lit("x" * 5000))), ["id"]
        ).fits_broadcast


def test_sliced_row_numbering_matches_standard_window(skewed):
    order_cols = ["value", "time", "id"]
    numbered_df = number_rows(skewed, ["key"], order_cols, "place")
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(order_cols))
    )
    assert as_multiset(numbered_df) == as_multiset(expected_df)
    assert get_max_hot_key_share(numbered_df) < 0.6
    for n in 3, 1200:
        assert as_multiset(
            top_n_per_group(skewed, ["key"], order_cols, n, "place")
        ) == as_multiset(expected_df.filter(F.col("place") <= n))


def test_forward_fill_propagates_across_all_null_slices(skewed):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_df = forward_fill(skewed, ["key"], ["time", "id"], "value", "before")
    assert as_multiset(filled_df) == as_multiset(
        skewed.withColumn(
            "before", F.last("value", ignorenulls=True).over(preceding_window)
        )
    )
    assert get_max_hot_key_share(filled_df) < 0.6


def test_as_of_join_matches_brute_force(skewed):
    events_df = skewed.drop("value")
    versions_df = skewed.dropna(subset=["value"])
    version_rows = versions_df.collect()

    def get_effective_version(event):
        candidates = [
            (row.time, row.id)
            for row in version_rows
            if row.key == event.key and row.time <= event.time
        ]
        return max(candidates, default=(None, None))[1]

    joined_df = as_of_join(
        events_df.union(events_df), versions_df, ["key"], "time", "id", "version"
    )
    assert as_multiset(joined_df.select("id", "version.value")) == as_multiset(
        (event.id, get_effective_version(event)) for event in events_df.collect()
    )


def test_ties_share_a_rank(spark):
    df = spark.createDataFrame(
        [("a", 5), ("b", 5), ("c", 2), ("d", 0)], "name STRING, cures BIGINT"
    )
    assert dict(rank_by_count(df, "cures", "rank").drop("cures").collect()) == {
        "a": 1,
        "b": 1,
        "c": 3,
        "d": 4,
    }


def generate_graph_edges():
    """Return edges for a long chain, a wide star, cycles of several lengths with incoming paths, and a random graph."""
    rng = random.Random(7)
    edges = {node: node + 1 for node in range(70)} | dict.fromkeys(range(100, 200), 30)
    edges |= {200: 200, 201: 202, 202: 201, 203: 201, 210: 211, 211: 212, 212: 210}
    return edges | {node: rng.randrange(300, 420) for node in range(300, 400)}


def walk(edges, node, stop_nodes=()):
    visited = set()
    while node in edges and node not in stop_nodes:
        if node in visited:
            return None, None
        visited.add(node)
        node = edges[node]
    return node, len(visited)


def test_follow_links_matches_sequential_traversal(spark):
    edges_by_zone = {"a": generate_graph_edges(), "b": {0: 70, 70: 1}}
    rows = [
        (zone, *edge) for zone, edges in edges_by_zone.items() for edge in edges.items()
    ]
    traversals = [
        (zone, node, *walk(edges_by_zone[zone], node)) for zone, node, _ in rows
    ]
    resolved_df = follow_links(
        spark.createDataFrame(rows, "zone STRING, node BIGINT, target BIGINT"), ["zone"]
    )
    assert as_multiset(resolved_df) == as_multiset(
        (*traversal, traversal[2] is None) for traversal in traversals
    )


def test_long_chain_resolves_with_bounded_plan_size_estimate(spark):
    length = 20_000
    nodes_df = spark.range(length).select(
        F.lit("a").alias("zone"), F.col("id").alias("node")
    )
    resolved_df = follow_links(
        nodes_df.withColumn("target", F.col("node") + 1), ["zone"]
    )
    assert as_multiset(resolved_df.select("target", F.col("node") + F.col("hops"))) == {
        (length, length): length
    }
    estimated_bytes = (
        resolved_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert int(estimated_bytes).bit_length() < 10_000


def test_descendants_resolve_to_nearest_root(spark, at_scale):
    edges = generate_graph_edges()
    roots = {10, 35, 201, 350}
    rows = [("a", node, target, node in roots) for node, target in edges.items()]
    traversals = [("a", node, *walk(edges, node, roots)) for node in edges]
    posts_df = spark.createDataFrame(
        rows, "site STRING, node LONG, target LONG, top BOOLEAN"
    )
    descendants_df = descendants(posts_df, ["site"], "top")
    assert as_multiset(descendants_df) == as_multiset(
        traversal for traversal in traversals if traversal[2] in roots
    )


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    df = spark.range(48_000).select((F.col("id") % 12_000).alias("key"))
    settings = {HOT_KEY_ROWS: "2", "spark.sql.shuffle.partitions": "6000"}
    with session_settings(
        spark,
        settings | {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4"},
    ):
        hot_keys = HotKeys(df, ["key"])
    assert hot_keys.replicate(df.distinct()).count() == 24_000
