"""Tests for the epsilon grid order join and MaxScore search against a brute-force all-pairs reference."""

import math
from collections import Counter
from operator import mul

import numpy as np
import pytest

from fleetwright.llm import queries
from fleetwright.llm.embedding_dedup import (
    near_duplicate_vectors,
    find_candidate_leaf_pairs,
)
from fleetwright.llm.max_score import find_competitive_hits, quantize, top_k
from tests.llm.support import (
    find_connected_components,
    run_reference_sql,
    table,
    with_clashing_columns,
)
from tests.support import as_multiset

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [None, [1.0, None], [1.0, math.nan], [1.0, -math.inf]]


def test_links_and_components_match_brute_force(spark, any_plan):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 4)) * [3, 2, 1, 1]
    vectors[:60] = vectors[0]
    vectors[60:90] = vectors[0] * rng.uniform(0.5, 2, (30, 1))
    ids = (rng.permutation(900) - 100).tolist()
    labels = (np.arange(900) % 7 == 0).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None]), 1
    )
    links = [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    degrees = Counter(vec_id for link in links for vec_id in link)
    component_ids = find_connected_components(ids, links)

    embeddings_df = table(
        spark,
        zip(ids, vectors.tolist(), labels.tolist(), strict=True),
        EMBEDDINGS_SCHEMA,
    )
    result_df = near_duplicate_vectors(
        with_clashing_columns(embeddings_df), sample_rows=100
    )
    assert as_multiset(result_df) == as_multiset(
        (n, degrees[n], component_ids[n], component_ids[n] == n) for n in ids
    )


def test_invalid_vectors_are_unmatched_and_extreme_magnitudes_match_by_direction(spark):
    unmatched = (
        [(vector, 1) for vector in 2 * [*INVALID_EMBEDDINGS, [], [0.0, 0.0]]]
        + [([1.0, 0.0], None)] * 2
        + [([1.0], 1)]
    )
    matched = [
        ([1e300, 0.0], 1),
        ([1e-300, 0.0], 1),
        ([7.0, 1.0, 0.0], 2),
        ([7.0, 0.0, 1.0], 2),
    ]
    rows = [(n, *row) for n, row in enumerate(matched + unmatched)]
    result_df = near_duplicate_vectors(
        table(spark, [*rows, rows[0], (None, *matched[0])], EMBEDDINGS_SCHEMA)
    )
    expected_matches = [(n, 1, n - n % 2, n % 2 == 0) for n in range(4)]
    assert as_multiset(result_df) == as_multiset(
        expected_matches + [(n, 0, n, True) for n in range(4, len(rows))]
    )


def test_distant_intervals_are_pruned():
    points = np.linspace(0, 10, 8192)[:, None]
    full_range = slice(0, 8192)
    assert (
        len(list(find_candidate_leaf_pairs(points, full_range, full_range, 0.2)))
        == 32 + 31
    )


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (sum(map(mul, vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        )


def search(spark, rows, query_ids, k):
    index_df = with_clashing_columns(
        table(spark, rows, "vec_id long, vector array<long>")
    )
    return top_k(
        index_df.filter(index_df.vec_id.isin(query_ids)).withColumnRenamed(
            "vec_id", "query_id"
        ),
        index_df,
        k,
    )


def test_top_k_matches_brute_force_with_ties_and_negative_scores(spark, any_plan):
    rng = np.random.default_rng(2)
    vectors = dict(
        enumerate(
            (rng.integers(-2, 3, (1200, 12)) * rng.integers(0, 9, 12)).tolist(), -50
        )
    )
    vectors |= {
        0: [0] * 12,
        5: [1],
        10: [],
        **dict.fromkeys(range(600, 630), vectors[700]),
    }
    query_ids = [n for n in vectors if n % 5 == 0]
    assert as_multiset(search(spark, vectors.items(), query_ids, 10)) == as_multiset(
        brute_force_top_k(vectors, query_ids, 10)
    )


def test_top_k_handles_small_index_invalid_rows_and_scores_beyond_double_precision(
    spark,
):
    vectors = {1: [2**31, 1], 2: [2**31, 0], 3: [2**31, 1], 4: [-(2**31), 5]}
    rows = [
        *vectors.items(),
        (2, [1, 1]),
        (3, vectors[3]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    assert as_multiset(search(spark, rows, [1, 5], 10)) == as_multiset(
        brute_force_top_k(vectors, [1], 10)
    )


@pytest.mark.parametrize("scale", [1, 2**55])
def test_later_vector_enters_top_k_only_with_strictly_higher_score(spark, scale):
    vectors = {0: [1, 1], **dict.fromkeys(range(1, 200), [scale, 0]), 200: [scale, 1]}
    assert as_multiset(search(spark, vectors.items(), [0], 3)) == as_multiset(
        brute_force_top_k(vectors, [0], 3)
    )


def test_only_pairs_meeting_threshold_are_fully_scored():
    rng = np.random.default_rng(3)
    weights, postings = (
        rng.integers(-50, 50, shape).astype(float) for shape in ((20, 16), (16, 300))
    )
    scores = weights @ postings
    thresholds = np.sort(scores, axis=1)[:, -10]
    actual = zip(*find_competitive_hits(weights, postings, thresholds), strict=True)
    assert as_multiset(actual) == as_multiset(
        (a, b, scores[a, b]) for a, b in np.argwhere(scores >= thresholds[:, None])
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.9999, -0.0001, -1.0], [1e300], *INVALID_EMBEDDINGS]
    embeddings_df = table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], EMBEDDINGS_SCHEMA
    )
    assert as_multiset(embeddings_df.select(quantize("embedding"))) == as_multiset(
        [([1023, -1, -1024],), *[(None,)] * 5]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == search(spark, [], [0], 10).collect()
        == []
    )
    assert search(spark, [(1, [1])], [0], 10).collect() == []


@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.nearest_vectors]
)
def test_sample_embedding_results_match_reference_sql(spark, sample_dir, query):
    assert as_multiset(query(spark, sample_dir)) == as_multiset(
        run_reference_sql(sample_dir, query.__name__)
    )
