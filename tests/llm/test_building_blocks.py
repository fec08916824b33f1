"""Tests for word splitting, window hashes, salted joins and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwright.llm.arrays import reduce_windows, slice_by_size, window_hashes
from fleetwright.llm.components import connected_components
from fleetwright.llm.frames import (
    TASK_RECORDS_KEY,
    deduplicate_by_key,
    checkpoint,
    salted_join,
)
from fleetwright.llm.words import LOWERCASE_TABLE, Words
from tests.llm.support import ascii_lower, find_connected_components, table, split_words
from tests.support import as_multiset, session_settings


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x1c\xa0aZÉ🙂", max_size=12), max_size=6))
def test_word_splitting_matches_reference_regex(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], LOWERCASE_TABLE)
    expected = [split_words(ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.values().to_pylist() == [
        word.encode() for text_words in expected for word in text_words
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 12))
def test_windows_are_fully_reduced_and_hashes_match_only_for_equal_windows(
    values, width
):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert reduce_windows(np.array(values), width, np.add).tolist() == list(
        map(sum, windows)
    )
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_slice_by_size_covers_each_row_once_without_splitting_rows():
    assert list(slice_by_size(np.array([4, 4, 50, 0, 1]), 8)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size(np.array([], int), 8)) == []


def test_salted_join_matches_unsalted_join(spark):
    df = table(
        spark, [(n, [None, 1, 1, 1, n][n % 5]) for n in range(200)], "id long, key long"
    )
    lookup_df = table(
        spark, [(1, "hot"), (4, "cold"), (None, "none")], "key long, name string"
    )
    assert as_multiset(salted_join(df, lookup_df, "key", "id", "left")) == as_multiset(
        df.join(lookup_df, "key", "left")
    )


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    df = table(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")],
        "id long, text string",
    )
    assert as_multiset(deduplicate_by_key(df, "id", "text")) == as_multiset(
        [(1, "b"), (2, None)]
    )


def test_checkpoint_preserves_session_config(spark):
    original_config = spark.conf.getAll
    assert checkpoint(spark.range(5).repartition(2)).count() == 5
    assert spark.conf.getAll == original_config


def test_finds_connected_components_when_edges_exceed_task_limit(spark):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(-40, 40)]
    star = [(300, n) for n in range(100, 160)]
    edges = [
        *chain,
        *star,
        (7, 7),
        *((rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(40)),
    ]
    with session_settings(spark, {TASK_RECORDS_KEY: "60"}):
        components_df = connected_components(table(spark, edges, "a long, b long"))
    expected = find_connected_components(range(-40, 460), edges)
    assert as_multiset(components_df) == as_multiset(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
