"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetwright.llm import jaccard
from fleetwright.llm.arrays import pack_binary_array
from fleetwright.llm.frames import TASK_RECORDS_KEY
from fleetwright.llm.jaccard import JaccardJoin, Tile, drop_near_duplicates
from fleetwright.llm.queries import near_duplicate_groups
from fleetwright.llm.shingles import ShingleSettings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_words,
    find_connected_components,
    run_reference_sql,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import as_dict, as_multiset, session_settings


def shingles(text):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def build_corpus():
    """Build near-duplicate groups, a transitive chain, pairs at and just below the threshold, and edge-case texts."""
    rng, word_lists = random.Random(4), []
    for length, num_copies in [(60, 40), (30, 6), (200, 5), (9, 4), (20_000, 2)]:
        original = generate_words(rng, length)
        for _ in range(num_copies):
            variant = original[: length - rng.randrange(length // 5 + 1)]
            variant[rng.randrange(len(variant))] = rng.choice(
                ["changed", "CHANGED", variant[0]]
            )
            word_lists.append(variant)
    chain_words = generate_words(rng, 120)
    at_threshold = generate_words(rng, 44)
    below_threshold = generate_words(rng, 44)
    word_lists += [chain_words[start : start + 40] for start in range(0, 80, 4)] + [
        at_threshold,
        at_threshold[:34],
        below_threshold,
        below_threshold[:33],
    ]
    word_lists += [
        generate_words(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(30)
    ]
    texts = (
        [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
        + 2 * EDGE_CASE_TEXTS
        + ["a b", "A  B", "a b c"]
    )
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def test_components_links_and_counts_match_brute_force(spark, any_plan):
    texts = build_corpus()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in sorted(texts.items())}
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(shingle_sets, 2)
    }
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    links = [
        pair
        for pair, overlap in overlaps.items()
        if overlap and 100 * overlap >= 75 * union_sizes[pair]
    ]
    component_ids = find_connected_components(shingle_sets, links)
    class_ids = find_connected_components(
        shingle_sets, [(a, b) for a, b in links if shingle_sets[a] == shingle_sets[b]]
    )
    assert any(100 * overlaps[pair] == 75 * union_sizes[pair] for pair in links)

    join = JaccardJoin(with_clashing_columns(create_documents_df(spark, texts)))
    assert as_multiset(join.components()) == as_multiset(
        (n, len(shingle_sets[n]), class_ids[n], component_ids[n]) for n in shingle_sets
    )
    class_links = [(a, b) for a, b in links if class_ids[a] == a and class_ids[b] == b]
    assert as_multiset(join.links()) == as_multiset(
        (*pair, overlaps[pair], overlaps[pair] / union_sizes[pair])
        for pair in class_links
    )
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    assert as_dict(join.link_counts(), "doc_id", "n_links") == {
        doc_id: degrees[doc_id] for doc_id in shingle_sets
    }


def test_bitmaps_upper_bound_overlaps_and_prune_disjoint_sets():
    rng = random.Random(5)
    shingle_settings = ShingleSettings(5, Fraction(3, 4))
    words = generate_words(rng, 600)
    texts = [" ".join(words[start : start + 200]) for start in range(0, 400, 10)]
    packed_shingles = pack_binary_array(*shingle_settings.sets(pa.array(texts)))
    tile = Tile(
        pa.record_batch({"class_id": range(len(texts)), "shingles": packed_shingles}),
        0,
        shingle_settings,
    )
    bounds = tile.overlap_bounds(0, np.arange(len(texts)))
    overlaps = np.array([len(shingles(texts[0]) & shingles(text)) for text in texts])
    assert (bounds >= overlaps).all() and not shingle_settings.links(
        bounds[overlaps == 0], 2 * 196
    ).any()


def test_large_near_duplicate_group_needs_few_tiles_per_block(spark, monkeypatch):
    base_text = " ".join(generate_words(random.Random(6), 53))
    tile_counts = []
    original_map_tiles = jaccard.map_tiles

    def map_tiles_spy(rows, tiles, *args):
        tile_counts.append(tiles.count())
        return original_map_tiles(rows, tiles, *args)

    monkeypatch.setattr(jaccard, "map_tiles", map_tiles_spy)
    with session_settings(spark, {TASK_RECORDS_KEY: "2500"}):
        components_df = JaccardJoin(
            create_documents_df(spark, {n: f"{base_text} {n}" for n in range(1000)})
        ).components()
    assert as_multiset(components_df.select("component_id")) == {(0,): 1000}
    assert sum(tile_counts) <= 21


def test_deduplication_keeps_first_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (2, "A b c"),
        (5, "x"),
        (5, "y"),
        (6, None),
        (7, None),
        (None, "z"),
    ]
    input_df = with_clashing_columns(table(spark, rows, "doc_id long, text string"))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(2, "A b c"), (5, "y"), (6, None), (7, None)]
    assert as_multiset(
        deduplicated_df.select("doc_id", "text", "component_id")
    ) == as_multiset((*row, "extra") for row in expected)


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    join = JaccardJoin(create_documents_df(spark, {}))
    assert join.components().count() == join.members().count() == 0
    with pytest.raises(ValueError):
        JaccardJoin(create_documents_df(spark, {}), threshold=0)


def test_sample_corpus_groups_match_reference_sql(spark, sample_dir):
    assert as_multiset(near_duplicate_groups(spark, sample_dir)) == as_multiset(
        run_reference_sql(sample_dir, "near_duplicate_groups")
    )
