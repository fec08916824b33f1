"""Tests for data mixing: per-source targets, sampled sizes and training positions."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetwright.llm.curriculum import Curriculum
from fleetwright.llm.queries import standard_mix
from tests.llm.support import EDGE_CASE_TEXTS, table, with_clashing_columns, split_words
from tests.support import as_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
PLAN_SCHEMA = "source string, weight double, schedule array<double>"


def compute_redistributed_targets(sizes, weights):
    capped_sources = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped_sources
        )
        budget_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        targets = {
            source: (
                2 * size
                if source in capped_sources
                else budget_per_weight * weights[source]
            )
            for source, size in sizes.items()
        }
        if not (
            sources_over_cap := {
                source
                for source, target in targets.items()
                if target > 2 * sizes[source]
            }
        ):
            return targets
        capped_sources |= sources_over_cap


def test_sampling_approximates_source_targets_and_is_deterministic(spark, any_plan):
    rng = random.Random(1)
    sorted_sources = ["", "B", "a", "b", "empty", "\uffff", "🙂", None]
    sources = rng.choices(
        [source for source in sorted_sources if source != "empty"],
        [1, 20, 9, 3, 5, 6, 4],
        k=900,
    )
    rows = [
        (n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)
    ] + [(-1, "", "empty")]
    rows += [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 1000)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(
        sizes, {source: [5, 2, 1][n % 3] for n, source in enumerate(sorted_sources)}
    )

    summary = standard_mix(table(spark, rows, DOCUMENTS_SCHEMA)).summary().collect()
    sampled_sizes = Counter()
    assert as_multiset(row[:3] for row in summary) == as_multiset(
        (n, len(split_words(text)), sizes[source]) for n, text, source in rows
    )
    for row in summary:
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    assert as_multiset(
        standard_mix(
            table(spark, rows[::-1], DOCUMENTS_SCHEMA).repartition(5)
        ).summary()
    ) == as_multiset(summary)


def test_training_positions_follow_source_schedules(spark):
    schedules = {
        "early": [2.0, 0.0],
        "late": [0.0, 0.0, 1.0, 3.0],
        "paused": [1.0, 0.0, 0.0, 1.0],
    }
    documents_df = table(
        spark,
        [(n, "a b", source) for n, source in enumerate([*schedules] * 400)],
        DOCUMENTS_SCHEMA,
    )
    plan_df = table(
        spark,
        [(source, 1.0, schedule) for source, schedule in schedules.items()],
        PLAN_SCHEMA,
    )
    samples = (
        Curriculum(
            with_clashing_columns(documents_df), plan_df, budget=1.5, max_epochs=2
        )
        .ordered()
        .collect()
    )
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    assert {(sample.text, sample.size, sample.target) for sample in samples} == {
        ("a b", "extra", "extra")
    }

    position_grid = np.linspace(0, 1, 30_001)
    for source, schedule in schedules.items():
        source_samples = [sample for sample in samples if sample.source == source]
        cumulative_weights = np.cumsum(
            np.interp(position_grid, np.linspace(0, 1, len(schedule)), schedule)
        )
        cdf_values = np.interp(
            [sample.position for sample in source_samples],
            position_grid,
            cumulative_weights / cumulative_weights[-1],
        )
        assert cdf_values == pytest.approx((np.arange(600) + 0.5) / 600, abs=1e-3)
        assert [sample.epoch for sample in source_samples] == [0] * 400 + [1] * 200


def test_handles_invalid_plan_entries_and_duplicate_ids(spark):
    rows = [
        (1, "a", "ok"),
        (1, "a b", "ok"),
        (None, "a", "ok"),
        (2, "a", "nan"),
        (3, "a", "less"),
        (4, "a", "none"),
    ]
    plan_rows = [
        ("ok", 1.0, [0.0, None]),
        ("ok", 0.0, None),
        ("nan", math.nan, [1.0]),
        ("less", -1.0, []),
    ]
    mix = Curriculum(
        table(spark, rows, DOCUMENTS_SCHEMA),
        table(spark, plan_rows, PLAN_SCHEMA),
        budget=9,
        max_epochs=2,
    )
    expected = [(1, 4.0, 4, [0.25, 0.75]), *((n, 0.0, 0, []) for n in (2, 3, 4))]
    assert as_multiset(
        mix.summary().select("doc_id", "target", "taken", "positions")
    ) == as_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    mix = standard_mix(table(spark, [], DOCUMENTS_SCHEMA))
    assert mix.summary().collect() == mix.ordered().collect() == []
