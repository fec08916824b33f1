"""Tests for substring deduplication against a reference that indexes every sliding window."""

import random

import pytest

from fleetwright.llm.queries import repeated_passage_removal
from fleetwright.llm.substring_dedup import RepeatedPassages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    run_reference_sql,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import as_multiset


def compute_retained_words(texts, window):
    first_doc_by_window, retained_words = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


def build_corpus(window):
    """Build texts from overlapping slices of one source, plus periodic and edge-case texts."""
    rng = random.Random(window)
    source, word_lists = generate_words(rng, 8 * window), []
    source[window] = "y" * 300_000
    for _ in range(40):
        starts = [rng.randrange(window - 2, len(source)) for _ in range(3)]
        fragments = [
            source[start : start + window + rng.choice([-1, 0, 1, window])]
            for start in starts
        ]
        word_lists.append(
            [
                word
                for fragment in fragments
                for word in fragment + generate_words(rng, rng.randrange(3))
            ]
        )
    word_lists += [
        generate_words(rng, rng.randrange(4 * window), vocabulary=2) for _ in range(20)
    ]
    word_lists += [
        source,
        source,
        ["a"] * 3000,
        ["a"] * window,
        ["a", "b"] * window,
        ["b", "a"] * window,
    ]
    word_lists += [3 * generate_words(rng, window), [word.upper() for word in source]]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + 2 * EDGE_CASE_TEXTS
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("window", "shard_bytes"), [(50, 64 * 1024), (6, 40)])
def test_removes_exactly_the_words_in_repeated_windows(
    spark, any_plan, window, shard_bytes
):
    texts = build_corpus(window)
    cleaned_rows = (
        RepeatedPassages(create_documents_df(spark, texts), window, shard_bytes)
        .removed()
        .collect()
    )
    assert {
        row.doc_id: split_words(row.text) for row in cleaned_rows
    } == compute_retained_words(texts, window)
    for row in cleaned_rows:
        assert (
            row.n_words
            == len(split_words(texts[row.doc_id]))
            == row.n_removed + len(split_words(row.text))
        )
        assert row.n_removed or row.text == texts[row.doc_id]


def test_finds_maximal_passages_and_all_occurrences(spark):
    repeated = RepeatedPassages(
        create_documents_df(
            spark, {1: "x a b c d e", 2: "a b c d e y a b c", 3: "q r s q r s"}
        ),
        3,
    )
    assert as_multiset(repeated.passages()) == as_multiset(
        [(1, 1, "a b c"), (1, 2, "b c d e")]
    )
    occurrences = repeated.occurrences().collect()
    windows = [
        (row.doc_id, start, row.first_doc_id)
        for row in occurrences
        for start in range(row.start, row.stop - 2)
    ]
    assert sorted(windows) == [
        (1, 1, 1),
        (1, 2, 1),
        (1, 3, 1),
        (2, 0, 1),
        (2, 1, 1),
        (2, 2, 1),
        (2, 6, 1),
    ]


def test_preserves_other_text_and_columns_and_deduplicates_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, " é\n\na  b\tü\n"),
        (3, "0"),
        (3, "z a b"),
        (None, "a b"),
    ]
    input_df = with_clashing_columns(table(spark, rows, "doc_id int, text string"))
    cleaned_df = RepeatedPassages(input_df, window=2).removed()
    assert cleaned_df.columns == input_df.columns
    expected = [(1, "a b", 0), (2, " é\n\nü\n", 2), (3, "z ", 2)]
    assert as_multiset(
        cleaned_df.select("doc_id", "text", "n_removed", "spans")
    ) == as_multiset((*row, "extra") for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert RepeatedPassages(create_documents_df(spark, {})).removed().collect() == []


def test_sample_corpus_results_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "repeated_passage_removal")
    assert as_multiset(repeated_passage_removal(spark, sample_dir)) == as_multiset(
        expected
    )
