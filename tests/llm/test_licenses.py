"""Tests for license scanning. The notices are synthetic test data and do not grant any license."""

import random
import re

import pytest

from fleetwright.llm.license_templates import STANDARD_TEMPLATES, Template
from fleetwright.llm.licenses import scan_licenses
from fleetwright.llm.queries import BASE_PHRASES, license_notices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    table,
    with_clashing_columns,
)
from tests.support import as_multiset


def compute_reference_findings(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(template.label, template.wording.split()) for template in BASE_PHRASES]
    matches = [
        (start, label)
        for label, phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    positions = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_finds_all_base_phrases_without_crossing_document_boundaries(spark, tmp_path):
    rng = random.Random(1)
    words = (
        "CC cc by By general public License all rights reserved by2 éby by\xa0".split()
    )
    fragments = [
        word + separator for word in words for separator in (" ", "-", "_\n", "\x7f")
    ]
    fragments += ["general public ", "ALL RIGHTS "] * 5
    texts = dict(
        enumerate(
            ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
            + EDGE_CASE_TEXTS
        )
    )
    texts[-1] = "filler " * 400_000 + "cc by"
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = license_notices(spark, str(tmp_path)).collect()
    assert as_multiset(row[:6] for row in results) == as_multiset(
        (doc_id, *compute_reference_findings(text)) for doc_id, text in texts.items()
    )
    assert all(
        row.labels == row.base_labels and row.score == (row.n_base > 0)
        for row in results
    )


def test_every_template_matches_its_own_wording(spark):
    texts = {
        n: f"One two. {template.wording}."
        for n, template in enumerate(STANDARD_TEMPLATES)
    }
    for row in scan_licenses(create_documents_df(spark, texts)).collect():
        template_matches = [
            tuple(notice) for notice in row.notices if notice.template == row.doc_id
        ]
        assert template_matches == [
            (STANDARD_TEMPLATES[row.doc_id].label, 2, 1.0, row.doc_id)
        ]


def test_fuzzy_match_requires_word_proximity_and_key_phrases(spark):
    cases = {
        "This is licensed to you under the Apache License (Version 2.0)": [
            "apache-2.0"
        ],
        "Released under the Apache License, Version 2.0": ["apache-2.0"],
        "Licensed under the Apache Software License, Version 2.0": [],
        "Licensed under the terms that we shall name on some other day: Apache License 2.0": [],
        "licensed under the GNU General Public License, version 3": ["gpl-3.0"],
        "licensed under the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
        "Er kam mit dem Hund, under the license of nobody": [],
        None: [],
    }
    input_df = with_clashing_columns(
        table(spark, 2 * [(text,) for text in cases], "text string")
    )
    result_df = scan_licenses(input_df).select("text", "notices.label", "score")
    assert as_multiset(result_df) == as_multiset(
        2 * [(text, labels, "extra") for text, labels in cases.items()]
    )


def test_words_are_weighted_by_inverse_corpus_frequency(spark):
    template = Template("own", "usual rare key", ("key",))
    texts = {1: "other rare key", 2: "usual other key"} | dict.fromkeys(
        range(3, 60), "usual"
    )
    result_df = scan_licenses(create_documents_df(spark, texts), [template])
    assert [row.doc_id for row in result_df.collect() if row.notices] == [1]


def test_empty_input_returns_no_rows_and_template_without_words_raises(spark):
    assert scan_licenses(create_documents_df(spark, {})).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, {}), [Template("none", "...")])
