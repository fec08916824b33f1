"""Tests for prefix-target expansion of conversations. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetwright.llm.chat import ChatTemplate, prefix_examples, trained_text
from fleetwright.llm.queries import conversation_digests
from tests.llm.support import EDGE_CASE_TEXTS, table, with_clashing_columns
from tests.support import as_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    turns = [
        ("user", "hé"),
        ("assistant", "🙂"),
        ("user", "more"),
        ("assistant", "a</s>"),
        ("user", "bye"),
    ]
    turns_df = table(
        spark,
        [(1, n, *turn) for n, turn in enumerate(turns)]
        + [(2, 0, "user", "unanswered")],
        TURNS_SCHEMA,
    )
    first_text = "[INST]user[/INST]hé</s>[INST]assistant[/INST]🙂</s>"
    second_text = (
        first_text + "[INST]user[/INST]more</s>[INST]assistant[/INST]a&#60;/s></s>"
    )
    examples = (
        prefix_examples(with_clashing_columns(turns_df))
        .withColumn("trained", trained_text())
        .collect()
    )
    actual = [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_stop], row.trained)
        for row in examples
    ]
    assert sorted(actual) == [
        (2, first_text, "🙂", "🙂"),
        (4, second_text, "a&#60;/s>", "a</s>"),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "\n", "<|im_end|>", ())]
)
def test_adversarial_turns_round_trip_in_every_example(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        "&",
        "&#38;",
        "&#91;INST]",
        "[",
        "<",
        "/s>",
        "INST]",
        "é",
        "\n",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    turns = [
        (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(80)
    ] + [("user", "")]
    turns_df = table(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    examples_df = prefix_examples(turns_df, template, keep_tail=True, task_chars=10_000)
    reply_by_prefix_length = {
        n: text for n, (role, text) in enumerate(turns, 1) if role == "assistant"
    } | {len(turns): None}
    parsed_df = examples_df.select(
        template.parse(F.col("text")), trained_text(template), "is_last"
    )
    assert as_multiset(parsed_df) == as_multiset(
        (turns[:n], reply, n == len(turns))
        for n, reply in reply_by_prefix_length.items()
    )


def test_digests_handle_null_tied_duplicate_and_long_turns(spark):
    tied_rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, "last"),
        *[(1, 1, "assistant", "twice")] * 2,
    ]
    rows = [
        *tied_rows,
        (None, 0, "user", "alone"),
        *((2, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    conversations = {
        1: [
            ("user", "a"),
            ("user", "b"),
            ("assistant", "twice"),
            ("assistant", "twice"),
            ("", "last"),
        ],
        2: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        None: [("user", "alone")],
    }
    expected = []
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert as_multiset(
        conversation_digests(table(spark, rows, TURNS_SCHEMA)).drop(
            "formatted_chars", "n_examples"
        )
    ) == as_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(table(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "markers", [("", "]", "}"), ("<a", "<ab", "}"), ("<a<", "]", "}"), ("&a", "]", "}")]
)
def test_rejects_templates_vulnerable_to_marker_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers, reserved=())
