"""Tests for the corpus pipeline on a small synthetic corpus with known edge cases."""

import hashlib
import random
from itertools import pairwise

import pytest
from pyspark import TaskContext

import corpus_pipeline
from fleetwright.sources.storage import find_committed_output
from tests.llm.support import table, with_clashing_columns
from tests.support import as_dict, as_multiset, interrupted_at

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "erz", "pfe"]}


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def build_corpus_rows():
    rng = random.Random(1)
    texts = {n: generate_text(rng, ["aa", "bb"][n % 2], 200) for n in range(40)}
    passage = " ".join(texts[2].split()[20:80])
    texts |= {50: None, 52: "404", 54: texts[0], 56: texts[0] + " kaka", 58: passage}
    texts[60] = f"{generate_text(rng, 'aa', 100)}\n{passage}\nlolo"
    rows = [
        (n, text, ["aa", "bb"][n % 2], [None, "x", "y"][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    return texts, passage, [*rows, rows[1], (None, texts[3], None, None, None)]


def test_applies_every_stage_and_resumes_after_interruption(spark, tmp_path):
    texts, passage, rows = build_corpus_rows()
    input_df = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    work_dir = str(tmp_path / "work")
    with interrupted_at("byte_bpe"):
        corpus_pipeline.run(spark, str(tmp_path), work_dir)
    committed_paths = [
        find_committed_output(spark, f"{work_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), work_dir)

    identified_df, deduplicated_df, cleaned_df, mixed_df = stage_dfs = [
        spark.read.parquet(path) for path in committed_paths
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    ids_per_stage = [
        {row.doc_id for row in df.collect()}
        for df in (input_df, identified_df, deduplicated_df, cleaned_df)
    ]
    assert [before - after for before, after in pairwise(ids_per_stage)] == [
        {50, 52},
        {54, 56, None},
        {58},
    ]
    expected = {n: texts[n] for n in range(40)} | {
        60: texts[60].replace(f"{passage}\n", "")
    }
    assert as_dict(cleaned_df, "doc_id", "text") == expected
    assert cleaned_df.filter("n_chars != length(text)").count() == 0
    assert set(as_multiset(mixed_df)) <= set(
        as_multiset(cleaned_df)
    ) and mixed_df.count() == pytest.approx(1.5 * len(expected), abs=2)
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in mixed_df.collect()
    ]
    assert as_multiset(tokens_df.select("doc_id", "decoded_sha256")) == as_multiset(
        digests
    )


def test_unlabelled_corpus_drops_only_documents_without_letters(spark):
    rows = [(n, text, None, None, None) for n, text in enumerate(["é", "1", None])]
    assert as_multiset(
        corpus_pipeline.keep_identified_languages(
            spark, table(spark, rows, DOCUMENTS_SCHEMA), ""
        )
    ) == as_multiset(rows[:1])


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.keep_first_of_near_duplicates, corpus_pipeline.mix_sources],
)
def test_stage_output_is_unchanged_by_input_task_retries(spark, stage):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this task is lost")

    input_df = table(spark, build_corpus_rows()[2], DOCUMENTS_SCHEMA)
    assert as_multiset(
        stage(spark, input_df.mapInArrow(fail_first_attempt, DOCUMENTS_SCHEMA), "")
    ) == as_multiset(stage(spark, input_df, ""))


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
