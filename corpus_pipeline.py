"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns. See the operator docstrings for how null, empty and duplicate rows are handled.
Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.llm.jaccard import drop_near_duplicates
from fleetwright.llm.language_id import UNDETERMINED
from fleetwright.llm.queries import (
    identify_languages,
    read_table,
    standard_mix,
    token_digests,
)
from fleetwright.llm.substring_dedup import RepeatedPassages
from fleetwright.sources import storage

MIN_LANGUAGE_SCORE = 0.5


def _pack_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select the ID, text and ``input_cols``, nesting the row in ``rest`` so new columns cannot overwrite it."""
    return docs.select(
        "doc_id",
        "text",
        *input_cols,
        F.struct("*").withField("text", F.lit("")).alias("rest"),
    )


def _unpack_documents(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        F.col("rest").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or where no single language clearly accounts for half of the letters.

    If no document is labelled, languages cannot be identified, so all documents containing letters are kept.
    """
    is_unclassified = (F.col("lang_pred") == UNDETERMINED) & F.col("text").rlike(
        r"\p{L}"
    )
    return _unpack_documents(
        identify_languages(_pack_documents(docs, "lang")).filter(
            (F.col("score") >= MIN_LANGUAGE_SCORE) | is_unclassified
        )
    )


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word sequences that appear in an earlier document, and drop documents that lose all their words."""
    cleaned_df = RepeatedPassages(_pack_documents(docs), window=50).removed()
    has_removals = F.col("n_removed") > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(has_removals, F.length("text")).otherwise(
            F.col("rest.n_chars")
        )
        cleaned_df = cleaned_df.withColumn(
            "rest", F.col("rest").withField("n_chars", n_chars)
        )
    return _unpack_documents(
        cleaned_df.filter(~has_removals | (F.col("n_removed") < F.col("n_words")))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard source mix in training order. Upsampled documents are repeated with the same ID."""
    return _unpack_documents(standard_mix(_pack_documents(docs, "source")).ordered())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token IDs, with digests of the IDs and of the decoded bytes."""
    return token_digests(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output as Parquet.

    Output is written to ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Pass the
    ``work_dir`` of an interrupted run to resume after its last completed stage.
    """
    work_dir = work_dir or storage.new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{name}"
        output_path = storage.find_committed_output(
            spark, stage_dir
        ) or storage.write_once(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(output_path)
    return docs
