"""Queries that run each operator on a full table of a corpus directory, with production settings.

The directory holds ``documents``, ``embeddings``, ``pages``, ``labels`` and ``conversations`` as ``<table>.parquet``.
Where an operator outputs text or tokens, its query returns their digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.llm.byte_bpe import ByteBpe
from fleetwright.llm.chat import ChatTemplate, prefix_examples, trained_text
from fleetwright.llm.curriculum import (
    Curriculum,
    SourceWeight,
    assign_weights_round_robin,
)
from fleetwright.llm.embedding_dedup import near_duplicate_vectors
from fleetwright.llm.frames import checkpoint, salted_join
from fleetwright.llm.jaccard import JaccardJoin
from fleetwright.llm.language_id import LanguageModel
from fleetwright.llm.license_templates import STANDARD_TEMPLATES, Template
from fleetwright.llm.licenses import scan_licenses
from fleetwright.llm.max_score import quantize, top_k
from fleetwright.llm.substring_dedup import RepeatedPassages
from fleetwright.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# High-weight sources dominate early in training, and low-weight sources are upweighted towards the end.
SOURCE_WEIGHTS = (
    SourceWeight(5, (1.5, 1.0, 0.5)),
    SourceWeight(2, (1.0, 1.0, 1.0)),
    SourceWeight(1, (0.25, 0.75, 2.25)),
)
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def identify_languages(documents_df: DataFrame) -> DataFrame:
    """Predict every document's language. A quarter of the ids are ``held_out`` from training to measure accuracy."""
    split_df = documents_df.withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )
    return LanguageModel.fit(split_df.filter(~F.col("held_out"))).predict(split_df)


def standard_mix(documents_df: DataFrame) -> Curriculum:
    """Build a curriculum with a 1.5x corpus budget, round-robin source weights of 5, 2 and 1, and at most 2 epochs."""
    return Curriculum(
        documents_df,
        assign_weights_round_robin(documents_df, SOURCE_WEIGHTS),
        budget=1.5,
        max_epochs=2,
    )


def token_digests(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text. Return ``doc_id``, ``n_tokens``, digests of ids and bytes, and packed ``ids``."""
    tokenizer = ByteBpe.load(documents_df.sparkSession, RANK_FILE, tokenizer_dir)
    encoded_df = tokenizer.encode(
        documents_df.select("doc_id", "text"), packed=True
    ).drop("text")
    return tokenizer.decode(encoded_df).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def conversation_digests(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Expand conversations into training examples, then hash the turns and trained text parsed back from them."""
    parsed_df = prefix_examples(turns_df, template, keep_tail=True).select(
        "conv_id",
        F.when(F.col("is_last"), template.parse(F.col("text"))).alias("turns"),
        F.struct("n_turns", trained_text(template).alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    totals_df = parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("reply.text").alias("n_examples"),
    )
    loss_cols = F.length("trained").cast("long").alias("loss_chars"), F.sha2(
        "trained", 256
    ).alias("loss_sha256")
    return totals_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_cols,
        "formatted_chars",
        "n_examples",
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.98, and keep the first of each group."""
    return near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.98
    )


def curriculum_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, and their positions in training."""
    return standard_mix(read_table(spark, corpus_dir, "documents")).summary()


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group the documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75."""
    components_df = JaccardJoin(
        read_table(spark, corpus_dir, "documents"), width=5, threshold=0.75
    ).components()
    return components_df.select("doc_id", "n_shingles", "component_id", "class_id")


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every embedding whose id is divisible by 100."""
    index_df = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_k(
        index_df.filter(F.col("vec_id") % 100 == 0).withColumnRenamed(
            "vec_id", "query_id"
        ),
        index_df,
        k=10,
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document, along with its code-switching spans."""
    predictions_df = identify_languages(read_table(spark, corpus_dir, "documents"))
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "spans")


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again."""
    return token_digests(read_table(spark, corpus_dir, "documents")).drop("ids")


def _concat_labels(notices: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")


def license_notices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Label every document by its licence notices, and report the first and last base phrase positions."""
    scanned_df = scan_licenses(
        read_table(spark, corpus_dir, "documents"), (*BASE_PHRASES, *STANDARD_TEMPLATES)
    )
    notices = F.col("notices")
    base_notices = F.col("base")
    return scanned_df.withColumn(
        "base", F.filter(notices, lambda notice: notice["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        _concat_labels(base_notices).alias("base_labels"),
        _concat_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block every page's URL.

    Pages are joined to ``labels`` on the document id at the start of the URL's last path segment. A page is flagged
    as bad if that document is labelled toxic or low quality, and is unlabelled if there is no matching row.
    """
    doc_id = (
        F.regexp_extract("url", r"^[^?#]*/([0-9]+)[^/?#]*/?(?:[?#]|\z)", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    pages_df = read_table(spark, corpus_dir, "pages").select("page_id", "url", doc_id)
    is_bad = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_bad")
    labels_df = read_table(spark, corpus_dir, "labels").groupBy("doc_id").agg(is_bad)
    verdicts_df = filter_urls(
        checkpoint(salted_join(pages_df, labels_df, "doc_id", "page_id", "left")),
        URL_RULES,
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def repeated_passage_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and hash the remaining words."""
    deduplicated_df = RepeatedPassages(
        read_table(spark, corpus_dir, "documents"), window=50
    ).removed()
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )
