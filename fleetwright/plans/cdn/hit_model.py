"""Train a CDN cache hit classifier and use it to detect unexpected cache misses."""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.http import cache_status_equals
from fleetwright.functions.numbers import sum_or_zero
from fleetwright.functions.paths import extension
from fleetwright.functions.text import ascii_lower, concat_strings
from fleetwright.functions.times import timestamp_literal
from fleetwright.operators import classifier
from fleetwright.operators.cache_rules import winning_rule
from fleetwright.plans.training import load_or_train_model, train_and_evaluate
from fleetwright.sources.workspace import Fleet, Source

_REGULARIZATION = 5.0
_RECENT_DAYS = 3


def _request_tokens() -> Column:
    """Build feature tokens from the request fields known before the response. Missing fields produce no token."""
    cookie_names = F.regexp_extract_all(
        F.coalesce("cookie", F.lit("")), F.lit(r"(?:^|;)\s*([^=; ]+)=")
    )
    base_tokens = F.array(
        concat_strings("zone:", F.col("zone_name")),
        concat_strings("method:", F.col("method")),
        concat_strings("extension:", ascii_lower(extension(F.col("path")))),
        concat_strings("rule:", winning_rule().cast("string")),
        F.when(F.col("query_string") != "", "query"),
    )
    cookie_tokens = F.transform(
        cookie_names, lambda name: concat_strings("cookie:", ascii_lower(name))
    )
    return F.concat(F.array_compact(base_tokens), cookie_tokens)


def score_requests(model: PipelineModel, requests_df: DataFrame) -> DataFrame:
    """Add each request's predicted cache hit ``probability``."""
    features_df = requests_df.withColumn(classifier.TOKENS, _request_tokens())
    return classifier.predict(model, features_df, "probability").drop(classifier.TOKENS)


def cache_hit_model(
    spark: SparkSession, source: Source, *, held_out_days: int = _RECENT_DAYS
) -> DataFrame:
    """Train a cache hit classifier on older requests and evaluate it on a holdout set of the most recent days.

    The ``model`` (used by :func:`unexpected_cache_misses`) and its ``quality`` are written to the run directory.
    """
    fleet = Fleet(spark, source)
    is_held_out = F.col("requested_at") >= timestamp_literal(
        fleet.settings.as_of - timedelta(days=held_out_days)
    )
    examples_df = (
        fleet.table("edge_requests")
        .filter(F.col("cache_status").isNotNull())
        .select(
            "request_id",
            cache_status_equals(F.col("cache_status"), "HIT").alias("hit"),
            is_held_out.alias("held_out"),
            _request_tokens().alias(classifier.TOKENS),
        )
        .distinct()
    )
    with fleet.run("cache_hit_model", held_out_days=held_out_days) as run:
        return train_and_evaluate(
            run, examples_df, "hit", "probability", _REGULARIZATION
        )


def unexpected_cache_misses(
    spark: SparkSession,
    source: Source,
    *,
    days: int = _RECENT_DAYS,
    min_probability: float = 0.5
) -> DataFrame:
    """List the paths with recent cache misses and count the misses that the saved model predicted as hits.

    A miss is unexpected if its predicted hit probability is at least ``min_probability``. Paths with such a
    miss are written to ``flagged_paths``. If no saved model exists, :func:`cache_hit_model` is run first.
    """
    fleet = Fleet(spark, source)
    status = F.col("cache_status")
    is_miss = F.col("missed")
    probability = F.col("probability")
    is_recent = F.col("requested_at") >= timestamp_literal(
        fleet.settings.as_of - timedelta(days=days)
    )
    requests_df = fleet.table("edge_requests").filter(
        is_recent & status.isNotNull() & F.col("path").isNotNull()
    )
    path_stats_df = (
        score_requests(load_or_train_model(fleet, cache_hit_model), requests_df)
        .withColumn("missed", ~cache_status_equals(status, "HIT"))
        .select("request_id", "zone_name", "path", "bytes_sent", probability, is_miss)
        .distinct()
        .groupBy("zone_name", "path")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_miss).alias("misses"),
            sum_or_zero(F.when(is_miss, F.col("bytes_sent"))).alias("missed_bytes"),
            F.max(F.when(is_miss, probability)).alias("top_probability"),
            F.count_if(is_miss & (probability >= min_probability)).alias(
                "unexpected_misses"
            ),
        )
    )
    with fleet.run(
        "unexpected_cache_misses", days=days, min_probability=min_probability
    ) as run:
        report_df = run.save("report", path_stats_df.filter(F.col("misses") > 0))
        run.save("flagged_paths", report_df.filter(F.col("unexpected_misses") > 0))
    return report_df
