"""Pair the first and second requests of a cache test and classify the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import http
from fleetwright.functions.text import or_false
from fleetwright.operators.repeats import deduplicate

PROBE_STEPS = ("page_1", "page_2", "asset_1", "asset_2")


def parse_probe_statuses(captures: DataFrame) -> DataFrame:
    """Return the captured probes with the ``status`` parsed from their headers."""
    return captures.filter(F.col("step").isin(*PROBE_STEPS)).select(
        "check_id",
        "step",
        "captured_at",
        http.header_status(F.col("body")).alias("status"),
    )


def compute_caching_verdicts(captures: DataFrame) -> DataFrame:
    """Return the four statuses, both verdicts and ``has_issue`` for each check that requested a page."""
    step = F.col("step")
    checks = (
        parse_probe_statuses(captures)
        .groupBy("check_id")
        .agg(
            *(
                F.max(F.when(step == name, F.col("status"))).alias(name)
                for name in PROBE_STEPS
            ),
            F.bool_or(step.startswith("page")).alias("page_tested"),
            F.bool_or(step.startswith("asset")).alias("asset_tested"),
        )
    )
    verdicts = checks.filter("page_tested").select(
        "check_id",
        *PROBE_STEPS,
        http.classify_page_caching(F.col("page_1"), F.col("page_2")).alias(
            "page_verdict"
        ),
        http.classify_asset_caching(
            F.col("asset_tested"), F.col("asset_1"), F.col("asset_2")
        ).alias("asset_verdict"),
    )
    return verdicts.withColumn(
        "has_issue",
        http.has_caching_issue(F.col("page_verdict"), F.col("asset_verdict")),
    )


def pair_probe_requests(captures: DataFrame) -> DataFrame:
    """Return one row per check and ``kind`` with both requests. ``warmed`` means only the second was a cache hit.

    Probes are deduplicated before pairing, so a stream in update mode emits each pair exactly once,
    when both requests have arrived.
    """
    step, status = F.col("step"), F.col("status")
    first_status = F.col("first_status")
    second_status = F.col("second_status")
    return (
        deduplicate(parse_probe_statuses(captures), ["check_id", "step"])
        .groupBy("check_id", F.substring_index(step, "_", 1).alias("kind"))
        .agg(
            F.max(F.when(step.endswith("_1"), status)).alias("first_status"),
            F.max(F.when(step.endswith("_2"), status)).alias("second_status"),
            F.max("captured_at").alias("paired_at"),
            F.count("*").alias("halves"),
        )
        .filter(F.col("halves") == 2)
        .withColumn(
            "warmed",
            or_false(second_status == "HIT") & ~or_false(first_status == "HIT"),
        )
        .select(
            "check_id", "kind", "first_status", "second_status", "warmed", "paired_at"
        )
    )
