"""Reports on CDN request traffic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.http import cache_status_equals
from fleetwright.functions.numbers import sum_or_zero
from fleetwright.operators import cache_rules, responses
from fleetwright.operators.chains import follow_links
from fleetwright.operators.skew import SALT, HotKeys
from fleetwright.sources.workspace import Fleet, Source

_REDIRECT_CODES = (301, 302, 303, 307, 308)
# HyperLogLog sketches with 2**15 buckets have a standard error of about 0.6%, and are nearly exact for small zones.
_SKETCH_BITS = 15


def _load_requests(spark: SparkSession, source: Source) -> DataFrame:
    return (
        Fleet(spark, source)
        .table("edge_requests")
        .withColumn("hit", cache_status_equals(F.col("cache_status"), "HIT"))
    )


def cache_policy(
    spark: SparkSession, source: Source, *, precedence: str = "last"
) -> DataFrame:
    """Apply the four standard cache rules to every request and return its cache action and TTLs.

    ``precedence`` selects whether the ``first`` or the ``last`` matching rule applies.
    """
    matched = _load_requests(spark, source).select(
        "request_id", cache_rules.winning_rule(precedence).alias("rule_no")
    )
    return cache_rules.with_policy(matched.distinct())


def cache_policy_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Check each zone's traffic against the standard rules: static hit rate and cache hits on private shop pages."""
    rule_no = cache_rules.winning_rule().alias("rule_no")
    requests = _load_requests(spark, source).select(
        "request_id", "zone_name", "bytes_sent", "hit", rule_no
    )
    is_static = F.col("action") == "cache"
    is_private = F.col("action") == "bypass"
    is_hit = F.col("hit")
    return (
        cache_rules.with_policy(requests.distinct())
        .groupBy("zone_name")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_static).alias("static_requests"),
            F.count_if(is_static & is_hit).alias("static_hits"),
            F.count_if(is_private).alias("private_requests"),
            F.count_if(is_private & is_hit).alias("private_hits"),
            F.try_divide(F.count_if(is_static & is_hit), F.count_if(is_static)).alias(
                "static_hit_rate"
            ),
            sum_or_zero(F.when(is_static & ~is_hit, F.col("bytes_sent"))).alias(
                "missed_bytes"
            ),
        )
    )


def cache_rule_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the requests per zone that match multiple standard rules and therefore depend on rule precedence."""
    matched = _load_requests(spark, source).select(
        "request_id",
        "zone_name",
        "hit",
        cache_rules.winning_rule("first").alias("first_rule_no"),
        cache_rules.winning_rule("last").alias("last_rule_no"),
    )
    return (
        matched.filter(F.col("first_rule_no") != F.col("last_rule_no"))
        .distinct()
        .groupBy("zone_name", "first_rule_no", "last_rule_no")
        .agg(F.count("*").alias("requests"), F.count_if("hit").alias("hits"))
    )


def zone_rule_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate each request against its zone's own cache rules, using the latest capture as of the request time."""
    fleet = Fleet(spark, source)
    checks = responses.get_successful_checks(
        fleet.table("cdn_captures").dropna(subset=["zone_name"]), "rules"
    )
    return cache_rules.evaluate_captured_rules(fleet.table("edge_requests"), checks)


def redirect_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each path's latest redirect to its final target, reporting hop counts and redirect loops."""
    redirects = (
        _load_requests(spark, source)
        .filter(F.col("status").isin(*_REDIRECT_CODES))
        .dropna(subset=["path", "redirect_to"])
        .groupBy("zone_name", F.col("path").alias("node"))
        .agg(
            F.max_by("redirect_to", F.struct("requested_at", "request_id")).alias(
                "target"
            )
        )
    )
    return follow_links(redirects, ["zone_name"]).select(
        "zone_name",
        F.col("node").alias("path"),
        F.col("target").alias("final_target"),
        F.col("hops").cast("int"),
        "loops",
    )


def approx_cached_urls(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct URLs served and cached per zone. A full purge forces the cached ones to be refetched.

    HyperLogLog sketches merge across tasks and ignore duplicates, so neither URLs nor requests are shuffled. Hot
    zones are salted by URL and their partial counts summed, so that no single task merges all of a zone's sketches.
    """

    def approx_distinct_count(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    url = F.col("url")
    requests = (
        _load_requests(spark, source)
        .filter(F.col("path").isNotNull())
        .withColumn("url", F.xxhash64("path", F.coalesce("query_string", F.lit(""))))
    )
    estimates = approx_distinct_count(url).alias("urls"), approx_distinct_count(
        F.when(F.col("hit"), url)
    ).alias("cached_urls")
    if not (hot_keys := HotKeys(requests, ["zone_name"])):
        return requests.groupBy("zone_name").agg(*estimates)
    partial_counts = (
        hot_keys.split(requests, identity=["url"])
        .groupBy("zone_name", SALT)
        .agg(*estimates)
    )
    return partial_counts.groupBy("zone_name").agg(
        F.sum("urls").alias("urls"), F.sum("cached_urls").alias("cached_urls")
    )
