"""Reports for the cache test, which requests a page and one of its assets twice and checks the response headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions import http
from fleetwright.functions.urls import absolute_url
from fleetwright.operators.probes import compute_caching_verdicts, pair_probe_requests
from fleetwright.sources.workspace import Fleet, Source


def static_asset_urls(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the absolute URL of the static asset to test from each captured home page."""
    pages_df = (
        Fleet(spark, source).table("cdn_captures").filter(F.col("step") == "html")
    )
    assets_df = pages_df.select(
        "check_id", "zone_name", http.static_asset(F.col("body")).alias("found")
    ).distinct()
    return assets_df.withColumn(
        "asset_url", absolute_url(F.col("zone_name"), F.col("found"))
    )


def cache_probe_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Pair the first and second request for each page and asset to show whether the cache warmed up."""
    return pair_probe_requests(Fleet(spark, source).table("cdn_captures"))


def cache_header_test(spark: SparkSession, source: Source) -> DataFrame:
    """Determine whether caching works in each check, based on two page requests and two asset requests."""
    return compute_caching_verdicts(Fleet(spark, source).table("cdn_captures"))
