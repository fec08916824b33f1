"""Compute install metrics and compare a site's environments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.extensions import count_active_plugins
from fleetwright.functions.numbers import human_bytes, size_mb, thousands
from fleetwright.functions.text import or_false
from fleetwright.functions.urls import site_url
from fleetwright.operators.catalog import database_bytes
from fleetwright.operators.installs import with_connection
from fleetwright.operators.options import get_site_urls
from fleetwright.operators.posts import count_listed_posts
from fleetwright.operators.skew import Lookup
from fleetwright.operators.tables import (
    explode_table_names,
    count_rows_by_table,
    with_totals,
)
from fleetwright.settings import LOCAL, PROD
from fleetwright.sources.schemas import DATABASE_TABLES, INSTALL_KEYS
from fleetwright.sources.workspace import Fleet, Source

_METRICS = ("db_bytes", "postmeta_rows", "active_plugins")
_COMPARED_COLUMNS = ("post_status", "post_title", "post_content")


def _with_active_plugins(installs: DataFrame) -> DataFrame:
    return installs.select(
        *INSTALL_KEYS, count_active_plugins(F.col("extensions")).alias("active_plugins")
    )


def table_row_counts(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Count the rows of each of the five tables in every install, including empty tables."""
    fleet = Fleet(spark, source, site)
    tables = explode_table_names(
        fleet.table("installs").select(*INSTALL_KEYS), DATABASE_TABLES
    )
    return with_totals(
        tables,
        [*INSTALL_KEYS, "table_name"],
        count_rows_by_table(fleet.databases(), INSTALL_KEYS, "row_count"),
    )


def environment_summary(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Aggregate installs, database size, posts and active plugins by environment."""
    fleet = Fleet(spark, source, site)
    metrics = with_totals(
        _with_active_plugins(fleet.table("installs")),
        INSTALL_KEYS,
        database_bytes(fleet.table("table_stats")),
        count_listed_posts(fleet.table("wp_posts")),
    )
    return metrics.groupBy("env").agg(
        F.count("*").alias("installs"),
        size_mb(F.sum("db_bytes")).alias("db_mb"),
        F.sum("posts").alias("posts"),
        F.sum("active_plugins").alias("active_plugins"),
    )


def _compute_metrics(fleet: Fleet, **envs: str) -> DataFrame:
    """Compute install metrics for the given environments in one pass, using each keyword name as the ``side``."""

    def load_table(name: str) -> DataFrame:
        return fleet.table(name).filter(F.col("env").isin(*envs.values()))

    metrics = with_totals(
        _with_active_plugins(load_table("installs")),
        INSTALL_KEYS,
        database_bytes(load_table("table_stats")),
        load_table("wp_postmeta")
        .groupBy(*INSTALL_KEYS)
        .agg(F.count("*").alias("postmeta_rows")),
    )
    sides = F.array(*(F.when(F.col("env") == env, side) for side, env in envs.items()))
    return metrics.withColumn("side", F.explode(F.array_compact(sides)))


def compare_install_metrics(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    before: str = PROD,
    after: str = LOCAL,
    before_version: int | None = None,
) -> DataFrame:
    """Compare database size, metadata rows and active plugins between two environments of each site.

    To measure the effect of a cleanup, compare an environment with its own snapshot at ``before_version``.
    Savings are reported only where a size or row count decreased.
    """
    fleet = Fleet(spark, source, site)
    if before_version is None:
        metrics = _compute_metrics(fleet, before=before, after=after)
    else:
        snapshot = Fleet(spark, source, site, before_version)
        metrics = _compute_metrics(snapshot, before=before).unionByName(
            _compute_metrics(fleet, after=after)
        )

    def pivot_metric(metric: str) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            F.max(F.when(F.col("side") == "before", F.col(metric))).alias(
                "before_value"
            ),
            F.max(F.when(F.col("side") == "after", F.col(metric))).alias("after_value"),
        )

    metric, saved = F.col("metric"), F.col("saved")
    difference = F.col("before_value") - F.col("after_value")
    return (
        metrics.groupBy("site")
        .agg(F.array(*map(pivot_metric, _METRICS)).alias("metrics"))
        .select("site", F.inline("metrics"))
        .withColumn(
            "saved", F.when((difference > 0) & (metric != "active_plugins"), difference)
        )
        .withColumn(
            "saved_text",
            F.when(metric == "db_bytes", human_bytes(saved)).otherwise(
                thousands(saved)
            ),
        )
    )


def _select_for_comparison(posts: DataFrame, side: str) -> DataFrame:
    # Compare a hash of the content, as the full text would dominate the shuffle size.
    content_hash = F.unhex(F.sha2("post_content", 256)).alias("post_content")
    return posts.select(
        "site",
        "id",
        F.struct("post_status", "post_title", content_hash, "post_modified").alias(
            side
        ),
    )


def environment_post_drift(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Report which posts a pull from production would add, overwrite or delete on each local site.

    Production URLs are rewritten to the local URL before comparing, as they would be during a pull.
    """
    fleet = Fleet(spark, source, site)
    connected_sites = (
        with_connection(fleet.table("installs"), PROD)
        .filter("has_remote")
        .select("site")
    )
    sites = Lookup(
        connected_sites.join(
            get_site_urls(fleet.table("wp_options", PROD)).drop("env"), "site", "left"
        ),
        ["site"],
    )
    local_url = site_url(F.col("site"), fleet.settings.local_domain)
    url_rewrites = {
        name: F.coalesce(F.replace(name, "url", local_url), name)
        for name in ("post_title", "post_content")
    }
    prod_posts = sites.join(fleet.table("wp_posts", PROD), identity=["id"]).withColumns(
        url_rewrites
    )
    local_posts = sites.keep(fleet.table("wp_posts", LOCAL), identity=["id"])

    changed_columns = (
        F.when(F.col("prod")[name] != F.col("local")[name], name)
        for name in _COMPARED_COLUMNS
    )
    state = (
        F.when(F.col("local").isNull(), "prod_only")
        .when(F.col("prod").isNull(), "local_only")
        .when(F.size("changed_columns") > 0, "different")
    )
    is_local_newer = or_false(
        F.col("local.post_modified") > F.col("prod.post_modified")
    )
    return (
        _select_for_comparison(prod_posts, "prod")
        .join(_select_for_comparison(local_posts, "local"), ["site", "id"], "full")
        .withColumn("changed_columns", F.array_compact(F.array(*changed_columns)))
        .select(
            "site",
            "id",
            state.alias("state"),
            "changed_columns",
            is_local_newer.alias("local_newer"),
        )
        .filter(F.col("state").isNotNull())
    )
