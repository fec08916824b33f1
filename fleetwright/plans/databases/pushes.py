"""Overwrite staging databases with their local counterparts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.extensions import count_active_plugins, with_plugin_statuses
from fleetwright.functions.numbers import size_mb, transfer_seconds
from fleetwright.functions.urls import site_url
from fleetwright.operators.catalog import database_bytes
from fleetwright.operators.installs import with_connection
from fleetwright.operators.options import disable_search_indexing, get_site_urls
from fleetwright.operators.posts import count_listed_posts
from fleetwright.operators.rewrite import Replacements
from fleetwright.operators.tables import with_totals
from fleetwright.plans.databases.replacement import (
    replace_databases,
    count_rows_per_site,
)
from fleetwright.settings import LOCAL, STAGE
from fleetwright.sources.schemas import DATABASE_TABLES
from fleetwright.sources.workspace import Fleet, Source


def push_staging_preview(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Show what a push would overwrite: URLs, database sizes, posts, active plugins and transfer time."""
    fleet = Fleet(spark, source, site)

    def compute_metrics(env: str) -> list[DataFrame]:
        sizes = database_bytes(fleet.table("table_stats", env))
        post_counts = count_listed_posts(fleet.table("wp_posts", env))
        return [
            sizes.select("site", F.col("db_bytes").alias(f"{env}_bytes")),
            post_counts.select("site", F.col("posts").alias(f"{env}_posts")),
        ]

    installs = with_connection(fleet.table("installs"), STAGE)
    urls = get_site_urls(fleet.table("wp_options", LOCAL)).drop("env")
    is_connected = F.col("connected")
    local_mb = size_mb(F.col("local_bytes"))
    return (
        with_totals(
            installs, ["site"], *compute_metrics(LOCAL), *compute_metrics(STAGE)
        )
        .join(urls, "site", "left")
        .select(
            "site",
            F.coalesce(
                "url", site_url(F.col("site"), fleet.settings.local_domain)
            ).alias("local_url"),
            site_url(F.col("site"), fleet.settings.staging_domain).alias("target_url"),
            local_mb.alias("local_mb"),
            "local_posts",
            count_active_plugins(F.col("extensions")).alias("active_plugins"),
            is_connected,
            F.when(is_connected, size_mb(F.col("stage_bytes"))).alias("stage_mb"),
            F.when(is_connected, F.col("stage_posts")).alias("stage_posts"),
            transfer_seconds(local_mb).alias("transfer_seconds"),
        )
    )


def push_staging_db(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Replace each staging database with the local one, and return the pushed sites' new options.

    A site is pushed if its staging install is reachable and it has local options. The job backs up the staging
    tables, rewrites the local URL to the staging one, disables search engine indexing and deactivates
    development plugins. Option names are not rewritten. A ``dry_run`` returns :func:`push_staging_preview`.
    """
    if dry_run:
        return push_staging_preview(spark, source, site=site)
    fleet = Fleet(spark, source, site)
    settings = fleet.settings
    local_tables = fleet.databases(LOCAL)
    local_url = site_url(F.col("site"), settings.local_domain)
    staging_url = site_url(F.col("site"), settings.staging_domain)
    reachable_sites = fleet.table("installs", STAGE).filter("reachable").select("site")
    sites_with_options = local_tables["wp_options"].select("site", "env").distinct()

    with fleet.run("push_staging_db") as run:
        sites = run.save(
            "sites",
            reachable_sites.join(sites_with_options, "site").join(
                count_rows_per_site(local_tables), "site"
            ),
        )
        replacements = Replacements(
            sites, local_url, staging_url, settings.serialized_objects
        )
        run.back_up([*DATABASE_TABLES, "installs"], STAGE, replacements.sites)

        incoming = replacements.apply(local_tables, keep_names=True)
        incoming["wp_options"] = disable_search_indexing(
            incoming["wp_options"], sites, local_tables["wp_options"]
        )
        staging_extensions = with_plugin_statuses(
            F.col("extensions"), off=settings.unshipped_plugins
        )
        installs = replacements.sites.keep(fleet.table("installs", STAGE)).withColumn(
            "extensions", staging_extensions
        )
        written, _ = replace_databases(
            run, STAGE, replacements.sites, incoming, sites, installs=installs
        )
    return written["wp_options"].select("site", "option_name", "option_value")
