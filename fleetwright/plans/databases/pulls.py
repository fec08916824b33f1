"""Overwrite local databases with their production or staging counterparts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.extensions import with_plugin_statuses, with_updates_applied
from fleetwright.functions.text import valid_site_name
from fleetwright.functions.urls import site_url
from fleetwright.operators.accounts import mask_users, pick_admins
from fleetwright.operators.installs import with_connection
from fleetwright.operators.options import get_site_urls
from fleetwright.operators.rewrite import Replacements
from fleetwright.operators.skew import build_membership_lookup
from fleetwright.plans.databases.replacement import (
    VERIFICATION_FAILED,
    replace_databases,
    count_rows_per_site,
)
from fleetwright.settings import LOCAL, PROD, STAGE, resolve_remote_env
from fleetwright.sources.schemas import DATABASE_TABLES
from fleetwright.sources.workspace import Fleet, Source

PULLED = "pulled"
_REPORT_COLUMNS = ("source_url", "rows_copied", "url_cells", "admin_id")
_POST_TEXT_COLUMNS = ("post_title", "post_content", "guid")


def _validate(fleet: Fleet, remote: str) -> DataFrame:
    """Return the pull ``status``, ``rows_expected``, ``source_url`` and ``admin_id`` for each local install."""
    tables = fleet.databases(remote)
    installs = fleet.table("installs")
    status = (
        F.when(~valid_site_name(F.col("site")), "invalid_name")
        .when(~F.col("connected"), "unreachable")
        .when(F.col("rows_expected").isNull(), "empty_export")
        .when(F.col("source_url").isNull(), "no_url")
        .otherwise(PULLED)
    )
    rows_expected = (
        F.when(status == PULLED, F.col("rows_expected"))
        .otherwise(0)
        .alias("rows_expected")
    )
    return (
        with_connection(installs, remote)
        .join(count_rows_per_site(tables), "site", "left")
        .join(
            get_site_urls(tables["wp_options"], "source_url").drop("env"),
            "site",
            "left",
        )
        .transform(pick_admins, tables["wp_users"], login=None)
        .select(
            "site",
            status.alias("status"),
            rows_expected,
            "source_url",
            F.col("user_id").alias("admin_id"),
        )
    )


def _pull(fleet: Fleet, remote: str, update: bool = False) -> DataFrame:
    """Run a pull and return its report."""
    settings = fleet.settings
    is_pulled = F.col("status") == PULLED
    with fleet.run("pull_database", remote=remote, update=update) as run:
        validation = run.save("validation", _validate(fleet, remote))
        valid_sites = validation.filter(is_pulled)
        replacements = Replacements(
            valid_sites,
            F.col("source_url"),
            site_url(F.col("site"), settings.local_domain),
        )
        run.back_up([*DATABASE_TABLES, "installs"], LOCAL, replacements.sites)

        incoming = replacements.apply(fleet.databases(remote))
        admins = valid_sites.withColumnRenamed("admin_id", "user_id")
        incoming["wp_users"] = mask_users(
            incoming["wp_users"], admins, settings.mask_token
        )
        to_deactivate = settings.production_only_plugins
        to_activate = settings.development_plugins
        extensions = (
            with_updates_applied(F.col("extensions")) if update else F.col("extensions")
        )
        local_extensions = with_plugin_statuses(extensions, to_deactivate, to_activate)
        installs = replacements.sites.keep(fleet.table("installs", LOCAL)).withColumn(
            "extensions", local_extensions
        )
        _, report = replace_databases(
            run, LOCAL, replacements.sites, incoming, validation, installs=installs
        )
    report = report.withColumn(
        "status",
        F.when(F.col("verified"), F.col("status")).otherwise(VERIFICATION_FAILED),
    )
    return report.select(
        "site",
        "status",
        *(F.when(is_pulled, F.col(name)).alias(name) for name in _REPORT_COLUMNS)
    )


def pull_database(
    spark: SparkSession,
    source: Source,
    *,
    remote: str = PROD,
    site: str | None = None,
    update: bool = False
) -> DataFrame:
    """Overwrite each site's local database from production or staging, and return a per-site report.

    A site is pulled only if its name, connection, export and URL all pass validation. Otherwise the report
    shows the first failed check and its local data is unchanged. The job backs up the local tables, rewrites
    the remote URL to the local one, masks the first administrator's secret and toggles plugins for
    development. With ``update`` it also marks pending updates as applied. A site whose copy is incomplete
    keeps its existing rows without blocking other sites. If the job itself fails, the backup is restored.
    """
    return _pull(Fleet(spark, source, site), resolve_remote_env(remote), update)


def pull_production_db(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Pull from production and report each site's status, rows copied, URL cells and selected admin."""
    return pull_database(spark, source, remote=PROD, site=site)


def pull_staging_db(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Pull from staging and return the resulting local posts, with ``origin`` set to ``staging`` or ``kept``."""
    fleet = Fleet(spark, source, site)
    report = _pull(fleet, STAGE)
    pulled_sites = build_membership_lookup(
        report.filter(F.col("status") == PULLED), ["site"], "pulled"
    )
    origin = F.when(F.col("pulled"), "staging").otherwise("kept").alias("origin")
    posts = pulled_sites.join(
        fleet.reopened().table("wp_posts", LOCAL), "left", identity=["id"]
    )
    return posts.select("site", "id", origin, "post_date", *_POST_TEXT_COLUMNS)
