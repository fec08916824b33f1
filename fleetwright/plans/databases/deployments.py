"""Create a site's initial staging or production install from its local install."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions import extensions, paths
from fleetwright.functions.numbers import sum_or_zero
from fleetwright.functions.text import (
    after_prefix,
    blank_to_null,
    or_false,
    concat_strings,
    starts_with_any,
)
from fleetwright.functions.urls import site_host, site_url
from fleetwright.operators.exclusions import (
    ExcludeLists,
    build_exclude_matchers,
    first_matching_exclude,
)
from fleetwright.operators.files import apply_transfers, get_site_files
from fleetwright.operators.installs import with_connection
from fleetwright.operators.options import disable_search_indexing
from fleetwright.operators.rewrite import Replacements
from fleetwright.operators.tables import with_totals
from fleetwright.plans.databases.replacement import (
    VERIFICATION_FAILED,
    replace_databases,
    count_rows_per_site,
)
from fleetwright.settings import LOCAL, PROD, STAGE
from fleetwright.sources.schemas import TABLES
from fleetwright.sources.workspace import Fleet, Source

# WordPress config constants for new production and staging installs, respectively.
_SERVER_CONSTANTS = {
    "WP_DEBUG": "false",
    "SAVEQUERIES": "false",
    "DISALLOW_FILE_EDIT": "true",
    "WP_POST_REVISIONS": "5",
    "JETPACK_STAGING_MODE": "true",
}
_STAGING_CONSTANTS = _SERVER_CONSTANTS | {"WP_ENVIRONMENT_TYPE": "staging"}

_METRIC_COLUMNS = (
    "rows_copied",
    "url_cells",
    "files_copied",
    "bytes_copied",
    "plugins_removed",
)


@dataclass(frozen=True)
class _DeploymentConfig:
    """Settings for a first deployment to one environment. URL columns are evaluated against the local install's row.

    ``folders`` lists the folders to copy. Those also in ``whole_folders`` are exempt from fleet-wide exclusions.
    """

    env: str
    old: Column
    new: Column
    url: Column
    folders: tuple[str, ...]
    whole_folders: tuple[str, ...]
    constants: Mapping[str, str]
    hidden_from_search: bool


def _find_undeployed_sites(fleet: Fleet, env: str) -> DataFrame:
    return with_connection(fleet.table("installs"), env).filter(~F.col("has_remote"))


def _build_new_installs(
    fleet: Fleet, sites: DataFrame, deployment: _DeploymentConfig
) -> DataFrame:
    overrides = {
        "env": F.lit(deployment.env),
        "reachable": F.lit(None).cast("boolean"),
        "remote_url": deployment.url,
        "subsite_urls": F.transform(
            "subsite_urls", lambda url: F.replace(url, deployment.old, deployment.new)
        ),
        "aliases": F.lit(None).cast("string"),
        "config": extensions.constant_list(deployment.constants),
        "extensions": extensions.without_plugins(
            F.col("extensions"), fleet.settings.unshipped_plugins
        ),
    }
    return sites.withColumns(overrides).select(*TABLES["installs"].columns)


def _drop_excluded_plugins(fleet: Fleet, files: DataFrame) -> DataFrame:
    plugin = F.substring_index(after_prefix(F.col("path"), paths.PLUGINS), "/", 1)
    return files.filter(~or_false(plugin.isin(list(fleet.settings.unshipped_plugins))))


def _select_files_to_deploy(
    fleet: Fleet, deployment: _DeploymentConfig, exclude_lists: ExcludeLists | None
) -> tuple[DataFrame, int | None]:
    """Return the local files to copy and a hash of the exclude lists. A site's list overrides the fleet-wide one."""
    path = F.col("path")
    local_files = fleet.table("file_listings", LOCAL).filter(
        starts_with_any(path, deployment.folders)
    )
    is_included = starts_with_any(path, deployment.whole_folders) | ~paths.has_segment(
        path, fleet.settings.deploy_excludes
    )
    if exclude_lists is None:
        return local_files.filter(is_included), None
    site_matchers = build_exclude_matchers(fleet.spark, exclude_lists)
    is_included = F.when(F.col("matchers").isNull(), is_included).otherwise(
        first_matching_exclude(path).isNull()
    )
    fingerprint = site_matchers.table.agg(
        F.bit_xor(F.xxhash64("site", "matchers"))
    ).first()[0]
    return (
        site_matchers.join(local_files, "left", ["path"])
        .filter(is_included)
        .drop("matchers"),
        fingerprint,
    )


def _deploy(
    fleet: Fleet,
    candidates: DataFrame,
    deployment: _DeploymentConfig,
    exclude_lists: ExcludeLists | None,
    **options: str | None,
) -> DataFrame:
    """Deploy the local installs in ``candidates`` and return per-site metrics."""
    env = deployment.env
    local_tables = fleet.databases(LOCAL)
    selected_files, excludes_fingerprint = _select_files_to_deploy(
        fleet, deployment, exclude_lists
    )
    removed_plugins = extensions.filter_installed_plugins(
        F.col("extensions"), sorted(fleet.settings.unshipped_plugins)
    )
    with fleet.run(
        "first_deploy", env=env, exclusions=excludes_fingerprint, **options
    ) as run:
        sites = run.save(
            "sites",
            with_totals(candidates, ["site"], count_rows_per_site(local_tables)),
        )
        replacements = Replacements(sites, deployment.old, deployment.new)
        incoming = replacements.apply(local_tables)
        if deployment.hidden_from_search:
            incoming["wp_options"] = disable_search_indexing(
                incoming["wp_options"], sites, local_tables["wp_options"]
            )

        files = run.save(
            "transfers", get_site_files(selected_files, replacements.sites)
        )
        existing_files = get_site_files(
            fleet.table("file_listings", env), replacements.sites
        )
        listing = apply_transfers(
            existing_files, _drop_excluded_plugins(fleet, files), env
        )
        file_stats = files.groupBy("site").agg(
            F.count("*").alias("files_copied"),
            sum_or_zero("size").alias("bytes_copied"),
        )

        expected = with_totals(
            sites.select(
                "site", "rows_expected", removed_plugins.alias("plugins_removed")
            ),
            ["site"],
            file_stats,
        )
        installs = _build_new_installs(fleet, sites, deployment)
        return replace_databases(
            run,
            env,
            replacements.sites,
            incoming,
            expected,
            file_listings=listing,
            installs=installs,
        )[1]


def _require_single_site(name: str, value: str | None, site: str | None) -> None:
    if value is not None and site is None:
        raise ValueError(f"{name} applies to a single site, so it needs site")


def first_deploy_staging(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    subdomain: str | None = None,
    exclude_lists: ExcludeLists | None = None,
) -> DataFrame:
    """Create a staging install for each site that lacks one, and report what was copied.

    The install gets the local database with its host rewritten, the uploads, themes and plugins, and staging
    constants. Search engine indexing is disabled, and development plugins are removed after copying.
    The site name is used as the staging subdomain; ``subdomain`` overrides it for a single ``site``.
    Sites in ``exclude_lists`` use their own exclusions (see :func:`deploy_exclusions`) instead of the fleet-wide ones.
    """
    _require_single_site("subdomain", subdomain, site)
    fleet = Fleet(spark, source, site)
    settings = fleet.settings
    target_subdomain = F.lit(subdomain) if subdomain else F.col("site")
    deployment = _DeploymentConfig(
        env=STAGE,
        old=site_host(F.col("site"), settings.local_domain),
        new=site_host(target_subdomain, settings.staging_domain),
        url=site_url(target_subdomain, settings.staging_domain),
        folders=(paths.UPLOADS, paths.THEMES, paths.MUST_USE_PLUGINS, paths.PLUGINS),
        whole_folders=(paths.UPLOADS,),
        constants=_STAGING_CONSTANTS,
        hidden_from_search=True,
    )
    report = _deploy(
        fleet,
        _find_undeployed_sites(fleet, STAGE),
        deployment,
        exclude_lists,
        subdomain=subdomain,
    )
    return report.filter("verified").select(
        "site", deployment.new.alias("target_host"), *_METRIC_COLUMNS
    )


def first_deploy_production(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    domain: str | None = None,
    exclude_lists: ExcludeLists | None = None,
) -> DataFrame:
    """Create a production install for each site that lacks one, under its live domain.

    The install gets the local database with its URL rewritten, the whole content folder and production
    constants. Sites without a live domain are skipped and reported as ``no_domain``. ``domain`` overrides the
    recorded live domain for a single ``site``.
    Sites in ``exclude_lists`` use their own exclusions (see :func:`deploy_exclusions`) instead of the fleet-wide ones.
    """
    _require_single_site("domain", domain, site)
    fleet = Fleet(spark, source, site)
    live_url = concat_strings("https://", blank_to_null(F.col("live_domain")))
    deployment = _DeploymentConfig(
        env=PROD,
        old=site_url(F.col("site"), fleet.settings.local_domain),
        new=live_url,
        url=live_url,
        folders=(paths.CONTENT,),
        whole_folders=(),
        constants=_SERVER_CONSTANTS,
        hidden_from_search=False,
    )
    candidates = _find_undeployed_sites(fleet, PROD).withColumn(
        "live_domain", F.coalesce(F.lit(domain), "live_domain")
    )
    report = _deploy(
        fleet,
        candidates.filter(live_url.isNotNull()),
        deployment,
        exclude_lists,
        domain=domain,
    )
    status = (
        F.when(live_url.isNull(), "no_domain")
        .when(F.col("verified"), "deployed")
        .otherwise(VERIFICATION_FAILED)
    )
    results = candidates.join(report.filter("verified"), "site", "left")
    return results.select(
        "site", status.alias("status"), live_url.alias("live_url"), *_METRIC_COLUMNS
    )
