"""Register and unregister sites in the operator registries.

Only the affected entries are modified; the rest of each document is preserved. Unchanged and malformed
documents are preserved byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.lists import or_empty
from fleetwright.functions.text import concat_strings
from fleetwright.functions.urls import endpoint_url, host_slug
from fleetwright.operators import registry
from fleetwright.operators.tables import with_totals
from fleetwright.settings import LOCAL, PROD, STAGE
from fleetwright.sources.runs import Run
from fleetwright.sources.workspace import Fleet, Source


def _register(
    run: Run, requests: DataFrame, order_by: list[str], definition: Column
) -> DataFrame:
    registries = run.fleet.table("registries")
    report = run.save(
        "report",
        registry.resolve_requests(requests, registries, order_by).drop("refusal"),
    )
    added = report.filter(F.col("outcome") == "added").withColumn(
        "definition", definition
    )
    run.stage({"registries": registry.add_servers(registries, added)})
    return report


def register_local_sites(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    subsite_url: str | None = None,
    suffix: str | None = None,
) -> DataFrame:
    """Add each local site and its subsites to its operator's registry and return the outcome of each request.

    A subsite's name ends with the first label of its hostname, so subdirectory subsites on the same host
    collide. To resolve a collision, pass the affected ``subsite_url`` with a unique ``suffix``.
    """
    if (subsite_url is None) != (not suffix):
        raise ValueError("subsite_url and suffix must be given together")
    fleet = Fleet(spark, source, site)
    url = F.col("url")
    is_main = F.col("subsite_no") == 0
    urls = F.concat(
        F.array(F.lit(None).cast("string")), or_empty(F.col("subsite_urls"))
    )
    slug = F.when(url == subsite_url, suffix).otherwise(host_slug(url))
    name = concat_strings(
        registry.ENTRY_PREFIX,
        F.col("site"),
        F.when(is_main, "").otherwise(concat_strings("-", slug)),
    )
    requests = (
        fleet.table("installs", LOCAL)
        .select("site", "operator_id", F.posexplode(urls).alias("subsite_no", "url"))
        .select("site", "subsite_no", "operator_id", url, name.alias("name"))
        .withColumn("refusal", F.when(F.col("name").isNull(), "no_slug"))
    )
    definition = registry.local_server_definition(
        concat_strings(f"{fleet.settings.sites_root}/", F.col("site")), url
    )
    with fleet.run(
        "register_local_sites", subsite_url=subsite_url, suffix=suffix
    ) as run:
        return _register(run, requests, ["site", "subsite_no"], definition)


def register_remote_sites(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Add every production and staging install to its operator's registry as a proxy entry.

    Entries reference credentials by environment variable name, so the job never handles passwords.
    """
    fleet = Fleet(spark, source, site)
    env_suffix = F.when(F.col("env") == PROD, "-live").otherwise("-staging")
    requests = (
        fleet.table("installs")
        .filter(F.col("env").isin(PROD, STAGE))
        .select(
            "site",
            "env",
            "operator_id",
            concat_strings(registry.ENTRY_PREFIX, F.col("site"), env_suffix).alias(
                "name"
            ),
            endpoint_url(F.col("remote_url")).alias("endpoint"),
        )
        .withColumn("refusal", F.when(F.col("endpoint").isNull(), "no_url"))
    )
    with fleet.run("register_remote_sites") as run:
        return _register(
            run,
            requests,
            ["site", "env"],
            registry.proxy_server_definition(F.col("endpoint")),
        )


def _unregister(run: Run, entries_to_remove: DataFrame) -> DataFrame:
    registries = run.fleet.table("registries")
    removed = run.save(
        "removed", entries_to_remove.select(*registry.ENTRY_KEYS, "folder")
    )
    updated_registries = run.stage(
        {"registries": registry.remove_servers(registries, removed)}
    )["registries"]
    removed_names = removed.groupBy("operator_id").agg(
        F.sort_array(F.collect_list("name")).alias("removed")
    )
    remaining_counts = (
        registry.servers(updated_registries)
        .groupBy("operator_id")
        .agg(
            F.count_if("is_entry").alias("entries_left"),
            F.count_if(~F.col("is_entry")).alias("other_servers"),
        )
    )
    operators = (
        updated_registries.select(
            "operator_id", registry.is_well_formed().alias("readable")
        )
        .join(removed_names, "operator_id", "left")
        .withColumn("removed", or_empty(F.col("removed")))
    )
    return with_totals(operators, ["operator_id"], remaining_counts)


def unregister_dead_sites(spark: SparkSession, source: Source) -> DataFrame:
    """Remove local entries whose path matches no install and report the remaining counts per operator."""
    fleet = Fleet(spark, source)
    local_entries = registry.parse_entries(fleet.table("registries")).filter(
        F.col("transport") == registry.LOCAL_TRANSPORT
    )
    resolved = registry.with_local_installs(
        local_entries, fleet.table("installs", LOCAL), fleet.settings.sites_root
    )
    with fleet.run("unregister_dead_sites") as run:
        return _unregister(run, resolved.filter(F.col("site").isNull()))


def unregister_site(spark: SparkSession, source: Source, *, site: str) -> DataFrame:
    """Remove the entry named after ``site`` from every scope of every registry. A missing entry is not an error."""
    fleet = Fleet(spark, source)
    matching_entries = registry.servers(fleet.table("registries")).filter(
        F.col("name") == registry.ENTRY_PREFIX + site
    )
    with fleet.run("unregister_site", site=site) as run:
        return _unregister(run, matching_entries)
