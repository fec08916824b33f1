"""List and select sites from the operator registries."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions import paths
from fleetwright.functions.text import or_false, valid_site_name
from fleetwright.operators import registry
from fleetwright.operators.skew import build_membership_lookup
from fleetwright.settings import LOCAL
from fleetwright.sources.delimited import read_tsv, to_tsv_lines
from fleetwright.sources.workspace import Fleet, Source

_COLUMNS = ("operator_id", "name", "transport", "path", "url", "scope")


def registry_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the registries into the site list used as input by all fleet jobs.

    The list is written as sorted TSV for other tools, then read back and returned.
    Malformed documents are written to ``quarantine`` in the run directory.
    """
    fleet = Fleet(spark, source)
    registries = fleet.table("registries")
    with fleet.run("registry_entries") as run:
        run.save("quarantine", registry.filter_malformed(registries))
        output_dir = run.save_text(
            "entries",
            to_tsv_lines(
                registry.parse_entries(registries).select(*_COLUMNS).orderBy(*_COLUMNS)
            ),
        )
    entries = read_tsv(spark, output_dir, _COLUMNS).withColumn(
        "operator_id", F.col("operator_id").cast("long")
    )
    return entries.select(*registry.ENTRY_KEYS, "transport", "path", "url")


def fleet_site_selection(
    spark: SparkSession,
    source: Source,
    *,
    only: tuple[str, ...] = (),
    exclude: tuple[str, ...] = ()
) -> DataFrame:
    """Preview the entries selected by each pair of ``only`` and ``exclude`` patterns.

    ``*`` matches any sequence of characters and ``?`` matches exactly one. Empty or missing patterns apply no filter.
    """
    selection_numbers = (
        F.when(registry.is_selected(F.col("name"), *patterns), number)
        for number, patterns in enumerate(
            zip_longest(only or [""], exclude, fillvalue=""), 1
        )
    )
    selection_no = F.explode(F.array_compact(F.array(*selection_numbers))).alias(
        "selection_no"
    )
    return registry.parse_entries(Fleet(spark, source).table("registries")).select(
        selection_no, *registry.ENTRY_KEYS
    )


def list_sites_by_transport(spark: SparkSession, source: Source) -> DataFrame:
    """List each operator's registered sites, grouped by transport, with location and scope."""
    return registry.members_by_transport(
        registry.parse_entries(Fleet(spark, source).table("registries"))
    )


def site_from_project_path(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the site from each project path in the registries and check that it is valid and installed."""
    fleet = Fleet(spark, source)
    folder = F.col("folder")
    projects = registry.explode_scopes(fleet.table("registries")).filter(
        folder.isNotNull()
    )
    project_sites = projects.select(
        "operator_id",
        folder,
        paths.site_root(folder).alias("site_root"),
        paths.site_name(folder).alias("site_name"),
        valid_site_name(paths.site_name(folder)).alias("valid_name"),
        paths.top_site(folder, fleet.settings.sites_root).alias("top_site"),
    )
    installs = fleet.table("installs", LOCAL).withColumnRenamed("site", "site_name")
    joined = build_membership_lookup(installs, ["site_name"], "installed").join(
        project_sites, "left"
    )
    return joined.withColumn("installed", or_false(F.col("installed")))
