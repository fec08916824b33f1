"""Find and replace URLs in site databases, and validate serialized values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.lists import or_empty
from fleetwright.functions.numbers import or_zero
from fleetwright.functions.serialized import (
    announces_length,
    holds_object,
    is_well_formed,
)
from fleetwright.functions.urls import site_url
from fleetwright.operators.options import get_site_urls
from fleetwright.operators.rewrite import (
    CHANGES,
    Replacements,
    count_cross_env_urls,
    replace_in_table,
    warn_objects_rewritten_as_text,
)
from fleetwright.operators.tables import union_all
from fleetwright.settings import LOCAL, PROD
from fleetwright.sources.schemas import DATABASE_TABLES, INSTALL_KEYS
from fleetwright.sources.workspace import Fleet, Source

_SITE_TABLES = (*DATABASE_TABLES, "plugin_records")
# Tables containing serialized values, mapped to their id, name and value columns.
_VALUE_COLUMNS = {
    "wp_postmeta": ("meta_id", "meta_key", "meta_value"),
    "wp_options": ("option_id", "option_name", "option_value"),
}


def _prod_to_local_replacements(fleet: Fleet) -> Replacements:
    local_url = site_url(F.col("site"), fleet.settings.local_domain)
    # Rebalance to avoid small files: the scan produces many partitions with only a few rows each.
    urls = get_site_urls(fleet.table("wp_options", PROD)).hint("rebalance")
    return Replacements(
        urls, F.col("url"), local_url, fleet.settings.serialized_objects
    )


def search_replace_report(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Count the matches a site URL rewrite would replace in each text column of each production table."""
    fleet = Fleet(spark, source, site)
    return _prod_to_local_replacements(fleet).report(fleet.databases(PROD))


def search_replace_serialized(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Rewrite the production URL to the local one in all post metadata, and return the changed values.

    The full metadata table, including unchanged rows, is written to ``wp_postmeta`` in the run folder. This
    copy is for local use and does not replace the production rows.
    """
    fleet = Fleet(spark, source, site)
    replacements = _prod_to_local_replacements(fleet)
    rewritten = replacements.apply_marked(
        "wp_postmeta", fleet.table("wp_postmeta"), "meta_value", F.col("env") == PROD
    )
    with fleet.run("search_replace_serialized") as run:
        changed = run.save("wp_postmeta", rewritten).filter("rewritten")
    if not fleet.settings.serialized_objects:
        warn_objects_rewritten_as_text(
            changed.filter(holds_object(F.col("meta_value"))).count()
        )
    return changed.select(
        "site", "meta_id", "serialized", F.col("meta_value").alias("new_value")
    )


def search_replace(
    spark: SparkSession,
    source: Source,
    *,
    old: str,
    new: str,
    env: str = LOCAL,
    site: str | None = None,
    tables: tuple[str, ...] = _SITE_TABLES,
    dry_run: bool = False,
) -> DataFrame:
    """Replace a literal string across an environment's tables without corrupting serialized values or objects.

    The tables are backed up first. If option names collide within an install, the option that already had the
    name is kept, or else the one whose original name sorts first. Returns, per site, table and column, the number
    of changed ``cells``, the number of ``replacements`` and a ``checksum`` (the sum of the new values' CRC-32s).
    """
    if not old:
        raise ValueError("the text to search for must not be empty")
    if not tables or not set(tables) <= set(_SITE_TABLES):
        raise ValueError(f"the tables must be some of {', '.join(_SITE_TABLES)}")
    fleet = Fleet(spark, source, site)
    literals = F.lit(old), F.lit(new)
    rewritten = {
        name: replace_in_table(name, fleet.table(name, env), *literals, itemised=True)
        for name in tables
    }
    if not dry_run:
        with fleet.run(
            "search_replace", old=old, new=new, env=env, tables=tables
        ) as run:
            run.back_up(tables, env)
            rewritten = run.stage(rewritten, env)
    changes = union_all(
        df.select("site", F.lit(name).alias("table_name"), F.inline(CHANGES))
        for name, df in rewritten.items()
    )
    return changes.groupBy("site", "table_name", "column_name").agg(
        F.count("*").alias("cells"),
        F.sum("replacements").alias("replacements"),
        F.sum("checksum").alias("checksum"),
    )


def damaged_serialized_values(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Quarantine serialized values with invalid lengths or element counts, and return totals per table."""
    fleet = Fleet(spark, source, site)
    group_keys = [*INSTALL_KEYS, "table_name"]
    values = union_all(
        fleet.table(name)
        .select(*INSTALL_KEYS, F.lit(name), *columns)
        .toDF(*group_keys, "row_id", "name", "value")
        for name, columns in _VALUE_COLUMNS.items()
    )
    value = F.col("value")
    include_objects = fleet.settings.serialized_objects
    candidates = values.filter(announces_length(value, include_objects))
    with fleet.run("damaged_serialized_values") as run:
        quarantined = run.save(
            "quarantine", candidates.filter(~is_well_formed(value, include_objects))
        )
    quarantine_stats = quarantined.groupBy(group_keys).agg(
        F.count("*").alias("damaged"),
        F.sort_array(F.collect_set("name")).alias("damaged_names"),
    )
    return (
        candidates.groupBy(group_keys)
        .agg(F.count("*").alias("checked"))
        .join(quarantine_stats, group_keys, "left")
        .withColumns(
            {
                "damaged": or_zero("damaged"),
                "damaged_names": or_empty(F.col("damaged_names")),
            }
        )
    )


def foreign_url_leftovers(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Find leftover URLs from a site's other environments, including JSON-escaped ones that rewrites miss."""
    return count_cross_env_urls(Fleet(spark, source, site).databases())
