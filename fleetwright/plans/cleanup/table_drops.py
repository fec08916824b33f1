"""List tables by size and safety level, and drop or truncate those that a local copy does not need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.lists import or_empty
from fleetwright.functions.numbers import MEGABYTES_TYPE, or_zero, shorten, thousands
from fleetwright.functions.text import concat_strings, or_default
from fleetwright.functions.times import iso_utc
from fleetwright.operators import catalog
from fleetwright.operators.tables import with_totals
from fleetwright.settings import LOCAL
from fleetwright.sources.delimited import to_tsv_lines
from fleetwright.sources.schemas import INSTALL_KEYS
from fleetwright.sources.workspace import Fleet, Source


def largest_tables(
    spark: SparkSession, source: Source, *, site: str | None = None, count: int = 5
) -> DataFrame:
    """Return the largest tables of every install."""
    return catalog.largest(Fleet(spark, source, site).table("table_stats"), count)


def table_safety_listing(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """List every install's tables, numbered by descending size and classified by how safe they are to drop.

    The ``selection`` argument of :func:`drop_safe_tables` refers to these table numbers.
    """
    fleet = Fleet(spark, source, site)
    return catalog.numbered_tables(
        fleet.table("table_stats"), fleet.table("installs")
    ).select(
        *INSTALL_KEYS,
        "table_name",
        "table_no",
        shorten(F.col("table_name")).alias("display_name"),
        "size_mb",
        thousands(or_zero("table_rows")).alias("rows_text"),
        or_default(F.col("engine"), "Unknown").alias("engine"),
        "safety",
    )


def drop_tables_preview(
    spark: SparkSession,
    source: Source,
    *,
    selection: str = catalog.ALL_SAFE,
    site: str | None = None,
) -> DataFrame:
    """Summarise the local tables selected for dropping: the count per safety level and their size."""
    fleet = Fleet(spark, source, site)
    installs = fleet.table("installs", LOCAL)
    selected = catalog.select_tables(
        fleet.table("table_stats", LOCAL), installs, selection
    )
    return with_totals(
        installs.select(*INSTALL_KEYS),
        INSTALL_KEYS,
        catalog.selection_summary(selected),
    ).drop("env")


def drop_safe_tables(
    spark: SparkSession,
    source: Source,
    *,
    selection: str = catalog.ALL_SAFE,
    site: str | None = None,
    dry_run: bool = False,
    allow_danger: bool = False,
) -> DataFrame:
    """Back up each local database's catalog, drop the selected tables from it and report the space freed.

    ``selection`` is ``safe`` for all tables classified as safe, or table numbers such as ``1,3``. Core tables are
    refused unless ``allow_danger`` is set. The run directory contains the plan and a log of the dropped tables.
    """
    fleet = Fleet(spark, source, site)
    stats = fleet.table("table_stats", LOCAL)
    installs = fleet.table("installs", LOCAL)
    plan = catalog.drop_plan(
        catalog.select_tables(stats, installs, selection), allow_danger
    )
    is_dropped = F.col("outcome") == "dropped"
    if not dry_run:
        with fleet.run(
            "drop_tables", selection=selection, allow_danger=allow_danger
        ) as run:
            run.back_up(["table_stats"], LOCAL)
            plan = run.save("plan", plan)
            run.stage(
                {"table_stats": catalog.without_tables(stats, plan.filter(is_dropped))},
                LOCAL,
            )
            size = concat_strings(F.col("size_mb").cast("string"), " MB").alias("size")
            dropped_at = F.lit(iso_utc(fleet.settings.as_of)).alias("dropped_at")
            run.save_text(
                "log",
                to_tsv_lines(
                    plan.filter(is_dropped).select(
                        dropped_at, "site", "table_name", size
                    )
                ),
            )

    drop_summary = (
        plan.filter(is_dropped)
        .groupBy(*INSTALL_KEYS)
        .agg(
            F.sort_array(F.collect_list("table_name")).alias("names"),
            F.sum("size_mb").alias("freed_mb"),
        )
    )
    dropped_names = or_empty(F.col("names"))
    return (
        with_totals(
            installs.select(*INSTALL_KEYS),
            INSTALL_KEYS,
            catalog.base_table_counts(stats, "tables"),
        )
        .join(drop_summary, list(INSTALL_KEYS), "left")
        .select(
            "site",
            dropped_names.alias("dropped"),
            (F.col("tables") - F.size(dropped_names)).alias("tables_left"),
            or_zero("freed_mb").cast(MEGABYTES_TYPE).alias("freed_mb"),
        )
    )


def truncate_plugin_tables(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Truncate five large plugin tables in every local database's catalog. A missing table is not an error."""
    fleet = Fleet(spark, source, site)
    stats = fleet.table("table_stats", LOCAL)
    with fleet.run("truncate_plugin_tables") as run:
        plan = run.save(
            "report", catalog.truncation_plan(stats, fleet.table("installs", LOCAL))
        )
        run.stage({"table_stats": catalog.apply_truncation(stats, plan)}, LOCAL)
    return plan.drop("env")
