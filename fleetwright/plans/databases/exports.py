"""Dated exports of site databases, as Parquet or as SQL dumps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.numbers import or_zero
from fleetwright.functions.text import or_false, concat_strings
from fleetwright.operators.skew import build_site_lookup
from fleetwright.operators.tables import (
    Tables,
    explode_table_names,
    filter_by_sites,
    count_rows_by_table,
    with_totals,
)
from fleetwright.settings import PROD
from fleetwright.sources import dumps, storage
from fleetwright.sources.file_trees import write_files
from fleetwright.sources.runs import Run, VerificationError
from fleetwright.sources.schemas import DATABASE_TABLES, TABLES
from fleetwright.sources.workspace import Fleet, Source

EXPORTED = "exported"


def _plan_export(run: Run, env: str) -> tuple[DataFrame, Tables]:
    """Return the export plan (``status`` and ``rows_expected`` per install and table) and the rows to export."""
    tables = run.fleet.databases(env)
    counts_by_table = F.map_from_entries(F.collect_list(F.struct("table_name", "rows")))
    counts = (
        count_rows_by_table(tables, ["site"], "rows")
        .groupBy("site")
        .agg(counts_by_table.alias("rows"))
    )
    status = (
        F.when(~or_false(F.col("reachable")), "unreachable")
        .when(F.col("rows").isNull(), "empty")
        .otherwise(EXPORTED)
    )
    rows_expected = or_zero(
        F.when(status == EXPORTED, F.try_element_at("rows", F.col("table_name")))
    )
    install_tables = explode_table_names(
        run.fleet.table("installs", env).join(counts, "site", "left"), tables
    )
    plan = run.save(
        "plan",
        install_tables.select(
            "site",
            "table_name",
            status.alias("status"),
            rows_expected.alias("rows_expected"),
        ),
    )
    return plan, filter_by_sites(
        tables,
        build_site_lookup(
            plan.filter(F.col("status") == EXPORTED).select("site").distinct()
        ),
    )


def _manifest_dir(fleet: Fleet, day: date) -> str:
    return f"{fleet.work_dir}/exports/{day:%Y-%m-%d}"


def export_production_db(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Write a dated Parquet export of every production database, verify it and return its manifest.

    Each file is sorted by site, so predicate pushdown lets :func:`read_export` skip most other sites' data.
    The manifest is written last and nothing is overwritten, so an export that was interrupted, or that found a
    site empty, never supersedes a completed one.
    """
    fleet = Fleet(spark, source, site)
    day = fleet.settings.as_of.date()
    subdir = f"export-{day}/"
    with fleet.run("export_production_db") as run:
        plan, tables = _plan_export(run, PROD)
        written = run.save_all(
            {name: df.sortWithinPartitions("site") for name, df in tables.items()},
            subdir,
        )
        written_counts = count_rows_by_table(written, ["site"], "rows_written")
        verification = run.save(
            "verification", with_totals(plan, ["site", "table_name"], written_counts)
        )
        if mismatch := verification.filter(
            F.col("rows_written") != F.col("rows_expected")
        ).first():
            raise VerificationError(
                f"the export of {mismatch.table_name} for {mismatch.site} is incomplete"
            )
        export_name = concat_strings(F.col("site"), f"-{day}").alias("export_name")
        manifest = verification.select(
            "site", "table_name", export_name, "status", "rows_written"
        )
        metadata_columns = {
            "folder": F.lit(f"{run.folder}/{subdir}"),
            "finished_at": F.current_timestamp(),
        }
        storage.write_once(
            manifest.withColumns(metadata_columns),
            f"{_manifest_dir(fleet, day)}/{run.name}",
        )
    return manifest


def read_export(spark: SparkSession, source: Source, site: str, day: date) -> Tables:
    """Read a site's five tables from the latest completed export for ``day`` that includes the site."""
    manifests = storage.list_committed_outputs(
        spark, f"{_manifest_dir(Fleet(spark, source), day)}/*"
    ).values()
    includes_site = (F.col("site") == site) & (F.col("status") == EXPORTED)
    latest = (
        manifests
        and spark.read.parquet(*manifests)
        .filter(includes_site)
        .orderBy(F.desc("finished_at"))
        .first()
    )
    if not latest:
        raise FileNotFoundError(f"no finished export of {site} on {day}")
    table_paths = {
        name: storage.find_committed_output(spark, latest.folder + name)
        for name in DATABASE_TABLES
    }
    exported = {
        name: spark.read.schema(TABLES[name].ddl).parquet(path)
        for name, path in table_paths.items()
    }
    return {name: df.filter(F.col("site") == site) for name, df in exported.items()}


def export_sql_dumps(
    spark: SparkSession, source: Source, *, env: str = PROD, site: str | None = None
) -> DataFrame:
    """Write each database in an environment as a SQL dump, and report the files per site.

    Dumps are written to ``dumps`` in the run folder. Unreachable and empty installs are skipped.
    """
    with Fleet(spark, source, site).run("export_sql_dumps", env=env) as run:
        plan, tables = _plan_export(run, env)
        sites = plan.groupBy("site", "status").agg(
            F.sum("rows_expected").alias("rows_dumped")
        )
        chunks = dumps.build_dump_chunks(
            tables, sites.filter(F.col("status") == EXPORTED)
        )
        dump_dir = storage.write_if_absent(
            spark, f"{run.folder}/dumps", lambda path: write_files(chunks, path)
        )
        file_stats = dumps.summarise_dump_files(
            dumps.list_dumps(spark, dump_dir)
        ).select("site", "files", "dump_bytes")
        return run.save("manifest", with_totals(sites, ["site"], file_stats))
