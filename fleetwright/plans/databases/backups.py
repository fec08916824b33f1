"""Audit SQL dumps and restore backups."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.operators.dump_contents import OTHER_TABLE_METRICS, SOUND, DumpContents
from fleetwright.operators.ordered import first_row_per_group
from fleetwright.operators.skew import Lookup, build_site_lookup
from fleetwright.operators.tables import Tables, filter_by_sites, union_all
from fleetwright.plans.databases.imports import read_dump_folder
from fleetwright.settings import LOCAL
from fleetwright.sources.schemas import DATABASE_TABLES, INSTALL_KEYS, TABLES
from fleetwright.sources.workspace import Fleet, Source

_log = logging.getLogger(__name__)

RESTORED = "restored"
REFUSED = "refused"
UNTOUCHED = "untouched"
# The timestamp column of each table, and the password column that is excluded from all listings.
_DATE_COLUMNS = {
    "wp_posts": "post_date",
    "wp_users": "user_registered",
    "wp_actions": "scheduled_at",
}
_PASSWORD_COLUMN = "user_pass"


def _load_recorded_dumps(
    fleet: Fleet, backups: DataFrame, with_rows: bool = True
) -> DumpContents:
    lines = fleet.table("dump_lines").withColumn("part", F.lit(1))
    return DumpContents(
        backups.withColumn("parts", F.lit(1)), lines, with_rows=with_rows
    )


def audit_sql_dumps(
    spark: SparkSession,
    source: Source,
    *,
    dump_dir: str | None = None,
    env: str = LOCAL,
    site: str | None = None,
) -> DataFrame:
    """Report which SQL dumps are empty, truncated or malformed, and what each valid dump would load or skip.

    Audits the recorded backups or, with ``dump_dir``, the files that an import of that directory into ``env``
    would read. An import or restore accepts exactly the dumps reported as valid. No table is modified.
    """
    fleet = Fleet(spark, source, site)
    if dump_dir is None:
        contents = _load_recorded_dumps(fleet, fleet.table("backups"), with_rows=False)
    else:
        contents = read_dump_folder(fleet, dump_dir, env, with_rows=False)
    counts = (F.col(name).alias(name.removeprefix("wp_")) for name in DATABASE_TABLES)
    return contents.audit.select(
        "dump_id", *INSTALL_KEYS, "state", *counts, *OTHER_TABLE_METRICS
    )


def _restore_dumps(fleet: Fleet, dump_id: int | None) -> DataFrame:
    """Restore one recorded dump, or the latest per install, and return those installs with their ``origin``."""
    backups = fleet.table("backups")
    if dump_id is None:
        selected_backups = first_row_per_group(
            backups, INSTALL_KEYS, [F.desc("taken_at"), F.desc("dump_id")]
        )
    elif (selected_backups := backups.filter(F.col("dump_id") == dump_id)).isEmpty():
        raise ValueError(f"there is no backup {dump_id}")
    is_valid = F.col("state") == SOUND
    with fleet.run("restore_backup", dump_id=dump_id) as run:
        contents = _load_recorded_dumps(fleet, run.save("backups", selected_backups))
        report = run.save("report", contents.audit.drop("parts"))
        valid_dumps = report.filter(is_valid)
        restored = Lookup(valid_dumps.select(*INSTALL_KEYS), INSTALL_KEYS)
        sites = build_site_lookup(valid_dumps.select("site").distinct())
        current_tables = filter_by_sites(fleet.databases(), sites)
        tables = {
            name: restored.drop(current_tables[name], TABLES[name].key).unionByName(df)
            for name, df in contents.tables(valid_dumps).items()
        }
        run.stage(tables, sites=sites)
        if refused_count := report.filter(~is_valid).count():
            _log.warning(
                "%d installs keep their rows, as their dump is broken; see %s/report",
                refused_count,
                run.folder,
            )
    return report.select(
        *INSTALL_KEYS, F.when(is_valid, RESTORED).otherwise(REFUSED).alias("origin")
    )


def _restore_version(fleet: Fleet, version: int) -> DataFrame:
    """Restore the backup taken by the job that published ``version`` and return its installs with their ``origin``."""
    scope = next(iter(fleet.restore(version).values()))
    installs = union_all(
        df.select(*INSTALL_KEYS)
        for df in fleet.reopened().databases(scope.env).values()
    ).distinct()
    if scope.sites is not None:
        installs = installs.join(
            fleet.spark.read.schema("site STRING").parquet(scope.sites),
            "site",
            "left_semi",
        )
    return installs.withColumn("origin", F.lit(RESTORED))


def _build_row_listing(tables: Tables, origins: Lookup) -> DataFrame:
    def to_listing_schema(name: str, df: DataFrame) -> DataFrame:
        table = TABLES[name]
        int_columns = (
            F.col(column).cast("long")
            for column, dtype in table.own_columns.items()
            if dtype.endswith("INT")
        )
        return origins.join(df, "left", table.key).select(
            *INSTALL_KEYS,
            F.lit(name).alias("table_name"),
            F.col(table.key[-1]).cast("string").alias("row_key"),
            F.coalesce("origin", F.lit(UNTOUCHED)).alias("origin"),
            F.array(
                *(column for column in table.text_columns if column != _PASSWORD_COLUMN)
            ).alias("cells"),
            F.array(*int_columns).alias("numbers"),
            (
                F.col(_DATE_COLUMNS[name])
                if name in _DATE_COLUMNS
                else F.lit(None).cast("timestamp_ntz")
            ).alias("dated"),
        )

    return union_all(to_listing_schema(name, df) for name, df in tables.items())


def restore_backup(
    spark: SparkSession,
    source: Source,
    *,
    dump_id: int | None = None,
    version: int | None = None,
    site: str | None = None,
) -> DataFrame:
    """Roll back pulls, pushes, imports and table drops from their backups, then list the rows of the five tables.

    By default each install is restored from its latest recorded dump; ``dump_id`` selects a single dump. An
    install whose dump is invalid is refused and keeps its rows, with no fallback to an older dump. The run's
    ``report`` lists each dump's state and the other tables it contains.

    ``version`` instead restores the backup that a job in this workspace took before publishing that version;
    :func:`run_history` lists them. In both modes, installs outside the backup are unchanged. Each output row has
    its ``origin`` (``restored``, ``refused`` or ``untouched``) and its values, excluding passwords.
    """
    if version is not None and (dump_id is not None or site is not None):
        raise ValueError(
            "a version is restored as a whole, so it goes with neither dump_id nor site"
        )
    fleet = Fleet(spark, source, site)
    origins = (
        _restore_dumps(fleet, dump_id)
        if version is None
        else _restore_version(fleet, version)
    )
    return _build_row_listing(
        fleet.reopened().databases(), Lookup(origins, INSTALL_KEYS)
    )
