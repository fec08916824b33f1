"""Import site databases from SQL dumps or directly from MySQL."""

import tomllib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.operators.dump_contents import (
    OTHER_TABLE_METRICS,
    SOUND,
    DumpContents,
    blocks_to_lines,
)
from fleetwright.operators.rewrite import with_noop_stats
from fleetwright.operators.skew import build_site_lookup
from fleetwright.operators.tables import count_rows_by_table
from fleetwright.plans.databases.replacement import (
    VERIFICATION_FAILED,
    replace_databases,
)
from fleetwright.settings import LOCAL
from fleetwright.sources import dumps
from fleetwright.sources.mysql import MySqlInstall
from fleetwright.sources.runs import VerificationError
from fleetwright.sources.schemas import DATABASE_TABLES, DEFAULT_PREFIX, INSTALL_KEYS
from fleetwright.sources.storage import materialize
from fleetwright.sources.workspace import Fleet, Source

IMPORTED = "imported"


def read_dump_folder(
    fleet: Fleet,
    dump_dir: str,
    env: str,
    prefix: str | None = None,
    with_rows: bool = True,
) -> DumpContents:
    """Read the dumps in ``dump_dir`` for import into ``env``. Without ``prefix``, infer each dump's table prefix."""
    installs = fleet.table("installs", env).select("site", "table_prefix")
    dump_files = dumps.list_dumps(fleet.spark, dump_dir, fleet.site)
    site_dumps = dumps.summarise_dump_files(dump_files).join(installs, "site", "left")
    site_dumps = site_dumps.withColumns(
        {"env": F.lit(env), "table_prefix": F.coalesce(F.lit(prefix), "table_prefix")}
    )
    lines = blocks_to_lines(dumps.read_dump_blocks(dump_files, dump_dir))
    return DumpContents(materialize(site_dumps), lines, prefix is None, with_rows)


def import_sql_dumps(
    spark: SparkSession,
    source: Source,
    *,
    dump_dir: str,
    env: str = LOCAL,
    prefix: str | None = None,
) -> DataFrame:
    """Overwrite site databases in one environment from their SQL dumps, and return a per-site report.

    An empty, truncated or malformed dump is rejected entirely, leaving that site's data unchanged. Target sites
    are backed up first, and the backup is restored if the import fails. Only the five core tables are loaded;
    the report lists the rest as ``other_tables``.

    A dump's table prefix is inferred as the one under which it creates the most core tables, with ties going to
    the install's prefix. An ambiguous dump is rejected as malformed unless ``prefix`` resolves the ambiguity.
    """
    fleet = Fleet(spark, source)
    is_valid = F.col("state") == SOUND
    with fleet.run(
        "import_sql_dumps", dump_dir=dump_dir, env=env, prefix=prefix
    ) as run:
        contents = read_dump_folder(fleet, dump_dir, env, prefix)
        audit = contents.audit.fillna(0, DATABASE_TABLES)
        validation = run.save(
            "validation",
            audit.withColumn("rows_expected", sum(map(F.col, DATABASE_TABLES))),
        )
        sites = build_site_lookup(validation.filter(is_valid))
        run.back_up(DATABASE_TABLES, env, sites)
        incoming = {
            name: with_noop_stats(df)
            for name, df in contents.tables(validation.filter(is_valid)).items()
        }
        _, report = replace_databases(run, env, sites, incoming, validation)
    status = (
        F.when(~is_valid, F.col("state"))
        .when(F.col("verified"), IMPORTED)
        .otherwise(VERIFICATION_FAILED)
    )
    count_columns = {"rows_imported": "rows_expected"} | {
        name: name for name in DATABASE_TABLES
    }
    imported_counts = (
        F.when(status == IMPORTED, F.col(column)).otherwise(0).alias(name)
        for name, column in count_columns.items()
    )
    return report.select(
        "site",
        status.alias("status"),
        "files",
        "dump_bytes",
        *imported_counts,
        *OTHER_TABLE_METRICS,
    )


def import_mysql_database(
    spark: SparkSession,
    source: Source,
    *,
    url: str,
    site: str,
    env: str,
    prefix: str = DEFAULT_PREFIX,
    login_file: str | None = None,
) -> DataFrame:
    """Refresh one install's tables and catalog from its MySQL database, and return row counts per table.

    ``url`` is a JDBC URL. ``login_file`` is a TOML file with ``user``, ``password`` and any other connection
    properties, which keeps credentials out of command lines and logs. The install is backed up first, and an
    empty database is rejected.
    """
    properties = (
        tomllib.loads(Path(login_file).read_text(encoding="utf-8"))
        if login_file
        else {}
    )
    install = MySqlInstall(
        site, env, url, {name: str(value) for name, value in properties.items()}, prefix
    )
    tables = {name: install.table(spark, name) for name in DATABASE_TABLES}
    with Fleet(spark, source, site).run(
        "import_mysql_database", url=url, env=env, prefix=prefix
    ) as run:
        run.back_up([*tables, "table_stats"], env)
        written = run.stage(tables | {"table_stats": install.table_stats(spark)}, env)
        if all(written[name].isEmpty() for name in tables):
            raise VerificationError(f"the {env} database of {site} is empty")
        return run.save(
            "report", count_rows_by_table(written, INSTALL_KEYS, "rows_imported")
        )
