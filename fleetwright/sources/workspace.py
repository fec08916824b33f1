"""The fleet's tables: an immutable snapshot plus the changes that jobs have published since."""

import logging
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.operators.skew import Lookup
from fleetwright.operators.tables import Tables
from fleetwright.settings import Settings
from fleetwright.sources import storage
from fleetwright.sources.runs import Run
from fleetwright.sources.schemas import DATABASE_TABLES, MAINTAINED_TABLES, TABLES
from fleetwright.sources.versions import TableChange, Version

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """The storage locations of a fleet's data.

    ``data_dir`` holds the snapshot, one ``<table>.parquet`` file or folder per table. ``work_dir`` holds
    job output, and jobs that share it build on each other's changes. If it is unset, each job writes to a
    new folder under ``spark.checkpoint.dir``.
    """

    data_dir: str
    work_dir: str | None = None
    settings: Settings = field(default_factory=Settings)


# Every job accepts either a workspace or the path to a snapshot.
Source = Workspace | str | os.PathLike


class Fleet:
    """The tables of a workspace, for all sites or for one ``site``.

    Reads are pinned to the latest version at construction time, or to an earlier ``version``. Version 0 is the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        site: str | None = None,
        version: int | None = None,
    ) -> None:
        self.spark, self.site = spark, site
        self.workspace = (
            source if isinstance(source, Workspace) else Workspace(os.fspath(source))
        )
        self.settings = self.workspace.settings
        self.version = Version.read(spark, self.workspace.work_dir, version)
        self._site_lists: dict[str, Lookup] = {}

    @cached_property
    def work_dir(self) -> str:
        """The root folder for all of this fleet's output."""
        return self.workspace.work_dir or storage.new_temp_path(self.spark, "work")

    def reopened(self) -> "Fleet":
        """Return the same fleet at the latest published version."""
        return Fleet(
            self.spark,
            Workspace(self.workspace.data_dir, self.work_dir, self.settings),
            self.site,
        )

    def table(
        self, name: str, env: str | None = None, every_site: bool = False
    ) -> DataFrame:
        """Read the current rows of a table, optionally filtered to one environment."""
        read_parquet = self.spark.read.schema(TABLES[name].ddl).parquet
        changes = self.version.changes(name, env)
        if changes and changes[0].covers(env):
            df = read_parquet(*changes.pop(0).folders)
        else:
            df = (
                read_parquet()
                if name in MAINTAINED_TABLES
                else read_parquet(f"{self.workspace.data_dir}/{name}.parquet")
            )
        for change in changes:
            df = self._without(change, df, name).unionByName(
                read_parquet(*change.folders)
            )
        if env is not None:
            df = df.filter(F.col("env") == env)
        if self.site is not None and not every_site and "site" in TABLES[name].columns:
            df = df.filter(F.col("site") == self.site)
        # Restore the schema's column order, since Spark puts partition columns last.
        return df.select(*TABLES[name].columns)

    def tables(self, names: Iterable[str], env: str | None = None) -> Tables:
        """Read several tables, keyed by name."""
        return {name: self.table(name, env) for name in names}

    def databases(self, env: str | None = None) -> Tables:
        """Read the five tables that make up the installs' databases."""
        return self.tables(DATABASE_TABLES, env)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a snapshot table as a stream that picks up newly added files."""
        reader = self.spark.readStream.schema(TABLES[name].ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the table can be either a single file or a folder.
        return reader.parquet(f"{self.workspace.data_dir}/{{{name}.parquet}}")

    def run(self, job: str, **options: object) -> "Run":
        """Start a run of ``job``, or resume an interrupted run with the same input and options."""
        return Run(self, job, options)

    def restore(self, version: int) -> Mapping[str, TableChange]:
        """Restore the backup taken by the job that published ``version``, and return the change for each table."""
        backup = Version.read(self.spark, self.work_dir, version).backup
        if not backup:
            raise ValueError(f"version {version} has no backup")
        self.publish(f"restore the backup of version {version}", backup)
        return backup

    def publish(
        self,
        reason: str,
        changes: Mapping[str, TableChange],
        backup: Mapping[str, TableChange] | None = None,
    ) -> int:
        """Atomically commit one change to each named table, and return the new version number."""
        version = self.version.followed_by(reason, changes, backup or {})
        version.write(self.spark, self.work_dir)
        _log.info("published version %d", version.number)
        return version.number

    def _without(self, change: TableChange, df: DataFrame, name: str) -> DataFrame:
        if change.sites is None:
            return df.filter(F.col("env") != change.env)
        if change.sites not in self._site_lists:
            sites_df = self.spark.read.schema("site STRING").parquet(change.sites)
            replaced_keys_df = (
                sites_df.withColumn("env", F.lit(change.env))
                if change.env
                else sites_df
            )
            self._site_lists[change.sites] = Lookup.of_stored(
                replaced_keys_df, replaced_keys_df.columns
            )
        return self._site_lists[change.sites].drop(df, TABLES[name].key)
