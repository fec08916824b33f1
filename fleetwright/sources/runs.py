"""Job runs and their outputs, backups and staged tables.

Each run writes to its own directory::

    <work_dir>/runs/<version>-<job>-<time>-<options>-<n>/{backup-<time>,tables,...,run.json}

A run backs up and writes only the installs it changes, so a single-site job avoids the cost of rewriting the
whole fleet.
"""

import hashlib
import json
import logging
from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.operators.skew import Lookup
from fleetwright.operators.tables import Tables, filter_by_sites
from fleetwright.sources import storage
from fleetwright.sources.schemas import TABLES
from fleetwright.sources.versions import TableChange

if TYPE_CHECKING:
    from fleetwright.sources.workspace import Fleet

_log = logging.getLogger(__name__)

# Each change to a subset of sites adds one broadcast join on read. After this many, the table is fully rewritten.
_MAX_PARTIAL_CHANGES = 8

_RUN_METADATA_FILE = "run.json"
_RUN_METADATA_DDL = "ended_at STRING, job STRING, site STRING, outcome STRING, version INT, has_backup BOOLEAN, run STRING"


class VerificationError(RuntimeError):
    """Raised when the data a job reads back differs from what it intended to write."""


def read_finished_runs(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return one metadata row for each run in ``work_dir`` that has ended."""
    return spark.read.schema(_RUN_METADATA_DDL).json(
        storage.find(spark, f"{work_dir}/runs/*/{_RUN_METADATA_FILE}")
    )


class Run:
    """Context manager for a single job run.

    Staged tables are published on successful exit. If the block fails after a backup was taken, the backup is
    restored instead. If the process is killed, nothing is published: the tables still match the backup, and a
    restart reuses that backup and all other completed outputs.
    """

    def __init__(self, fleet: "Fleet", job: str, options: Mapping[str, object]) -> None:
        run_key = repr(
            (
                fleet.workspace.data_dir,
                fleet.settings,
                fleet.site,
                sorted(options.items()),
            )
        )
        digest = hashlib.sha256(run_key.encode()).hexdigest()[:12]
        run_prefix = f"{fleet.version.number:06d}-{job}-{fleet.settings.stamp}-{digest}"
        # A run that has ended is never resumed, because rows may have been added to the snapshot since.
        ended_runs = storage.find(
            fleet.spark, f"{fleet.work_dir}/runs/{run_prefix}-*/{_RUN_METADATA_FILE}"
        )
        self.fleet = fleet
        self.job = job
        self.name = f"{run_prefix}-{len(ended_runs) + 1:03d}"
        self.folder = f"{fleet.work_dir}/runs/{self.name}"
        self._staged: dict[str, TableChange] = {}
        self._backup: dict[str, TableChange] = {}
        self._site_list_numbers = count(1)

    def __enter__(self) -> "Run":
        _log.info("writing to %s", self.folder)
        return self

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if error is None:
            self._end(
                "finished",
                (
                    self.fleet.publish(self.name, self._staged, self._backup)
                    if self._staged
                    else None
                ),
            )
        elif isinstance(error, Exception) and self._backup:
            _log.warning(
                "%s failed; restoring the tables as they were before it", self.name
            )
            self._end(
                "restored",
                self.fleet.publish(
                    f"restore after the failure of {self.name}", self._backup
                ),
            )
        elif isinstance(error, VerificationError):
            self._end("refused", None)

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write one run output as Parquet and read it back."""
        return self._read(
            storage.write_once(df, f"{self.folder}/{name}", "parquet", *partition_by),
            df,
        )

    def save_all(self, outputs: Mapping[str, DataFrame], below: str = "") -> Tables:
        """Write independent outputs in parallel and read them back."""
        return {
            name: self._read(path, outputs[name])
            for name, path in self._write(outputs, below).items()
        }

    def save_text(self, name: str, lines: DataFrame) -> str:
        """Write a single string column as text files and return the output directory."""
        return storage.write_once(lines, f"{self.folder}/{name}", "text")

    def back_up(
        self, table_names: Iterable[str], env: str, sites: Lookup | None = None
    ) -> None:
        """Write a timestamped backup of the rows for ``sites`` in ``env``, along with the site list."""
        tables = filter_by_sites(self.fleet.tables(table_names, env), sites)
        self._backup |= self._write_changes(
            tables, f"backup-{self.fleet.settings.stamp}/", env, self._scope(sites)
        )

    def stage(
        self,
        tables: Mapping[str, DataFrame],
        env: str | None = None,
        sites: Lookup | None = None,
        below: str = "",
    ) -> Tables:
        """Stage rows to overwrite those of ``sites`` in ``env`` when the run ends, and read them back.

        ``sites`` defaults to all sites the fleet was opened for. Other sites' rows are not rewritten unless
        filtering out the replaced rows would make reads too expensive. Staging a table again under a different
        ``below`` path prefix supersedes its previously staged data.
        """
        if all("site" in TABLES[name].columns for name in tables):
            sites = self._scope(sites)
        changes = self._write_changes(tables, f"{below}tables/", env, sites)
        if sites is not None:
            unchanged_rows = {
                name: sites.drop(
                    self.fleet.table(name, env, every_site=True), TABLES[name].key
                )
                for name in tables
                if not sites.fits_broadcast or self._is_fragmented(name, env)
            }
            for name, path in self._write(unchanged_rows, f"{below}unchanged/").items():
                changes[name] = TableChange([*changes[name].folders, path], env)
        self._staged |= changes
        return {
            name: self._read(changes[name].folders[0], df)
            for name, df in tables.items()
        }

    def _end(self, outcome: str, version: int | None) -> None:
        metadata = {
            "ended_at": datetime.now(UTC).isoformat(),
            "job": self.job,
            "site": self.fleet.site,
            "outcome": outcome,
            "version": version,
            "has_backup": outcome == "finished" and bool(self._backup),
            "run": self.name,
        }
        # An identical concurrent run may have ended first.
        with suppress(FileExistsError):
            storage.create_metadata_file(
                self.fleet.spark,
                f"{self.folder}/{_RUN_METADATA_FILE}",
                json.dumps(metadata),
            )

    def _is_fragmented(self, name: str, env: str | None) -> bool:
        changes = self.fleet.version.changes(name, env)
        return (
            sum(change.sites is not None for change in changes) >= _MAX_PARTIAL_CHANGES
        )

    def _scope(self, sites: Lookup | None) -> Lookup | None:
        if sites is not None or self.fleet.site is None:
            return sites
        site_df = self.fleet.spark.range(1, numPartitions=1).select(
            F.lit(self.fleet.site).alias("site")
        )
        return Lookup(
            site_df, ["site"], size=len(self.fleet.site.encode()), bounded=True
        )

    def _write_changes(
        self,
        tables: Mapping[str, DataFrame],
        below: str,
        env: str | None,
        sites: Lookup | None,
    ) -> dict[str, TableChange]:
        site_list_name = f"sites-{next(self._site_list_numbers)}"
        site_list_output = (
            {} if sites is None else {site_list_name: sites.table.select("site")}
        )
        paths = self._write({**tables, **site_list_output}, below)
        return {
            name: TableChange([paths[name]], env, paths.get(site_list_name))
            for name in tables
        }

    def _write(self, outputs: Mapping[str, DataFrame], below: str) -> dict[str, str]:
        write_tasks = {
            name: partial(storage.write_once, df, f"{self.folder}/{below}{name}")
            for name, df in outputs.items()
        }
        return storage.run_in_parallel(self.fleet.spark, write_tasks)

    def _read(self, path: str, reference_df: DataFrame) -> DataFrame:
        return self.fleet.spark.read.schema(reference_df.schema).parquet(path)
