"""Version manifests: one small file per version that records which data folders make up each table.

Creating the manifest is a job's last step, so its changes become visible to readers atomically.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from fleetwright.sources import storage


class ConcurrentChangeError(RuntimeError):
    """Another job published its tables while this one was running."""


@dataclass(frozen=True)
class TableChange:
    """Data folders whose rows replace part of a table.

    The change applies to environment ``env`` of the sites listed in the folder ``sites``. For either, None means all.
    """

    folders: list[str]
    env: str | None = None
    sites: str | None = None

    def covers(self, env: str | None) -> bool:
        """Return whether this change replaces all earlier rows of ``env``."""
        return self.sites is None and self.env in (None, env)

    def touches(self, env: str | None) -> bool:
        """Return whether this change affects reads of ``env``."""
        return env is None or self.env in (None, env)


def _get_version_path(work_dir: str, number: int) -> str:
    return f"{work_dir}/versions/{number:06d}.json"


@dataclass(frozen=True)
class Version:
    """A manifest of the changes to each table since the snapshot (version 0), plus the latest job's ``backup``."""

    number: int = 0
    reason: str = "the snapshot"
    tables: Mapping[str, list[TableChange]] = field(default_factory=dict)
    backup: Mapping[str, TableChange] = field(default_factory=dict)

    @classmethod
    def read(
        cls, spark: SparkSession, work_dir: str | None, number: int | None = None
    ) -> "Version":
        """Load version ``number`` from ``work_dir``, defaulting to the latest."""
        manifest_paths = (
            storage.find(spark, f"{work_dir}/versions/*.json") if work_dir else []
        )
        latest = max(
            (int(PurePosixPath(path).stem) for path in manifest_paths), default=0
        )
        number = latest if number is None else number
        if not 0 <= number <= latest:
            raise ValueError(f"there is no version {number}")
        if number == 0:
            return cls()
        manifest = json.loads(
            storage.read_metadata_file(spark, _get_version_path(work_dir, number))
        )
        tables = {
            name: [TableChange(**change) for change in changes]
            for name, changes in manifest["tables"].items()
        }
        return cls(
            number,
            manifest["reason"],
            tables,
            {
                name: TableChange(**change)
                for name, change in manifest["backup"].items()
            },
        )

    def changes(self, table: str, env: str | None = None) -> list[TableChange]:
        """Return the changes still in effect for a table, optionally for one environment, oldest first."""
        changes = [
            change for change in self.tables.get(table, []) if change.touches(env)
        ]
        return changes[
            max(
                (i for i, change in enumerate(changes) if change.covers(env)), default=0
            ) :
        ]

    def followed_by(
        self,
        reason: str,
        changes: Mapping[str, TableChange],
        backup: Mapping[str, TableChange],
    ) -> "Version":
        """Return the next version, appending one change per named table and dropping those it supersedes."""
        tables = dict(self.tables)
        for name, change in changes.items():
            tables[name] = [
                previous
                for previous in tables.get(name, [])
                if not change.covers(previous.env)
            ] + [change]
        return Version(self.number + 1, reason, tables, dict(backup))

    def write(self, spark: SparkSession, work_dir: str) -> None:
        """Commit this version, raising ``ConcurrentChangeError`` if another job already published its number."""
        try:
            storage.create_metadata_file(
                spark,
                _get_version_path(work_dir, self.number),
                json.dumps(asdict(self), indent=2),
            )
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"version {self.number} was published by another job"
            ) from error
