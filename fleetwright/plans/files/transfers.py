"""Plan file transfers between environments and apply them to the file listings.

These jobs only determine which files to transfer. For an external tool to perform the copy, they write the
``transfers`` and each site's ``connections`` (remote host and reachability) to the run directory. Sites with an
unreachable remote install are skipped. Transfers never delete files, and a ``dry_run`` writes nothing.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions import paths
from fleetwright.functions.text import after_prefix, concat_strings, starts_with_any
from fleetwright.functions.times import timestamp_literal, recent_months
from fleetwright.operators import files
from fleetwright.operators.installs import transfer_host, with_connection
from fleetwright.operators.skew import build_site_lookup
from fleetwright.operators.tables import with_totals
from fleetwright.settings import LOCAL, PROD, STAGE, Settings, resolve_remote_env
from fleetwright.sources.storage import materialize
from fleetwright.sources.workspace import Fleet, Source

_STATES = (files.NEW, files.CHANGED, files.SAME, files.EXTRA)


@dataclass(frozen=True)
class _Sync:
    """A file sync from the ``sender`` environment to the ``receiver`` environment, one of which is local."""

    fleet: Fleet
    sender: str
    receiver: str
    dry_run: bool

    @property
    def connections(self) -> DataFrame:
        remote = self.receiver if self.sender == LOCAL else self.sender
        installs = with_connection(self.fleet.table("installs"), remote)
        return installs.select(
            "site", transfer_host(remote)["host"].alias("host"), "connected"
        )

    def plan(
        self, file_filter: Column, source_filter: Column | None = None
    ) -> DataFrame:
        """Build a sync plan, applying ``file_filter`` to both sides and ``source_filter`` to the sender only."""
        source_files, target_files = (
            self.fleet.table("file_listings", env).filter(file_filter)
            for env in (self.sender, self.receiver)
        )
        source_files = (
            source_files
            if source_filter is None
            else source_files.filter(source_filter)
        )
        return files.build_sync_plan(
            source_files, target_files, self.connections.filter("connected")
        )

    def carry_out(self, plan: DataFrame, job_name: str, **options: object) -> DataFrame:
        """Write the plan's transfers, upsert them into the receiver's listing and return them."""
        if self.dry_run:
            return files.select_transfers(plan)
        with self.fleet.run(
            job_name, sender=self.sender, receiver=self.receiver, **options
        ) as run:
            outputs = {
                "transfers": files.select_transfers(plan),
                "connections": self.connections,
            }
            transfers = run.save_all(outputs)["transfers"]
            sites = build_site_lookup(transfers.select("site").distinct())
            listing = files.get_site_files(
                self.fleet.table("file_listings", self.receiver), sites
            )
            run.stage(
                {
                    "file_listings": files.apply_transfers(
                        listing, transfers, self.receiver
                    )
                },
                self.receiver,
                sites,
            )
        return transfers


def _in_period(period: str, settings: Settings) -> Column:
    month_prefixes = (
        f"{paths.UPLOADS}{month}/" for month in recent_months(settings.as_of)
    )
    period_filters = {
        "all": F.lit(True),
        "week": F.col("mtime") > timestamp_literal(settings.as_of - timedelta(days=7)),
        "latest": starts_with_any(F.col("path"), month_prefixes),
    }
    if period not in period_filters:
        raise ValueError(
            f"period must be one of {', '.join(period_filters)}, not {period!r}"
        )
    return period_filters[period]


def _pull_filter(
    settings: Settings, period: str, excludes: tuple[str, ...] | None = None
) -> Column:
    is_excluded = paths.name_matches_any(
        F.col("path"), settings.upload_excludes if excludes is None else excludes
    )
    return _in_period(period, settings) & ~is_excluded


def pull_uploads(
    spark: SparkSession,
    source: Source,
    *,
    remote: str = PROD,
    period: str = "all",
    excludes: tuple[str, ...] | None = None,
    site: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Merge uploads from reachable remote installs into the local installs and return the local uploads.

    ``period`` is ``all``, ``week`` (modified in the last seven days) or ``latest`` (the current and previous
    month's directories). ``excludes`` are file name patterns and default to ``settings.upload_excludes``. Each
    file's action is new, changed, same or kept. The remote copy overwrites the local one even if that is newer.
    """
    sync = _Sync(Fleet(spark, source, site), resolve_remote_env(remote), LOCAL, dry_run)
    plan = materialize(
        sync.plan(
            files.is_upload(), _pull_filter(sync.fleet.settings, period, excludes)
        )
    )
    sync.carry_out(plan, "pull_uploads", period=period, excludes=excludes)
    is_extra = F.col("state") == files.EXTRA
    return plan.select(
        "site",
        "path",
        F.when(is_extra, "kept").otherwise(F.col("state")).alias("action"),
        F.when(is_extra, F.col("target_size")).otherwise(F.col("size")).alias("size"),
        F.when(is_extra, F.col("target_mtime"))
        .otherwise(F.col("mtime"))
        .alias("mtime"),
    )


def pull_uploads_week(
    spark: SparkSession,
    source: Source,
    *,
    remote: str = PROD,
    site: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Pull uploads modified in the last seven days and return the transfers."""
    sync = _Sync(Fleet(spark, source, site), resolve_remote_env(remote), LOCAL, dry_run)
    plan = sync.plan(files.is_upload(), _pull_filter(sync.fleet.settings, "week"))
    return sync.carry_out(plan, "pull_uploads", period="week")


def pull_uploads_latest(
    spark: SparkSession,
    source: Source,
    *,
    remote: str = STAGE,
    site: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Pull the current and previous month's upload directories and return the transfers."""
    sync = _Sync(Fleet(spark, source, site), resolve_remote_env(remote), LOCAL, dry_run)
    plan = sync.plan(
        _in_period("latest", sync.fleet.settings),
        _pull_filter(sync.fleet.settings, "all"),
    )
    transfers = sync.carry_out(plan, "pull_uploads", period="latest")
    month = F.substring_index(after_prefix(F.col("path"), paths.UPLOADS), "/", 2)
    return transfers.select(
        "site", "path", month.alias("upload_month"), "action", "size", "mtime"
    )


def push_uploads(
    spark: SparkSession,
    source: Source,
    *,
    target: str = STAGE,
    site: str | None = None,
    confirm_production: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Push all local uploads, regardless of type, to staging or production and return a summary per site."""
    sync = _Sync(Fleet(spark, source, site), LOCAL, resolve_remote_env(target), dry_run)
    if sync.receiver == PROD and not (confirm_production or dry_run):
        raise ValueError(
            "pushing uploads to production overwrites live files and needs confirm_production"
        )
    plan = materialize(sync.plan(files.is_upload()))
    sync.carry_out(plan, "push_uploads")

    metrics = plan.groupBy("site").agg(
        *(
            F.count_if(F.col("state") == state).alias(f"files_{state}")
            for state in _STATES
        ),
        F.sum("bytes_to_send").alias("bytes_sent"),
    )
    local_upload_counts = (
        files.filter_uploads(sync.fleet.table("file_listings", LOCAL))
        .groupBy("site")
        .count()
    )
    status = (
        F.when(F.col("count") == 0, "no_uploads")
        .when(~F.col("connected"), "unreachable")
        .otherwise("pushed")
    )
    return with_totals(sync.connections, ["site"], local_upload_counts, metrics).select(
        "site",
        status.alias("status"),
        *(
            F.when(status == "pushed", F.col(name)).alias(name)
            for name in metrics.columns[1:]
        ),
    )


def deploy_theme(
    spark: SparkSession,
    source: Source,
    *,
    target: str = STAGE,
    site: str | None = None,
    theme: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Push each site's deployable theme files to staging or production and return the transfers.

    ``theme`` is the name of the theme directory and defaults to the site name.
    """
    sync = _Sync(Fleet(spark, source, site), LOCAL, resolve_remote_env(target), dry_run)
    theme_path = after_prefix(
        F.col("path"), concat_strings(paths.THEMES, theme or F.col("site"), "/")
    )
    plan = sync.plan(
        F.col("path").startswith(paths.THEMES) & files.is_deployable(theme_path)
    )
    transfers = sync.carry_out(plan, "deploy_theme", theme=theme)
    return transfers.select(
        "site", theme_path.alias("theme_path"), "action", "size", "mtime"
    )


def file_sync_plan(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Compare all production and staging files by path to preview a sync."""
    fleet = Fleet(spark, source, site)
    sites = fleet.table("installs", PROD).join(
        fleet.table("installs", STAGE), "site", "left_semi"
    )
    plan = files.build_sync_plan(
        fleet.table("file_listings", PROD), fleet.table("file_listings", STAGE), sites
    )
    size_columns = F.col("size").alias("prod_size"), F.col("target_size").alias(
        "stage_size"
    )
    return plan.select("site", "path", "state", *size_columns, "bytes_to_send")
