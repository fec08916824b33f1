"""Compare, merge and aggregate file listings."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import paths
from fleetwright.functions.numbers import or_zero, sum_or_zero
from fleetwright.operators.ordered import first_row_per_group
from fleetwright.operators.skew import SALT_BUCKETS, HotKeys, Lookup, build_site_lookup
from fleetwright.operators.tables import upsert
from fleetwright.sources.schemas import INSTALL_KEYS, TABLES

NEW = "new"
CHANGED = "changed"
SAME = "same"
EXTRA = "extra"

# Folders and files included in a theme deployment, in addition to the theme's top-level PHP files.
DEPLOYABLE_FOLDERS = (
    "dist",
    "blocks",
    "acf-json",
    "lib",
    "page-templates",
    "post-types",
    "taxonomies",
    "template-parts",
    "wp-cli",
    "woocommerce",
    "source/php",
    "source/images",
    "vendor/composer",
)
DEPLOYABLE_FILES = ("vendor/autoload.php",)


def is_upload() -> Column:
    """Return whether a file is under the uploads folder."""
    return F.col("path").startswith(paths.UPLOADS)


def filter_uploads(listing: DataFrame) -> DataFrame:
    """Return the files under the uploads folder."""
    return listing.filter(is_upload())


def get_site_files(listing: DataFrame, sites: Lookup) -> DataFrame:
    """Return the given sites' distinct files. Deduplicate first, since salting cannot spread identical rows."""
    return sites.keep(listing.distinct(), identity=["path"], origin=listing)


def is_deployable(theme_path: Column) -> Column:
    """Return whether a file should be deployed, given its path relative to the theme root."""
    top_level_php = r"[^./][^/]*\.php\z"
    folder_patterns = (f"{re.escape(folder)}/" for folder in DEPLOYABLE_FOLDERS)
    file_patterns = (rf"{re.escape(file)}\z" for file in DEPLOYABLE_FILES)
    return theme_path.rlike(
        f"^(?:{'|'.join([top_level_php, *folder_patterns, *file_patterns])})"
    )


def needs_transfer() -> Column:
    """Return whether a row from :func:`build_sync_plan` is a new or changed file."""
    return F.col("state").isin(NEW, CHANGED)


def build_sync_plan(
    source: DataFrame, target: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compare the source and target listings of the given sites by path.

    ``state`` is new, changed, same or extra. A file counts as the same only if size and mtime are non-null and
    equal. ``size`` and ``mtime`` come from the source, ``target_size`` and ``target_mtime`` from the target, and
    ``bytes_to_send`` assumes whole-file transfers. A single aggregation both deduplicates the rows and matches
    source to target.
    """
    from_source = F.col("from_source")
    combined = source.withColumn("from_source", F.lit(True)).unionByName(
        target.withColumn("from_source", F.lit(False))
    )
    paired = combined.groupBy("site", "path").agg(
        F.bool_or(from_source).alias("in_source"),
        F.bool_or(~from_source).alias("in_target"),
        *(
            F.max(F.when(from_source, F.col(name))).alias(name)
            for name in ("size", "mtime")
        ),
        *(
            F.max(F.when(~from_source, F.col(name))).alias(f"target_{name}")
            for name in ("size", "mtime")
        ),
    )
    state = (
        F.when(~F.col("in_target"), NEW)
        .when(~F.col("in_source"), EXTRA)
        .when(
            (F.col("size") == F.col("target_size"))
            & (F.col("mtime") == F.col("target_mtime")),
            SAME,
        )
        .otherwise(CHANGED)
    )
    return (
        build_site_lookup(sites)
        .keep(paired, identity=["path"], origin=combined)
        .withColumn("state", state)
        .withColumn("bytes_to_send", or_zero(F.when(needs_transfer(), F.col("size"))))
        .drop("in_source", "in_target")
    )


def select_transfers(plan: DataFrame) -> DataFrame:
    """Return the files to transfer from a sync plan, with their ``action`` and source size and mtime."""
    return plan.filter(needs_transfer()).select(
        "site", "path", F.col("state").alias("action"), "size", "mtime"
    )


def apply_transfers(listing: DataFrame, transfers: DataFrame, env: str) -> DataFrame:
    """Upsert the transferred files into a deduplicated listing of ``env``. No files are deleted."""
    updates = transfers.withColumn("env", F.lit(env)).select(listing.columns)
    return upsert(listing, updates, TABLES["file_listings"].key)


def _roll_up_to_ancestors(path_metrics: DataFrame) -> DataFrame:
    """Roll up each row's metrics to every folder along its ``path``, which may be a file or a folder."""
    path = F.col("path")
    return (
        path_metrics.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), paths.depth(path)))
        )
        .groupBy(
            *INSTALL_KEYS,
            paths.folder_at(path, F.col("depth")).alias("folder"),
            "depth",
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("files", "total_bytes", "unknown_sizes")
            )
        )
    )


def _colocated_folder_totals(listing: DataFrame) -> DataFrame:
    """Compute folder totals for installs that fit in one task, using a single shuffle by install."""
    # Each task holds both partial and final aggregates, so double the partition count to halve its input.
    num_partitions = 2 * int(
        listing.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Deduplicate with a single sort; distinct() would build two more hash tables in the same task.
    deduplicated = first_row_per_group(
        listing.repartition(num_partitions, *INSTALL_KEYS), listing.columns, ["path"]
    )
    file_metrics = deduplicated.select(
        *INSTALL_KEYS,
        "path",
        F.lit(1).alias("files"),
        or_zero("size").alias("total_bytes"),
        F.col("size").isNull().cast("int").alias("unknown_sizes"),
    )
    return _roll_up_to_ancestors(file_metrics)


def _distributed_folder_totals(listing: DataFrame) -> DataFrame:
    """Compute folder totals for installs of any size, distributing each install across all tasks.

    Files are pre-aggregated by parent folder, so only folder rows are exploded to their ancestors.
    """
    path = F.col("path")
    folder_metrics = (
        listing.distinct()
        .groupBy(*INSTALL_KEYS, paths.folder_at(path, paths.depth(path)).alias("path"))
        .agg(
            F.count("*").alias("files"),
            sum_or_zero("size").alias("total_bytes"),
            F.count_if(F.col("size").isNull()).alias("unknown_sizes"),
        )
    )
    return _roll_up_to_ancestors(folder_metrics)


def compute_folder_totals(listing: DataFrame) -> DataFrame:
    """Compute recursive file and byte totals for every folder of every install. Duplicate rows count once.

    Each install is aggregated in one task to avoid shuffling its folders, unless it is a hot key.
    """
    marked = HotKeys(listing, INSTALL_KEYS).mark(listing)
    is_hot = F.col(SALT_BUCKETS) > 1
    non_hot_df = marked.filter(~is_hot).drop(SALT_BUCKETS)
    hot_df = marked.filter(is_hot).drop(SALT_BUCKETS)
    return _colocated_folder_totals(non_hot_df).unionByName(
        _distributed_folder_totals(hot_df)
    )
