"""File inventory jobs: sizes, junk files, deploy exclusions, and missing or orphaned uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions import paths
from fleetwright.functions.numbers import sum_or_zero
from fleetwright.functions.text import or_false, concat_strings
from fleetwright.operators import files
from fleetwright.operators.cleanup import POST, select_post_keys
from fleetwright.operators.exclusions import (
    ExcludeLists,
    build_exclude_matchers,
    first_matching_exclude,
)
from fleetwright.operators.skew import Lookup
from fleetwright.settings import LOCAL, PROD
from fleetwright.sources.file_trees import list_files
from fleetwright.sources.schemas import INSTALL_KEYS
from fleetwright.sources.workspace import Fleet, Source

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_FILE_KEYS = [*INSTALL_KEYS, "path"]
# Matches the -<width>x<height> suffix before the extension of a resized image.
_SIZE_SUFFIX_PATTERN = r"-[0-9]+x[0-9]+(?=\.[^./]*\z)"


def folder_listing(
    spark: SparkSession, source: Source, *, folder: str, site: str, env: str
) -> DataFrame:
    """Scan an install's directory, then store and return the result as its file listing."""
    listing = list_files(spark, folder).select(
        F.lit(site).alias("site"), F.lit(env).alias("env"), "*"
    )
    with Fleet(spark, source, site).run(
        "folder_listing", folder=folder, env=env
    ) as run:
        return run.stage({"file_listings": listing}, env)["file_listings"]


def folder_sizes(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Compute recursive file counts and byte totals for every directory of every install."""
    return files.compute_folder_totals(
        Fleet(spark, source, site).table("file_listings")
    )


def junk_file_sweep(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    name: str = ".DS_Store"
) -> DataFrame:
    """Remove desktop metadata files at any depth from every listing and report the space freed.

    The files to delete are written to ``deletions`` in the run directory.
    """
    fleet = Fleet(spark, source, site)
    listing = fleet.table("file_listings").distinct()
    is_junk = paths.base_name(F.col("path")) == name
    with fleet.run("junk_file_sweep", name=name) as run:
        junk_files = run.save("deletions", listing.filter(is_junk))
        remaining_files = run.stage({"file_listings": listing.filter(~is_junk)})[
            "file_listings"
        ]
    return (
        junk_files.unionByName(remaining_files)
        .groupBy(*INSTALL_KEYS)
        .agg(
            F.count_if(is_junk).alias("files_removed"),
            F.count_if(~is_junk).alias("files_left"),
            sum_or_zero(F.when(is_junk, F.col("size"))).alias("bytes_freed"),
        )
    )


def deploy_exclusions(
    spark: SparkSession,
    source: Source,
    *,
    exclude_lists: ExcludeLists,
    site: str | None = None
) -> DataFrame:
    """Return each local content file of the listed sites with its site's first matching exclude pattern, if any.

    ``exclude_lists`` holds an array of ``patterns`` per ``site``. Both initial deployment jobs accept the same lists.
    """
    content = (
        Fleet(spark, source, site)
        .table("file_listings", LOCAL)
        .filter(F.col("path").startswith(paths.CONTENT))
    )
    joined = build_exclude_matchers(spark, exclude_lists).join(
        content.distinct(), identity=["path"], origin=content
    )
    return joined.select(
        "site",
        "path",
        "size",
        first_matching_exclude(F.col("path")).alias("excluded_by"),
    )


def _get_upload_references(fleet: Fleet) -> DataFrame:
    """Return the post metadata rows that reference an upload, with the upload's ``path``."""
    file_meta = fleet.table("wp_postmeta").filter(
        (F.col("meta_key") == "_wp_attached_file") & (F.col("meta_value") != "")
    )
    return file_meta.select(
        *INSTALL_KEYS,
        "meta_id",
        "post_id",
        concat_strings(paths.UPLOADS, F.col("meta_value")).alias("path"),
    )


def _build_attachment_lookup(fleet: Fleet) -> Lookup:
    attachments = select_post_keys(
        fleet.table("wp_posts").filter(F.col("post_type") == "attachment")
    )
    return Lookup.of_large(attachments.withColumn("owned", F.lit(True)), POST)


def missing_upload_files(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Find attachments whose file is missing from their install.

    The ``remedy`` is ``pull`` if pulling from production restores the file, ``excluded`` if it exists in
    production but its type is excluded from pulls, and ``lost`` otherwise.
    """
    fleet = Fleet(spark, source, site)
    references = _get_upload_references(fleet)
    uploads = files.filter_uploads(fleet.table("file_listings"))
    envs_by_file = uploads.groupBy("site", "path").agg(
        F.collect_set("env").alias("holders")
    )
    remedy = (
        F.when(~or_false(F.array_contains("holders", PROD)), "lost")
        .when(
            paths.name_matches_any(F.col("path"), fleet.settings.upload_excludes),
            "excluded",
        )
        .otherwise("pull")
    )
    expected = (
        references.select(_FILE_KEYS)
        .distinct()
        .join(envs_by_file, ["site", "path"], "left")
    )
    missing = expected.filter(
        ~or_false(F.array_contains("holders", F.col("env")))
    ).select(*_FILE_KEYS, remedy.alias("remedy"))
    return _build_attachment_lookup(fleet).keep(
        Lookup(missing, _FILE_KEYS).join(references), ["meta_id"], origin=references
    )


def unused_upload_files(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Find uploads, including resized copies, that no attachment in their install references. Nothing is deleted.

    The ``reason`` is ``attachment_gone`` if metadata still references the file or its original, and ``unclaimed``
    otherwise. Links in post content do not count as references.
    """
    fleet = Fleet(spark, source, site)
    references = _get_upload_references(fleet)
    has_attachment = F.bool_or(or_false(F.col("owned"))).alias("owned")
    by_file = (
        _build_attachment_lookup(fleet)
        .join(references, "left", ["meta_id"])
        .groupBy(*INSTALL_KEYS, F.col("path").alias("name"))
    )
    candidate_paths = F.array_distinct(
        F.array("path", F.regexp_replace("path", _SIZE_SUFFIX_PATTERN, ""))
    )
    uploads = files.filter_uploads(fleet.table("file_listings")).withColumn(
        "name", F.explode(candidate_paths)
    )
    reason = (
        F.when(F.col("used").isNull(), "unclaimed")
        .otherwise("attachment_gone")
        .alias("reason")
    )
    return (
        Lookup.of_large(by_file.agg(has_attachment), [*INSTALL_KEYS, "name"])
        .join(uploads, "left", ["path"])
        .groupBy(*_FILE_KEYS, "size", "mtime")
        .agg(F.bool_or("owned").alias("used"))
        .filter(~or_false(F.col("used")))
        .select(*_FILE_KEYS, reason, "size", "mtime")
    )


def upload_size_percentiles(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Estimate the size distribution of uploads by file type, to help choose exclude patterns and plan transfers."""
    uploads = files.filter_uploads(
        Fleet(spark, source, site).table("file_listings")
    ).filter(F.col("size").isNotNull())
    percentiles = F.percentile_approx(
        "size", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        uploads.distinct()
        .groupBy("env", paths.extension(F.col("path")).alias("extension"))
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("total_bytes"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )
