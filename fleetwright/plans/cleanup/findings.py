"""Detailed reports on each category of obsolete row, across all installs."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.numbers import or_zero
from fleetwright.functions.text import any_of, or_false
from fleetwright.functions.times import timestamp_literal, whole_days_between
from fleetwright.operators import cleanup
from fleetwright.operators.chains import descendants
from fleetwright.operators.tables import with_totals
from fleetwright.sources.schemas import INSTALL_KEYS
from fleetwright.sources.workspace import Fleet, Source

_BLOAT_RULES = {
    "transient": "transient_meta",
    "seo": "seo_meta",
    "fixed_keys": "leftover_keys",
}


def _matches_any_rule(fleet: Fleet, *rule_names: str) -> Column:
    rules = cleanup.cleanup_rules(fleet.settings)
    return any_of(rules[name].matches for name in rule_names)


def _byte_length(column: str) -> Column:
    return or_zero(F.octet_length(column)).cast("long")


def expired_transients(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """List every expired transient with the size of its value in bytes (null if the value row is missing)."""
    fleet = Fleet(spark, source, site)
    options = fleet.table("wp_options")
    option_name = F.col("option_name")
    value_sizes = options.filter(option_name.startswith(cleanup.TRANSIENT)).select(
        *INSTALL_KEYS,
        option_name.alias("value_name"),
        _byte_length("option_value").alias("value_bytes"),
    )
    return (
        options.filter(_matches_any_rule(fleet, "expired_transients"))
        .withColumn("value_name", cleanup.transient_value_name(option_name))
        .join(value_sizes, [*INSTALL_KEYS, "value_name"], "left")
        .select(
            *INSTALL_KEYS,
            option_name,
            option_name.startswith(cleanup.TRANSIENT_TIMEOUT).alias("exact_prefix"),
            cleanup.transient_key(option_name).alias("transient_key"),
            "value_bytes",
        )
    )


def stale_auto_drafts(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """List stale auto-drafts with their age and the number of metadata rows that deleting them would orphan."""
    fleet = Fleet(spark, source, site)
    age = whole_days_between(
        F.col("post_date"), timestamp_literal(fleet.settings.as_of)
    ).alias("age_days")
    drafts = (
        fleet.table("wp_posts")
        .filter(_matches_any_rule(fleet, "auto_drafts"))
        .select(*INSTALL_KEYS, "id", "post_date", age)
    )
    return with_totals(
        drafts,
        [*INSTALL_KEYS, "id"],
        cleanup.count_meta_rows_per_post(fleet.table("wp_postmeta")),
    )


def cleanup_cascade(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Find the descendant posts, at any depth, that deleting the stale auto-drafts would orphan.

    Each row includes the post's nearest stale auto-draft ancestor and its metadata row count.
    """
    fleet = Fleet(spark, source, site)
    edges = fleet.table("wp_posts").select(
        *INSTALL_KEYS,
        F.col("id").alias("node"),
        F.col("post_parent").alias("target"),
        or_false(_matches_any_rule(fleet, "auto_drafts")).alias("is_stale"),
    )
    orphaned_posts = descendants(edges, INSTALL_KEYS, "is_stale").select(
        *INSTALL_KEYS,
        F.col("node").alias("id"),
        F.col("hops").cast("int").alias("depth"),
        F.col("root").alias("draft_id"),
    )
    return with_totals(
        orphaned_posts,
        [*INSTALL_KEYS, "id"],
        cleanup.count_meta_rows_per_post(fleet.table("wp_postmeta")),
    )


def stale_edit_markers(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Count edit locks and last-editor markers per install, split into stale (removed by cleanup), null and fresh."""
    fleet = Fleet(spark, source, site)
    return (
        fleet.table("wp_postmeta")
        .filter(F.col("meta_key").isin(cleanup.EDIT_LOCK, cleanup.EDIT_LAST))
        .groupBy(*INSTALL_KEYS, "meta_key")
        .agg(
            F.count("*").alias("all_rows"),
            F.count_if(
                _matches_any_rule(fleet, "stale_edit_locks", "stale_edit_last")
            ).alias("stale_rows"),
            F.count_if(F.col("meta_value").isNull()).alias("null_rows"),
        )
        .withColumn(
            "fresh_rows", F.col("all_rows") - F.col("stale_rows") - F.col("null_rows")
        )
    )


def plugin_meta_bloat(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Measure plugin bloat in post metadata per install and rule.

    Rows counted in ``loose_rows`` but not ``strict_rows`` match only because an underscore in a pattern is a
    single-character wildcard. If there are many, consider enabling the ``strict_patterns`` setting.
    """
    fleet = Fleet(spark, source, site)
    loose_rules = cleanup.cleanup_rules(replace(fleet.settings, strict_patterns=False))
    strict_rules = cleanup.cleanup_rules(replace(fleet.settings, strict_patterns=True))
    # These rules are mutually exclusive: a key matches at most one.
    rule_name = F.coalesce(
        *(
            F.when(loose_rules[rule].matches, label)
            for label, rule in _BLOAT_RULES.items()
        )
    )
    return (
        fleet.table("wp_postmeta")
        .filter(rule_name.isNotNull())
        .groupBy(*INSTALL_KEYS, rule_name.alias("rule_name"))
        .agg(
            F.count("*").alias("loose_rows"),
            F.count_if(
                any_of(strict_rules[rule].matches for rule in _BLOAT_RULES.values())
            ).alias("strict_rows"),
            F.sum(_byte_length("meta_value")).alias("value_bytes"),
        )
    )


def orphaned_postmeta(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    dry_run: bool = False
) -> DataFrame:
    """Delete orphaned post metadata from every install and return the deleted rows."""
    fleet = Fleet(spark, source, site)
    postmeta = fleet.table("wp_postmeta")
    missing_posts = cleanup.find_missing_posts(postmeta, fleet.table("wp_posts"))
    flagged = cleanup.flag_orphans(
        postmeta.withColumn("value_bytes", _byte_length("meta_value")), missing_posts
    )
    if not dry_run:
        with fleet.run("orphaned_postmeta") as run:
            run.stage(
                {
                    "wp_postmeta": flagged.filter(~F.col("is_orphan")).select(
                        postmeta.columns
                    )
                }
            )
    return flagged.filter("is_orphan").select(
        *INSTALL_KEYS, "meta_id", "post_id", "meta_key", "value_bytes"
    )


def action_queue_status(
    spark: SparkSession, source: Source, *, site: str | None = None
) -> DataFrame:
    """Summarise each install's action queue by status, flagging the failed actions that cleanup deletes."""
    fleet = Fleet(spark, source, site)
    return (
        fleet.table("wp_actions")
        .groupBy(*INSTALL_KEYS, "status")
        .agg(
            F.count("*").alias("actions"),
            F.min("scheduled_at").alias("oldest"),
            F.max("scheduled_at").alias("newest"),
        )
        .withColumn("removable", _matches_any_rule(fleet, "failed_actions"))
    )


def heavy_meta_keys(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    min_share: float = 0.005
) -> DataFrame:
    """Find the metadata keys that account for at least ``min_share`` of all rows, as candidates for new rules.

    The counts are exact. Key cardinality is low, so map-side aggregation leaves little to shuffle.
    """
    postmeta = (
        Fleet(spark, source, site)
        .table("wp_postmeta")
        .filter(F.col("meta_key").isNotNull())
    )
    counts = postmeta.groupBy("meta_key").agg(F.count("*").alias("estimated_rows"))
    with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(
        F.col("estimated_rows") >= F.col("total_rows") * Decimal(str(min_share))
    )
