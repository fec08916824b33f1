"""Cleanup rules that identify obsolete rows in a site database.

Previews and actual cleanups share the same rule objects, so the rows counted are the rows that would be deleted.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import or_zero, sum_or_zero
from fleetwright.functions.text import (
    any_of,
    ascii_lower,
    or_false,
    concat_strings,
    leading_whole_number,
)
from fleetwright.functions.times import epoch_seconds, timestamp_literal
from fleetwright.operators.skew import (
    Lookup,
    build_membership_lookup,
    estimate_row_bytes,
)
from fleetwright.operators.tables import Tables, count_rows_by_table, with_totals
from fleetwright.settings import Settings
from fleetwright.sources.schemas import INSTALL_KEYS, TABLES
from fleetwright.sources.storage import run_in_parallel, materialize_with_metrics

# Keys and prefixes for transients, editor metadata and obsolete plugin data.
TRANSIENT = "_transient_"
TRANSIENT_TIMEOUT = "_transient_timeout_"
SITE_TRANSIENT = "_site_transient_"
SEO_PREFIX = "_seopress_"
EDIT_LOCK = "_edit_lock"
EDIT_LAST = "_edit_last"
RELATED_POSTS_CACHE = "_jetpack_related_posts_cache"
OBSOLETE_META_KEYS = (
    RELATED_POSTS_CACHE,
    "_last_editor_used_jetpack",
    "_wpas_done_all",
    "show_full_article",
    "_show_full_article",
)

# The safe rules suit any site. The full set also removes plugin data and is meant for local copies.
SAFE_RULES = (
    "expired_transients",
    "orphaned_postmeta",
    "auto_drafts",
    "stale_edit_locks",
)
FULL_RULES = (
    *SAFE_RULES,
    "stale_edit_last",
    "transient_meta",
    "seo_meta",
    "leftover_keys",
    "failed_actions",
)

POST = (*INSTALL_KEYS, "post_id")
_ORPHAN_RULE = "orphaned_postmeta"


@dataclass(frozen=True)
class Rule:
    """A predicate on the rows of one table. A null result is treated as no match."""

    table: str
    matches: Column


def cleanup_rules(settings: Settings) -> dict[str, Rule]:
    """Return all rules by name. ``orphaned_postmeta`` needs the ``is_orphan`` column from :func:`flag_orphans`."""

    def normalize_case(col_name: str) -> Column:
        return ascii_lower(F.col(col_name)) if settings.ignore_case else F.col(col_name)

    def has_prefix(column: Column, prefix: str) -> Column:
        return (
            column.startswith(prefix)
            if settings.strict_patterns
            else column.like(f"{prefix}%")
        )

    meta_key = normalize_case("meta_key")
    is_expired = leading_whole_number(F.col("option_value")) < epoch_seconds(
        settings.as_of
    )
    is_stale = leading_whole_number(F.col("meta_value")) < epoch_seconds(
        settings.stale_before
    )
    is_stale_draft = (normalize_case("post_status") == "auto-draft") & (
        F.col("post_date") < timestamp_literal(settings.stale_before)
    )
    return {
        "expired_transients": Rule(
            "wp_options",
            has_prefix(normalize_case("option_name"), TRANSIENT_TIMEOUT) & is_expired,
        ),
        _ORPHAN_RULE: Rule("wp_postmeta", F.col("is_orphan")),
        "auto_drafts": Rule("wp_posts", is_stale_draft),
        "edit_locks": Rule("wp_postmeta", meta_key == EDIT_LOCK),
        "stale_edit_locks": Rule("wp_postmeta", (meta_key == EDIT_LOCK) & is_stale),
        # The value is a user ID, not a timestamp, so in practice every such row counts as stale.
        "stale_edit_last": Rule("wp_postmeta", (meta_key == EDIT_LAST) & is_stale),
        "transient_meta": Rule(
            "wp_postmeta",
            has_prefix(meta_key, TRANSIENT) | has_prefix(meta_key, SITE_TRANSIENT),
        ),
        "seo_meta": Rule("wp_postmeta", has_prefix(meta_key, SEO_PREFIX)),
        "related_cache": Rule("wp_postmeta", meta_key == RELATED_POSTS_CACHE),
        "leftover_keys": Rule("wp_postmeta", meta_key.isin(*OBSOLETE_META_KEYS)),
        "failed_actions": Rule("wp_actions", normalize_case("status") == "failed"),
    }


def choose_rules(settings: Settings, names: Collection[str]) -> dict[str, Rule]:
    """Return the named rules in the given order. Rules disabled in the settings are included but match no rows."""
    rules = cleanup_rules(settings)
    if unknown := {*names, *settings.disabled_rules} - rules.keys():
        raise ValueError(f"unknown clean-up rules: {', '.join(sorted(unknown))}")
    disabled = {
        name: Rule(rules[name].table, F.lit(False)) for name in settings.disabled_rules
    }
    return {name: disabled.get(name, rules[name]) for name in names}


def _group_rules_by_table(rules: Mapping[str, Rule]) -> dict[str, dict[str, Column]]:
    grouped: dict[str, dict[str, Column]] = {}
    for name, rule in rules.items():
        grouped.setdefault(rule.table, {})[name] = rule.matches
    return grouped


def select_post_keys(posts: DataFrame) -> DataFrame:
    """Select the keys that join posts to their metadata: the install keys and ``post_id``."""
    return posts.select(*INSTALL_KEYS, F.col("id").alias("post_id"))


def find_missing_posts(postmeta: DataFrame, posts: DataFrame) -> Lookup:
    """Return a lookup of posts referenced by metadata but missing from their install, with ``is_orphan`` true."""
    missing_posts = (
        postmeta.select(*POST)
        .distinct()
        .join(select_post_keys(posts), list(POST), "left_anti")
    )
    return build_membership_lookup(missing_posts, POST, "is_orphan")


def flag_orphans(
    postmeta: DataFrame, missing_posts: Lookup, origin: DataFrame | None = None
) -> DataFrame:
    """Add ``is_orphan``, which is true when a row's ``post_id`` is null or appears in ``missing_posts``.

    Missing posts are found using only the key columns. They are far fewer than existing posts, so the join
    avoids shuffling metadata values even when the full list of posts is much too large to broadcast.
    """
    flagged = missing_posts.join(postmeta, "left", identity=["meta_id"], origin=origin)
    return flagged.withColumn(
        "is_orphan", F.col("post_id").isNull() | or_false(F.col("is_orphan"))
    )


def count_meta_rows_per_post(postmeta: DataFrame) -> DataFrame:
    """Count ``meta_rows`` for each install and post ``id`` that has metadata."""
    return postmeta.groupBy(*INSTALL_KEYS, F.col("post_id").alias("id")).agg(
        F.count("*").alias("meta_rows")
    )


def transient_key(timeout_name: Column) -> Column:
    """Extract the transient key from the name of a timeout option."""
    return F.substr(timeout_name, F.lit(len(TRANSIENT_TIMEOUT) + 1))


def transient_value_name(timeout_name: Column) -> Column:
    """Return the name of the value option paired with a timeout option."""
    return concat_strings(TRANSIENT, transient_key(timeout_name))


def _count_metadata(
    postmeta: DataFrame, posts: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count metadata rows per referenced post, in total and per condition, and add ``is_orphan``.

    Rows are aggregated before the join with posts, so only one row per post is shuffled.
    """
    count_exprs = (
        F.count_if(condition).alias(name)
        for name, condition in conditions.items()
        if name != _ORPHAN_RULE
    )
    return (
        postmeta.groupBy(*POST)
        .agg(F.count("*").alias("_rows"), *count_exprs)
        .join(
            select_post_keys(posts).withColumn("is_orphan", F.lit(False)),
            list(POST),
            "left",
        )
        .fillna({"is_orphan": True})
        .withColumn(
            _ORPHAN_RULE,
            or_zero(F.when(conditions.get(_ORPHAN_RULE, F.lit(False)), F.col("_rows"))),
        )
    )


def _compact_counts(
    post_counts: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Roll up counts for materialization: one row per missing post, and one per install for all other posts."""
    missing_post_id = F.when(F.col("is_orphan"), F.col("post_id")).alias("post_id")
    totals = (F.sum(name).alias(name) for name in ("_rows", *conditions))
    return post_counts.groupBy(*INSTALL_KEYS, missing_post_id, "is_orphan").agg(*totals)


class Cleanup:
    """Apply cleanup ``rules`` to the database ``tables`` of the given ``sites`` (all sites by default).

    Every rule is evaluated against the input, so a deleted draft's metadata is only removed by the next cleanup.
    With ``shared``, the join of metadata with posts is materialized once and reused for counting and cleaning.
    """

    def __init__(
        self,
        tables: Tables,
        rules: Mapping[str, Rule],
        sites: Lookup | None = None,
        shared: bool = False,
    ) -> None:
        self.sites = sites
        self._tables = tables
        self._names = list(rules)
        self._conditions = _group_rules_by_table(rules)
        conditions = self._conditions.get("wp_postmeta", {})
        self._metadata = _count_metadata(
            self._narrowed("wp_postmeta"), self._narrowed("wp_posts"), conditions
        )
        self._missing_bytes = None
        if shared:
            size_bytes = sum_or_zero(
                F.when(
                    F.col("is_orphan"),
                    estimate_row_bytes(self._metadata.select(*POST, "is_orphan")),
                )
            )
            self._metadata, metrics = materialize_with_metrics(
                _compact_counts(self._metadata, conditions), size=size_bytes
            )
            self._missing_bytes = metrics["size"]

    def rows_before(self) -> DataFrame:
        """Return ``rows_before`` per site and ``table_name``, reusing the metadata counts to avoid another scan."""
        other_tables = {
            name: df for name, df in self._tables.items() if name != "wp_postmeta"
        }
        metadata_counts = self._metadata.groupBy("site", F.lit("wp_postmeta")).agg(
            F.sum("_rows")
        )
        return count_rows_by_table(other_tables, ["site"], "rows_before").union(
            metadata_counts
        )

    def counts(self, installs: DataFrame) -> DataFrame:
        """Add one match count per rule to the sites' ``installs``. All rules for a table are counted in one scan."""

        def count_matches(table: str, conditions: dict[str, Column]) -> DataFrame:
            if table == "wp_postmeta":
                return self._metadata.groupBy(*INSTALL_KEYS).agg(
                    *(F.sum(name).alias(name) for name in conditions)
                )
            count_exprs = (
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
            return self._narrowed(table).groupBy(*INSTALL_KEYS).agg(*count_exprs)

        table_counts = (
            count_matches(table, conditions)
            for table, conditions in self._conditions.items()
        )
        return with_totals(installs, INSTALL_KEYS, *table_counts).select(
            *installs.columns, *self._names
        )

    def cleaned(self) -> Tables:
        """Return the selected sites' remaining rows for each table that the rules apply to."""
        tasks = {
            table: partial(self._cleaned_table, table) for table in self._conditions
        }
        return run_in_parallel(self._metadata.sparkSession, tasks)

    def _narrowed(self, table: str) -> DataFrame:
        return (
            self._tables[table]
            if self.sites is None
            else self.sites.narrow(self._tables[table])
        )

    def _cleaned_table(self, table: str) -> DataFrame:
        source_df = self._tables[table]
        conditions = self._conditions[table]
        key = TABLES[table].key
        df = (
            source_df
            if self.sites is None
            else self.sites.keep(source_df, identity=key)
        )
        if _ORPHAN_RULE in conditions:
            missing_posts = self._metadata.filter("is_orphan").select(
                *POST, "is_orphan"
            )
            df = flag_orphans(
                df, Lookup(missing_posts, POST, self._missing_bytes), origin=source_df
            )
        should_delete = or_false(any_of(conditions.values()))
        cleaned_df = df.filter(~should_delete)
        if table == "wp_options":
            # Deleting an expired timeout also deletes its paired value option.
            value_name = transient_value_name(F.col("option_name")).alias("option_name")
            expired_value_keys = (
                self._narrowed(table)
                .filter(should_delete)
                .select(*INSTALL_KEYS, value_name)
            )
            cleaned_df = Lookup(expired_value_keys, key).drop(
                cleaned_df, identity=key, origin=source_df
            )
        return cleaned_df.select(source_df.columns)
