"""Database catalog operations: table sizes, drop safety classification and truncation plans."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import MEGABYTES_TYPE, or_zero, size_mb
from fleetwright.functions.text import (
    after_prefix,
    contains_any,
    or_false,
    or_default,
    string_array_literal,
)
from fleetwright.operators.ordered import number_rows, top_n_per_group
from fleetwright.operators.skew import Lookup
from fleetwright.sources.schemas import DEFAULT_PREFIX, INSTALL_KEYS, TABLES

SAFE = "SAFE"
CAUTION = "CAUTION"
DANGER = "DANGER"
ALL_SAFE = "safe"

# Unprefixed names of the tables a site requires to run, and of its job queue tables.
CORE_TABLES = (
    "posts",
    "postmeta",
    "comments",
    "commentmeta",
    "users",
    "usermeta",
    "options",
    "terms",
    "term_taxonomy",
    "term_relationships",
    "links",
)
QUEUE_TABLES = (
    "actionscheduler_actions",
    "actionscheduler_logs",
    "actionscheduler_groups",
    "actionscheduler_claims",
)
# Any other table is safe to drop if its name contains one of these substrings.
DISPOSABLE_WORDS = (
    "log",
    "cache",
    "backup",
    "trash",
    "transient",
    "stats",
    "analytics",
    "sessions",
    "temporary",
)
# Unprefixed names of large plugin tables that can be truncated in a local copy.
MAIL_EVENTS = "gravitysmtp_events"
IMAGE_ENTRIES = "ewwwio_images"
LARGE_PLUGIN_TABLES = (
    "seopress_content_analysis",
    "seopress_significant_keywords",
    MAIL_EVENTS,
    IMAGE_ENTRIES,
    "aiowps_events",
)

_TABLE_KEY = list(TABLES["table_stats"].key)
_LARGEST_FIRST = ("size_unknown", "negated_bytes", "table_name")


def _is_base_table() -> Column:
    return F.col("table_type") == "BASE TABLE"


def _prefix() -> Column:
    return or_default(F.col("table_prefix"), DEFAULT_PREFIX)


def _known_bytes() -> Column:
    return or_zero("data_length") + or_zero("index_length")


def _with_bytes(stats: DataFrame) -> DataFrame:
    size = F.col("data_length") + F.col("index_length")
    return stats.withColumns(
        {"total_bytes": size, "size_unknown": size.isNull(), "negated_bytes": -size}
    )


def table_safety(name: Column, prefix: Column) -> Column:
    """Classify how safe a table is to drop. The first match takes precedence, so a queue log table is not ``SAFE``."""
    unprefixed_name = after_prefix(name, prefix)
    return (
        F.when(unprefixed_name.isin(*CORE_TABLES), DANGER)
        .when(unprefixed_name.isin(*QUEUE_TABLES), CAUTION)
        .when(contains_any(name, DISPOSABLE_WORDS), SAFE)
        .otherwise(CAUTION)
    )


def database_bytes(stats: DataFrame) -> DataFrame:
    """Return ``db_bytes`` for each install, counting unknown sizes as 0."""
    return stats.groupBy(*INSTALL_KEYS).agg(F.sum(_known_bytes()).alias("db_bytes"))


def largest(stats: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` largest tables and views for each install."""
    ranked = top_n_per_group(
        _with_bytes(stats), INSTALL_KEYS, _LARGEST_FIRST, limit, "size_rank"
    )
    megabytes = size_mb(F.col("total_bytes")).alias("size_mb")
    return ranked.select(
        *INSTALL_KEYS, "size_rank", "table_name", "total_bytes", megabytes
    )


def _classify(
    tables: DataFrame, installs: DataFrame, how: str, origin: DataFrame | None = None
) -> DataFrame:
    prefixes = Lookup(installs.select(*INSTALL_KEYS, "table_prefix"), INSTALL_KEYS)
    return prefixes.join(tables, how, identity=_TABLE_KEY, origin=origin).withColumns(
        {
            "safety": table_safety(F.col("table_name"), _prefix()),
            "size_mb": size_mb(or_zero("total_bytes")),
        }
    )


def numbered_tables(stats: DataFrame, installs: DataFrame) -> DataFrame:
    """Return each base table with its ``safety``, ``size_mb`` and ``table_no`` (per install, largest first)."""
    tables = _with_bytes(stats.filter(_is_base_table()))
    return _classify(
        number_rows(tables, INSTALL_KEYS, _LARGEST_FIRST, "table_no"),
        installs,
        "left",
        origin=tables,
    )


def select_tables(stats: DataFrame, installs: DataFrame, selection: str) -> DataFrame:
    """Return the base tables matching ``selection`` in each of ``installs``, with ``safety`` and ``size_mb``.

    ``selection`` is either ``safe``, for all safe tables, or a comma-separated list of ``table_no`` values.
    Spaces, duplicates and invalid table numbers are ignored.
    """
    tables = _with_bytes(stats.filter(_is_base_table()))
    if selection == ALL_SAFE:
        return _classify(tables, installs, "inner").filter(F.col("safety") == SAFE)
    items = selection.replace(" ", "").split(",")
    table_numbers = sorted(
        {int(item) for item in items if item.isdecimal() and int(item) < 2**31}
    )
    top_tables = top_n_per_group(
        tables, INSTALL_KEYS, _LARGEST_FIRST, max(table_numbers, default=0), "table_no"
    )
    return _classify(
        top_tables.filter(F.col("table_no").isin(table_numbers)),
        installs,
        "inner",
        origin=tables,
    )


def selection_summary(selected: DataFrame) -> DataFrame:
    """Summarise the selected tables per install: total count, count by safety level and ``total_mb``."""
    return selected.groupBy(*INSTALL_KEYS).agg(
        F.count("*").alias("selected"),
        *(
            F.count_if(F.col("safety") == level).alias(level.lower())
            for level in (SAFE, CAUTION, DANGER)
        ),
        F.sum("size_mb").cast(MEGABYTES_TYPE).alias("total_mb"),
    )


def drop_plan(selected: DataFrame, allow_danger: bool) -> DataFrame:
    """Return each selected table's ``outcome``: ``dropped``, or ``refused`` for a core table unless ``allow_danger``."""
    is_refused = (F.col("safety") == DANGER) & F.lit(not allow_danger)
    outcome = F.when(is_refused, "refused").otherwise("dropped")
    return selected.select(*_TABLE_KEY, "safety", "size_mb", outcome.alias("outcome"))


def without_tables(stats: DataFrame, dropped: DataFrame) -> DataFrame:
    """Return the catalog without the dropped tables. Tables that are already absent are ignored."""
    return Lookup(dropped.select(_TABLE_KEY), _TABLE_KEY).drop(
        stats, identity=_TABLE_KEY
    )


def base_table_counts(stats: DataFrame, output_col: str) -> DataFrame:
    """Return the number of base tables per install in ``output_col``."""
    return (
        stats.filter(_is_base_table())
        .groupBy(*INSTALL_KEYS)
        .agg(F.count("*").alias(output_col))
    )


def named_tables(
    stats: DataFrame, installs: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Look up the catalog row for each install and unprefixed name (``own_name``). Missing tables have null stats."""
    names = tuple(names)
    requested = installs.select(
        *INSTALL_KEYS,
        "table_prefix",
        F.explode(string_array_literal(names)).alias("own_name"),
    )
    candidates = stats.filter(contains_any(F.col("table_name"), names))
    return requested.withColumn("table_name", F.concat(_prefix(), "own_name")).join(
        candidates, _TABLE_KEY, "left"
    )


def truncation_plan(
    stats: DataFrame, installs: DataFrame, names: Iterable[str] = LARGE_PLUGIN_TABLES
) -> DataFrame:
    """Plan the truncation of the named tables in each install. Missing tables are reported as ``not_found``."""
    table_exists = or_false(_is_base_table())
    return named_tables(stats, installs, names).select(
        *_TABLE_KEY,
        F.when(table_exists, "truncated").otherwise("not_found").alias("outcome"),
        or_zero(F.when(table_exists, F.col("table_rows"))).alias("rows_removed"),
        or_zero(F.when(table_exists, _known_bytes())).alias("bytes_freed"),
    )


def apply_truncation(stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the catalog with the row counts and sizes of the plan's truncated tables set to zero."""
    truncated = plan.filter(F.col("outcome") == "truncated").select(
        *_TABLE_KEY, F.lit(0).alias("zero")
    )
    updates = {
        name: F.coalesce("zero", name)
        for name in ("table_rows", "data_length", "index_length")
    }
    return (
        Lookup(truncated, _TABLE_KEY)
        .join(stats, "left", identity=_TABLE_KEY)
        .withColumns(updates)
        .select(stats.columns)
    )
