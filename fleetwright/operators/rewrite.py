"""Search and replace a string, usually each site's own URL, across all text columns of a database."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.paths import base_name
from fleetwright.functions.serialized import (
    holds_object,
    may_be_serialized,
    replace_if_serialized,
)
from fleetwright.functions.text import any_of, or_false, occurrences
from fleetwright.functions.urls import json_escaped
from fleetwright.operators.options import get_site_urls
from fleetwright.operators.skew import Lookup
from fleetwright.operators.tables import union_all
from fleetwright.sources.schemas import INSTALL_KEYS, TABLES

_log = logging.getLogger(__name__)

REWRITE_STATS = "account"
CHANGES = "changes"
URL_CELLS = "url_cells"


def _count_true(conditions: list[Column]) -> Column:
    return sum(or_false(condition).cast("long") for condition in conditions)


def _text_cells(table: str) -> list[Column]:
    return [F.col(column) for column in TABLES[table].text_columns]


def _build_stats(url_cells: Column, plain_objects: Column) -> Column:
    metrics = {
        "rows_copied": F.lit(1),
        URL_CELLS: url_cells,
        "plain_objects": plain_objects,
    }
    return F.struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def with_noop_stats(df: DataFrame) -> DataFrame:
    """Add the ``account`` stats column for rows that are copied without any replacement."""
    return df.withColumn(REWRITE_STATS, _build_stats(F.lit(0), F.lit(0)))


def warn_objects_rewritten_as_text(cell_count: int | None) -> None:
    """Log a warning if any cells containing serialized objects were rewritten as plain text."""
    if cell_count:
        _log.warning(
            "%d cells with serialized objects were rewritten as plain text; set serialized_objects",
            cell_count,
        )


def _resolve_name_collisions(options_df: DataFrame) -> DataFrame:
    """Deduplicate each install's options by name, preferring the one not renamed, then the lowest old name.

    The ``account`` stats and ``changes`` of the dropped duplicates are merged into the retained row.
    """
    name = F.col("option_name")
    old_name = F.col("_old_name")
    stats = F.col(REWRITE_STATS)
    name_window = Window.partitionBy(*INSTALL_KEYS, name)
    metrics = options_df.schema[REWRITE_STATS].dataType.names
    window_cols = {
        REWRITE_STATS: F.struct(
            *(
                F.sum(stats[metric]).over(name_window).alias(metric)
                for metric in metrics
            )
        ),
        "_place": F.row_number().over(name_window.orderBy(old_name != name, old_name)),
    }
    if CHANGES in options_df.columns:
        window_cols[CHANGES] = F.flatten(F.collect_list(CHANGES).over(name_window))
    return options_df.withColumns(window_cols).filter(F.col("_place") == 1)


def _build_change_record(column: str, new_value: Column, hits: Column) -> Column:
    fields = hits.alias("replacements"), F.crc32(new_value.cast("binary")).alias(
        "checksum"
    )
    return F.when(
        new_value != F.col(column),
        F.struct(F.lit(column).alias("column_name"), *fields),
    )


def replace_in_table(
    table: str,
    df: DataFrame,
    old: Column,
    new: Column,
    objects: bool = True,
    keep_names: bool = False,
    itemised: bool = False,
) -> DataFrame:
    """Replace ``old`` with ``new`` in every text column, keeping serialized values valid.

    Serialized objects are treated as plain text unless ``objects`` is set. Option names are also rewritten unless
    ``keep_names`` is set, and stay unique within an install.

    Adds an ``account`` struct with ``rows_copied``, ``url_cells`` (cells that contained ``old``) and
    ``plain_objects`` (those with objects rewritten as plain text). If ``itemised`` is set, also adds a ``changes``
    array with each changed cell's ``column_name``, ``replacements`` and new CRC-32.
    """
    cells = {
        name: F.col(name)
        for name in TABLES[table].text_columns
        if not (keep_names and name == "option_name")
    }
    has_old = {name: F.col(name).contains(old) for name in TABLES[table].text_columns}
    replaced_text = {name: F.replace(cell, old, new) for name, cell in cells.items()}
    plain_objects = (
        F.lit(0)
        if objects
        else _count_true(
            [has_old[name] & holds_object(cell) for name, cell in cells.items()]
        )
    )
    df = df.withColumn(
        REWRITE_STATS, _build_stats(_count_true(list(has_old.values())), plain_objects)
    )

    def rewrite_rows(subset_df: DataFrame, parsed: Mapping[str, Column]) -> DataFrame:
        def get_parsed_field(name: str, field: str, fallback: Column) -> Column:
            return F.coalesce(parsed[name][field], fallback) if parsed else fallback

        updates = {
            name: get_parsed_field(name, "text", text)
            for name, text in replaced_text.items()
        }
        if itemised:
            hits = {
                name: get_parsed_field(name, "hits", occurrences(cell, old))
                for name, cell in cells.items()
            }
            updates[CHANGES] = F.array_compact(
                F.array(
                    *(
                        _build_change_record(name, updates[name], hits[name])
                        for name in cells
                    )
                )
            )
        return subset_df.withColumns(updates)

    # Only the few rows with a serialized cell to rewrite, plus options whose names may collide, go through Python.
    needs_udf = any_of(
        may_be_serialized(cell) & has_old[name] for name, cell in cells.items()
    )
    parsed = {
        name: replace_if_serialized(cell, old, new, objects)
        for name, cell in cells.items()
    }
    if (option_name := cells.get("option_name")) is None:
        udf_df = rewrite_rows(df.filter(needs_udf), parsed)
    else:
        needs_udf |= option_name.contains(old) | option_name.contains(new)
        udf_df = _resolve_name_collisions(
            rewrite_rows(
                df.filter(needs_udf).withColumn("_old_name", option_name), parsed
            )
        )
    output_cols = [
        *TABLES[table].columns,
        REWRITE_STATS,
        *([CHANGES] if itemised else []),
    ]
    return (
        rewrite_rows(df.filter(~or_false(needs_udf)), {})
        .select(output_cols)
        .union(udf_df.select(output_cols))
    )


class Replacements:
    """One literal search-and-replace per site in ``sites``. Other sites are excluded, except by :meth:`apply_marked`.

    If ``objects`` is false, serialized values that contain an object are treated as plain text.
    """

    def __init__(
        self, sites: DataFrame, old: Column, new: Column, objects: bool = True
    ) -> None:
        self.sites = Lookup(
            sites.select("site", old.alias("_old"), new.alias("_new")), ["site"]
        )
        self._old = F.col("_old")
        self._new = F.col("_new")
        self._objects = objects

    def _attach(self, table: str, df: DataFrame, how: str = "inner") -> DataFrame:
        return self.sites.join(df, how, identity=TABLES[table].key)

    def report(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Count matching ``cells`` and total occurrences (``hits``) for each site, table and column with a match."""

        def count_matches(column: str) -> Column:
            return F.struct(
                F.lit(column).alias("column_name"),
                F.count_if(F.col(column).contains(self._old)).alias("cells"),
                F.sum(occurrences(F.col(column), self._old)).alias("hits"),
            )

        totals_df = union_all(
            self._attach(table, df)
            .groupBy("site")
            .agg(
                F.array(*map(count_matches, TABLES[table].text_columns)).alias(
                    "columns"
                )
            )
            .select("site", F.lit(table).alias("table_name"), F.inline("columns"))
            for table, df in tables.items()
        )
        return totals_df.filter(F.col("cells") > 0)

    def apply(
        self, tables: Mapping[str, DataFrame], keep_names: bool = False
    ) -> dict[str, DataFrame]:
        """Apply :func:`replace_in_table` to each table, adding the ``account`` stats column."""
        replace_args = self._old, self._new, self._objects, keep_names
        return {
            name: replace_in_table(name, self._attach(name, df), *replace_args)
            for name, df in tables.items()
        }

    def apply_marked(
        self, table: str, df: DataFrame, column: str, condition: Column
    ) -> DataFrame:
        """Rewrite ``column`` in the rows matching ``condition`` and pass all other rows through.

        Adds the flags ``rewritten`` (the cell changed) and ``serialized`` (it was rewritten as valid serialized data).
        """
        old_value = F.col(column)
        search_text = F.when(condition, self._old)
        new_value = F.coalesce(
            "_repaired", F.replace(old_value, search_text, self._new), old_value
        )
        return (
            self._attach(table, df, "left")
            .withColumn(
                "_repaired",
                replace_if_serialized(old_value, search_text, self._new, self._objects)[
                    "text"
                ],
            )
            .withColumns(
                {
                    "serialized": F.col("_repaired").isNotNull(),
                    "rewritten": or_false(new_value != old_value),
                }
            )
            .withColumn(column, new_value)
            .select(*df.columns, "rewritten", "serialized")
        )


def count_cross_env_urls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the cells in each install that still contain the URL of each of the site's other environments."""
    owner_envs = F.collect_set("env").over(Window.partitionBy("site", "other_url"))
    urls_df = get_site_urls(tables["wp_options"], "other_url").select(
        "site", F.col("env").alias("other_env"), "other_url", owner_envs.alias("owners")
    )
    url = F.col("other_url")
    escaped_url = F.col("escaped_url")
    suffix = F.col("ending")
    # The plain and JSON-escaped URLs share their last segment, so one substring check filters out nearly every row.
    lookup = Lookup(
        urls_df.withColumns(
            {"escaped_url": json_escaped(url), "ending": base_name(url)}
        ),
        ["site"],
    )
    matches_df = union_all(
        lookup.join(df, identity=TABLES[table].key)
        .filter(
            ~F.array_contains("owners", F.col("env"))
            & any_of(cell.contains(suffix) for cell in _text_cells(table))
        )
        .select(
            *INSTALL_KEYS,
            "other_env",
            "other_url",
            _count_true([cell.contains(url) for cell in _text_cells(table)]).alias(
                "plain"
            ),
            _count_true(
                [c.contains(escaped_url) & ~c.contains(url) for c in _text_cells(table)]
            ).alias("escaped"),
        )
        for table, df in tables.items()
    )
    return (
        matches_df.groupBy(*INSTALL_KEYS, "other_env", "other_url")
        .agg(
            F.sum("plain").alias("plain_cells"), F.sum("escaped").alias("escaped_cells")
        )
        .filter(F.col("plain_cells") + F.col("escaped_cells") > 0)
    )
