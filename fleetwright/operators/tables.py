"""Helpers for combining, counting and upserting tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import or_zero
from fleetwright.functions.text import string_array_literal
from fleetwright.operators.skew import Lookup
from fleetwright.sources.schemas import TABLES

Tables = dict[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_by_sites(tables: Mapping[str, DataFrame], sites: Lookup | None) -> Tables:
    """Filter each table to the given sites, or keep all rows if ``sites`` is None."""
    return {
        name: df if sites is None else sites.keep(df, TABLES[name].key)
        for name, df in tables.items()
    }


def with_totals(
    base_df: DataFrame, keys: Sequence[str], *totals: DataFrame
) -> DataFrame:
    """Left join per-key metrics to ``base_df``, filling missing ones with 0. Each input must have one row per key."""
    metric_cols = [name for df in totals for name in df.columns if name not in keys]
    joined_df = reduce(
        lambda left, right: left.join(right, list(keys), "left"), totals, base_df
    )
    return joined_df.withColumns({name: or_zero(name) for name in metric_cols})


def count_rows_by_table(
    tables: Mapping[str, DataFrame], keys: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows per key and ``table_name``, storing the count in ``count_col``."""
    labelled_dfs = (
        df.select(*keys, F.lit(table).alias("table_name"))
        for table, df in tables.items()
    )
    return (
        union_all(labelled_dfs)
        .groupBy(*keys, "table_name")
        .agg(F.count("*").alias(count_col))
    )


def explode_table_names(df: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Explode each row into one row per table, adding a ``table_name`` column."""
    return df.withColumn("table_name", F.explode(string_array_literal(table_names)))


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df`` on ``keys``. Keys must be unique in both inputs."""
    unchanged_df = target_df.join(updates_df.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(updates_df).select(target_df.columns)
