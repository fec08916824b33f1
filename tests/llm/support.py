"""Synthetic test data and pure Python reference implementations."""

import random
import re
from collections.abc import Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.definitions import sql_definition

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "1 2 3",
    "\x00",
    "É\u00a0é\u2003x\x1cy",
    "🙂 漢字",
    "\tone\vtwo\f",
    "x" * 200_000,
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "anchor band block bucket class_id component component_id copies count digest document epoch host id identity ids "
    "key kept n_links n_removed n_shingles n_words page piece position rank rest route rule score shard size spans "
    "start stop target template verdict written _piece _salt"
).split()


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    """Sample ``count`` words uniformly from a vocabulary of size ``vocabulary``."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create a DataFrame from a mapping of document ID to text."""
    return table(spark, texts.items(), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column with the value ``extra`` for each internal column name not already in ``df``."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_reference_sql(corpus_dir: str, name: str) -> list[tuple]:
    """Run the named reference SQL query in DuckDB and return its rows."""
    connection = duckdb.connect()
    for view in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{view}.parquet").create_view(view)
    return connection.sql(sql_definition(name)).fetchall()
