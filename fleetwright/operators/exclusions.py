"""Per-site glob patterns that exclude files from a deployment.

A pattern is matched against a file's path and each of its parent directories. A trailing ``/`` matches directories
only. A leading ``/`` anchors the pattern to the full path; otherwise it matches whole trailing segments. ``*``
matches any sequence of characters and ``?`` any single character, but neither matches ``/``. All other characters
are literal, and matching is case-sensitive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.lists import first_where, or_empty
from fleetwright.functions.text import concat_strings
from fleetwright.operators.skew import Lookup

# A DataFrame with one row per ``site`` and its ``patterns`` array, or the path to that data in Parquet.
ExcludeLists = DataFrame | str


def _build_matcher(pattern: Column) -> Column:
    """Build a struct of the ``pattern``, its ``regex`` and the longest ``literal`` that every match must contain."""
    stripped = F.regexp_replace(pattern, r"^/|/\z", "")
    escaped = F.regexp_replace(stripped, r"[\\.^$|+()\[\]{}]", r"\\$0")
    body = F.replace(
        F.regexp_replace(escaped, r"\*+", "[^/]*"), F.lit("?"), F.lit("[^/]")
    )
    start = F.when(pattern.startswith("/"), "^").otherwise("(?<![^/])")
    end = F.when(pattern.endswith("/"), "/").otherwise("(?![^/])")
    literals = F.transform(
        F.split(stripped, "[*?]"),
        lambda text: F.struct(F.length(text), text.alias("text")),
    )
    longest_literal = F.array_max(literals)["text"]
    return F.struct(
        pattern.alias("pattern"),
        concat_strings(start, body, end).alias("regex"),
        longest_literal.alias("literal"),
    )


def build_exclude_matchers(spark: SparkSession, exclude_lists: ExcludeLists) -> Lookup:
    """Build a lookup of exclude patterns keyed by site. Joining it adds the ``matchers`` column."""
    df = (
        spark.read.parquet(exclude_lists)
        if isinstance(exclude_lists, str)
        else exclude_lists
    )
    matchers = F.transform(or_empty(F.array_compact(F.max("patterns"))), _build_matcher)
    return Lookup(df.groupBy("site").agg(matchers.alias("matchers")), ["site"])


def first_matching_exclude(path: Column) -> Column:
    """Return the first pattern in a row's ``matchers`` that excludes ``path``, or null if none matches."""

    # Check for the literal substring first to avoid compiling the regex for nearly every pattern.
    def matches(matcher: Column) -> Column:
        return path.contains(matcher["literal"]) & F.rlike(path, matcher["regex"])

    return first_where(F.col("matchers"), matches)["pattern"]
