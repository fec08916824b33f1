"""Column expressions for parsing file paths and WordPress install directories."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.text import (
    after_prefix,
    any_of,
    matches_glob,
    string_array_literal,
)

CONTENT = "wp-content/"
UPLOADS = "wp-content/uploads/"
THEMES = "wp-content/themes/"
PLUGINS = "wp-content/plugins/"
MUST_USE_PLUGINS = "wp-content/mu-plugins/"


def base_name(path: Column) -> Column:
    """Return the last segment of ``path``."""
    return F.substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Return the file extension without the dot, or an empty string if there is none or ``path`` is null."""
    filename = base_name(path)
    return F.when(
        filename.contains("."), F.substring_index(filename, ".", -1)
    ).otherwise("")


def depth(path: Column) -> Column:
    """Count the slashes in ``path``."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/")))


def folder_at(path: Column, level: Column) -> Column:
    """Return the prefix of ``path`` up to and including its ``level``-th slash, or an empty string for level 0."""
    prefix = F.call_function("substring_index", path, F.lit("/"), level)
    return F.when(level == 0, "").otherwise(F.concat(prefix, F.lit("/")))


def name_matches_any(path: Column, patterns: Iterable[str]) -> Column:
    """Return whether the filename matches any of the glob patterns."""
    return any_of(matches_glob(base_name(path), pattern) for pattern in patterns)


def has_segment(path: Column, segments: Iterable[str]) -> Column:
    """Return whether any segment of ``path`` is in ``segments``."""
    return F.arrays_overlap(F.split(path, "/"), string_array_literal(segments))


def site_root(folder: Column) -> Column:
    """Return the install root, given either the root itself or a directory inside a theme."""
    return F.substring_index(folder, f"/{THEMES}", 1)


def site_name(folder: Column) -> Column:
    """Return the last non-empty segment of the install root, or an empty string if there is none."""
    return base_name(F.rtrim(site_root(folder), F.lit("/")))


def top_site(folder: Column, sites_root: str) -> Column:
    """Return the first path segment under ``sites_root``, or null if ``folder`` is outside it."""
    return F.substring_index(after_prefix(folder, f"{sites_root}/"), "/", 1)
