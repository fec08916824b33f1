"""Column expressions for string matching, extraction and normalization."""

import operator
import re
import string
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_false(condition: Column) -> Column:
    """Treat a null ``condition`` as false, so that filtering on its negation keeps those rows."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def string_array_literal(values: Iterable[str] = ()) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def string_map_literal(mapping: Mapping[str, str]) -> Column:
    """Build a ``map<string, string>`` literal."""
    return F.map_from_arrays(
        string_array_literal(mapping), string_array_literal(mapping.values())
    )


def blank_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def or_default(text: Column, default: Column | str) -> Column:
    """Replace a null or empty string with ``default``."""
    return F.when(text != "", text).otherwise(default)


def concat_strings(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any part is null."""
    return F.concat(*map(F.lit, parts))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether ``text`` contains any of the literal substrings."""
    return any_of(text.contains(substring) for substring in substrings)


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Return whether ``text`` starts with any of the literal prefixes."""
    return any_of(text.startswith(prefix) for prefix in prefixes)


def after_prefix(text: Column, prefix: Column | str) -> Column:
    """Strip ``prefix`` from ``text``, returning null if ``text`` does not start with it."""
    return F.when(text.startswith(prefix), F.substr(text, F.length(F.lit(prefix)) + 1))


def occurrences(text: Column, substring: Column) -> Column:
    """Count non-overlapping occurrences of a non-empty substring, left to right. Null input returns 0."""
    matched_bytes = F.octet_length(text) - F.octet_length(F.replace(text, substring))
    return (
        F.when(text.contains(substring), matched_bytes / F.octet_length(substring))
        .otherwise(0)
        .cast("long")
    )


def matches_glob(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches a glob pattern. Only the ``*`` and ``?`` wildcards are supported."""
    escaped_pattern = re.sub(r"[\\%_]", r"\\\g<0>", pattern)
    return text.like(re.sub(r"\*+", "%", escaped_pattern).replace("?", "_"))


def leading_whole_number(text: Column) -> Column:
    """Parse the leading integer in ``text``, following MySQL's string-to-number coercion in comparisons.

    Text without a leading integer returns 0, and null stays null. The fractional part is dropped because a long
    fraction could round the value up to the exact second it is being compared with.
    """
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(text.isNotNull(), or_default(digits, "0").cast("double"))


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def valid_site_name(name: Column) -> Column:
    """Return whether ``name`` consists of one or more ASCII letters, digits or hyphens."""
    return name.rlike(r"^[a-zA-Z0-9-]+\z")


def slug(title: Column) -> Column:
    """Slugify ``title`` into lowercase ASCII alphanumeric words separated by single hyphens."""
    return ascii_lower(F.btrim(F.regexp_replace(title, r"\P{Alnum}+", "-"), F.lit("-")))


def branch_name(branch_type: str, ticket: Column, title: Column) -> Column:
    """Build a branch name of the form ``<branch_type>/<ticket>-<title slug>``."""
    return concat_strings(f"{branch_type}/", ticket.cast("string"), "-", slug(title))


def escape(text: Column, escape_codes: Mapping[str, str]) -> Column:
    """Escape backslashes and replace each character in ``escape_codes`` with a backslash followed by its code."""
    escape_codes = {"\\": "\\", **escape_codes}
    escaped = text
    for character, code in escape_codes.items():
        escaped = F.replace(escaped, F.lit(character), F.lit("\\" + code))
    return F.when(contains_any(text, escape_codes), escaped).otherwise(text)


def unescape(text: Column, escape_codes: Mapping[str, str]) -> Column:
    """Reverse :func:`escape`, splitting on escaped backslashes so they cannot start another escape sequence."""

    def unescape_segment(segment: Column) -> Column:
        for character, code in escape_codes.items():
            segment = F.replace(segment, F.lit("\\" + code), F.lit(character))
        return segment

    unescaped = F.array_join(
        F.transform(F.split(text, r"\\\\"), unescape_segment), "\\"
    )
    return F.when(text.contains("\\"), unescaped).otherwise(text)
