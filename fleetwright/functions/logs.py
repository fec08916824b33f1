"""Column expressions for parsing PHP debug logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.numbers import or_zero
from fleetwright.functions.text import (
    blank_to_null,
    or_false,
    concat_strings,
    string_array_literal,
)

FATAL = "Fatal error"

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_TIMESTAMP_PATTERN = (
    r"^\[[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\]"
)
_LEVEL_PATTERN = _TIMESTAMP_PATTERN + " PHP ([^:]*):"

# Message parts that vary between occurrences of the same error, and their placeholders in its signature.
_BEFORE_LOCATION_PATTERN = (
    r"(?s)^(?=.*(?: on line |:)[0-9]++\s*+\z)(.*?) in (?:/|[A-Za-z]:\\).*"
)
_PLACEHOLDERS_BY_PATTERN = {
    r"\b[a-z]+://[^ \t'\")]+": "<url>",
    r"(?<![\w>])/[^ \t'\"():]+": "<path>",
    r"\b0x[0-9a-fA-F]+|[0-9]+(?:\.[0-9]+)?": "<n>",
    r"\s+": " ",
}
_IDENTIFIER_PATTERN = r"""(?<!\w)(?:"[^"]*+"|'[^']*+')|(?<![\w:\\])[\w:\\]++(?=\(\))"""


def log_lines(log: Column) -> Column:
    """Split a log into lines, stripping LF and CRLF endings. Return null for a null or empty log."""
    trailing_newline_len = (
        F.when(log.endswith("\r\n"), 2).when(log.endswith("\n"), 1).otherwise(0)
    )
    normalized_log = F.replace(
        F.left(log, F.length(log) - trailing_newline_len), F.lit("\r\n"), F.lit("\n")
    )
    return F.when(log != "", F.split(normalized_log, "\n"))


def has_fatal(text: Column) -> Column:
    """Return whether a line or an entire log contains a fatal error. Null input returns false."""
    return or_false(text.contains(FATAL))


def count_fatal_lines(log: Column) -> Column:
    """Count the lines that contain a fatal error."""
    return or_zero(F.regexp_count(log, F.lit(FATAL + r"[^\n]*"))).cast("long")


def fatal_lines(log: Column) -> Column:
    """Return fatal error lines in log order as (``line_no``, ``line``) structs, or null if there are none."""
    numbered_lines = F.transform(
        log_lines(log),
        lambda line, index: F.struct((index + 1).alias("line_no"), line.alias("line")),
    )
    return F.when(
        has_fatal(log), F.filter(numbered_lines, lambda entry: has_fatal(entry["line"]))
    )


def logged_at(line: Column) -> Column:
    """The time in a stamp such as ``[14-Jan-2025 09:12:44 UTC]``; null unless it is a real time."""
    day, year, hour, minute, second = (
        F.substring(line, start, width).try_cast("int")
        for start, width in ((2, 2), (9, 4), (14, 2), (17, 2), (20, 2))
    )
    month = F.array_position(
        string_array_literal(_MONTHS), F.substring(line, 5, 3)
    ).cast("int")
    is_well_formed = line.rlike(_TIMESTAMP_PATTERN) & (year > 0) & (second < 60)
    return F.when(
        is_well_formed, F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    )


def log_level(line: Column) -> Column:
    """Extract the log level after the timestamp, such as ``Warning``, or null if there is none."""
    return F.get(F.regexp_extract_all(line, F.lit(_LEVEL_PATTERN)), 0)


def fatal_message(line: Column) -> Column:
    """Extract the message from a fatal error line, excluding the timestamp and log level."""
    return F.regexp_extract(line, f"(?s){FATAL}:?(.*)", 1)


def fault_signature(message: Column, site: Column) -> Column:
    """Normalize an error message by removing its source location and masking the site name, URLs, paths and numbers."""
    contains_site = (site != "") & message.contains(site)
    message = F.regexp_replace(message, _BEFORE_LOCATION_PATTERN, "$1")
    site_pattern = concat_strings(
        r"(?<!\w)", F.regexp_replace(site, r"\p{Punct}", r"\\$0"), r"(?!\w)"
    )
    message = F.regexp_replace(
        message, F.when(contains_site, site_pattern).otherwise("(?!)"), F.lit("<site>")
    )
    for pattern, placeholder in _PLACEHOLDERS_BY_PATTERN.items():
        message = F.regexp_replace(message, pattern, placeholder)
    return F.trim(message)


def fault_family(signature: Column) -> Column:
    """Mask quoted identifiers and function names in a signature so that similar errors can be grouped."""
    return F.regexp_replace(signature, _IDENTIFIER_PATTERN, "<name>")


def extract_plugin_names(text: Column) -> Column:
    """Extract distinct plugin directory names from the paths in ``text``."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"/plugins(?=/([^/\n]+)/)"))
    )


def failing_component(line: Column) -> Column:
    """Extract the plugin or theme from a line's file path, such as ``plugins/akismet``, or null if there is none."""
    return blank_to_null(
        F.regexp_extract(
            line, "(?s)^.*/wp-content/((?:plugins|mu-plugins|themes)/[^/]+)/", 1
        )
    )
