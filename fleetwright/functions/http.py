"""Column expressions for diagnosing CDN caching from response headers and home page HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.text import ascii_upper, blank_to_null, or_false

# The CDN's cache status header and its possible values.
CACHE_HEADER = "cf-cache-status"
CACHE_STATUSES = ("HIT", "MISS", "DYNAMIC", "BYPASS", "EXPIRED", "STALE", "REVALIDATED")

# HTML attributes and file extensions that identify a test asset, in priority order.
_ASSET_LINKS = {"href": ("css",), "src": ("js", "png", "jpg", "jpeg", "webp")}


def header_status(headers: Column) -> Column:
    """Extract the first status from the cache header lines in uppercase, or null if there is none."""
    pattern = f"(?imd)^(?=.*{CACHE_HEADER}).*?({'|'.join(CACHE_STATUSES)})"
    return ascii_upper(blank_to_null(F.regexp_extract(headers, pattern, 1)))


def cache_status_equals(cache_status: Column, expected: str) -> Column:
    """Return whether a logged cache status equals ``expected``, ignoring ASCII case. Null input returns false."""
    return or_false(cache_status.rlike(rf"(?i)^{expected}\z"))


def classify_page_caching(first_status: Column, second_status: Column) -> Column:
    """Classify page caching from the cache statuses of two requests. Uncached dynamic pages are normal."""
    return (
        F.when((first_status == "DYNAMIC") | (second_status == "DYNAMIC"), "dynamic")
        .when(second_status == "HIT", "cached")
        .when((first_status == "MISS") & (second_status == "MISS"), "not_caching")
        .when(first_status.isNull() & second_status.isNull(), "unknown")
        .otherwise("other")
    )


def classify_asset_caching(
    was_tested: Column, first_status: Column, second_status: Column
) -> Column:
    """Classify static asset caching from the cache statuses of two requests. The second should be a cache hit."""
    return (
        F.when(~was_tested, "not_tested")
        .when(first_status.isNull() & second_status.isNull(), "unknown")
        .when(second_status == "HIT", "working")
        .when(second_status == "BYPASS", "bypassed")
        .otherwise("other")
    )


def has_caching_issue(page_result: Column, asset_result: Column) -> Column:
    """Return whether the page or asset classification indicates a possible caching issue."""
    return page_result.isin("not_caching", "unknown") | asset_result.isin(
        "unknown", "bypassed", "other"
    )


def static_asset(html: Column) -> Column:
    """Extract the first stylesheet link, falling back to the first script or image, or null if there is none."""
    patterns = (
        rf'{attribute}="(?=[^"\n]+?\.(?:{"|".join(extensions)}))([^"\n]*+)"'
        for attribute, extensions in _ASSET_LINKS.items()
    )
    return F.coalesce(
        *(blank_to_null(F.regexp_extract(html, pattern, 1)) for pattern in patterns)
    )
