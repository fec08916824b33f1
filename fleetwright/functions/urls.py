"""Column expressions for building and parsing site hostnames, URLs and endpoints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.text import blank_to_null, concat_strings

# Base path of a site's MCP endpoints, and the default server name.
ENDPOINT_ROOT = "/wp-json/mcp/"
DEFAULT_SERVER = "mcp-adapter-default-server"


def site_host(site: Column, domain: str) -> Column:
    """Build the hostname ``<site>.<domain>``."""
    return concat_strings(site, f".{domain}")


def site_url(site: Column, domain: str) -> Column:
    """Build the URL ``https://<site>.<domain>``."""
    return concat_strings("https://", site_host(site, domain))


def json_escaped(url: Column) -> Column:
    """Escape each slash in ``url`` with a backslash to match PHP's JSON encoding."""
    return F.replace(url, F.lit("/"), F.lit("\\/"))


def host_slug(url: Column) -> Column:
    """Extract the first label of the URL's hostname, or null if it is empty."""
    return blank_to_null(F.regexp_extract(url, r"(?s)^(?:.*?://)?([^/.]*)", 1))


def endpoint_url(url: Column) -> Column:
    """Resolve a base URL or full endpoint URL to an MCP endpoint. Return null for a null or empty URL."""
    default_endpoint = concat_strings(
        F.regexp_replace(url, r"/\z", ""), ENDPOINT_ROOT + DEFAULT_SERVER
    )
    return F.when(url.contains(ENDPOINT_ROOT), url).when(url != "", default_endpoint)


def absolute_url(zone: Column, link: Column) -> Column:
    """Resolve a link from the zone's home page to an absolute URL."""
    separator = F.when(link.startswith("/"), "").otherwise("/")
    return F.when(link.startswith("http"), link).otherwise(
        concat_strings("https://", zone, separator, link)
    )


def ssh_host(address: Column) -> Column:
    """Extract ``[user@]host`` from ``[user@]host[:port][/folder]``, or null if it is empty."""
    return blank_to_null(F.regexp_extract(address, "^[^/:]*", 0))
