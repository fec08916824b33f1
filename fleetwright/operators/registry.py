"""Parse and edit registries, the JSON documents that list the sites each operator manages.

All of an operator's entries come from one document, so a group of them is never larger than one input row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.documents import is_json_object, with_server_edits
from fleetwright.functions.lists import first_where, or_empty
from fleetwright.functions.text import (
    after_prefix,
    or_false,
    concat_strings,
    matches_glob,
    string_array_literal,
)
from fleetwright.functions.urls import DEFAULT_SERVER
from fleetwright.operators.skew import Lookup, build_membership_lookup

ENTRY_PREFIX = "wordpress-"
LOCAL_TRANSPORT = "stdio-local"
PROXY_TRANSPORT = "http-proxy"
ENTRY_KEYS = ("operator_id", "scope", "name")

# Server launch commands for local and remote sites. Credentials stay in the operator's own environment.
_LOCAL_COMMAND = "wp"
_LOCAL_ARGUMENTS = (
    "mcp-adapter",
    "serve",
    f"--server={DEFAULT_SERVER}",
    "--user=admin",
)
_PROXY_COMMAND = "npx"
_PROXY_PACKAGE = "mcp-wordpress-remote"
_PROXY_ARGUMENTS = ("-y", f"@automattic/{_PROXY_PACKAGE}@latest")
_PROXY_CREDENTIALS = ("WP_API_USERNAME", "WP_API_PASSWORD")
_PATH, _URL = "--path=", "--url="

# Projects and servers are parsed individually so that a malformed one does not affect the others. The server
# env schema declares only the URL, which keeps passwords out of every result.
_SERVERS_SCHEMA = "MAP<STRING, STRING>"
_DOCUMENT_SCHEMA = f"mcpServers {_SERVERS_SCHEMA}, projects MAP<STRING, STRING>"
_PROJECT_SCHEMA = f"mcpServers {_SERVERS_SCHEMA}"
_SERVER_SCHEMA = (
    "command STRING, args ARRAY<STRING>, type STRING, env STRUCT<WP_API_URL: STRING>"
)


def is_well_formed() -> Column:
    """Whether a registry's document is one whole JSON object."""
    return is_json_object(F.col("document"))


def filter_malformed(registries: DataFrame) -> DataFrame:
    """Return the malformed registries, which should be quarantined."""
    return registries.filter(~is_well_formed())


def explode_scopes(registries: DataFrame) -> DataFrame:
    """Explode well-formed documents into a row of servers for the top level (``folder`` null) and each project."""

    def parse_project(entry: Column) -> Column:
        project_servers = F.from_json(entry["value"], _PROJECT_SCHEMA)["mcpServers"]
        return F.struct(entry["key"].alias("folder"), project_servers.alias("servers"))

    def build_scopes(document: Column) -> Column:
        top_level = F.struct(
            F.lit(None).cast("string").alias("folder"),
            document["mcpServers"].alias("servers"),
        )
        return F.concat(
            F.array(top_level),
            or_empty(F.transform(F.map_entries(document["projects"]), parse_project)),
        )

    parsed = registries.filter(is_well_formed()).select(
        "operator_id", F.from_json("document", _DOCUMENT_SCHEMA).alias("parsed")
    )
    return parsed.select("operator_id", F.inline(build_scopes(F.col("parsed"))))


def servers(registries: DataFrame) -> DataFrame:
    """Return one row per server in each scope, with ``is_entry`` flagging those that represent a site."""
    return (
        explode_scopes(registries)
        .select(
            "operator_id", "folder", F.explode("servers").alias("name", "definition")
        )
        .withColumn(
            "scope",
            F.coalesce(concat_strings("project:", F.col("folder")), F.lit("user")),
        )
        .withColumn("is_entry", F.col("name").startswith(ENTRY_PREFIX))
    )


def _infer_transport(server: Column) -> Column:
    uses_proxy = F.exists(
        server["args"], lambda argument: argument.contains(_PROXY_PACKAGE)
    )
    return (
        F.when((server["command"] == _PROXY_COMMAND) & uses_proxy, PROXY_TRANSPORT)
        .when(server["command"] == _LOCAL_COMMAND, LOCAL_TRANSPORT)
        .otherwise(F.coalesce(server["type"], F.lit("unknown")))
    )


def _first_argument(server: Column, option: str) -> Column:
    return after_prefix(
        first_where(server["args"], lambda argument: argument.startswith(option)),
        option,
    )


def parse_entries(registries: DataFrame) -> DataFrame:
    """Return registered sites with ``transport``, ``path``, ``url`` (empty if absent) and the parsed ``server``."""
    server = F.col("server")
    is_local = F.col("transport") == LOCAL_TRANSPORT
    is_proxy = F.col("transport") == PROXY_TRANSPORT
    path = F.when(is_local, _first_argument(server, _PATH))
    url = F.when(is_local, _first_argument(server, _URL)).when(
        is_proxy, server["env"]["WP_API_URL"]
    )
    return (
        servers(registries)
        .filter("is_entry")
        .select(
            *ENTRY_KEYS,
            "folder",
            F.from_json("definition", _SERVER_SCHEMA).alias("server"),
        )
        .withColumn("transport", _infer_transport(server))
        .withColumns(
            {"path": F.coalesce(path, F.lit("")), "url": F.coalesce(url, F.lit(""))}
        )
    )


def is_selected(name: Column, include: str = "", exclude: str = "") -> Column:
    """Return whether an entry passes the glob filters, which match its name with or without ``ENTRY_PREFIX``."""

    def matches(pattern: str) -> Column:
        return matches_glob(name, pattern) | or_false(
            matches_glob(after_prefix(name, ENTRY_PREFIX), pattern)
        )

    is_included = matches(include) if include else F.lit(True)
    return is_included & ~matches(exclude) if exclude else is_included


def with_local_installs(
    entries: DataFrame, local_installs: DataFrame, sites_root: str
) -> DataFrame:
    """Left-join entries to local installs on path, adding ``site`` and ``reachable`` (null if unmatched)."""
    install_paths = local_installs.select(
        concat_strings(f"{sites_root}/", F.col("site")).alias("path"),
        "site",
        or_false(F.col("reachable")).alias("reachable"),
    )
    return Lookup(install_paths, ["path"]).join(entries, "left", identity=ENTRY_KEYS)


def members_by_transport(entries: DataFrame) -> DataFrame:
    """Return one row per site location, numbered within each operator and transport."""
    server = F.col("server")
    folders = F.array_compact(
        F.transform(server["args"], lambda argument: after_prefix(argument, _PATH))
    )
    url = F.coalesce(server["env"]["WP_API_URL"], F.lit("(no WP_API_URL set)"))
    locations = (
        F.when(F.col("transport") == PROXY_TRANSPORT, F.array(url))
        .when(F.col("transport") == LOCAL_TRANSPORT, folders)
        .otherwise(string_array_literal(["(unknown)"]))
    )
    ordered_window = Window.partitionBy("operator_id", "transport").orderBy(
        "name", "location", "scope"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.withColumn("location", F.explode(locations)).select(
        "operator_id",
        "transport",
        F.row_number().over(ordered_window).cast("long").alias("member_no"),
        "name",
        "location",
        "scope",
        F.count("*").over(unbounded_window).alias("group_size"),
    )


def _build_server_definition(
    command: str, arguments: Column, *env_vars: Column
) -> Column:
    fields = (
        F.lit("stdio").alias("type"),
        F.lit(command).alias("command"),
        arguments.alias("args"),
    )
    return F.to_json(F.struct(*fields, F.struct(*env_vars).alias("env")))


def local_server_definition(folder: Column, subsite_url: Column) -> Column:
    """Build the JSON server definition for a local install or one of its subsites."""
    target_args = F.array_compact(
        F.array(concat_strings(_PATH, folder), concat_strings(_URL, subsite_url))
    )
    return _build_server_definition(
        _LOCAL_COMMAND, F.concat(target_args, string_array_literal(_LOCAL_ARGUMENTS))
    )


def proxy_server_definition(endpoint: Column) -> Column:
    """Build the JSON server definition for a remote install, with env variable placeholders for credentials."""
    credentials = (F.lit(f"${{{name}}}").alias(name) for name in _PROXY_CREDENTIALS)
    return _build_server_definition(
        _PROXY_COMMAND,
        string_array_literal(_PROXY_ARGUMENTS),
        endpoint.alias("WP_API_URL"),
        *credentials,
    )


def resolve_requests(
    requests: DataFrame, registries: DataFrame, order_by: list[str]
) -> DataFrame:
    """Add an ``outcome`` to each request to register a ``name`` for an ``operator_id``.

    A non-null ``refusal`` is used as the outcome. Otherwise it is ``unreadable`` if the registry is missing or
    malformed, ``exists`` if the name is already used in any scope, ``collision`` if an earlier request by
    ``order_by`` has the same operator and name, and ``added`` in all other cases.
    """
    request_keys = ["operator_id", "name"]
    readable_lookup = build_membership_lookup(
        registries.filter(is_well_formed()), ["operator_id"], "readable"
    )
    existing_names = (
        servers(registries).select(*request_keys, F.lit(True).alias("taken")).distinct()
    )
    outcome = (
        F.when(F.col("readable").isNull(), "unreadable")
        .when(F.col("taken"), "exists")
        .when(
            F.row_number().over(Window.partitionBy(request_keys).orderBy(order_by)) > 1,
            "collision",
        )
        .otherwise("added")
    )
    is_refused = F.col("refusal").isNotNull()
    joined = readable_lookup.join(
        requests.filter(~is_refused), "left", identity=order_by
    ).join(existing_names, request_keys, "left")
    return joined.select(*requests.columns, outcome.alias("outcome")).unionByName(
        requests.filter(is_refused).withColumn("outcome", F.col("refusal"))
    )


def _apply_edits(
    registries: DataFrame, edits: DataFrame, folder: Column, definition: Column
) -> DataFrame:
    edit = F.struct(
        folder.cast("string").alias("folder"),
        "name",
        definition.cast("string").alias("definition"),
    )
    edits_by_operator = edits.groupBy("operator_id").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )
    updated_document = with_server_edits(F.col("document"), F.col("edits"))
    return (
        registries.join(edits_by_operator, "operator_id", "left")
        .withColumn("document", updated_document)
        .drop("edits")
    )


def add_servers(registries: DataFrame, additions: DataFrame) -> DataFrame:
    """Add each server's ``name`` and ``definition`` at the top level of its operator's registry document."""
    return _apply_edits(registries, additions, F.lit(None), F.col("definition"))


def remove_servers(registries: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the servers identified by ``operator_id``, ``folder`` and ``name`` from the registries."""
    return _apply_edits(registries, removals, F.col("folder"), F.lit(None))
