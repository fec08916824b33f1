"""Column expressions for querying and updating an install's extensions, constants and aliases."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.documents import is_json_object
from fleetwright.functions.lists import find_first_by_field, or_empty
from fleetwright.functions.text import or_false, string_array_literal

ACTIVE_STATUSES = ("active", "active-network")


def _names(elements: Column) -> Column:
    return or_empty(F.array_distinct(F.array_compact(elements["name"])))


def _is_pending(ext: Column) -> Column:
    return ext["update_state"] == "available"


def _is_plugin_in(ext: Column, names: Iterable[str]) -> Column:
    return or_false(ext["name"].isin(list(names)) & (ext["kind"] == "plugin"))


def plugins(extensions: Column) -> Column:
    """Filter ``extensions`` to plugins."""
    return F.filter(extensions, lambda ext: ext["kind"] == "plugin")


def plugin_names(extensions: Column, *statuses: str) -> Column:
    """Return distinct plugin names in array order, optionally filtered by status."""
    matching_plugins = plugins(extensions)
    if statuses:
        matching_plugins = F.filter(
            matching_plugins, lambda plugin: plugin["status"].isin(*statuses)
        )
    return _names(matching_plugins)


def count_active_plugins(extensions: Column) -> Column:
    """Count distinct plugins with status ``active``."""
    return F.size(plugin_names(extensions, "active")).cast("long")


def filter_installed_plugins(extensions: Column, names: Iterable[str]) -> Column:
    """Filter ``names`` to installed plugins, preserving order."""
    return F.array_intersect(string_array_literal(names), plugin_names(extensions))


def count_pending(extensions: Column, kind: str) -> Column:
    """Count distinct extensions of the given kind with a pending update."""
    pending = F.filter(extensions, lambda ext: (ext["kind"] == kind) & _is_pending(ext))
    return F.size(_names(pending)).cast("long")


def count_all_pending(extensions: Column) -> Column:
    """Count distinct extensions of any kind with a pending update."""
    pending = F.filter(
        extensions,
        lambda ext: _is_pending(ext)
        & ext["kind"].isNotNull()
        & ext["name"].isNotNull(),
    )
    dedup_keys = F.transform(pending, lambda ext: F.array(ext["kind"], ext["name"]))
    return F.size(or_empty(F.array_distinct(dedup_keys))).cast("long")


def core_is_pending(extensions: Column) -> Column:
    """Return whether WordPress core has a pending update."""
    return or_false(
        F.exists(extensions, lambda ext: (ext["kind"] == "core") & _is_pending(ext))
    )


def version_numbers(version: Column) -> Column:
    """Parse a dotted version into an integer array so that 3.10 sorts after 3.9. Return null for other formats."""
    is_numeric = version.rlike(r"^[0-9]{1,9}(?:\.[0-9]{1,9})*+\z")
    return F.when(is_numeric, F.split(version, r"\.").try_cast("array<int>"))


def _update_status(
    ext: Column, should_activate: Column, should_deactivate: Column
) -> Column:
    return ext.withField(
        "status",
        F.when(should_activate, "active")
        .when(should_deactivate, "inactive")
        .otherwise(ext["status"]),
    )


def with_plugin_statuses(
    extensions: Column, off: Iterable[str], on: Iterable[str] = ()
) -> Column:
    """Deactivate the installed plugins in ``off`` and activate those in ``on`` that are not already active."""

    def apply_status(ext: Column) -> Column:
        should_activate = _is_plugin_in(ext, on) & ~or_false(
            ext["status"].isin(*ACTIVE_STATUSES)
        )
        return _update_status(ext, should_activate, _is_plugin_in(ext, off))

    return F.transform(extensions, apply_status)


def with_plugin_plan_applied(
    extensions: Column, off: Iterable[str], on: Iterable[str]
) -> Column:
    """Apply a plugin plan, deactivating only active plugins and activating only those not already active."""
    active_names = plugin_names(extensions, *ACTIVE_STATUSES)

    def apply_status(ext: Column) -> Column:
        should_activate = _is_plugin_in(ext, on) & ~F.array_contains(
            active_names, ext["name"]
        )
        return _update_status(
            ext,
            should_activate,
            _is_plugin_in(ext, off) & ext["status"].isin(*ACTIVE_STATUSES),
        )

    return F.transform(extensions, apply_status)


def with_plugins_installed(
    extensions: Column, names: Collection[str], status: Column
) -> Column:
    """Upsert the named plugins with ``status``. Missing plugins are appended with a null version."""

    def apply_status(ext: Column) -> Column:
        return F.when(
            _is_plugin_in(ext, names), ext.withField("status", status)
        ).otherwise(ext)

    def build_plugin(name: Column) -> Column:
        null_string = F.lit(None).cast("string")
        base_fields = (
            F.lit("plugin").alias("kind"),
            name.alias("name"),
            status.alias("status"),
        )
        update_fields = F.lit("none").alias("update_state"), null_string.alias(
            "update_version"
        )
        return F.struct(*base_fields, null_string.alias("version"), *update_fields)

    missing_names = F.array_except(
        string_array_literal(names), plugin_names(extensions)
    )
    return F.concat(
        or_empty(F.transform(extensions, apply_status)),
        F.transform(missing_names, build_plugin),
    )


def without_plugins(extensions: Column, names: Iterable[str]) -> Column:
    """Remove the named plugins from ``extensions``."""
    return F.filter(extensions, lambda ext: ~_is_plugin_in(ext, names))


def with_updates_applied(extensions: Column) -> Column:
    """Apply all pending updates, keeping the current version when ``update_version`` is null."""

    def apply_update(ext: Column) -> Column:
        updated = (
            ext.withField("version", F.coalesce(ext["update_version"], ext["version"]))
            .withField("update_state", F.lit("none"))
            .withField("update_version", F.lit(None).cast("string"))
        )
        return F.when(_is_pending(ext), updated).otherwise(ext)

    return F.transform(extensions, apply_update)


def constant_list(constants: Mapping[str, str]) -> Column:
    """Build an array of name/value structs matching the schema of an install's ``config``."""
    pairs = constants.items()
    return F.array(
        *(
            F.struct(F.lit(name).alias("name"), F.lit(value).alias("value"))
            for name, value in pairs
        )
    )


def constant_value(config: Column, name: Column) -> Column:
    """Return a constant's effective value. The first definition takes precedence."""
    return find_first_by_field(config, "name", name)["value"]


def with_constants(config: Column, overrides: Mapping[str, str]) -> Column:
    """Upsert ``overrides`` into ``config``, preserving existing order and all other constants."""
    override_entries = constant_list(overrides)
    updated = F.transform(
        config,
        lambda entry: F.coalesce(
            find_first_by_field(override_entries, "name", entry["name"]), entry
        ),
    )
    missing_names = F.array_except(string_array_literal(overrides), _names(config))
    return F.concat(
        or_empty(updated),
        F.transform(
            missing_names,
            lambda name: find_first_by_field(override_entries, "name", name),
        ),
    )


def alias_target(aliases: Column, name: str) -> Column:
    """Return an alias's ``ssh`` and ``path``, or null if it cannot be parsed. The ``@`` prefix is optional."""
    key = name if name.startswith("@") else f"@{name}"
    definition = F.try_element_at(
        F.from_json(aliases, "MAP<STRING, STRING>"), F.lit(key)
    )
    return F.when(
        is_json_object(aliases), F.from_json(definition, "ssh STRING, path STRING")
    )
