"""Schemas for every table that the jobs read or maintain."""

from dataclasses import dataclass

INSTALL_KEYS = ("site", "env")


@dataclass(frozen=True)
class Table:
    """A table definition: column names, data types and primary key."""

    columns: dict[str, str]
    key: tuple[str, ...]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def own_columns(self) -> dict[str, str]:
        """All columns except ``site`` and ``env``, which are implicit within a single install."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in INSTALL_KEYS
        }

    @property
    def text_columns(self) -> list[str]:
        """The string columns scanned when searching for a URL."""
        return [
            name
            for name, data_type in self.own_columns.items()
            if data_type == "STRING"
        ]


def _define_table(*key: str, **columns: str) -> Table:
    return Table(columns, key)


def _define_install_table(*key: str, **columns: str) -> Table:
    return _define_table(*INSTALL_KEYS, *key, site="STRING", env="STRING", **columns)


TABLES = {
    "installs": _define_install_table(
        operator_id="BIGINT",
        reachable="BOOLEAN",
        table_prefix="STRING",
        live_domain="STRING",
        remote_url="STRING",
        subsite_urls="ARRAY<STRING>",
        aliases="STRING",
        config="ARRAY<STRUCT<name: STRING, value: STRING>>",
        extensions=(
            "ARRAY<STRUCT<kind: STRING, name: STRING, status: STRING, version: STRING,"
            " update_state: STRING, update_version: STRING>>"
        ),
    ),
    "registries": _define_table(
        "operator_id", operator_id="BIGINT", saved_at="TIMESTAMP_NTZ", document="STRING"
    ),
    "wp_posts": _define_install_table(
        "id",
        id="BIGINT",
        post_author="BIGINT",
        post_parent="BIGINT",
        post_type="STRING",
        post_status="STRING",
        post_date="TIMESTAMP_NTZ",
        post_modified="TIMESTAMP_NTZ",
        post_title="STRING",
        post_content="STRING",
        guid="STRING",
    ),
    "wp_postmeta": _define_install_table(
        "meta_id",
        meta_id="BIGINT",
        post_id="BIGINT",
        meta_key="STRING",
        meta_value="STRING",
    ),
    "wp_options": _define_install_table(
        "option_name",
        option_id="BIGINT",
        option_name="STRING",
        option_value="STRING",
        autoload="STRING",
    ),
    "wp_users": _define_install_table(
        "id",
        id="BIGINT",
        user_login="STRING",
        user_pass="STRING",
        user_email="STRING",
        user_url="STRING",
        user_registered="TIMESTAMP_NTZ",
        user_role="STRING",
    ),
    "wp_actions": _define_install_table(
        "action_id",
        action_id="BIGINT",
        hook="STRING",
        status="STRING",
        scheduled_at="TIMESTAMP_NTZ",
        attempts="INT",
        args="STRING",
    ),
    "plugin_records": _define_install_table(
        "record_id", record_id="BIGINT", record_name="STRING", record_value="STRING"
    ),
    "backups": _define_table(
        "dump_id",
        dump_id="BIGINT",
        site="STRING",
        env="STRING",
        job="STRING",
        taken_at="TIMESTAMP_NTZ",
        table_prefix="STRING",
    ),
    "dump_lines": _define_table(
        "dump_id", "line_no", dump_id="BIGINT", line_no="BIGINT", line="STRING"
    ),
    "table_stats": _define_install_table(
        "table_name",
        table_name="STRING",
        table_type="STRING",
        engine="STRING",
        table_rows="BIGINT",
        data_length="BIGINT",
        index_length="BIGINT",
    ),
    "file_listings": _define_install_table(
        "path", path="STRING", size="BIGINT", mtime="TIMESTAMP_NTZ"
    ),
    "diag_trials": _define_table(
        "run_id",
        "trial_no",
        run_id="BIGINT",
        trial_no="BIGINT",
        site="STRING",
        started_at="TIMESTAMP_NTZ",
        plugin="STRING",
        deactivated="BOOLEAN",
        request_ok="BOOLEAN",
        debug_log="STRING",
    ),
    "cdn_captures": _define_table(
        "check_id",
        "step",
        check_id="BIGINT",
        step="STRING",
        operator_id="BIGINT",
        zone_name="STRING",
        captured_at="TIMESTAMP_NTZ",
        body="STRING",
    ),
    "edge_requests": _define_table(
        "request_id",
        request_id="BIGINT",
        zone_name="STRING",
        requested_at="TIMESTAMP_NTZ",
        method="STRING",
        path="STRING",
        query_string="STRING",
        cookie="STRING",
        status="INT",
        redirect_to="STRING",
        cache_status="STRING",
        bytes_sent="BIGINT",
    ),
    "cdn_settings": _define_table(
        "zone_name",
        "setting_id",
        zone_name="STRING",
        setting_id="STRING",
        setting_value="STRING",
        check_id="BIGINT",
    ),
    "cdn_rules": _define_table(
        "zone_name",
        "rule_no",
        zone_name="STRING",
        rule_no="INT",
        ruleset_id="STRING",
        expression="STRING",
        cacheable="BOOLEAN",
        edge_ttl="BIGINT",
        browser_ttl="BIGINT",
    ),
}

# The tables that make up one install's database.
DATABASE_TABLES = ("wp_posts", "wp_postmeta", "wp_options", "wp_users", "wp_actions")

# Tables created by jobs. They are empty until one of those jobs has run.
MAINTAINED_TABLES = ("cdn_settings", "cdn_rules")

# The MySQL name of each database table, without the install's table prefix.
MYSQL_TABLE_NAMES = {
    "wp_posts": "posts",
    "wp_postmeta": "postmeta",
    "wp_options": "options",
    "wp_users": "users",
    "wp_actions": "actionscheduler_actions",
}
DEFAULT_PREFIX = "wp_"
# Columns that have a different name in MySQL.
MYSQL_COLUMNS = {"scheduled_at": "scheduled_date_gmt"}

# The non-nullable columns of each database table.
REQUIRED_COLUMNS = {
    "wp_posts": (
        "id",
        "post_author",
        "post_parent",
        "post_type",
        "post_status",
        "post_title",
        "post_content",
        "guid",
    ),
    "wp_postmeta": ("meta_id",),
    "wp_options": ("option_id", "option_name", "autoload"),
    "wp_users": ("id", "user_login", "user_pass", "user_email", "user_url"),
    "wp_actions": ("action_id", "hook", "status", "attempts"),
}
